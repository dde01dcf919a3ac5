"""Tests for schema enforcement and catalog comments and tags."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import SparkSession

from skyledger.jobs.publish import publish_tables
from skyledger.schemas import COUNTRIES, TABLES
from skyledger.sources.delivery import PackedDelivery
from skyledger.sources.tables import StoredTables
from skyledger.warehouse import documentation
from skyledger.warehouse.catalog import (
    SchemaMismatch,
    Warehouse,
    generate_temp_schema_name,
)
from skyledger.warehouse.sql_access import create_sql_session, profile_columns
from tests.builders import make_dataframe, write_tables
from tests.comparison import collect_sorted_rows


@pytest.fixture
def catalogued(spark, awkward_dir):
    return Warehouse.over(StoredTables(spark, awkward_dir))


@pytest.mark.parametrize(
    "columns, complaint",
    [
        ("'US' AS country_code", "country is missing"),
        ("1 AS country_code, 'x' AS country", "country_code is int"),
        ("string(NULL) AS country_code, 'x' AS country", "country_code is required"),
    ],
)
def test_schema_mismatch_leaves_table_unchanged(spark, warehouse, columns, complaint):
    warehouse.replace(COUNTRIES, make_dataframe(spark, "countries", [("CA", "Canada")]))
    with pytest.raises(SchemaMismatch, match=complaint):
        warehouse.replace(COUNTRIES, spark.sql(f"SELECT {columns}"))
    assert collect_sorted_rows(warehouse.read(COUNTRIES)) == [("CA", "Canada")]


def test_failed_write_preserves_existing_rows_for_all_readers(spark, warehouse):
    warehouse.replace(COUNTRIES, make_dataframe(spark, "countries", [("CA", "Canada")]))
    failing_df = spark.range(4).selectExpr(
        "string(id) AS country_code",
        "if(id = 3, raise_error('disk full'), 'x') AS country",
    )
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.replace(COUNTRIES, failing_df)
    assert collect_sorted_rows(warehouse.read(COUNTRIES)) == [("CA", "Canada")]
    assert collect_sorted_rows(warehouse.tables.countries) == [("CA", "Canada")]


def test_schema_name_allows_hyphens(spark, tmp_path):
    warehouse = Warehouse.open(
        spark, f"my-{generate_temp_schema_name()}", str(tmp_path / "a b+é")
    )
    warehouse.replace(COUNTRIES, make_dataframe(spark, "countries", [("CA", "Canada")]))
    assert warehouse.read(COUNTRIES).count() == 1


def test_data_dictionary_reflects_file_schema(spark, tmp_path):
    write_tables(tmp_path)
    mismatched_table = pa.table({"country_code": [1], "capital": ["x"]})
    pq.write_table(mismatched_table, tmp_path / "countries.parquet")
    dictionary_df = documentation.data_dictionary(
        Warehouse.over(StoredTables(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(
        dictionary_df.where("table_name = 'countries'"), "column_name", "data_type"
    ) == [
        ("capital", "string"),
        ("country_code", "bigint"),
    ]


def test_new_session_reads_comments_and_keys_by_unqualified_name(
    spark, awkward_dir, warehouse
):
    def publish_and_open_session():
        comments = PackedDelivery(spark, awkward_dir).notes()
        publish_tables(StoredTables(spark, awkward_dir), warehouse, comments)
        return create_sql_session(spark, warehouse.location)

    session = publish_and_open_session()
    assert ("country", "string", "back\\slash\\") in collect_sorted_rows(
        session.sql("DESCRIBE countries")
    )
    properties = dict(session.sql("SHOW TBLPROPERTIES stations").collect())
    assert properties["primary_key"] == "station_id"
    assert properties["foreign_key_state_code"] == "states.state_code"
    assert collect_sorted_rows(
        profile_columns(publish_and_open_session())
    ) == collect_sorted_rows(profile_columns(session))
    assert spark.catalog.currentDatabase() == "default"


def test_applying_declared_comments_logs_no_failures(spark, catalogued, caplog):
    documentation.document_tables(
        catalogued, documentation.get_declared_comments(spark)
    )
    assert "failed" not in caplog.text


def test_existing_table_with_different_schema_is_not_overwritten(spark, warehouse):
    name = warehouse.name(COUNTRIES)
    spark.sql(
        f"CREATE TABLE {name} USING parquet AS SELECT 'Peru' AS country, 'Lima' AS capital"
    )
    with pytest.raises(SchemaMismatch, match="other columns"):
        warehouse.replace(
            COUNTRIES, make_dataframe(spark, "countries", [("CA", "Canada")])
        )
    assert collect_sorted_rows(spark.table(name)) == [("Peru", "Lima")]


@pytest.mark.parametrize("folder", ["plain", "a b+é/", "100%25"])
def test_reopening_schema_requires_same_location(spark, tmp_path, folder):
    schema = generate_temp_schema_name()
    location = f"{tmp_path}/{folder}"
    assert Warehouse.open(spark, schema, location) == Warehouse.open(
        spark, schema, location
    )
    Warehouse.open(spark, schema, f"file://{location}")
    with pytest.raises(SchemaMismatch, match="already exists at"):
        Warehouse.open(spark, schema, str(tmp_path / "elsewhere"))


def test_document_tables_reports_reasons_and_is_idempotent(
    spark, awkward_dir, catalogued
):
    def get_row_counts():
        return [catalogued.read(spec).count() for spec in TABLES]

    comments = PackedDelivery(spark, awkward_dir).notes()
    initial_counts = get_row_counts()
    first_results = collect_sorted_rows(
        documentation.document_tables(catalogued, comments)
    )
    assert [row for row in first_results if row[3] != "applied"] == [
        ("countries", "Country", "comment", "skipped", "no such column"),
        ("countries", "gone", "comment", "skipped", "no such column"),
        ("stations", None, "comment", "failed", "the note is null"),
        ("weather", "date", "comment", "failed", "the note is null"),
    ]
    assert (
        collect_sorted_rows(documentation.document_tables(catalogued, comments))
        == first_results
    )
    assert get_row_counts() == initial_counts


def test_failed_ddl_statements_do_not_abort_job(spark, catalogued, monkeypatch):
    original_sql = SparkSession.sql

    def mock_sql(session, statement, **options):
        if "`latitude`" in statement or "`states` SET TBLPROPERTIES" in statement:
            raise AnalysisException("not allowed")
        return original_sql(session, statement, **options)

    monkeypatch.setattr(SparkSession, "sql", mock_sql)
    results_df = documentation.document_tables(
        catalogued, documentation.get_declared_comments(spark)
    )
    assert collect_sorted_rows(results_df.where("status <> 'applied'")) == [
        ("states", None, "tags", "failed", "not allowed"),
        ("stations", "latitude", "comment", "failed", "not allowed"),
    ]
    undocumented_df = documentation.data_dictionary(catalogued).where(
        "status = 'MISSING'"
    )
    assert collect_sorted_rows(undocumented_df, "column_name") == [("latitude",)]
    tagged_df = documentation.describe_tables(catalogued).where("size(tags) = 3")
    assert collect_sorted_rows(tagged_df, "table_name") == [
        ("countries",),
        ("stations",),
        ("weather",),
    ]
