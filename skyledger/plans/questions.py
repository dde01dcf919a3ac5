"""Plans that manage question spaces over the stored tables and answer English questions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.frames import create_local_dataframe, union_all
from skyledger.functions.text import stable_id
from skyledger.functions.units import to_metric_units
from skyledger.operators.daily import filter_usable_readings
from skyledger.questions.answers import ANSWER_COLUMNS, answer_or_refusal
from skyledger.questions.space import (
    AnsweringRules,
    QuestionSpace,
    load_space,
    save_space,
    load_space_entries,
    load_space_tables,
)
from skyledger.session import run_concurrently
from skyledger.sources.tables import StoredTables, table_path
from skyledger.warehouse.catalog import Warehouse


def setup_question_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the default question space to a new warehouse and return its entries."""
    return save_space(
        Warehouse.scratch(spark), QuestionSpace(), StoredTables(spark, data_dir)
    )


def update_question_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize two spaces and their trends after giving one user questions and a TMIN default."""
    warehouse = Warehouse.scratch(spark)
    tables = StoredTables(spark, data_dir)
    climate = QuestionSpace("Climate", sample_questions=("Where is it warm?",))
    travel = replace(climate, title="Travel")
    for space in (climate, travel):
        save_space(warehouse, space, tables)
    updated = replace(
        climate, sample_questions=(), rules=AnsweringRules(default_element="TMIN")
    )
    save_space(
        warehouse, updated, tables, more_questions=_read_questions(spark, data_dir)
    )
    return union_all(
        _space_summary_and_trend(warehouse, space.title) for space in (climate, travel)
    )


def answer_english_question(
    spark: SparkSession, data_dir: str, *questions: str
) -> DataFrame:
    """Answer `questions` using the saved default space, falling back to its sample questions."""
    warehouse = Warehouse.scratch(spark)
    save_space(warehouse, QuestionSpace(), StoredTables(spark, data_dir))
    space = load_space(warehouse, QuestionSpace.title)
    tables = load_space_tables(warehouse, space.title)
    texts = questions or space.sample_questions
    return _answer_questions(texts, tables, space.rules)


def answer_asked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an answer or a refusal reason for each distinct text in the `questions` table."""
    # Collect the texts to the driver because each question runs as a separate Spark job.
    texts = [
        text
        for (text,) in _read_questions(spark, data_dir).fillna("").distinct().collect()
    ]
    return _answer_questions(texts, StoredTables(spark, data_dir), AnsweringRules())


def _answer_questions(
    texts: Sequence[str], tables: StoredTables, rules: AnsweringRules
) -> DataFrame:
    jobs = (partial(answer_or_refusal, text, tables, rules) for text in texts)
    empty_df = create_local_dataframe(tables.spark, [], ANSWER_COLUMNS)
    return union_all([empty_df, *run_concurrently(tables.spark, *jobs)])


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("text string").parquet(table_path(data_dir, "questions"))


def _space_summary_and_trend(warehouse: Warehouse, title: str) -> DataFrame:
    """Return a saved space's tables, questions, default element and that element's yearly means."""
    entries = load_space_entries(warehouse, title)
    rules = load_space(warehouse, title).rules
    space_entry = entries.where("kind = 'space'")
    element = rules.default_element
    trend = (
        filter_usable_readings(load_space_tables(warehouse, title).weather, element)
        .groupBy(F.year("date").alias("year"))
        .agg(to_metric_units(F.avg("data_value"), F.lit(element)).alias("mean"))
    )

    def build_section(
        df: DataFrame, kind: str, entry_id, content, value=F.lit(None)
    ) -> DataFrame:
        section_df = df.select(
            F.lit(title), F.lit(kind), entry_id, content, value.cast("double")
        )
        return section_df.toDF("title", "kind", "entry_id", "content", "value")

    sections = [
        build_section(entries.where("kind = 'table'"), "table", "name", "name"),
        build_section(
            entries.where("kind = 'sample_question'"), "question", "entry_id", "name"
        ),
        build_section(
            space_entry, "rules", stable_id(F.lit("general")), F.lit(element)
        ),
        build_section(
            trend, "answer", trend["year"].cast("string"), F.lit(element), trend["mean"]
        ),
    ]
    return union_all(sections).withColumn("action", F.lit(space_entry.first().setting))
