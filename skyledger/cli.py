"""Load, validate and analyse daily climate-station observations."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from skyledger.frames import create_local_dataframe, union_all
from skyledger.functions.codes import TEMPERATURES
from skyledger.jobs import gate, ingest, merge, publish, reload, rewrite, train
from skyledger.operators import deliveries
from skyledger.plans import discover_plans
from skyledger.questions.answers import answer_question
from skyledger.questions.question import UnsupportedQuestion
from skyledger.questions.space import (
    RULE_DESCRIPTIONS,
    AnsweringRules,
    QuestionSpace,
    load_space,
    save_space,
    load_space_tables,
)
from skyledger.schemas import DIMENSIONS, STATIONS, TABLES
from skyledger.session import build_session
from skyledger.sources import filesystem
from skyledger.sources.delivery import PackedDelivery
from skyledger.sources.editions import Editions
from skyledger.sources.landing import Landing
from skyledger.sources.observation_csv import CsvFiles
from skyledger.sources.tables import StoredTables
from skyledger.streaming import live_tables
from skyledger.streaming.replay import read_observation_stream
from skyledger.warehouse import documentation, sql_access
from skyledger.warehouse.catalog import (
    DEFAULT_CATALOG,
    SchemaMismatch,
    Tags,
    UnsafeName,
    Warehouse,
)
from skyledger.warehouse.weather_table import WeatherTable

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_LIVE_TABLES = {job.__name__: job for job in live_tables.JOBS}
_MODELS = {job.__name__: job for job in train.JOBS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show its result or write it as Parquet."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        result_df = args.command(build_session(), args)
    except (SchemaMismatch, UnsafeName, UnsupportedQuestion) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the dimensions, append new CSV files, then document and tag the tables."""
    warehouse = ingest.run_ingest(
        spark, args.source, args.schema, args.location, args.catalog, _tags(args)
    )
    return ingest.get_warehouse_status(warehouse)


def _unpack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Unpack a Parquet-packed delivery into a new landing directory."""
    landing = PackedDelivery(spark, args.delivery).unpack(args.source)
    return spark.read.parquet(landing.manifest)


def _gate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Strictly validate each CSV file and quarantine invalid lines, without loading any data."""
    return gate.validate_files(
        _get_csv_files(spark, args), _open_warehouse(spark, args)
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit a delivery for revised observations, station changes or invalid keys before loading."""
    landing = Landing(spark, args.source)
    tables = StoredTables(spark, args.location)
    if args.subject == "rewrites":
        return deliveries.audit_rewritten_files(
            tables.weather, _get_csv_files(spark, args)
        )
    if args.subject == "stations":
        return deliveries.diff_station_list(
            tables.stations, landing.dimension_lines(STATIONS)
        )
    return union_all(
        deliveries.check_delivered_keys(landing.dimension_lines(spec), spec)
        for spec in DIMENSIONS
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a directory of corrected CSV files into the fact table."""
    table = WeatherTable(_open_warehouse(spark, args))
    return merge.merge_delivery(_get_csv_files(spark, args), table)


def _load_years(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load or reload the yearly files for a range of years into weather_by_year."""
    warehouse = _open_warehouse(spark, args)
    reload.load_year_range(_get_csv_files(spark, args), warehouse, *args.years)
    return warehouse.read(reload.WEATHER_BY_YEAR).groupBy("file_year").count()


def _cluster(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the fact table's loads into files range-partitioned by station and date."""
    table = WeatherTable(_open_warehouse(spark, args))
    table.recluster()
    return table.read_with_load().groupBy("load").count()


def _unused(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List superseded and orphaned table directories, which are safe to delete between jobs."""
    table_dirs = (
        entry
        for entry in filesystem.entries(spark, args.location)
        if entry.endswith(".parquet")
    )
    unused_dirs = (
        path
        for name in table_dirs
        for path in Editions(spark, f"{args.location}/{name}").unused()
    )
    return create_local_dataframe(spark, zip(unused_dirs), "folder string")


def _screen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split the fact table into weather_clean and weather_quarantine."""
    warehouse = _open_warehouse(spark, args)
    return rewrite.write_clean_and_quarantine(warehouse.tables.weather, warehouse)


def _deduplicate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write weather_latest, with one row per station, date and element."""
    warehouse = _open_warehouse(spark, args)
    return rewrite.write_deduplicated(WeatherTable(warehouse).read(), warehouse)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update a live table from the Parquet observation files in the inbox directory."""
    tables = StoredTables(spark, args.location)
    job = _LIVE_TABLES[args.name]
    static_dfs = (
        (tables.stations, tables.countries) if job is live_tables.flagged_feed else ()
    )
    return job(
        read_observation_stream(spark, args.inbox),
        f"{args.location}/live/{args.name}",
        *static_dfs,
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a model, save its parameters and metrics, and return its predictions."""
    return _MODELS[args.name](
        StoredTables(spark, args.location), _open_warehouse(spark, args)
    )


def _document(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply comments and tags to the four tables and return the catalog's data dictionary."""
    warehouse = _open_warehouse(spark, args)
    for spec in TABLES:
        warehouse.declare(spec.without_comments())
    documentation.document_tables(warehouse, _load_notes(spark, args))
    return documentation.data_dictionary(warehouse)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the four tables from a directory into a warehouse, with comments and declared keys."""
    warehouse = _open_warehouse(spark, args)
    publish.publish_tables(
        StoredTables(spark, args.tables), warehouse, _load_notes(spark, args)
    )
    return sql_access.profile_columns(
        sql_access.create_sql_session(spark, warehouse.location)
    )


def _setup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create a question space over the four tables, or replace the one with the same title."""
    rules = AnsweringRules(**{rule: getattr(args, rule) for rule in RULE_DESCRIPTIONS})
    sample_questions = tuple(args.question or QuestionSpace.sample_questions)
    warehouse = _open_warehouse(spark, args)
    space = QuestionSpace(args.title, args.description, sample_questions, rules)
    return save_space(warehouse, space, warehouse.tables).orderBy("position")


def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a question asked in English, using the saved question space's rules if available."""
    warehouse = _open_warehouse(spark, args)
    space = load_space(warehouse, args.title) or QuestionSpace()
    if space.title != args.title:
        raise UnsupportedQuestion(f"No question space is called {args.title!r}")
    answer_df = answer_question(
        args.question, load_space_tables(warehouse, space.title), space.rules
    )
    sorted_df = answer_df.orderBy("rank", "region_code", "year", "month", "station_id")
    return sorted_df.drop("question_id", "question")


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query on countries, states, stations and weather."""
    return sql_access.create_sql_session(spark, args.location).sql(args.query)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in report on a directory of tables."""
    return discover_plans()[args.name](spark, args.location)


def _reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the built-in reports."""
    descriptions = [
        (name, inspect.getdoc(plan)) for name, plan in discover_plans().items()
    ]
    return create_local_dataframe(spark, descriptions, "name string, purpose string")


def _get_csv_files(spark: SparkSession, args: argparse.Namespace) -> CsvFiles:
    return Landing(spark, args.source).csv_files(args.years)


def _load_notes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.notes)
        if args.notes
        else documentation.get_declared_comments(spark)
    )


def _tags(args: argparse.Namespace) -> Tags:
    return Tags(**{tag: getattr(args, tag) for tag in documentation.TAG_NAMES})


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse.open(spark, args.schema, args.location, args.catalog, _tags(args))


def _build_parser() -> argparse.ArgumentParser:
    output, source, location, catalog, years, title, notes = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--rows", type=int, default=100, help="rows to show (default: 100)"
    )
    source.add_argument("--source", required=True, help="landing folder of raw files")
    location.add_argument("--location", required=True, help="folder of the tables")
    catalog.add_argument("--catalog", default=DEFAULT_CATALOG)
    catalog.add_argument("--schema", default="climate")
    for tag in documentation.TAG_NAMES:
        catalog.add_argument(
            f"--{tag.replace('_', '-')}", default=getattr(Tags, tag), help="tag"
        )
    year_range_kwargs = {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")}
    years.add_argument(
        "--years", help="read only the files named after these", **year_range_kwargs
    )
    title.add_argument(
        "--title", default=QuestionSpace.title, help="title of the question space"
    )
    notes.add_argument(
        "--notes", help="own comments: Parquet of table_name, column_name, note"
    )

    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parent_parsers: argparse.ArgumentParser
    ):
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            help=description,
            description=description,
            parents=[*parent_parsers, output],
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("ingest", _ingest, source, location, catalog)
    add_command("unpack", _unpack, source).add_argument(
        "delivery", help="folder of the packed delivery"
    )
    add_command("gate", _gate, source, location, catalog, years)
    add_command("audit", _audit, source, location, years).add_argument(
        "subject", choices=("rewrites", "stations", "keys")
    )
    add_command("merge", _merge, source, location, catalog, years)
    add_command("load-years", _load_years, source, location, catalog).add_argument(
        "--years", required=True, **year_range_kwargs
    )
    add_command("cluster", _cluster, location, catalog)
    add_command("unused", _unused, location)
    add_command("screen", _screen, location, catalog)
    add_command("deduplicate", _deduplicate, location, catalog)
    stream = add_command("stream", _stream, location)
    stream.add_argument("name", choices=_LIVE_TABLES)
    stream.add_argument(
        "--inbox", required=True, help="folder to which files are only ever added"
    )
    add_command("train", _train, location, catalog).add_argument(
        "name", choices=_MODELS
    )
    add_command("document", _document, location, catalog, notes)
    add_command("publish", _publish, location, catalog, notes).add_argument(
        "tables", help="their folder"
    )
    setup = add_command("setup", _setup, location, catalog, title)
    setup.add_argument("--description", default=QuestionSpace.description)
    setup.add_argument(
        "--question", action="append", help="a sample question; may be repeated"
    )
    kwargs_by_type = {
        str: {"choices": TEMPERATURES},
        int: {"type": int},
        bool: {"action": argparse.BooleanOptionalAction},
    }
    for rule, default in asdict(AnsweringRules()).items():
        option = f"--{rule.replace('_', '-')}"
        setup.add_argument(
            option,
            default=default,
            help=RULE_DESCRIPTIONS[rule],
            **kwargs_by_type[type(default)],
        )
    add_command("ask", _ask, location, catalog, title).add_argument("question")
    add_command("sql", _sql, location).add_argument("query")
    add_command("report", _report, location).add_argument(
        "name", choices=discover_plans(), metavar="NAME"
    )
    add_command("reports", _reports)
    return parser
