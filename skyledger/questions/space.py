"""Question spaces: named collections of tables, sample questions and answering rules."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from skyledger.frames import create_local_dataframe, union_all
from skyledger.functions.text import stable_id, stable_id_from_string
from skyledger.schemas import TABLES, TableSpec, column
from skyledger.sources import filesystem
from skyledger.sources.tables import StoredTables
from skyledger.warehouse.catalog import Warehouse


@dataclass(frozen=True)
class AnsweringRules:
    """Defaults for parameters that a question does not specify."""

    default_element: str = "TMAX"
    min_coverage_percent: int = 80
    fifty_states_only: bool = True
    n_recommendations: int = 20


_SAMPLE = "sample_question"
RULE_DESCRIPTIONS = {
    "default_element": "What a question means by temperature, if not highs, lows or the average.",
    "min_coverage_percent": "A station's year counts only if it has this share of the days.",
    "fifty_states_only": "Questions about states leave out DC, territories and provinces.",
    "n_recommendations": "Travel advice names this many places unless a number is asked for.",
}


@dataclass(frozen=True)
class QuestionSpace:
    """Sample questions and answering rules, uniquely identified by title."""

    title: str = "Daily climate observations"
    description: str = (
        "Ask about stations, averages, trends, records and where to travel."
    )
    sample_questions: tuple[str, ...] = (
        "How many weather stations does each country have?",
        "How has Colorado's January snow depth above 10,000 feet changed over the years?",
        "Where can I travel in February for daily highs between 65 and 80 degrees Fahrenheit?",
        "What is the temperature trend in each U.S. state since 2015?",
        "What is the lowest temperature on record in each state?",
    )
    rules: AnsweringRules = AnsweringRules()


QUESTION_SPACES = TableSpec(
    "question_spaces",
    "The entries of every question space.",
    (
        column("entry_id", StringType(), "MD5 of the name, so it survives updates."),
        column("kind", StringType(), "space, table, sample_question or rule."),
        column("position", IntegerType(), "Order within the space, from 1."),
        column("name", StringType(), "The title, table name, question or rule."),
        column(
            "setting",
            StringType(),
            "Created or Updated, a table's folder, or a rule as JSON.",
        ),
        column("note", StringType(), "What the entry is about."),
        column("n_rows", LongType(), "A table's size when the space was saved."),
        column("space_id", StringType(), "MD5 of the space's title."),
    ),
    partition_by="space_id",
)


def save_space(
    warehouse: Warehouse,
    space: QuestionSpace,
    tables: StoredTables,
    more_questions: DataFrame | None = None,
) -> DataFrame:
    """Create or replace the space, keyed by title, and return its entries.

    The `text` values of `more_questions` are appended to the space's sample questions. Blank and
    duplicate questions are dropped. Row counts are computed for every table, so the space is not
    saved if any table is unreadable.
    """
    space_exists = (
        stable_id_from_string(space.title)
        in warehouse.tables.editions(QUESTION_SPACES).parts()
    )
    folder = filesystem.qualify_path(warehouse.spark, tables.folder)
    entries = [
        (
            "space",
            space.title,
            "Updated" if space_exists else "Created",
            space.description,
        )
    ]
    entries += [("table", spec.name, folder, spec.comment) for spec in TABLES]
    entries += [
        ("rule", rule, json.dumps(value), RULE_DESCRIPTIONS[rule])
        for rule, value in asdict(space.rules).items()
    ]
    entries += [(_SAMPLE, text, None, None) for text in space.sample_questions]
    entries_df = create_local_dataframe(
        warehouse.spark,
        [(position, *entry) for position, entry in enumerate(entries, start=1)],
        "position int, kind string, name string, setting string, note string",
    )
    if more_questions is not None:
        sample_columns = {"position": F.lit(len(entries) + 1), "kind": F.lit(_SAMPLE)}
        samples_df = more_questions.selectExpr("text AS name").withColumns(
            sample_columns
        )
        entries_df = entries_df.unionByName(samples_df, allowMissingColumns=True)
    row_counts_df = union_all(
        tables.read(spec).agg(
            F.lit(spec.name).alias("name"), F.count("*").alias("n_rows")
        )
        for spec in TABLES
    )
    entries_df = (
        entries_df.where((F.col("kind") != _SAMPLE) | (F.trim("name") != ""))
        .groupBy("kind", "name", "setting", "note")
        .agg(F.min("position").alias("position"))
        .join(
            row_counts_df.withColumn("kind", F.lit("table")), ["kind", "name"], "left"
        )
        .withColumn("entry_id", stable_id(F.col("name")))
    )
    warehouse.replace_partition(
        QUESTION_SPACES, stable_id_from_string(space.title), entries_df
    )
    return load_space_entries(warehouse, space.title)


def load_space(warehouse: Warehouse, title: str) -> QuestionSpace | None:
    """Load the space with this exact title, or return None if it does not exist."""
    entries = sorted(
        load_space_entries(warehouse, title).collect(),
        key=attrgetter("position", "name"),
    )
    if not entries:
        return None
    rules = {e.name: json.loads(e.setting) for e in entries if e.kind == "rule"}
    return QuestionSpace(
        title,
        description=entries[0].note,
        sample_questions=tuple(e.name for e in entries if e.kind == _SAMPLE),
        rules=AnsweringRules(**rules),
    )


def load_space_tables(warehouse: Warehouse, title: str) -> StoredTables:
    """Return the space's source tables, or the warehouse tables if the space does not exist."""
    entry = load_space_entries(warehouse, title).where("kind = 'table'").first()
    return StoredTables(warehouse.spark, entry.setting) if entry else warehouse.tables


def load_space_entries(warehouse: Warehouse, title: str) -> DataFrame:
    """Return the stored entries of the space with this title."""
    warehouse.declare(QUESTION_SPACES)
    return warehouse.read(QUESTION_SPACES).where(
        F.col("space_id") == stable_id_from_string(title)
    )
