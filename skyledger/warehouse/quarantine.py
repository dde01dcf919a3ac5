"""Quarantine table for input lines rejected during a load."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from skyledger.schemas import TableSpec, column
from skyledger.warehouse.catalog import Warehouse
from skyledger.workspace import materialize_to_parquet

log = logging.getLogger(__name__)

REJECTED_LINES = TableSpec(
    "rejected_lines",
    "Delivered lines that were kept out of the tables.",
    (
        column("source_file_path", StringType(), "File that holds the line."),
        column(
            "source_file_modification_time", TimestampType(), "When it was written."
        ),
        column(
            "file_id",
            LongType(),
            "Tells apart the versions, or the parts, of that file.",
        ),
        column("line", StringType(), "The line, unchanged."),
        column("reason", StringType(), "Everything that is wrong with it."),
        column("load", StringType(), "The load or check that refused it."),
    ),
    partition_by="load",
)


@dataclass(frozen=True)
class ValidationResult:
    """The valid parsed rows of a load, with counts of valid rows and rejected lines."""

    good: DataFrame
    n_good: int
    n_rejected: int


def split_valid_and_rejected(
    warehouse: Warehouse, parsed_df: DataFrame, load: str
) -> ValidationResult:
    """Quarantine the parsed lines that have a rejection `reason` and return the valid rows.

    The text is read and parsed once, then staged as typed Parquet that keeps raw text only for
    rejected lines. The quarantine write and the load's later passes read this much smaller copy.
    """
    observation = Observation()
    observed_df = parsed_df.observe(
        observation,
        F.expr("count_if(reason IS NULL) AS n_good"),
        F.expr("count(reason) AS n_rejected"),
    )
    staged_df = materialize_to_parquet(
        observed_df.withColumn("line", F.expr("nvl2(reason, line, NULL)")), "parsed"
    )
    quarantine_rejected_lines(warehouse, staged_df, load)
    return ValidationResult(
        staged_df.where("reason IS NULL").drop("line", "reason"), **observation.get
    )


def quarantine_rejected_lines(
    warehouse: Warehouse, parsed_df: DataFrame, load: str
) -> None:
    """Write lines that have a rejection `reason` to the quarantine table and log their count.

    Overwrites any lines quarantined by an earlier run of the same `load`.
    """
    observation = Observation()
    rejected_df = parsed_df.where("reason IS NOT NULL").observe(
        observation, F.count("*").alias("n")
    )
    warehouse.replace_partition(REJECTED_LINES, load, rejected_df)
    if n_rejected := observation.get["n"]:
        log.warning(
            "%s: %d bad lines are in %s",
            load,
            n_rejected,
            warehouse.name(REJECTED_LINES),
        )


def read_rejected_lines(warehouse: Warehouse, load: str) -> DataFrame:
    """Read the quarantined lines for one load."""
    return warehouse.read(REJECTED_LINES).where(F.col("load") == load)
