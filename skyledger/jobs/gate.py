"""Pre-load validation that checks whether each delivered CSV file would pass a strict load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.observation_csv import (
    BAD_DATE,
    BAD_VALUE,
    CsvFiles,
    has_required_columns,
)
from skyledger.warehouse.catalog import Warehouse
from skyledger.warehouse.quarantine import (
    read_rejected_lines,
    quarantine_rejected_lines,
)

VALIDATION_LOAD_ID = "gate"


def validate_files(csv_files: CsvFiles, warehouse: Warehouse) -> DataFrame:
    """Validate each file version, rejecting any with an invalid line or a missing required column.

    All files are parsed in a single pass that writes invalid lines to the quarantine table. Error
    counts are then computed from that table.
    """
    quarantine_rejected_lines(warehouse, csv_files.parsed(), VALIDATION_LOAD_ID)
    reason = F.col("reason")
    error_counts_df = (
        read_rejected_lines(warehouse, VALIDATION_LOAD_ID)
        .groupBy("file_id")
        .agg(
            F.count_if(reason.contains(BAD_DATE)).alias("n_bad_date"),
            F.count_if(reason.contains(BAD_VALUE)).alias("n_bad_value"),
            F.count("*").alias("n_bad_lines"),
        )
    )
    line_counts_df = (
        csv_files.filled_lines().groupBy("file_id").agg(F.count("*").alias("n_lines"))
    )
    return (
        csv_files.files.select("file_id", "file_path", "header_line")
        .join(
            line_counts_df.join(error_counts_df, "file_id", "left"), "file_id", "left"
        )
        .fillna(0)
        .withColumn("header_ok", has_required_columns(F.col("header_line")))
        .withColumn("accepted", F.expr("header_ok AND n_bad_lines = 0"))
        .drop("header_line")
    )
