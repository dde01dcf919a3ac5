"""Upsert a delivery into the fact table, so that corrections replace existing observations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_dimension
from skyledger.operators.observations import deduplicate_by_key, has_complete_key
from skyledger.operators.pruning import build_month_filter
from skyledger.schemas import GRAIN, WEATHER
from skyledger.sources.observation_csv import CsvFiles
from skyledger.warehouse.quarantine import split_valid_and_rejected
from skyledger.warehouse.weather_table import WeatherTable
from skyledger.workspace import materialize_to_parquet


def merge_delivery(csv_files: CsvFiles, table: WeatherTable) -> DataFrame:
    """Upsert the latest file versions and return `n_updated` and `n_inserted` keys per `year`.

    Incoming rows are deduplicated by station, date and element, keeping the largest value. Each
    replaces all existing rows with the same key. Joins are pruned to the months in the delivery,
    and only loads containing a matching key are rewritten. The merge is atomic and idempotent.
    Invalid lines are quarantined under the delivery's merge ID.
    """
    csv_files = csv_files.newest()
    reason = F.coalesce("reason", F.when(~has_complete_key(), "no key"))
    lines = split_valid_and_rejected(
        table.warehouse,
        csv_files.parsed().withColumn("reason", reason),
        _get_merge_id(csv_files),
    )
    order_cols = ("data_value", "source_file_modification_time")
    deduplicated_df = deduplicate_by_key(
        lines.good.select(WEATHER.columns), *order_cols
    )
    upserts_df = materialize_to_parquet(
        deduplicated_df.select(WEATHER.columns), "upserts"
    )
    upsert_keys_df = upserts_df.select(*GRAIN)
    month_filter = build_month_filter(upserts_df)

    existing_keys_df = table.read_with_load().where(month_filter).select(*GRAIN, "load")
    matched_keys_df = join_dimension(
        existing_keys_df, upsert_keys_df, GRAIN, "left_semi"
    ).distinct()
    matched_keys_df = materialize_to_parquet(matched_keys_df, "replaced-keys")
    affected_loads = [
        load_id for (load_id,) in matched_keys_df.select("load").distinct().collect()
    ]
    merged_df, n_rows = upserts_df, lines.n_good
    if affected_loads:
        existing_df = table.read_with_load(*affected_loads).drop("load")
        unmatched_df = join_dimension(
            existing_df.where(month_filter), upsert_keys_df, GRAIN, "left_anti"
        )
        other_months_df = existing_df.where(~month_filter | F.isnull("date"))
        merged_df = upserts_df.unionByName(unmatched_df).unionByName(other_months_df)
        n_rows += existing_df.count()
    load_id = f"merge-{uuid.uuid4().hex}"
    table.publish(
        {
            **dict.fromkeys(affected_loads),
            load_id: table.stage(merged_df, load_id, n_rows),
        }
    )
    return _count_changes(upserts_df, matched_keys_df)


def _get_merge_id(csv_files: CsvFiles) -> str:
    """Derive a stable ID from the file versions, so a rerun overwrites only its own rejects."""
    digest = F.bit_xor(F.xxhash64("file_id", "file_path", "modified_at"))
    return f"merge-{csv_files.files.agg(F.hex(F.zeroifnull(digest))).first()[0]}"


def _count_changes(upserts_df: DataFrame, matched_keys_df: DataFrame) -> DataFrame:
    year = F.year("date").alias("year")
    update_counts_df = matched_keys_df.groupBy(year).agg(
        F.count_distinct(*GRAIN).alias("n_updated")
    )
    return (
        upserts_df.groupBy(year)
        .count()
        .join(update_counts_df, "year", "left")
        .fillna(0)
        .selectExpr("year", "n_updated", "count - n_updated AS n_inserted")
    )
