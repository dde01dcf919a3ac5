"""Tables maintained incrementally from a stream of observations.

Each job processes the new rows in `observations`, stores its table and checkpoint under `folder`,
and returns the table. Calling it again resumes from the checkpoint, including after a crash.

Readings can arrive decades late, so there are no watermarks and no result depends on arrival order.
Hot keys are partially aggregated before the shuffle, so they reach their partition once per task
rather than once per row. Aggregations keep their state in the checkpoint. A table that contains
everything later batches need serves as its own state, and a batch reads only the part it can affect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.frames import create_local_dataframe, union_all
from skyledger.functions.aggregates import exact_sum
from skyledger.functions.codes import TEMPERATURES
from skyledger.operators.daily import filter_usable_readings
from skyledger.operators.joins import join_dimension
from skyledger.operators.observations import pivot_elements
from skyledger.operators.partitioning import split_skewed_stations
from skyledger.operators.pruning import build_month_filter
from skyledger.schemas import GRAIN, OBSERVATION_COLUMNS
from skyledger.sources.editions import Editions
from skyledger.streaming.keyed_table import KeyedTable
from skyledger.streaming.periods import PERIODS_SCHEMA, compute_period_changes
from skyledger.streaming.runner import run_available_now


def flagged_feed(
    observations: DataFrame, folder: str, stations: DataFrame, countries: DataFrame
) -> DataFrame:
    """Append readings that failed a quality check to a review table, with station name and country."""
    station_lookup_df = stations.join(countries, "country_code", "left").select(
        "station_id", "station_name", "country"
    )
    flagged_df = observations.where(F.col("q_flag").isNotNull()).select(
        *GRAIN, "data_value", "q_flag", "source_file_path"
    )

    def enrich_batch(batch: DataFrame, _: DataFrame) -> DataFrame:
        return join_dimension(batch, station_lookup_df, ["station_id"], "left")

    return _append_batches(flagged_df, folder, enrich_batch)


def monthly_summary(observations: DataFrame, folder: str) -> DataFrame:
    """Maintain the count, sum, min and max of usable readings per station, element and month."""
    monthly_df = (
        filter_usable_readings(observations)
        .where(F.col("element").isNotNull())
        .groupBy("station_id", "element", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_obs"),
            exact_sum("data_value").alias("value_sum"),
            F.min("data_value").alias("min_value"),
            F.max("data_value").alias("max_value"),
        )
    )
    return _upsert_changes(monthly_df, folder, ["station_id", "element", "month_start"])


def latest_readings(observations: DataFrame, folder: str) -> DataFrame:
    """Maintain the latest usable reading by date for each station and element.

    Ties are broken by the latest `ingested_at`, then by the largest value.
    """
    latest_df = (
        filter_usable_readings(observations)
        .where(F.col("element").isNotNull())
        .groupBy("station_id", "element")
        .agg(F.max(F.struct("date", "ingested_at", "data_value")).alias("latest"))
        .select(
            "station_id",
            "element",
            "latest.date",
            "latest.data_value",
            "latest.ingested_at",
        )
    )
    return _upsert_changes(latest_df, folder, ["station_id", "element"])


def daily_range(observations: DataFrame, folder: str) -> DataFrame:
    """Maintain the high, low and temperature range per station and day, in tenths of a degree.

    A day is held in streaming state until both TMAX and TMIN have arrived. A range that overflows
    a bigint is null, so a single extreme value cannot block the stream.
    """
    ranges_df = (
        pivot_elements(observations, *TEMPERATURES)
        .where("TMAX IS NOT NULL AND TMIN IS NOT NULL")
        .selectExpr("station_id", "date", "TMAX AS high", "TMIN AS low")
        .withColumn("day_range", F.try_subtract("high", "low"))
    )
    return _upsert_changes(ranges_df, folder, ["station_id", "date"])


def distinct_observations(observations: DataFrame, folder: str) -> DataFrame:
    """Deduplicate observations across files, appending each one the first time it is seen.

    A state store would hold a second copy of the table at many times its size, so each batch is
    instead deduplicated against the table's existing rows for the same months.
    """
    return _append_batches(
        observations.select(*OBSERVATION_COLUMNS), folder, _filter_new_rows
    )


def reporting_periods(
    observations: DataFrame, folder: str, max_pause_days: int = 7
) -> DataFrame:
    """Maintain each station's periods in which consecutive dates are at most `max_pause_days` apart."""
    spark = observations.sparkSession
    keys = ["station_id", "start_date"]
    table = KeyedTable(
        spark, _table_path(folder), StructType.fromDDL(PERIODS_SCHEMA), keys
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(
            compute_period_changes(batch, table.read(), max_pause_days), batch_id
        )

    writer = observations.select("station_id", "date").writeStream.foreachBatch(
        upsert_batch
    )
    run_available_now(spark, writer, _checkpoint_path(folder))
    return table.read()


JOBS = (
    flagged_feed,
    monthly_summary,
    latest_readings,
    daily_range,
    distinct_observations,
    reporting_periods,
)


def _filter_new_rows(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return the distinct rows of `batch` that are not in `earlier`.

    The output is sorted so that later batches can skip other years, and to improve compression.
    """
    existing_df = earlier.where(build_month_filter(batch)).withColumn(
        "is_new", F.lit(False)
    )
    splits = split_skewed_stations(
        batch.withColumn("is_new", F.lit(True)).unionByName(existing_df)
    )
    is_new = F.bool_and("is_new").alias("is_new")
    distinct_df = union_all(df.groupBy(*batch.columns).agg(is_new) for df in splits)
    new_df = distinct_df.where("is_new").drop("is_new")
    return new_df.sortWithinPartitions(F.year("date"), "station_id", "element", "date")


def _append_batches(
    rows: DataFrame, folder: str, transform: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to each batch and store the result by batch ID, overwriting it on replay.

    `transform` also receives the output of earlier batches, read with the schema of `rows`.
    """
    spark = rows.sparkSession
    table = Editions(spark, _table_path(folder))
    table.start()

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        paths = (
            f"{table.path}/{part}"
            for n, part in table.parts().items()
            if int(n) < batch_id
        )
        earlier = spark.read.schema(rows.schema).parquet(*paths)
        table.publish({str(batch_id): table.stage(transform(batch, earlier), "batch")})

    run_available_now(
        spark, rows.writeStream.foreachBatch(append_batch), _checkpoint_path(folder)
    )
    empty_df = create_local_dataframe(spark, [], rows.schema.toDDL())
    return spark.read.schema(transform(empty_df, empty_df).schema).parquet(
        table.location()
    )


def _upsert_changes(
    changes_df: DataFrame, folder: str, keys: Sequence[str]
) -> DataFrame:
    spark = changes_df.sparkSession
    table = KeyedTable(
        spark, _table_path(folder), changes_df.drop("deleted").schema, keys
    )
    writer = changes_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    run_available_now(spark, writer, _checkpoint_path(folder))
    return table.read()


def _table_path(folder: str) -> str:
    return f"{folder}/table"


def _checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"
