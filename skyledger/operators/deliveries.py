"""Checks of a delivery before it is loaded, on its own and against the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_dimension
from skyledger.operators.observations import has_complete_key
from skyledger.schemas import GRAIN, STATIONS, TableSpec
from skyledger.sources.fixed_width import LAYOUTS, parse_fixed_width
from skyledger.sources.observation_csv import CsvFiles
from skyledger.workspace import checkpoint_eagerly


def check_delivered_keys(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """The keys in a dimension's file that are `blank`, merely `repeated`, or `conflicting`.

    Every line counts, even a malformed one. Lines that differ only in trailing spaces are equal.
    """
    problem = (
        F.when(F.col("key_value") == "", "blank")
        .when(F.col("n_distinct_lines") > 1, "conflicting")
        .when(F.col("n_lines") > 1, "repeated")
    )
    return (
        parse_fixed_width(lines, LAYOUTS[spec.name])
        .groupBy(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.primary_key).alias("key_value"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct(F.rtrim("line")).alias("n_distinct_lines"),
        )
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
    )


def diff_station_list(stations: DataFrame, lines: DataFrame) -> DataFrame:
    """The stations that a new station list adds, removes, moves or renames.

    Bad lines are left out, as a refresh would. Of several lines for one id the greatest counts.
    """
    place = F.struct("latitude", "longitude", "elevation").alias("place")
    new = (
        parse_fixed_width(lines, LAYOUTS[STATIONS.name])
        .where(F.col("reason").isNull())
        .groupBy("station_id")
        .agg(F.max_by(F.struct(place, "station_name"), "line").alias("new"))
    )
    old = stations.select("station_id", F.struct(place, "station_name").alias("old"))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )

    def differs(field: str) -> Column:
        return F.when(
            change == "changed", ~F.col("old")[field].eqNullSafe(F.col("new")[field])
        )

    return (
        old.join(new, "station_id", "full")
        .select(
            "station_id",
            change.alias("change"),
            differs("place").alias("moved"),
            differs("station_name").alias("renamed"),
        )
        .where("change <> 'changed' OR moved OR renamed")
    )


def audit_rewritten_files(weather: DataFrame, csv: CsvFiles) -> DataFrame:
    """What an append-only load misses: how loaded files differ from their newest versions.

    Each side is reduced to its largest value per path, station, date and element. Both sides go
    through one aggregation, which needs no outer join and combines a much-repeated key early.
    """
    files = csv.newest().files
    stored = weather.withColumnRenamed("source_file_path", "file_path")
    rewritten = checkpoint_eagerly(
        files.join(stored.select("file_path").distinct(), "file_path", "left_semi")
    )
    stored_side = join_dimension(
        stored, rewritten.select("file_path"), ["file_path"], "left_semi"
    )
    delivered_side = (
        csv.with_files(rewritten)
        .parsed()
        .where(F.col("reason").isNull())
        .withColumnRenamed("source_file_path", "file_path")
    )
    key = ("file_path", *GRAIN)
    stored_value = F.col("stored_value")
    delivered_value = F.col("delivered_value")
    change = (
        F.when(stored_value.isNull(), "added")
        .when(delivered_value.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        stored_side.selectExpr(*key, "data_value AS stored_value")
        .unionByName(
            delivered_side.selectExpr(*key, "data_value AS delivered_value"),
            allowMissingColumns=True,
        )
        .where(has_complete_key())
        .groupBy(*key)
        .agg(
            F.max(stored_value).alias("stored_value"),
            F.max(delivered_value).alias("delivered_value"),
        )
        .where(~stored_value.eqNullSafe(delivered_value))
        .withColumn("change", change)
    )
