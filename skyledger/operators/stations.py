"""Station counts by country, state and network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.codes import NETWORKS, decode, is_us_state, network_code


def stations_by_country(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Count stations per country, including countries with no stations."""
    return _count_per_region(stations, countries, "country_code")


def stations_by_state(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Count stations per state, territory or province, including those with no stations."""
    return _count_per_region(stations, states, "state_code")


def stations_by_us_state(
    stations: DataFrame, states: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count listed stations and stations with observations in each of the 50 U.S. states."""
    reporting_stations = weather.select(
        "station_id", F.lit(True).alias("reports")
    ).distinct()
    counts = (
        filter_us_states(stations)
        .join(reporting_stations, "station_id", "left")
        .groupBy("state_code")
        .agg(F.count("*").alias("n_stations"), F.count("reports").alias("n_reporting"))
    )
    return filter_us_states(states).join(counts, "state_code", "left").fillna(0)


def filter_us_states(df: DataFrame) -> DataFrame:
    """Filter on `state_code` to the 50 U.S. states, excluding DC, territories and provinces."""
    return df.where(is_us_state(F.col("state_code")))


def stations_by_network(stations: DataFrame) -> DataFrame:
    """Count stations per station ID network code, in total and for each reference network."""
    code = network_code(F.col("station_id"))
    network = F.coalesce(decode(code, NETWORKS), F.lit("unknown"))
    return stations.groupBy(code.alias("network_code"), network.alias("network")).agg(
        F.count("*").alias("n_stations"),
        F.count_if(F.col("gsn_flag") == "GSN").alias("n_gsn"),
        F.count_if(F.col("hcn_crn_flag") == "HCN").alias("n_hcn"),
        F.count_if(F.col("hcn_crn_flag") == "CRN").alias("n_crn"),
        F.count("wmo_id").alias("n_wmo"),
    )


def stations_by_flag(stations: DataFrame) -> DataFrame:
    """Count stations per combination of GSN and HCN/CRN flags, labelling blank flags `none`."""
    flags = (
        F.when(F.col(name) != "", F.col(name)).otherwise("none").alias(name)
        for name in ("gsn_flag", "hcn_crn_flag")
    )
    return stations.groupBy(*flags).agg(F.count("*").alias("n_stations"))


def _count_per_region(
    stations: DataFrame, regions: DataFrame, join_key: str
) -> DataFrame:
    counts = stations.groupBy(join_key).agg(F.count("*").alias("n_stations"))
    return regions.join(counts, join_key, "left").fillna(0)
