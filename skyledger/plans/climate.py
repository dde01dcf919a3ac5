"""Climate reports: snow, travel, trends, normals and extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import (
    clipping,
    extremes,
    indices,
    normals,
    precipitation,
    snow,
    travel,
    trends,
)
from skyledger.sources.tables import StoredTables


def snowpack_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Colorado's mean January snow depth above 10,000 feet for each year."""
    tables = StoredTables(spark, data_dir)
    return snow.snowpack_by_year(tables.weather, tables.stations, tables.states)


def snowpack_slope_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly trend in January snow depth above 10,000 feet per state or province."""
    tables = StoredTables(spark, data_dir)
    return snow.snowpack_slope_by_state(tables.weather, tables.stations, tables.states)


def snow_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end, duration and peak of snow cover per station and season."""
    tables = StoredTables(spark, data_dir)
    return snow.snow_seasons(tables.weather, tables.stations)


def vacation_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations whose February highs average between 65 and 80 degrees Fahrenheit."""
    tables = StoredTables(spark, data_dir)
    return travel.vacation_stations(tables.weather, tables.stations, tables.countries)


def vacation_top_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 stations by share of highs from 65 to 80 degrees Fahrenheit."""
    tables = StoredTables(spark, data_dir)
    return travel.vacation_top_by_month(
        tables.weather, tables.stations, tables.countries
    )


def best_travel_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's best month for dry days with highs of 65 to 80 degrees Fahrenheit."""
    tables = StoredTables(spark, data_dir)
    return travel.best_travel_months(tables.weather, tables.stations, tables.countries)


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily high per year, weighting stations equally."""
    return trends.temperature_trend(StoredTables(spark, data_dir).weather)


def us_state_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly mean high per U.S. state from station-years with at least 300 days."""
    tables = StoredTables(spark, data_dir)
    return trends.us_state_temperature_trend(
        tables.weather, tables.stations, tables.states
    )


def covered_station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean February highs by year from stations with at least 90% February coverage."""
    return trends.covered_station_trend(StoredTables(spark, data_dir).weather)


def global_anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global yearly anomaly of daily highs on an area-weighted 5-degree grid."""
    tables = StoredTables(spark, data_dir)
    return trends.global_anomaly_series(tables.weather, tables.stations)


def station_warming_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each well-covered station's per-decade trend in highs, robust to outlier years."""
    return trends.station_warming_rates(StoredTables(spark, data_dir).weather)


def mix_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly mean highs, both raw and adjusted for the changing station mix."""
    return trends.mix_adjusted_trend(StoredTables(spark, data_dir).weather)


def monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1991-2020 high, low and precipitation normals per station and calendar month."""
    return normals.monthly_normals(StoredTables(spark, data_dir).weather)


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sine curve to each station's annual cycle of daily highs."""
    return normals.fit_seasonal_curve(StoredTables(spark, data_dir).weather)


def clipped_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly station mean temperatures with iterative 3-sigma clipping, ignoring flags."""
    return clipping.clipped_station_means(StoredTables(spark, data_dir).weather)


def us_state_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time extreme of each core element per U.S. state."""
    tables = StoredTables(spark, data_dir)
    return extremes.us_state_records(tables.weather, tables.stations, tables.states)


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days above the station's 90th percentile of daily highs."""
    return extremes.heat_waves(StoredTables(spark, data_dir).weather)


def yearly_precipitation_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total precipitation, wet days and the longest dry spell per station and year."""
    return extremes.yearly_precipitation_indices(StoredTables(spark, data_dir).weather)


def wettest_five_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wettest five consecutive days per station and year."""
    return extremes.wettest_days(StoredTables(spark, data_dir).weather, n_days=5)


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating, cooling and growing degree days per station and year."""
    return indices.degree_days(StoredTables(spark, data_dir).weather)


def frost_free_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the last spring frost and first autumn frost in each station's well-covered seasons."""
    tables = StoredTables(spark, data_dir)
    return indices.frost_free_seasons(tables.weather, tables.stations)


def daily_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily record highs and lows set each year, along with the count expected by chance."""
    return indices.daily_record_counts(StoredTables(spark, data_dir).weather)


def precipitation_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 10-, 50- and 100-year daily rainfall per station from the fact table and archive."""
    return precipitation.return_levels(
        StoredTables(spark, data_dir).weather_with_archive
    )


def drought_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 3-month drought index relative to station and season, for long-running stations."""
    return precipitation.drought_index(
        StoredTables(spark, data_dir).weather_with_archive
    )
