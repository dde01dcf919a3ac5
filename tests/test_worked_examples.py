"""Small hand-computed cases, independent of the reference SQL. Malformed lines are intentional."""

import datetime
import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from skyledger.functions.distributions import normal_quantile
from skyledger.jobs.rewrite import (
    WEATHER_CLEAN,
    WEATHER_QUARANTINE,
    write_clean_and_quarantine,
)
from skyledger.models.flag_classifier import with_neighbour_stats
from skyledger.operators import (
    constraints,
    copies,
    indices,
    precipitation,
    suspects,
    travel,
)
from skyledger.plans import loads
from tests.builders import (
    HEADER,
    LOADED_AT,
    day,
    make_dataframe,
    make_reading,
    make_daily_readings,
    make_station,
    write_tables,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def weather(spark):
    return lambda *rows: make_dataframe(spark, "weather", rows)


def test_degree_days(weather):
    # The daily means are 5, 15 and 25 degrees; the fourth day has no TMIN.
    weather_df = weather(
        *make_daily_readings("A", "2020-01-01", "TMAX", [100, 200, 300, 400]),
        *make_daily_readings("A", "2020-01-01", "TMIN", [0, 100, 200]),
    )
    assert collect_sorted_rows(indices.degree_days(weather_df)) == [
        ("A", 2020, 3, 13 + 3, 7, 5 + 15)
    ]


def test_frost_free_seasons_in_both_hemispheres(spark, weather):
    frost_dates = {
        "N": ["2021-02-01", "2021-04-30", "2021-10-01"],
        "S": ["2020-09-30", "2021-05-01"],
    }
    weather_df = weather(
        *(
            make_reading(station_id, date, "TMIN", -1)
            for station_id in frost_dates
            for date in frost_dates[station_id]
        ),
        make_reading("N", "2021-06-01", "TMIN", 0),
    )
    stations_df = make_dataframe(
        spark, "stations", [make_station("N", 40.0), make_station("S", -40.0)]
    )
    assert collect_sorted_rows(
        indices.frost_free_seasons(weather_df, stations_df, min_days=2)
    ) == [
        ("N", 2021, 4, 3, day("2021-04-30"), day("2021-10-01"), 31 + 30 + 31 + 31 + 30),
        (
            "S",
            2021,
            2,
            2,
            day("2020-09-30"),
            day("2021-05-01"),
            31 + 30 + 31 + 31 + 28 + 31 + 30,
        ),
    ]


def test_daily_record_counts(weather):
    weather_df = weather(
        *(
            make_reading("A", f"{2000 + n}-07-01", "TMAX", v)
            for n, v in enumerate([10, 20, 20])
        ),
        *(
            make_reading("A", f"{2000 + n}-07-01", "TMIN", v)
            for n, v in enumerate([5, 6, 4])
        ),
    )
    assert collect_sorted_rows(indices.daily_record_counts(weather_df)) == [
        (2001, "TMAX", 1, 1, 1 / 2),
        (2001, "TMIN", 1, 0, 1 / 2),
        (2002, "TMAX", 1, 0, 1 / 3),
        (2002, "TMIN", 1, 1, 1 / 3),
    ]


def test_best_travel_months(spark, weather):
    # All May days are mild, but half are wet. All June days are dry, but a quarter are too hot.
    weather_df = weather(
        *make_daily_readings("US-1", "2020-05-01", "TMAX", [200] * 30),
        *make_daily_readings("US-1", "2020-05-01", "PRCP", [9, 10] * 15),
        *make_daily_readings("US-1", "2020-06-01", "TMAX", [200, 200, 266, 267] * 6),
        *make_daily_readings("US-1", "2020-06-01", "PRCP", [0] * 20),
    )
    dimension_dfs = make_dataframe(
        spark, "stations", [make_station("US-1")]
    ), make_dataframe(spark, "countries", [("US", "USA")])
    assert collect_sorted_rows(
        travel.best_travel_months(weather_df, *dimension_dfs)
    ) == [("US-1", "SITE US-1", "USA", 6, 20, 15)]


def test_temperature_spikes(weather):
    # Cases: a spike, a jump of exactly 25 degrees, a step change, and a spike next to a missing day.
    values = [0, 251, 0, 0, 250, 0, 0, 300, 300, None, 900, 300]
    spikes_df = suspects.find_temperature_spikes(
        weather(*make_daily_readings("A", "2020-01-01", "TMAX", values))
    )
    assert collect_sorted_rows(spikes_df, "date") == [(day("2020-01-02"),)]


def test_corrected_readings(weather):
    def make_version(offset_days, value):
        ingested_at = LOADED_AT + datetime.timedelta(offset_days)
        return make_reading("A", "2020-01-01", value=value, ingested_at=ingested_at)

    weather_df = weather(
        make_version(0, 1),
        make_version(0, 5),
        make_version(1, 5),
        make_version(2, 7),
        make_version(3, None),
    )
    corrections_df = constraints.find_corrected_readings(weather_df)
    assert collect_sorted_rows(corrections_df, "old_value", "new_value") == [
        (5, 7),
        (7, None),
    ]


def test_quarantined_lines(spark, tmp_path):
    lines = ["A,20200229,TMAX,+1", "A,20210229,TMAX,1", "A,x,TMAX,1.5", "  "]
    data_dir = write_tables(
        tmp_path,
        weather_files=[(1, "2020.csv", LOADED_AT, HEADER)],
        weather_lines=[(1, line) for line in lines],
    )
    quarantined_df = loads.quarantined_lines(spark, data_dir)
    assert collect_sorted_rows(
        quarantined_df, "source_file_path", "line", "reason"
    ) == [
        ("2020.csv", lines[1], "bad date"),
        ("2020.csv", lines[2], "bad date, bad value"),
    ]


def test_neighbour_stats_span_year_boundaries(weather):
    def get_jan_1_stats(dec_31_value):
        weather_df = weather(
            *make_daily_readings(
                "A", "2019-12-29", "TMAX", [50, 50, dec_31_value, 0, 0, 0, 0]
            )
        )
        stats_df = with_neighbour_stats(weather_df).where("date = '2020-01-01'")
        return collect_sorted_rows(stats_df, "distance", "n_repeats")

    assert get_jan_1_stats(50) == [(25, 3)]
    assert get_jan_1_stats(0) == [(12, 4)]
    yearly_df = weather(
        *(make_reading("A", f"{year}-06-01", value=7) for year in range(2000, 2007))
    )
    assert collect_sorted_rows(with_neighbour_stats(yearly_df), "n_repeats") == list(
        zip([3, 3, 4, 4, 5, 5, 6])
    )


def test_screening_reports_first_failed_check_and_overwrites_both_tables(
    weather, warehouse
):
    clean_rows = [
        *make_daily_readings("A", "2020-01-01", "TMIN", [69, 70, 169]),
        *make_daily_readings("A", "2020-01-01", "SNOW", [5, 0]),
        make_reading("A", "2020-02-01", "TMAX", -894),
    ]
    rejected_by_verdict = {
        "bounds": make_reading("A", "2020-01-02", "TMIN", -895),
        "flagged": make_reading("A", "2020-01-02", "TMIN", -999, q_flag=" "),
        "gap": make_reading("A", "2021-02-09", "TMAX", -794),
        "incomplete": make_reading("A", "2020-01-02", "TMIN", None, q_flag="X"),
        "naught": make_reading("A", "2020-01-02", "SNOW", 1, m_flag="T"),
        "warm_snow": make_reading("A", "2020-01-02", "SNOW", 2),
    }
    write_clean_and_quarantine(
        weather(make_reading("OLD", "2000-01-01"), make_reading("OLD", None)), warehouse
    )
    write_clean_and_quarantine(
        weather(*clean_rows, *rejected_by_verdict.values(), rejected_by_verdict["gap"]),
        warehouse,
    )
    assert collect_sorted_rows(warehouse.read(WEATHER_CLEAN)) == collect_sorted_rows(
        weather(*clean_rows)
    )
    assert collect_sorted_rows(
        warehouse.read(WEATHER_QUARANTINE), "verdict", "data_value"
    ) == sorted(
        [
            ("gap", -794),
            *(
                (verdict, row["data_value"])
                for verdict, row in rejected_by_verdict.items()
            ),
        ]
    )


def test_copy_detection_matches_short_month_to_longer_months_with_same_prefix(weather):
    shared_values = list(range(28))
    weather_df = weather(
        *make_daily_readings("A", "2001-01-01", "PRCP", [*shared_values, 1, 1, 1]),
        *make_daily_readings("A", "2001-02-01", "PRCP", shared_values, q_flag="D"),
        *make_daily_readings("B", "1999-03-01", "PRCP", [*shared_values, 1, 1]),
        *make_daily_readings("B", "1999-04-01", "SNOW", shared_values),
        *make_daily_readings("C", "1999-01-01", "PRCP", [0, 1, 2, 2] * 7) * 2,
        *make_daily_readings("D", "1999-01-01", "PRCP", [0, 1, 2, 2] * 7),
    )
    assert collect_sorted_rows(copies.find_copied_months(weather_df)) == [
        ("A", "PRCP", day("2001-01-01"), 31, 0, 1, 0, "A", day("2001-02-01")),
        ("A", "PRCP", day("2001-02-01"), 28, 28, 1, 1, "B", day("1999-03-01")),
        ("B", "PRCP", day("1999-03-01"), 30, 0, 0, 1, "A", day("2001-02-01")),
    ]


def test_return_levels(weather):
    # Annual maxima are 10, 20 and 60 mm (mean pairwise difference 100 / 3). 2003 has one day too few.
    values_by_year = {
        2000: [100] * 300,
        2001: [0, 200] * 150,
        2003: [999] * 299,
        2005: [600] * 300,
    }
    weather_df = weather(
        *(
            r
            for y in values_by_year
            for r in make_daily_readings("A", f"{y}-01-01", "PRCP", values_by_year[y])
        )
    )
    expected_level = 30 + 100 / 3 / (2 * math.log(2)) * (2.250367327 - 0.5772156649)
    actual = collect_sorted_rows(
        precipitation.return_levels(weather_df, periods=(10,), min_years=3)
    )
    assert actual == [("A", 3, 2000, 2005, 60, pytest.approx(expected_level))]
    assert collect_sorted_rows(
        precipitation.return_levels(weather_df), "level_10_mm"
    ) == [(None,)]


def test_drought_index_ranks_each_season_across_years(weather):
    # Each winter runs from November to January. January 2004 has only 19 readings, so it is excluded.
    winters = {2000: (30, 92), 2001: (10, 92), 2002: (10, 81), 2003: (90, 80)}
    weather_df = weather(
        *(
            r
            for y, (v, n) in winters.items()
            for r in make_daily_readings("A", f"{y}-11-01", "PRCP", [v] * n)
        )
    )
    tied_index, wettest_index = (
        pytest.approx(NormalDist().inv_cdf(rank / 4)) for rank in (1.5, 3)
    )
    assert collect_sorted_rows(
        precipitation.drought_index(weather_df, min_years=3)
    ) == [
        ("A", 2001, 1, 3.0, 3, wettest_index),
        ("A", 2002, 1, 1.0, 3, tied_index),
        ("A", 2003, 1, 1.0, 3, tied_index),
    ]


def test_normal_quantiles(spark):
    probabilities_df = spark.range(1, 20_000, 3).select(
        (F.col("id") / 20_000).alias("p")
    )
    for probability, quantile in probabilities_df.select(
        "p", normal_quantile(F.col("p"))
    ).collect():
        assert abs(quantile - NormalDist().inv_cdf(probability)) < 1e-8
