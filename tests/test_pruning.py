"""Tests that pruning filters never drop required rows."""

import pytest

from skyledger.operators.joins import join_dimension
from skyledger.operators.pruning import build_month_filter, prune_by_stations
from skyledger.sources.tables import StoredTables
from tests.builders import make_dataframe, make_reading, make_station
from tests.comparison import get_physical_plan, collect_sorted_rows


def make_weather_for_dates(spark, *dates, station_id="A"):
    return make_dataframe(
        spark, "weather", [make_reading(station_id, date) for date in dates]
    )


def test_month_filter_keeps_requested_months_and_excludes_largest_gaps(spark):
    requested_df = make_weather_for_dates(
        spark, "1763-01-15", "2020-02-10", "2020-03-10", "2020-05-10"
    )
    matching_dates = [
        "1763-01-01",
        "1763-01-31",
        "2020-02-01",
        "2020-03-31",
        "2020-05-31",
    ]
    weather_df = make_weather_for_dates(
        spark,
        *matching_dates,
        "1763-02-01",
        "2020-01-31",
        "2020-04-01",
        "2020-06-01",
        None,
    )

    def filter_dates(max_ranges):
        filtered_df = weather_df.where(build_month_filter(requested_df, max_ranges))
        return [
            date.isoformat() for (date,) in collect_sorted_rows(filtered_df, "date")
        ]

    assert filter_dates(3) == matching_dates
    assert filter_dates(2) == sorted([*matching_dates, "2020-04-01"])
    assert filter_dates(1) == sorted(
        [*matching_dates, "2020-04-01", "1763-02-01", "2020-01-31"]
    )


@pytest.mark.parametrize("dates", [[], [None], [None, "2020-01-01"]])
def test_month_filter_keeps_null_dates_only_when_requested(spark, dates):
    requested_df = make_weather_for_dates(spark, *dates)
    weather_df = make_weather_for_dates(spark, None, "2020-01-01")
    assert collect_sorted_rows(
        weather_df.where(build_month_filter(requested_df))
    ) == collect_sorted_rows(requested_df)


def test_month_filter_is_pushed_down_to_scan(spark, sample_dir):
    condition = build_month_filter(
        make_weather_for_dates(spark, "1900-01-05", "2020-02-10")
    )
    plan = get_physical_plan(StoredTables(spark, sample_dir).weather.where(condition))
    assert "Or(And(GreaterThanOrEqual(date,1900-01-01)" in plan


def test_station_pruning_drops_unselected_stations_regardless_of_size_limits(spark):
    station_ids = [None, "", "A", "B"]
    weather_df = make_dataframe(
        spark,
        "weather",
        [make_reading(s, d) for s in station_ids for d in (None, "2020-01-31")],
    )
    stations_df = make_dataframe(
        spark, "stations", [make_station("A"), make_station("C")]
    )
    for limits in ({}, {"max_ids": 1}, {"max_ids": 1, "broadcast_limit_bytes": 10}):
        assert (
            collect_sorted_rows(
                prune_by_stations(weather_df, stations_df, **limits), "station_id"
            )
            == [("A",)] * 2
        )


def test_small_file_with_many_keys_is_not_broadcast(spark, sample_dir):
    weather_df = StoredTables(spark, sample_dir).weather
    keys_df = weather_df.select("station_id", "date")
    assert "Broadcast" in get_physical_plan(
        weather_df.join(keys_df, keys_df.columns, "left_anti")
    )
    plan = get_physical_plan(
        join_dimension(weather_df, keys_df, keys_df.columns, "left_anti", 1_000_000)
    )
    assert "SortMergeJoin LeftAnti" in plan and "BroadcastHashJoin LeftAnti" not in plan
