"""Tests for model accuracy on held-out data and for data leakage."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.models.flag_classifier import quality_flag_classifier
from skyledger.models.forecast import next_day_high_forecast
from skyledger.models.monthly_highs import monthly_high_model
from skyledger.models.store import (
    MODEL_REPORTS,
    ZONE_PROFILES,
    save_model_report,
    save_zone_profiles,
)
from skyledger.models.zones import climate_zones
from skyledger.plans import sql
from skyledger.sources.tables import StoredTables
from tests.builders import make_dataframe, make_reading, make_daily_readings
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return StoredTables(spark, sample_dir)


def select(tables, query):
    return run_sql(tables.folder, sql.with_shared_ctes(query))


def rms(errors):
    return np.sqrt(np.mean(errors**2))


def update_where(df, condition, **updates):
    return df.withColumns(
        {
            name: F.when(F.expr(condition), value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def test_climate_zones_form_compact_clusters_and_centroids_are_saved(tables, warehouse):
    monthly_highs_sql = (
        "SELECT station_id, month(date) AS m, avg(high) / 10 FROM highs GROUP BY ALL"
    )
    profiles = (
        select(tables, monthly_highs_sql)
        .to_pandas()
        .pivot(index="station_id", columns="m")
        .dropna()
    )
    result = climate_zones(tables.weather)
    assignments = result.stations.toPandas().set_index("station_id").sort_index()
    assert list(assignments.index) == list(profiles.index)
    assert assignments.mean_high_c.values == pytest.approx(profiles.mean(axis=1).values)

    centroids = profiles.groupby(assignments.zone).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert assignments.distance_c.values == pytest.approx(
        distances[range(len(assignments)), assignments.zone]
    )
    assert np.mean(distances.argmin(axis=1) == assignments.zone) >= 0.95
    assert (assignments.distance_c**2).sum() <= 0.4 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()

    save_zone_profiles(warehouse, result)
    saved_profiles = [
        profile for _, profile in collect_sorted_rows(warehouse.read(ZONE_PROFILES))
    ]
    assert np.array(saved_profiles) == pytest.approx(centroids.values)


@pytest.mark.parametrize(
    "levels, n_zones", [([0], 1), ([0, 0, 50, 50, 90], 3), ([0] * 60 + [1, 2, 3, 4], 5)]
)
def test_zone_count_is_limited_by_distinct_profiles(spark, levels, n_zones):
    rows = [
        make_reading(f"S{i}", datetime.date(2020, month, 1), "TMAX", level + month)
        for i, level in enumerate(levels)
        for month in range(1, 13)
    ]
    assignments = climate_zones(
        make_dataframe(spark, "weather", rows)
    ).stations.collect()
    assert len(assignments) == len(levels)
    assert {row.zone for row in assignments} == set(range(n_zones))
    assert max(row.distance_c for row in assignments) < 1e-9


def test_monthly_high_model_generalizes_to_held_out_stations(tables, warehouse):
    result = monthly_high_model(tables.weather, tables.stations)
    expected_sql = """
        SELECT station_id, month::INT AS month, station_id[-1] IN ('0', '5') AS held_out, observed_c
        FROM (SELECT *, unnest(range(1, 13)) AS month FROM located WHERE elevation > -999)
        LEFT JOIN (
            SELECT station_id, month(date) AS month, avg(high) / 10 AS observed_c
            FROM highs GROUP BY ALL HAVING count(*) >= 20) USING (station_id, month)"""
    assert_same_table(
        result.predictions.drop("predicted_c").toArrow(), select(tables, expected_sql)
    )

    predictions = result.predictions.toPandas()
    holdout = predictions[predictions.held_out].dropna()
    rmse = rms(holdout.predicted_c - holdout.observed_c)
    assert np.isfinite(predictions.predicted_c).all()
    assert rmse <= holdout.observed_c.std(ddof=0) / 2

    save_model_report(warehouse, "highs", result)
    saved_metrics = dict(
        collect_sorted_rows(warehouse.read(MODEL_REPORTS), "name", "value")
    )
    assert (saved_metrics["n_cases"], saved_metrics["rmse_c"]) == pytest.approx(
        (len(holdout), rmse)
    )

    perturbed_df = update_where(
        tables.weather, "station_id RLIKE '[05]$'", data_value=F.lit(333)
    )
    assert monthly_high_model(perturbed_df, tables.stations).model == result.model


def test_forecast_beats_persistence_baseline_without_lookahead(tables):
    result = next_day_high_forecast(tables.weather)
    expected_sql = """
        SELECT today.station_id, today.date, today.high / 10 AS actual_c,
               arg_max(earlier.high, earlier.date) / 10 AS previous_c
        FROM highs today JOIN highs earlier
            ON earlier.station_id = today.station_id AND today.date - earlier.date BETWEEN 1 AND 3
        WHERE today.date >= '2022-01-01' GROUP BY ALL HAVING count(*) = 3"""
    assert_same_table(
        result.predictions.drop("predicted_c").toArrow(), select(tables, expected_sql)
    )

    predictions = result.predictions.toPandas()
    rmses = rms(predictions.predicted_c - predictions.actual_c), rms(
        predictions.previous_c - predictions.actual_c
    )
    assert rmses[0] < rmses[1]
    assert (
        result.metrics["rmse_c"],
        result.metrics["persistence_rmse_c"],
    ) == pytest.approx(rmses)

    perturbed_df = update_where(
        tables.weather, "date >= '2022-03-01'", data_value=F.lit(0)
    )
    forecasts = [
        collect_sorted_rows(
            model_result.predictions.where("date <= '2022-03-01'").drop("actual_c")
        )
        for model_result in (result, next_day_high_forecast(perturbed_df))
    ]
    assert forecasts[0] and forecasts[0] == forecasts[1]


def test_flag_classifier_ranks_held_out_readings_without_label_leakage(tables):
    result = quality_flag_classifier(tables.weather)
    expected_sql = """
        SELECT station_id, date, element, data_value, count(q_flag) > 0 AS flagged FROM weather
        WHERE element IN ('TMAX', 'TMIN') AND date >= '2022-01-01'
          AND station_id IS NOT NULL AND data_value IS NOT NULL GROUP BY ALL"""
    assert_same_table(
        result.predictions.drop("score").toArrow(), select(tables, expected_sql)
    )

    predictions = result.predictions.toPandas()
    positive_scores = predictions.score[predictions.flagged].values
    negative_scores = predictions.score[~predictions.flagged].values
    auc = np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    assert predictions.score.between(0, 1).all()
    assert auc >= 0.8
    assert result.metrics["auc"] == pytest.approx(auc)

    perturbed_df = update_where(
        tables.weather, "date >= '2022-01-01'", q_flag=F.lit("X")
    )
    rescored_df = quality_flag_classifier(perturbed_df).predictions
    assert collect_sorted_rows(rescored_df.drop("flagged")) == collect_sorted_rows(
        result.predictions.drop("flagged")
    )


@pytest.mark.parametrize("start", ["2021-12-20", "2021-12-28", "2023-01-01"])
def test_predictions_are_finite_with_minimal_training_data(spark, start):
    def make_weather(flag):
        values = [100] * 15 + [2**63 - 1, -(2**63), 2**63 - 1, 100, 100]
        return make_dataframe(
            spark,
            "weather",
            make_daily_readings("S", start, "TMAX", values, q_flag=flag),
        )

    forecasts = collect_sorted_rows(
        next_day_high_forecast(make_weather(None)).predictions, "predicted_c"
    )
    assert forecasts and np.isfinite(forecasts).all()
    for flag in (None, "X"):
        scores = collect_sorted_rows(
            quality_flag_classifier(make_weather(flag)).predictions, "score"
        )
        assert scores and all(0 <= score <= 1 for (score,) in scores)
