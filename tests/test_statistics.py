"""Test iterative, fitted and approximate statistics against brute-force implementations."""

import random
from collections import defaultdict
from fractions import Fraction
from statistics import NormalDist, mean

import numpy as np
import pytest

from skyledger.operators.clipping import clipped_station_means
from skyledger.plans import climate, contents, sql
from tests.builders import make_dataframe, make_reading
from tests.comparison import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(data_dir, query):
    table = run_sql(data_dir, sql.with_shared_ctes(query))
    return [tuple(row.values()) for row in table.to_pylist()]


def reference_sigma_clip(values):
    retained, n_passes = values, 0
    while True:
        mean_value = Fraction(sum(retained), len(retained))
        variance = (
            Fraction(sum(value * value for value in retained), len(retained))
            - mean_value**2
        )
        inliers = {
            value
            for value in set(retained)
            if (value - mean_value) ** 2 <= 9 * variance
        }
        if inliers == set(retained):
            return (
                len(values),
                len(retained),
                n_passes,
                pytest.approx(float(mean_value / 10)),
            )
        retained, n_passes = [
            value for value in retained if value in inliers
        ], n_passes + 1


def test_sigma_clipping_matches_exact_arithmetic(spark, data_dir):
    groups = select(
        data_dir,
        """SELECT station_id, element, month(date), list(data_value) FROM weather
           WHERE element IN ('TMAX', 'TMIN')
             AND station_id IS NOT NULL AND date IS NOT NULL AND data_value IS NOT NULL
           GROUP BY ALL""",
    )
    result = climate.clipped_station_means(spark, data_dir).collect()
    assert len(result) == len(groups)
    assert {r[:3]: r[3:] for r in result} == {
        g[:3]: reference_sigma_clip(g[3]) for g in groups
    }


def test_sigma_clipping_handles_boundary_values_and_bigint_limits(spark):
    rng = random.Random(1)
    groups = {
        "exactly three sigma": [0] * 9 + [7],
        "just beyond": [0] * 10 + [7],
        "single": [-9999],
        "cascade": [0, 1] * 10 + [10, 100, 1000],
        "wild cascade": [0, 1] * 10 + [10**3, 10**9, -(10**18)],
        "wild exactly three sigma": [-(2**63)] * 9 + [2**63 - 1],
        "wild just inside": [0] * 8 + [1, 2**63 - 1],
        "all wild": [rng.randrange(10**6, 10**7) for _ in range(300)],
    }
    rows = [
        make_reading(name, "2020-01-01", "TMIN", v)
        for name in groups
        for v in groups[name]
    ]
    result = clipped_station_means(make_dataframe(spark, "weather", rows)).collect()
    assert len(result) == len(groups)
    assert {r.station_id: r[3:] for r in result} == {
        name: reference_sigma_clip(values) for name, values in groups.items()
    }


def test_mix_adjusted_trend_matches_ten_reference_iterations(spark, data_dir):
    by_station = defaultdict(dict)
    by_year = defaultdict(dict)
    for station_id, year, mean_c in select(data_dir, "SELECT * FROM full_years"):
        by_station[station_id][year] = by_year[year][station_id] = mean_c
    year_effects = dict.fromkeys(by_year, 0.0)
    for _ in range(10):
        station_effects = {
            s: mean(x - year_effects[y] for y, x in xs.items())
            for s, xs in by_station.items()
        }
        year_effects = {
            y: mean(x - station_effects[s] for s, x in xs.items())
            for y, xs in by_year.items()
        }

    assert {
        r.year: r[1:] for r in climate.mix_adjusted_trend(spark, data_dir).collect()
    } == {
        year: pytest.approx(
            (
                len(xs),
                mean(xs.values()),
                year_effects[year] + mean(station_effects.values()),
            )
        )
        for year, xs in by_year.items()
    }


def test_seasonal_curve_fit_matches_least_squares_solver(spark, data_dir):
    expected = {}
    for station_id, days, highs in select(
        data_dir,
        """SELECT station_id, list(dayofyear(date) ORDER BY date), list(high / 10 ORDER BY date)
           FROM highs GROUP BY ALL HAVING count(DISTINCT month(date)) = 12""",
    ):
        angle = 2 * np.pi * np.array(days) / 365.25
        design_matrix = np.column_stack(
            [np.ones(len(days)), np.cos(angle), np.sin(angle)]
        )
        coefficients = np.linalg.lstsq(design_matrix, highs, rcond=None)[0]
        rmse = np.sqrt(np.mean((design_matrix @ coefficients - highs) ** 2))
        expected[station_id] = pytest.approx(
            (len(days), *coefficients, rmse), rel=1e-8, abs=1e-8
        )
    assert expected
    assert {
        r[0]: r[1:] for r in climate.seasonal_curve_fit(spark, data_dir).collect()
    } == expected


def test_drought_index_matches_exact_ranking(spark, data_dir):
    monthly_rows = select(
        data_dir,
        """SELECT station_id, year(date) * 12 + month(date) - 1, sum(amount)::BIGINT, count(*)
           FROM (SELECT station_id, date, max(data_value) AS amount
                 FROM (FROM weather UNION ALL BY NAME FROM weather_archive)
                 WHERE element = 'PRCP' AND data_value >= 0 AND q_flag IS NULL
                   AND station_id IS NOT NULL GROUP BY ALL)
           GROUP BY ALL HAVING count(*) >= 20""",
    )
    monthly_totals = {row[:2]: row[2:] for row in monthly_rows}
    seasonal_means = defaultdict(dict)
    for station_id, month_index in monthly_totals:
        if all(
            window := [
                monthly_totals.get((station_id, month_index - lag)) for lag in range(3)
            ]
        ):
            seasonal_means[station_id, month_index % 12 + 1][month_index // 12] = (
                Fraction(*map(sum, zip(*window)))
            )
    expected = {}
    for (station_id, month), means in seasonal_means.items():
        for year, season_mean in means.items() if len(means) >= 20 else ():
            rank = (
                sum(
                    (other < season_mean) + (other <= season_mean)
                    for other in means.values()
                )
                / 2
                + 0.5
            )
            metrics = (
                float(season_mean / 10),
                len(means),
                NormalDist().inv_cdf(rank / (len(means) + 1)),
            )
            expected[station_id, year, month] = pytest.approx(metrics, abs=1e-8)
    assert expected
    assert {
        r[:3]: r[3:] for r in climate.drought_index(spark, data_dir).collect()
    } == expected


def test_approx_station_counts_are_within_five_percent(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT element, level, period_start, count(*), count(DISTINCT station_id) FROM (
               SELECT *, unnest(['year', 'decade', 'all']) AS level,
                      unnest([year(date), year(date) // 10 * 10, 0]) AS period_start
               FROM usable_core)
           GROUP BY ALL ORDER BY ALL""",
    )
    estimated = sorted(contents.approx_station_counts(spark, data_dir).collect())
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert [row[4] for row in estimated] == pytest.approx(
        [r[4] for r in exact], rel=0.05, abs=2
    )


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    groups = select(
        data_dir,
        """SELECT country_code, element, month(date), list(data_value)
           FROM usable_core JOIN stations USING (station_id)
           WHERE country_code IS NOT NULL GROUP BY ALL ORDER BY 1, 2, 3""",
    )
    estimated = sorted(contents.approx_value_quantiles(spark, data_dir).collect())
    assert [row[:4] for row in estimated] == [
        (*group[:3], len(group[3])) for group in groups
    ]
    for row, (*_, values) in zip(estimated, groups):
        assert row.p05 <= row.p50 <= row.p95
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert estimate in values
            assert (
                sum(v < estimate for v in values) <= (quantile + 0.01) * len(values) + 1
            )
            assert (
                sum(v <= estimate for v in values)
                >= (quantile - 0.01) * len(values) - 1
            )
