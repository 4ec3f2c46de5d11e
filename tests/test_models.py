"""Tests for estimates and models against brute-force results, mathematical properties and held-out data."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import run_duckdb_query, assert_tables_equal
from tests.rows import utc_datetime, create_df, values
from windfare import schemas
from windfare.models import next_day, queries, rhythms
from windfare.models.outlook import forecast_costs
from windfare.models.storms import find_storm_cells
from windfare.models.weibull import fit_weibull_by_zone
from windfare.reports import queries as reports
from windfare.reports.costs import with_forward_filled_quotes
from windfare.reports.duckdb_sql import DISTINCT_READINGS
from windfare.reports.wind import sample_by_band
from windfare.sources.duckdb_sql import select_daily_wind
from windfare.sources.tables import Tables

START = utc_datetime("2025-01-01T00:00")


def readings(spark, rows):
    """Build a weather dimension DataFrame from (zone ID, hours since START, speed) tuples."""
    timestamped_rows = [
        (zone, START + timedelta(hours=hours), speed) for zone, hours, speed in rows
    ]
    return create_df(
        spark,
        schemas.DIM_WEATHER,
        [(key, *row, row[1].date()) for key, row in enumerate(timestamped_rows, 1)],
    )


@pytest.mark.parametrize(("tile_days", "tile_degrees"), [(1, 1), (4, 2), (64, 32)])
def test_storm_cells_match_flood_fill_across_tiles(spark, tile_days, tile_degrees):
    rng = random.Random(6)
    cells = list(product(range(-2, 3), (-180, -1, 0, 1, 2, 179)))
    storm_cells = {
        (day, *cell) for day in range(30) for cell in cells if rng.random() < 0.1
    }
    # Add two branches that connect only after many days, so the storm must be merged across many tile boundaries.
    storm_cells |= {(day, -2, 179) for day in range(30)} | {
        (day, 2, 179) for day in range(1, 30)
    }
    storm_cells |= {(29, lat, 179) for lat in range(-2, 3)}
    expected, unvisited = [], set(storm_cells)
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for member in component:
            neighbours = unvisited & {
                tuple(map(sum, zip(member, offset)))
                for offset in product((-1, 0, 1), repeat=3)
            }
            component += neighbours
            unvisited -= neighbours
        dated_cells = [
            (START.date() + timedelta(days=day), lat, lng)
            for day, lat, lng in component
        ]
        expected += [
            (*member, *dated_cells[0], len(component)) for member in dated_cells
        ]

    centres = [
        (n, None, None, lat + 0.5, lng + 0.5, None, None)
        for n, (lat, lng) in enumerate(cells)
    ]
    zones_df = create_df(spark, schemas.SEA_ZONES, centres)
    storm_readings = [
        (cells.index((lat, lng)), 24 * day, 20.01) for day, lat, lng in storm_cells
    ]
    weather_df = readings(spark, [*storm_readings, (0, 24 * 40, 20.0)])
    assert values(
        find_storm_cells(
            weather_df, zones_df, tile_days=tile_days, tile_degrees=tile_degrees
        )
    ) == sorted(expected)


def test_weibull_fits_maximise_the_likelihood(spark):
    rng = np.random.default_rng(7)
    weibull_params = [(2, 9), (0.6, 3), (300, 50)]
    speeds = {
        zone: np.round(scale * rng.weibull(shape, 400), 2)
        for zone, (shape, scale) in enumerate(weibull_params)
    }
    speeds[3] = np.append(speeds[0], [0.0, -3.0, 9999.99])
    speeds[4] = np.arange(1.0, 24.0).repeat(3)
    rows = [
        (zone, n, float(speed))
        for zone, samples in speeds.items()
        for n, speed in enumerate(samples)
    ]
    fits = values(fit_weibull_by_zone(readings(spark, rows + [(0, 0, 77.0)])))
    assert [fit[0] for fit in fits] == [0, 1, 2, 3]
    for zone, count, shape, scale, p99, severe_probability in fits:
        positive_speeds = speeds[zone][speeds[zone] > 0]
        ratio = positive_speeds / scale
        assert count == len(positive_speeds)
        assert np.mean(ratio**shape) == pytest.approx(1, abs=1e-9)
        assert 1 / shape + np.mean(
            np.log(ratio) * (1 - ratio**shape)
        ) == pytest.approx(0, abs=1e-9)
        assert math.exp(-((p99 / scale) ** shape)) == pytest.approx(0.01)
        assert severe_probability == pytest.approx(
            math.exp(-((20 / scale) ** shape)), rel=1e-9, abs=0
        )


def test_clustering_finds_diurnal_patterns_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(rhythms, "_ZONES_PER_TASK", 15)
    rng = random.Random(8)

    def simulate_speed(zone: int, hour: int) -> float:
        diurnal_speed = 8 + 3 * math.cos((hour - 6 * zone) * math.pi / 12)
        return round((1 + zone / 10) * (diurnal_speed + rng.gauss(0, 0.3)), 2)

    rows = [
        (zone, hour, simulate_speed(zone, hour))
        for zone in range(40)
        for hour in range(24)
    ]
    rows += [(50, hour, 5.0) for hour in range(23)] + [
        (51, hour, 0.0) for hour in range(24)
    ]
    weather_df = readings(spark, rows)
    clustering = rhythms.cluster_profiles(rhythms.build_hourly_profiles(weather_df))
    assignments = values(clustering.zones, "zone_id", "cluster", "distance")
    assert [zone for zone, _, _ in assignments] == list(range(40))
    assert (
        len({(zone % 4, cluster) for zone, cluster, _ in assignments})
        == len({cluster for _, cluster, _ in assignments})
        == 4
    )

    speeds = np.array([speed for _, _, speed in rows[:960]]).reshape(40, 24)
    profiles = speeds / speeds.mean(axis=1, keepdims=True)
    centroids = [profiles[group::4].mean(axis=0) for group in range(4)]
    distances = [
        np.linalg.norm(profiles[zone] - centroids[zone % 4]) for zone in range(40)
    ]
    assert [row[2] for row in assignments] == pytest.approx(distances)
    centroid_rows = values(
        clustering.typical_days.where(F.col("cluster") == assignments[0][1]),
        "utc_hour",
        "relative_wind",
    )
    assert [wind for _, wind in centroid_rows] == pytest.approx(centroids[0])
    reclustered_df = rhythms.cluster_profiles(
        rhythms.build_hourly_profiles(weather_df).repartition(5)
    ).zones
    assert values(reclustered_df, "zone_id", "cluster") == [
        row[:2] for row in assignments
    ]


def test_clustering_finds_small_distinct_cluster_among_many_zones(spark):
    def make_profile(zone: int) -> list[float]:
        peak_hour = 18 if zone < 5 else 6 * (zone % 3)
        return [
            1 + (2 if zone < 5 else 0.3) * (hour == peak_hour) + zone % 7 / 1e4
            for hour in range(24)
        ]

    rows = [(zone, 24, make_profile(zone)) for zone in range(9000)]
    profiles_df = spark.createDataFrame(
        rows, "zone_id bigint, readings bigint, profile array<double>"
    )
    cluster_sizes = values(
        rhythms.cluster_profiles(profiles_df).zones.groupBy("cluster").count(), "count"
    )
    assert cluster_sizes == [(5,), (2998,), (2998,), (2999,)]
    assert rhythms.cluster_profiles(profiles_df.limit(0)).zones.count() == 0


def test_next_day_wind_beats_both_naive_forecasts_on_held_out_days(
    spark, medium_tables
):
    predictions = (
        queries.predict_next_day_wind(spark, medium_tables).toArrow().to_pandas()
    )
    training_mean = run_duckdb_query(
        f"SELECT avg(wind) FROM ({select_daily_wind()}) WHERE date < DATE '2025-10-01'",
        medium_tables,
    )[0][0].as_py()
    forecasts = predictions.predicted_wind, predictions.previous_wind, training_mean
    model_rmse, persistence_rmse, mean_baseline_rmse = (
        np.sqrt(((predictions.actual_wind - forecast) ** 2).mean())
        for forecast in forecasts
    )
    assert (
        len(predictions) >= 300
        and predictions.date.min() >= queries.HELD_OUT_FROM
        and predictions.predicted_wind.min() >= 0
    )
    assert (
        model_rmse <= 0.8 * mean_baseline_rmse and model_rmse <= 0.98 * persistence_rmse
    )


def test_rough_day_probabilities_beat_base_rate_on_held_out_days(spark, medium_tables):
    predictions = queries.predict_rough_day(spark, medium_tables).toArrow().to_pandas()
    base_rate_sql = f"SELECT avg((wind > 10)::INT) FROM ({select_daily_wind()}) WHERE date < DATE '2025-10-01'"
    base_rate = run_duckdb_query(base_rate_sql, medium_tables)[0][0].as_py()
    assert predictions.probability.between(0, 1).all()
    assert ((predictions.probability - predictions.is_rough) ** 2).mean() <= 0.8 * (
        (base_rate - predictions.is_rough) ** 2
    ).mean()


def test_target_day_readings_do_not_leak_into_features(spark):
    history = [(1, hours, 5.0 + hours % 7) for hours in range(0, 72, 5)]

    def collect_features(speed: float):
        return values(
            next_day.build_examples(
                readings(spark, [*history, (1, 75, speed), (1, 130, speed)])
            ),
            "date",
            "inputs",
        )

    assert collect_features(1.0) == collect_features(30.0)
    assert [day.day for day, _ in collect_features(1.0)] == [2, 3, 4]


def test_models_fall_back_to_persistence_forecast_without_training_data(
    spark, tmp_path
):
    examples_df = next_day.build_examples(
        readings(spark, [(1, 0, 3.0), (1, 24, 3.0), (2, 0, 25.0), (2, 24, 25.0)])
    )
    next_day.train_wind_model(examples_df, date(2020, 1, 1), str(tmp_path / "wind"))
    next_day.train_rough_day_model(
        examples_df, date(2020, 1, 1), str(tmp_path / "rough")
    )
    predicted_winds = values(
        next_day.predict_wind(examples_df, str(tmp_path / "wind")), "predicted_wind"
    )
    assert [wind for (wind,) in predicted_winds] == pytest.approx([3.0, 25.0], abs=0.01)
    (_, calm_zone_prob), (_, stormy_zone_prob) = values(
        next_day.predict_rough(examples_df, str(tmp_path / "rough")),
        "zone_id",
        "probability",
    )
    assert calm_zone_prob < 0.5 < stormy_zone_prob


def backtest(spark, data_dir: str):
    """Return cost forecasts from three origin dates, joined with actual costs and mean and last-value baselines."""
    tables, folds = Tables(spark, data_dir), []
    actuals = (
        with_forward_filled_quotes(tables.zones, tables.star)
        .toArrow()
        .to_pandas()
        .sort_values("date")
    )
    for origin in (date(2025, month, 15) for month in (5, 8, 11)):
        history = actuals[actuals.date <= origin]
        forecast = (
            forecast_costs(tables.zones, tables.star, origin).toArrow().to_pandas()
        )
        joined = forecast.merge(actuals, on=["zone_id", "date"])
        baselines = {
            agg_name: joined.zone_id.map(history.groupby("zone_id").cost.agg(agg_name))
            for agg_name in ("mean", "last")
        }
        folds.append(
            joined.assign(
                **{
                    f"{agg_name}_cost": baseline.fillna(history.cost.mean())
                    for agg_name, baseline in baselines.items()
                }
            )
        )
    return pd.concat(folds)


@pytest.mark.parametrize("size", ["medium_tables", "large_tables"])
def test_prediction_intervals_cover_held_out_costs(spark, request, size):
    results = backtest(spark, request.getfixturevalue(size))
    assert len(results) > 400
    assert 0.7 <= results.cost.between(results.low_80, results.high_80).mean() <= 0.92
    assert results.cost.between(results.low_95, results.high_95).mean() >= 0.88
    forecast_columns = "expected_cost", "mean_cost", "last_cost"
    model_mse, mean_baseline_mse, persistence_mse = (
        ((results.cost - results[column]) ** 2).mean() for column in forecast_columns
    )
    assert model_mse < min(mean_baseline_mse, persistence_mse)
    # With hundreds of zones the model also beats the mean of the held-out data, which is unknown at forecast time.
    assert size == "medium_tables" or model_mse < results.cost.var()


def test_cost_forecast_includes_zones_without_data(spark, awkward_tables, empty_tables):
    forecast = (
        queries.forecast_cost_outlook(spark, awkward_tables).toArrow().to_pandas()
    )
    assert forecast.groupby("zone_id").date.nunique().tolist() == [30] * 5
    bounds = forecast[["low_95", "low_80", "high_80", "high_95"]].to_numpy()
    assert np.isfinite(bounds).all() and (np.diff(bounds) > 0).all()
    assert queries.forecast_cost_outlook(spark, empty_tables).count() == 0


def test_cost_forecast_uses_full_history_and_ignores_isolated_future_reading(
    spark, medium_tables
):
    tables = Tables(spark, medium_tables)
    (zone,), baseline_df = values(tables.zones, "zone_id")[0], forecast_costs(
        tables.zones, tables.star
    )

    def forecast_with_rows(*rows: tuple):
        extra_rows = [
            (
                10**9 + n,
                zone,
                utc_datetime(timestamp),
                speed,
                utc_datetime(timestamp).date(),
            )
            for n, (zone, timestamp, speed) in enumerate(rows)
        ]
        weather_df = tables.weather.union(
            create_df(spark, schemas.DIM_WEATHER, extra_rows)
        )
        return forecast_costs(tables.zones, replace(tables.star, weather=weather_df))

    unknown_zone_rows = [
        (-1, f"2027-06-0{day}T0{hour}:00", 3.0) for day in (1, 2) for hour in (1, 2)
    ]
    assert_tables_equal(
        forecast_with_rows((zone, "2027-06-01", 3.0), *unknown_zone_rows),
        baseline_df.toArrow(),
    )
    high_wind_forecast_df = forecast_with_rows(
        *((zone, f"2019-03-{day}", 40.0) for day in range(10, 30))
    )
    mean_winds = (
        df.where(F.col("zone_id") == zone).agg(F.avg("expected_wind")).first()[0]
        for df in (high_wind_forecast_df, baseline_df)
    )
    assert next(mean_winds) > next(mean_winds) + 1

    no_weather_forecast_df = forecast_costs(
        tables.zones, replace(tables.star, weather=tables.weather.limit(0))
    )
    assert set(
        values(no_weather_forecast_df, "expected_wind", "expected_cost", "low_95")
    ) == {(None, None, None)}


def test_approx_distinct_counts_are_within_five_percent(spark, medium_tables):
    exact_counts = {
        (row["grain"], row["period_start"]): row
        for row in run_duckdb_query(DISTINCT_READINGS, medium_tables).to_pylist()
    }
    estimates = (
        reports.approx_distinct_readings(spark, medium_tables).toArrow().to_pylist()
    )
    assert len(estimates) == len(exact_counts)
    for estimate in estimates:
        expected = exact_counts[estimate["grain"], estimate["period_start"]]
        assert estimate["readings"] == expected["readings"]
        for column in ("distinct_zones", "distinct_hours"):
            assert estimate[column] == pytest.approx(expected[column], rel=0.05, abs=2)


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark, awkward_tables):
    weather_df = Tables(spark, awkward_tables).weather
    strata = defaultdict(list)
    for key, zone, speed in values(
        weather_df, "weather_key", "zone_id", "avg_wind_speed"
    ):
        strata[zone, 1 + (speed > 10) + (speed > 20)].append(key)
    sample = values(sample_by_band(weather_df))
    relative_ranks = []
    for stratum, keys in strata.items():
        sampled_rows = [row for row in sample if row[:2] == stratum]
        assert [row[2] for row in sampled_rows] == list(
            range(1, min(len(keys), 20) + 1)
        )
        assert [row[3] for row in sampled_rows] == sorted(
            {row[3] for row in sampled_rows}
        )
        assert sum(row[-1] for row in sampled_rows) == pytest.approx(len(keys))
        relative_ranks += [
            (keys.index(row[3]) + 0.5) / len(keys) for row in sampled_rows
        ]
    assert abs(np.mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(relative_ranks))
    assert values(sample_by_band(weather_df.repartition(7))) == sample
