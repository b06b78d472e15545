"""Test sketches against exact results, clusters against k-means, and forecasts on held-out hours."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array, col, expr, when

from siltless.operators import sketches
from siltless.operators.clustering import assign_clusters
from siltless.plans.stations import forecast
from siltless.sources.inputs import read_input
from tests.helpers import assert_same_rows, run_sql_spec, as_tuples

CUTOFF = datetime(2024, 4, 1)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.query("profile_columns_approx")
def test_distinct_values_per_column(result, data_dir):
    exact = {
        row["column_name"]: row
        for row in run_sql_spec(data_dir, "profile_columns").to_pylist()
    }

    estimates = as_tuples(result)

    assert len(estimates) == len(exact)
    for name, non_null_count, distinct_count in estimates:
        assert non_null_count == exact[name]["row_count"] - exact[name]["null_count"]
        assert is_within_tolerance(distinct_count, exact[name]["distinct_count"])


@pytest.mark.query("active_companies_approx")
def test_active_companies(result, data_dir):
    company_ids_by_day = defaultdict(list)
    for row in run_sql_spec(data_dir, "transactions_silver").to_pylist():
        if row["company_id"] and row["created_at"]:
            company_ids_by_day[row["created_at"]].append(row["company_id"])

    estimates = as_tuples(result)

    daily_counts = [(day, len(ids)) for day, ids in company_ids_by_day.items()]
    assert_same_rows([row[:2] for row in estimates], daily_counts)
    for day, _, *rolling_estimates in estimates:
        for window_days, estimate in zip((1, 7, 30), rolling_estimates):
            ids_in_window = [
                ids
                for other_day, ids in company_ids_by_day.items()
                if 0 <= (day - other_day).days < window_days
            ]
            assert is_within_tolerance(estimate, len(set().union(*ids_in_window)))


@pytest.mark.query("frequent_names_approx")
def test_frequent_names(result, data_dir):
    counts = Counter(
        run_sql_spec(data_dir, "export_text")["name"].drop_null().to_pylist()
    )
    total = counts.total()

    estimates = as_tuples(result)

    frequent_names = {name for name in counts if counts[name] >= 0.005 * total}
    assert frequent_names <= {row[0] for row in estimates}
    for name, estimate, non_null_count in estimates:
        assert non_null_count == total
        assert counts[name] >= 0.004 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value = when(col("id") % 100 == 0, "frequent").otherwise(col("id").cast("string"))
    df = spark.range(300_000, numPartitions=5).select(value.alias("value"))

    ((frequent_value, estimate, row_count),) = sketches.frequent_values(
        df, "value", 0.005
    ).collect()

    assert (frequent_value, row_count) == ("frequent", 300_000)
    assert abs(estimate - 3000) <= 0.0005 * row_count


@pytest.mark.query("profile_numeric_approx")
def test_amount_quantiles(result, data_dir):
    amounts = defaultdict(list)
    for row in (
        run_sql_spec(data_dir, "transactions_silver").sort_by("amount").to_pylist()
    ):
        if row["amount"] is not None:
            for group in {None, row["company_id"]}:
                amounts[group].append(row["amount"])

    estimates = as_tuples(result)

    assert len(estimates) == len(amounts)
    for company, count, *quantiles, max_amount in estimates:
        values = amounts[company]
        assert (count, max_amount) == (len(values), values[-1])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.99, 0.999), quantiles):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            rank_error = min(abs(rank - probability * count) for rank in ranks)
            assert rank_error <= 0.0005 * count + 1


def compute_inertia(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)


def assert_good_clustering(points, labels, n_clusters):
    """Assert that labels are valid and inertia is within 10% of the best of 300 k-means restarts."""
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(300):
        centroids = rng.permutation(points)[:n_clusters]
        for _ in range(15):
            assignments = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [points[assignments == label].mean(0) for label in set(assignments)]
            )
        best_inertia = min(best_inertia, compute_inertia(points, assignments))
    assert set(labels) == set(range(len(set(labels)))) <= set(range(n_clusters))
    assert compute_inertia(points, np.array(labels)) <= 1.1 * best_inertia + 1e-9


@pytest.mark.query("company_segments")
def test_company_segments(result, data_dir):
    features_sql = """
        SELECT company_id, coalesce(avg(ln(1 + amount)), 0), avg((status = 'paid')::INT),
            coalesce(avg(paid_at - created_at), 0)
        FROM result WHERE company_id IS NOT NULL GROUP BY ALL"""

    rows = as_tuples(result)

    expected = run_sql_spec(data_dir, "transactions_silver", features_sql)
    assert_same_rows([row[:4] for row in rows], expected)
    if rows:
        points = np.array([row[1:4] for row in rows])
        assert_good_clustering(points / points.std(0), [row[4] for row in rows], 5)


@pytest.mark.query("station_usage_clusters")
def test_station_usage_clusters(result, data_dir):
    readings = defaultdict(list)
    for row in run_sql_spec(data_dir, "archived_readings").to_pylist():
        if row["occupancy"] is not None:
            for hour in ("all", row["last_reported"].hour):
                readings[row["station_id"], hour].append(row["occupancy"])

    rows = as_tuples(result)

    expected_stats = [
        (station, len(values), np.mean(values).item())
        for (station, hour), values in readings.items()
        if hour == "all"
    ]
    assert_same_rows([row[:3] for row in rows], expected_stats)
    if rows:
        hourly_profiles = [
            [np.mean(readings.get((station, hour), mean)) for hour in range(24)]
            for station, _, mean, _ in rows
        ]
        assert_good_clustering(np.array(hourly_profiles), [row[3] for row in rows], 4)


def test_points_equal_within_rounding_error_share_a_cluster(spark):
    df = spark.createDataFrame([(0.3,), (0.1 + 0.2,), (0.3,), (9.0,)], "x double")

    labels_df = (
        assign_clusters(df, array("x"), 4, "cluster").orderBy("x").select("cluster")
    )

    assert as_tuples(labels_df) == [(0,), (0,), (0,), (1,)]


@pytest.mark.query("station_availability_forecast")
def test_forecast_covers_held_out_hours_with_previous_hour_reading(result, data_dir):
    hourly_bikes = {}
    for row in (
        run_sql_spec(data_dir, "archived_readings").sort_by("last_reported").to_pylist()
    ):
        hour = row["last_reported"].replace(minute=0, second=0, microsecond=0)
        hourly_bikes[row["station_id"], hour] = row["num_bikes_available"]
    expected = [
        (station, hour, hourly_bikes[station, hour - timedelta(hours=1)], actual)
        for (station, hour), actual in hourly_bikes.items()
        if hour >= CUTOFF and (station, hour - timedelta(hours=1)) in hourly_bikes
    ]

    rows = as_tuples(result)

    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] < math.inf for row in rows)


def test_forecast_beats_persistence_baseline_without_data_leakage(spark, sample_dir):
    archive_df = read_input(spark, sample_dir, "station_archive")
    perturbation_start = "TIMESTAMP_NTZ '2024-04-01 09:00:00'"
    perturbed_bikes = expr(
        f"if(last_reported >= {perturbation_start}, 99, num_bikes_available)"
    )

    original = forecast.backtest(archive_df, CUTOFF)
    perturbed = forecast.backtest(
        archive_df.withColumn("num_bikes_available", perturbed_bikes), CUTOFF
    )

    assert original.model_rmse < 0.7 * original.persistence_rmse
    early_prediction_dfs = [
        run.predictions.where(f"hour_start <= {perturbation_start}")
        for run in (original, perturbed)
    ]
    assert_same_rows(*(df.drop("actual_bikes") for df in early_prediction_dfs))
