"""Check approximate aggregates against their error bounds and models against NumPy reference results."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from eventlens.operators import clustering, estimates
from eventlens.operators.confidence import compute_label_confidence
from eventlens.operators.market_model import compute_abnormal_returns
from eventlens.queries import models
from eventlens.sources.tables import SECTOR_IMPACT, STOCK_METRICS
from tests.support import (
    collect_by_key,
    run_crosscheck,
    create_df,
    collect_records,
    values,
)


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def assert_near_rank(estimate: float, samples: list[float], quantile: float) -> None:
    sorted_samples = sorted(samples)
    count = len(samples)
    low = max(math.floor((quantile - 0.01) * count), 1)
    high = min(math.ceil((quantile + 0.01) * count), count)
    assert sorted_samples[low - 1] <= estimate <= sorted_samples[high - 1]


def create_stock_metrics_df(spark, points):
    rows = [
        {
            "symbol": f"S{n}",
            "performance_shift": shift,
            "pre_volatility": 1.0,
            "post_volatility": 1.0 + change,
        }
        for n, (shift, change) in enumerate(points)
    ]
    return create_df(
        spark,
        STOCK_METRICS.schema,
        [*rows, {"symbol": "INCOMPLETE", "performance_shift": 1.0}],
    )


def assert_clusters_converged(rows: list[dict], num_clusters: int) -> None:
    points = np.array([(row["shift_z"], row["volatility_z"]) for row in rows])
    labels = np.array([row["cluster"] for row in rows]) - 1
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    assert np.all(np.diff(centroids[:, 0]) <= 1e-12)
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    assert (
        np.mean(
            distances[np.arange(len(rows)), labels] <= distances.min(axis=1) + 1e-12
        )
        >= 0.99
    )


def test_approximate_medians_and_quantiles_are_within_one_percent_rank_error(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    stocks_by_sector = group_rows(run_crosscheck("stock_metrics", data_dir), "sector")
    sectors = collect_records(models.sector_impact_approx(spark, str(data_dir)))
    assert len(sectors) == len(stocks_by_sector)
    for row in sectors:
        shifts = [
            stock["performance_shift"] for stock in stocks_by_sector[row["sector"],]
        ]
        non_null_shifts = [shift for shift in shifts if shift is not None]
        assert (row["stock_count"], row["shift_count"]) == (
            len(shifts),
            len(non_null_shifts),
        )
        assert_near_rank(row["median_estimate"], non_null_shifts or [0], 0.5)

    daily_rows = [
        day
        for day in run_crosscheck("silver_daily", data_dir)
        if day["daily_return_pct"] is not None
    ]
    rows_by_sector_period = group_rows(daily_rows, "sector", "period")
    quantiles = collect_records(
        models.sector_return_quantiles_approx(spark, str(data_dir))
    )
    assert len(quantiles) == len(rows_by_sector_period)
    for row in quantiles:
        returns = [
            day["daily_return_pct"]
            for day in rows_by_sector_period[row["sector"], row["period"]]
        ]
        assert row["return_count"] == len(returns)
        for name, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert_near_rank(row[name], returns, quantile)


def test_sketch_error_bounds_hold_for_large_skewed_and_tiny_sectors(spark):
    rng = random.Random(4)
    skewed_samples = [0.0] * 20_000 + [
        round(rng.paretovariate(0.5) - 1.1, 4) for _ in range(40_000)
    ]
    samples_by_sector = {
        "large": skewed_samples,
        "one": [0.045],
        "two": [0.2, 0.3],
        "none": [],
    }
    rows = [
        (sector, "pre", value, value)
        for sector, samples in samples_by_sector.items()
        for value in [None, *samples]
    ]
    schema = "sector string, period string, performance_shift double, daily_return_pct double"
    partitioned_df = create_df(spark, schema, rows).repartition(6)

    sectors = collect_by_key(
        estimates.approximate_sector_impact(partitioned_df),
        "sector",
        "median_estimate",
        "impact_label",
    )
    for sector, samples in samples_by_sector.items():
        assert_near_rank(sectors[sector][0], samples or [0], 0.5)
    assert [sectors[sector][1] for sector in ("one", "two", "none")] == [
        "neutral",
        "strong_positive",
        "neutral",
    ]

    quantiles = collect_by_key(
        estimates.approximate_return_quantiles(partitioned_df),
        "sector",
        "p05",
        "p50",
        "p95",
    )
    assert quantiles.keys() == {"large", "one", "two"}
    for sector, sector_quantiles in quantiles.items():
        for estimate, quantile in zip(sector_quantiles, (0.05, 0.5, 0.95)):
            assert_near_rank(estimate, samples_by_sector[sector], quantile)


def test_approximate_distinct_counts_ignore_duplicates(spark):
    ticks_df = spark.range(600_000).selectExpr(
        "string(id % 50000) AS symbol", "timestamp_seconds(id % 300000 div 50000) AS ts"
    )
    (summary,) = collect_records(estimates.summarize_daily_tick_activity(ticks_df))
    assert (summary["day"], summary["tick_count"]) == (date(1970, 1, 1), 600_000)
    assert (
        summary["symbol_estimate"],
        summary["unique_tick_estimate"],
    ) == pytest.approx((50_000, 300_000), rel=0.05)


def test_tick_activity_approximates_exact_counts_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    ticks_by_day = group_rows(
        [
            tick | {"day": tick["ts"].date()}
            for tick in run_crosscheck("accepted_ticks", data_dir)
        ],
        "day",
    )
    activity_df = models.live_symbols_approx(spark, str(data_dir))
    actual = collect_by_key(
        activity_df, "day", "tick_count", "symbol_estimate", "unique_tick_estimate"
    )
    assert {day: counts[0] for day, counts in actual.items()} == {
        day: len(ticks) for (day,), ticks in ticks_by_day.items()
    }
    for (day,), ticks in ticks_by_day.items():
        exact_counts = len(group_rows(ticks, "symbol")), len(
            group_rows(ticks, "symbol", "ts")
        )
        assert actual[day][1:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_market_model_matches_numpy_least_squares(spark, data_root):
    data_dir = data_root / "sf0.01"
    market_returns = {
        day["date"]: day["market_avg_return"]
        for day in run_crosscheck("market_timeline", data_dir)
    }
    rows_with_returns = [
        row
        for row in run_crosscheck("fact_daily", data_dir)
        if row["daily_return_pct"] is not None
    ]
    facts = group_rows(rows_with_returns, "symbol", "period")
    return_pairs = {
        key: [(market_returns[row["date"]], row["daily_return_pct"]) for row in rows]
        for key, rows in facts.items()
    }
    fits = collect_records(models.market_model_abnormal_returns(spark, str(data_dir)))
    eligible_symbols = {
        symbol
        for (symbol, period), pairs in return_pairs.items()
        if period == "pre" and len(pairs) >= 100
    }
    assert {row["symbol"] for row in fits} == eligible_symbols
    for symbol, *metrics in (row.values() for row in fits):
        pre_pairs, post_pairs = return_pairs[symbol, "pre"], return_pairs.get(
            (symbol, "post"), []
        )
        beta, alpha = np.polyfit(*zip(*pre_pairs), 1)
        cumulative_abnormal_return = (
            sum(stock - alpha - beta * market for market, stock in post_pairs)
            if post_pairs
            else None
        )
        assert metrics == pytest.approx(
            [len(pre_pairs), len(post_pairs), alpha, beta, cumulative_abnormal_return],
            abs=1e-9,
        )


def test_market_model_skips_constant_market_and_short_history(spark):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(200)]
    market_returns = dict(zip(days, [0.1] * 100 + [0.3, -0.7] * 50))
    days_by_symbol = {
        "CONSTANT": days[:100],
        "SHORT": days[101:],
        "FOLLOWER": days[100:],
    }
    fact_rows = [
        (symbol, day, "pre", 2 * market_returns[day])
        for symbol, symbol_days in days_by_symbol.items()
        for day in symbol_days
    ]
    fits_df = compute_abnormal_returns(
        create_df(
            spark,
            "symbol string, date date, period string, daily_return_pct double",
            fact_rows,
        ),
        create_df(spark, "date date, market_avg_return double", market_returns.items()),
    )
    assert values(fits_df, *fits_df.columns) == [
        ("FOLLOWER", 100, 0, 0, pytest.approx(2), None)
    ]


def test_clustering_converges_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = collect_records(
        models.stock_reaction_clusters(spark, str(data_dir)).orderBy("symbol")
    )
    assert_clusters_converged(rows, 5)
    required_columns = (
        "symbol",
        "performance_shift",
        "pre_volatility",
        "post_volatility",
    )
    stocks = [
        [stock[name] for name in required_columns]
        for stock in run_crosscheck("stock_metrics", data_dir)
    ]
    complete_stocks = sorted(stock for stock in stocks if None not in stock)
    points = np.array(
        [
            (shift, post_volatility - pre_volatility)
            for _, shift, pre_volatility, post_volatility in complete_stocks
        ]
    )
    z_scores = (points - points.mean(axis=0)) / points.std(axis=0)
    assert np.array(
        [(row["shift_z"], row["volatility_z"]) for row in rows]
    ) == pytest.approx(z_scores)


def test_clustering_is_independent_of_row_order(spark):
    rng = random.Random(11)
    points = [
        (round(rng.gauss(), 4), round(rng.paretovariate(2), 4)) for _ in range(2_000)
    ]
    stocks_df = create_stock_metrics_df(spark, points)
    original_rows = collect_records(
        clustering.cluster_stock_reactions(stocks_df).orderBy("symbol")
    )
    repartitioned_rows = collect_records(
        clustering.cluster_stock_reactions(stocks_df.repartition(7)).orderBy("symbol")
    )
    assert_clusters_converged(original_rows, 5)
    assert [row["cluster"] for row in original_rows] == [
        row["cluster"] for row in repartitioned_rows
    ]


def test_initial_centroids_are_evenly_spaced_over_distinct_points(spark):
    stocks_df = spark.range(20_000).selectExpr("double(id % 10000) AS x", "0D AS y")
    assert [x for x, _ in clustering._seeds(stocks_df, 5)] == [
        1_000,
        3_000,
        5_000,
        7_000,
        9_000,
    ]


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    clusters_df = clustering.cluster_stock_reactions(
        create_stock_metrics_df(
            spark, [(-1.0, 0.5), (1.0, 0.5), (1.0, 0.5), (-1.0, 0.5)]
        )
    )
    assert (
        values(clusters_df, "shift_z", "volatility_z", "cluster")
        == [(-1, 0, 2)] * 2 + [(1, 0, 1)] * 2
    )
    assert clustering.cluster_stock_reactions(
        create_stock_metrics_df(spark, [])
    ).isEmpty()


def test_empty_cluster_centroid_is_relocated(spark, monkeypatch):
    monkeypatch.setattr(
        clustering,
        "_seeds",
        lambda stocks, groups: [(0.0, 0.0), (1e9, 0.0), (2e9, 0.0)],
    )
    stocks_df = create_stock_metrics_df(
        spark, [(float(shift), 0.0) for shift in (0, 1, 2, 10, 11, 30)]
    )
    assert_clusters_converged(
        collect_records(clustering.cluster_stock_reactions(stocks_df, groups=3)), 3
    )


def test_median_confidence_bounds_match_expected_order_statistics(spark):
    sizes = (0, 5, 6, 10, 100)
    shifts = [
        (str(size), rank / 1_000) for size in sizes for rank in range(1, size + 1)
    ] + [("0", None)]
    metrics_df = create_df(spark, "sector string, performance_shift double", shifts)
    bounds_df = compute_label_confidence(
        metrics_df,
        create_df(spark, SECTOR_IMPACT.schema, [[str(size)] for size in sizes]),
    )
    assert collect_by_key(
        bounds_df, "shift_count", "shift_low", "shift_high", "label_high", "is_firm"
    ) == {
        0: (None, None, None, False),
        5: (None, None, None, False),
        6: (0.001, 0.006, "neutral", True),
        10: (0.002, 0.009, "neutral", True),
        100: (0.04, 0.061, "positive", False),
    }
