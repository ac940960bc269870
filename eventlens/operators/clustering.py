"""Cluster stocks by their reaction to the event using k-means.

MLlib's k-means initialisation depends on the partitioning, and it can produce empty clusters. Here each iteration of
Lloyd's algorithm is one aggregation with exact sums, so the clusters are deterministic and non-empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from eventlens.functions.numbers import finite_or_null, to_scaled_units
from eventlens.functions.sql import Sql, columns, literal, literals
from eventlens.operators.running import with_row_number
from eventlens.sources.scratch import materialize

_MAX_ITERATIONS = 300

# A change in return (x) and a change in volatility (y), in units of 0.0001 percentage points.
Point = tuple[float, float]


def cluster_stock_reactions(
    metrics: DataFrame, groups: int = 5, convergence_pct: float = 99
) -> DataFrame:
    """Return each stock's standardised return and volatility changes and its `cluster` (1 has the highest mean shift).

    Iterates until `convergence_pct` percent of the stocks are nearest to the mean of their own cluster.
    """
    x, y = (
        finite_or_null(to_scaled_units(change, 4))
        for change in ("performance_shift", "post_volatility - pre_volatility")
    )
    stocks = materialize(
        metrics.selectExpr("symbol", "impact_label", f"{x} AS x", f"{y} AS y").dropna(
            subset=["x", "y"]
        )
    )
    # Use a standard deviation of 1 for constant features, so that their z-scores are 0.
    mean, stddev = stocks.selectExpr(
        "array(avg(x), avg(y))",
        "transform(array(stddev_pop(x), stddev_pop(y)), d -> if(d > 0, d, 1))",
    ).first()
    centers, means = _run_kmeans(
        stocks, _seeds(stocks, groups), stddev, convergence_pct
    )
    means_by_shift_desc = sorted(means, reverse=True)
    cluster_ids = literals(
        means_by_shift_desc.index(cluster_mean) + 1 for cluster_mean in means
    )
    return stocks.selectExpr(
        "symbol",
        "impact_label",
        f"(x - {literal(mean[0])}) / {literal(stddev[0])} AS shift_z",
        f"(y - {literal(mean[1])}) / {literal(stddev[1])} AS volatility_z",
        f"array({cluster_ids})[{_nearest_center(centers, stddev)}.place] AS cluster",
    )


def _seeds(stocks: DataFrame, groups: int) -> list[Point]:
    """Select initial centers at evenly spaced ranks among the distinct points, ordered by shift."""
    points = with_row_number(stocks.select("x", "y").distinct(), "place", ["x", "y"])
    n_points = points.count()
    n_clusters = min(groups, n_points)
    seed_ranks = literals(
        (2 * index + 1) * n_points // (2 * n_clusters) + 1
        for index in range(n_clusters)
    )
    return sorted(
        map(tuple, points.filter(f"place IN ({seed_ranks})").select("x", "y").collect())
    ) or [(0.0, 0.0)]


def _run_kmeans(
    stocks: DataFrame, centers: list[Point], stddev: Point, convergence_pct: float
) -> tuple[list[Point], list[Point]]:
    """Run Lloyd's algorithm to convergence and return the centers and the means of their clusters."""
    prev_centers = None
    for _ in range(_MAX_ITERATIONS):
        is_unchanged = (
            f"{_nearest_center(prev_centers, stddev)}.place = place"
            if prev_centers
            else "false"
        )
        assignments = stocks.selectExpr(
            "x", "y", f"inline(array({_nearest_center(centers, stddev)}))"
        )
        aggregates = columns(
            "count(*) AS size",
            f"count_if({is_unchanged}) AS stayed",
            "avg(x) AS x",
            "avg(y) AS y",
        )
        clusters = sorted(assignments.groupBy("place").agg(*aggregates).collect())
        if 100 * sum(cluster.stayed for cluster in clusters) >= convergence_pct * sum(
            cluster.size for cluster in clusters
        ):
            return prev_centers or centers, centers
        if len(clusters) == len(centers):
            prev_centers = centers
            centers = [(cluster.x, cluster.y) for cluster in clusters]
        else:
            prev_centers = None
            centers = _reseed_empty_cluster(centers, clusters, assignments)
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} passes")


def _reseed_empty_cluster(
    centers: list[Point], clusters: Sequence[Row], assignments: DataFrame
) -> list[Point]:
    """Return `centers` with the first empty cluster reseeded at the point farthest from its assigned center."""
    empty_index = min(
        set(range(len(centers))) - {cluster.place for cluster in clusters}
    )
    farthest = assignments.orderBy("distance", "x", "y", ascending=False).first()
    return [
        (farthest.x, farthest.y) if index == empty_index else center
        for index, center in enumerate(centers)
    ]


def _nearest_center(centers: Sequence[Point], stddev: Point) -> Sql:
    """Build SQL for the nearest center's squared standardised `distance` and its index `place` (lowest on a tie)."""
    centers_sql = ", ".join(f"array({literals(center)})" for center in centers)
    distance = f"pow((x - center[0]) / {literal(stddev[0])}, 2) + pow((y - center[1]) / {literal(stddev[1])}, 2)"
    return f"array_min(transform(array({centers_sql}), (center, i) -> struct({distance} AS distance, i AS place)))"
