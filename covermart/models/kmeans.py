"""Weighted k-means, with k-means++ initialization and Lloyd iterations as Spark aggregations over all points.

Spark ML's ``KMeans`` ignores weights during initialization and does not accept custom initial centres.
When one point represents half of all customers, it converges to several times the optimal cost.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, get, lit, posexplode, sqrt, struct

from covermart.operators.copies import COPIES

# Number of initializations run in parallel, and iterations to run before comparing their costs.
NUM_INITIALIZATIONS = 30
TRIAL_STEPS = 5
# The fit converges once no centre moves more than TOLERANCE. Exceeding the iteration limit raises an error.
TOLERANCE = 1e-3
MAX_STEPS = 500

Point = tuple[float, ...]


@dataclass(frozen=True)
class Clustering:
    """A k-means model: the ``centres`` used for assignment, sorted ascending, and each cluster's exact mean."""

    axes: Sequence[str]
    centres: Sequence[Point]
    means: Sequence[Point]

    def segment(self) -> Column:
        """Return the index of each row's nearest centre."""
        sq_distances = _squared_distances(self.axes, self.centres)
        return expr(
            f"int(array_position({sq_distances}, array_min({sq_distances}))) - 1"
        )

    def distance(self) -> Column:
        """Return the Euclidean distance from each row to its cluster's mean."""
        return sqrt(
            get(expr(_squared_distances(self.axes, self.means)), self.segment())
        )


def _squared_distances(features: Sequence[str], centres: Sequence[Point]) -> str:
    def build_distance_expr(centre: Point) -> str:
        return " + ".join(
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(features, centre)
        )

    return f"array({', '.join(map(build_distance_expr, centres))})"


def fit_kmeans(
    points: DataFrame, features: Sequence[str], k: int, max_steps: int = MAX_STEPS
) -> Clustering:
    """Cluster standardized points weighted by ``copies``. Uses all ``k`` clusters given at least k distinct points."""
    if points.isEmpty():
        return Clustering(features, [(0.0,) * len(features)], [(0.0,) * len(features)])

    centres = _best_initial_centres(points, features, k)
    for _ in range(max_steps):
        centres = sorted(centres)
        model = Clustering(features, centres, centres)
        farthest = F.max(struct(model.distance(), *features)).alias("farthest")
        by_cluster = points.groupBy(model.segment().alias("segment"))
        clusters = sorted(
            by_cluster.agg(farthest, *_weighted_means(features)).collect()
        )
        fitted = Clustering(
            features,
            [centres[row.segment] for row in clusters],
            [row[2:] for row in clusters],
        )
        max_distance, *farthest_point = max(row.farthest for row in clusters)
        if len(clusters) < k and max_distance > 0:
            centres = [*fitted.centres, tuple(farthest_point)]
        elif max(map(math.dist, fitted.centres, fitted.means)) > TOLERANCE:
            centres = fitted.means
        else:
            return fitted
    raise RuntimeError(f"k-means has not settled after {max_steps} steps")


def _weighted_means(features: Sequence[str]) -> list[Column]:
    return [
        expr(f"sum({feature} * {COPIES}) / sum({COPIES}) AS {feature}")
        for feature in features
    ]


def _best_initial_centres(
    points: DataFrame, features: Sequence[str], k: int
) -> list[Point]:
    """Return the centres of the lowest-cost k-means++ run. All runs share each scan of the points."""
    point_expr = f"array({', '.join(features)})"

    def assign_clusters(runs: Sequence[Sequence[Point]]) -> DataFrame:
        """Return one row per point and ``run``, with the ``nearest`` centre and its squared distance (``gap``)."""
        centres = from_json(lit(json.dumps(runs)), "array<array<array<double>>>")
        sq_distance = " + ".join(
            f"pow({feature} - centre[{i}], 2)" for i, feature in enumerate(features)
        )
        return (
            points.select("*", posexplode(centres).alias("run", "centres"))
            .selectExpr("*", f"transform(centres, centre -> {sq_distance}) AS gaps")
            .selectExpr(
                "*",
                "array_min(gaps) AS gap",
                "array_position(gaps, array_min(gaps)) AS nearest",
            )
        )

    runs: list[list[Point]] = [[] for _ in range(NUM_INITIALIZATIONS)]
    for centre_index in range(k):
        # Weighted sampling: the smallest exponential variate picks a point with probability proportional to its rate.
        uniform = f"(shiftrightunsigned(xxhash64({point_expr}, run, {centre_index}), 12) + 0.5D) / {2**52}"
        sampled_point = expr(
            f"min_by({point_expr}, -ln({uniform}) / ({COPIES} * coalesce(gap, 1)))"
        )
        for run, centre in (
            assign_clusters(runs)
            .filter("NOT gap <=> 0")
            .groupBy("run")
            .agg(sampled_point)
            .collect()
        ):
            runs[run].append(tuple(centre))

    for _ in range(TRIAL_STEPS):
        cost = expr(f"sum(gap * {COPIES})")
        clusters = (
            assign_clusters(runs)
            .groupBy("run", "nearest")
            .agg(cost, *_weighted_means(features))
            .collect()
        )
        runs, costs = [[] for _ in range(NUM_INITIALIZATIONS)], [
            0.0
        ] * NUM_INITIALIZATIONS
        for run, _, cluster_cost, *mean in sorted(clusters):
            runs[run].append(tuple(mean))
            costs[run] += cluster_cost
    return runs[costs.index(min(costs))]
