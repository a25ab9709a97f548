"""Host segmentation with weighted k-means.

Most hosts share their feature values with many others, so clustering runs on the distinct feature points,
each weighted by its host count. MLlib's k-means ignores weights when initialising centroids and
runs only one initialisation, which on such data often converges to a poor local optimum. This module
runs several trials in parallel: each k-means++ step and Lloyd iteration is a single aggregation over
all points and trials, and only centroids are collected to the driver.
"""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.functions.stays import is_entire_home, is_short_term
from staymill.rules import SHORT_TERM_NIGHTS
from staymill.sources.scratch import materialise

FEATURES = ("log_listings", "entire_share", "short_share")

NUM_TRIALS = 20
# After this many iterations, only the lowest-cost trial continues.
TRIAL_ITERATIONS = 6
MAX_ITERATIONS = 200
# Clustering has converged when every centroid is within this distance of the mean of its hosts.
TOLERANCE = 0.005


def host_features(facts: DataFrame, night_limit: int = SHORT_TERM_NIGHTS) -> DataFrame:
    listing_count = F.count("*")
    return facts.groupBy("pseudo_host_id").agg(
        F.ln(listing_count).alias("log_listings"),
        (F.count_if(is_entire_home()) / listing_count).alias("entire_share"),
        (F.count_if(is_short_term(night_limit)) / listing_count).alias("short_share"),
    )


def _assign_nearest_centroid(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each row once per `trial`, with its nearest centroid's `segment` and squared `distance`."""
    trials = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "array<array<array<double>>>"
    )
    distance = " + ".join(
        f"pow({name} - centre[{axis}], 2)" for axis, name in enumerate(FEATURES)
    )
    candidates = f"transform(centres, (centre, number) -> struct({distance} as distance, number as segment))"
    per_trial = df.select("*", F.posexplode(trials).alias("trial", "centres"))
    return per_trial.selectExpr("*", f"array_min({candidates}) as nearest").select(
        *df.columns, "trial", "nearest.*"
    )


def _init_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """Sample up to `count` centroids per trial with k-means++, weighting by host count times squared distance."""
    centroids = np.empty((NUM_TRIALS, 0, len(FEATURES)))
    for step in range(count):
        uniform = (
            F.pmod(
                F.xxhash64(F.lit(seed), F.lit(step), "trial", *FEATURES), F.lit(2**52)
            )
            + 1
        ) / 2**52
        # Weighted sampling: the minimum of exponential variates selects each point in proportion to its rate.
        sampling_key = -F.ln(uniform) / (
            F.col("count") * F.coalesce("distance", F.lit(1.0))
        )
        candidates = _assign_nearest_centroid(points, centroids).filter(
            "distance is null or distance > 0"
        )
        sampled = sorted(
            candidates.groupBy("trial")
            .agg(F.min_by(F.array(*FEATURES), sampling_key))
            .collect()
        )
        if not sampled:
            break
        centroids = np.concatenate(
            [centroids, [[point] for _, point in sampled]], axis=1
        )
    return centroids


def _lloyd_step(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one Lloyd iteration and return each trial's updated centroids, cost and convergence flag.

    The centroid of an empty cluster is moved to the point farthest from its assigned centroid.
    """
    segments = _assign_nearest_centroid(points, centroids).groupBy("trial", "segment")
    summaries = segments.agg(
        F.array(
            *(F.sum(F.col(name) * F.col("count")) / F.sum("count") for name in FEATURES)
        ).alias("mean"),
        F.sum(F.col("distance") * F.col("count")).alias("cost"),
        F.max(F.struct("distance", F.array(*FEATURES).alias("point"))).alias("outlier"),
    ).collect()
    updated = centroids.copy()
    costs = np.zeros(len(centroids))
    is_used = np.zeros(centroids.shape[:2], bool)
    for row in sorted(summaries, key=lambda row: row.outlier):
        updated[row.trial, ~is_used[row.trial]] = row.outlier.point
        updated[row.trial, row.segment], is_used[row.trial, row.segment] = (
            row.mean,
            True,
        )
        costs[row.trial] += row.cost
    return (
        updated,
        costs,
        (is_used & (np.linalg.norm(updated - centroids, axis=2) <= TOLERANCE)).all(
            axis=1
        ),
    )


def _fit_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Iterate to convergence and return the lowest-cost trial's centroids, keeping a trial axis of length 1."""
    for iteration in range(MAX_ITERATIONS):
        updated, costs, has_converged = _lloyd_step(points, centroids)
        best_trial = [costs.argmin()]
        if has_converged.all():
            return centroids[best_trial]
        centroids = updated if iteration < TRIAL_ITERATIONS else updated[best_trial]
    raise RuntimeError(
        f"the segments have not settled after {MAX_ITERATIONS} iterations"
    )


def assign_segments(hosts: DataFrame, count: int, seed: int) -> DataFrame:
    """Add a zero-based `segment` to each `host_features` row. No segment is empty given enough distinct points."""
    if count < 1:
        raise ValueError("there must be at least one segment")
    hosts = materialise(hosts)
    points = materialise(hosts.groupBy(*FEATURES).count())
    centroids = _fit_centroids(points, _init_centroids(points, count, seed))
    return _assign_nearest_centroid(hosts, centroids).drop("trial", "distance")
