"""Connected components by iterative graph contraction.

In each iteration, every vertex is labelled with the minimum-hash vertex within two hops, and vertices
with the same label are merged. This shrinks every component by a constant factor, so a path of any
length needs a logarithmic number of iterations, and fully contracted components need no further work.
See Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions" (2018).

Before each iteration, tasks rewrite their local components as star graphs. A star contracts in one
iteration, which avoids a long tail of iterations once the graph is small.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.operators.skew import lookup_join
from staymill.sources.scratch import materialise

# Number of Arrow batches a task holds in memory at once: a million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100


def _to_star_edges(edges: DataFrame) -> DataFrame:
    """Rewrite each chunk of edges as star graphs, shortening paths while preserving connectivity."""

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_CHUNK):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            vertices, indices = np.unique(endpoints, return_inverse=True)
            left, right = np.split(indices, 2)
            root = np.arange(len(vertices))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = vertices[root] != vertices
            yield pa.record_batch(
                {"left": vertices[root][is_leaf], "right": vertices[is_leaf]}
            )

    return edges.mapInArrow(compress_paths, "left bigint, right bigint")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, then rewrite the rest as `left`, `right` star edges."""
    endpoints = edges.select(
        F.least(*edges.columns).cast("bigint").alias("left"),
        F.greatest(*edges.columns).cast("bigint").alias("right"),
    )
    return materialise(_to_star_edges(endpoints.filter("left <> right").distinct()))


def _with_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    with_left = lookup_join(edges, labels.toDF("left", "left_label"), "left", "inner")
    return lookup_join(with_left, labels.toDF("right", "right_label"), "right", "inner")


def _min_hash_labels(labelled_edges: DataFrame, seed: int) -> DataFrame:
    """Assign each vertex the minimum-hash label among its own and those of its neighbours."""
    edge_label = f"if(xxhash64({seed}, left_label) < xxhash64({seed}, right_label), left_label, right_label)"
    candidates = labelled_edges.selectExpr(
        "explode(array(left, right)) as vertex", f"{edge_label} as label"
    )
    vertex_label = F.expr(f"min_by(label, xxhash64({seed}, label)) as label")
    return materialise(candidates.groupBy("vertex").agg(vertex_label))


def _relabel(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = lookup_join(earlier, later.toDF("label", "later_label"), "label")
    return materialise(
        joined.select("vertex", F.coalesce("later_label", "label").alias("label"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `vertex` connected to another, with its component's representative as `label`.

    `edges` must have two integer columns. Edge direction and duplicates are ignored.
    """
    edges = _normalise_edges(edges)
    steps = []
    while not edges.isEmpty():
        one_hop = _min_hash_labels(
            edges.selectExpr("*", "left as left_label", "right as right_label"),
            len(steps),
        )
        labels = _min_hash_labels(_with_labels(edges, one_hop), len(steps))
        edges = _normalise_edges(
            _with_labels(edges, labels).select("left_label", "right_label")
        )
        steps.append(labels)
    return reduce(_relabel, reversed(steps)) if steps else edges.toDF("vertex", "label")
