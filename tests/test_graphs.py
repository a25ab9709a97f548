from itertools import pairwise
from random import Random

import pytest

from staymill.analysis.overlap import host_overlap
from staymill.operators import components
from staymill.operators.dominance import count_dominance
from staymill.plans.hosts_sql import NEIGHBOURHOOD_HOST_OVERLAP
from staymill.schema import LISTING_FACTS
from staymill.sources.literals import literal_rows
from staymill.sources.tables import read_table
from tests.support.compare import assert_same_rows, run_sql


def reference_components(edges) -> set[frozenset]:
    component = {}
    for left, right in edges:
        if left != right:
            merged = component.get(left, frozenset([left])) | component.get(
                right, frozenset([right])
            )
            component.update(dict.fromkeys(merged, merged))
    return set(component.values())


@pytest.mark.parametrize("in_one_task", [True, False])
def test_components_match_reference_for_path_star_and_random_graphs(
    spark, configure, in_one_task
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", in_one_task)
    rng = Random(0)
    edges = [
        *pairwise(range(1500)),
        *((-(2**63), leaf) for leaf in range(2000, 2500)),
        *((rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(600)),
        *((5000, 5000), (5001, 2**63 - 1), (2**63 - 1, 5001)),
    ]
    vertices_by_label = {}
    edges_df = literal_rows(
        spark, ({"from": left, "to": right} for left, right in edges)
    )
    for row in components.connected_components(edges_df).collect():
        vertices_by_label.setdefault(row.label, []).append(row.vertex)
    assert_same_rows(
        map(sorted, vertices_by_label.values()),
        map(sorted, reference_components(edges)),
    )


def test_dominance_counts_match_brute_force(spark):
    rng = Random(0)
    points = [(rng.randint(-8, 8), rng.randint(-8, 8)) for _ in range(300)]

    def dominates(left, right) -> bool:
        return left != right and left[0] >= right[0] and left[1] >= right[1]

    points_df = literal_rows(
        spark, ({"key": key, "x": x, "y": y} for key, (x, y) in enumerate(points))
    )
    expected = (
        (
            key,
            *point,
            sum(dominates(p, point) for p in points),
            sum(dominates(point, p) for p in points),
        )
        for key, point in enumerate(points)
    )
    assert_same_rows(count_dominance(points_df, "key", "x", "y"), expected)


def test_overlap_is_independent_of_tile_size(spark, awkward_dir):
    overlap_df = host_overlap(
        read_table(spark, awkward_dir, LISTING_FACTS), tile_size=5
    )
    assert_same_rows(overlap_df, run_sql(NEIGHBOURHOOD_HOST_OVERLAP, awkward_dir)[1])
