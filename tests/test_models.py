from collections import defaultdict
from decimal import Decimal
from math import log
from statistics import mean

import numpy as np
import pandas as pd
import pytest

from staymill.models.segments import FEATURES, assign_segments
from staymill.plans import models
from staymill.rules import ENTIRE_HOME
from staymill.schema import LISTING_FACTS, RAW_LISTINGS, STAGED_LISTINGS
from tests.support.compare import assert_same_rows
from tests.support.plain_load import split_loads, winners
from tests.support.tables import make_raw_row, read_rows, make_stored_row, week


def rated(rows: list[dict]) -> list[dict]:
    return [row for row in rows if 1 <= (row["review_scores_rating"] or 0) <= 5]


def assert_adjusted_ratings(spark, data_dir: str) -> None:
    """Assert that adjusted ratings match a dense ridge regression on one-hot encoded neighbourhoods and hosts."""
    facts = pd.DataFrame(rated(read_rows(data_dir, LISTING_FACTS)))
    ratings = facts.review_scores_rating.astype(float)
    design_matrix = (
        np.hstack(
            [
                pd.get_dummies(facts.neighbourhood_id),
                pd.get_dummies(facts.pseudo_host_id),
            ]
        )
        * 1.0
    )
    normal_matrix = design_matrix.T @ design_matrix + 5 * np.eye(design_matrix.shape[1])
    effects = np.linalg.solve(
        normal_matrix, design_matrix.T @ (ratings - ratings.mean())
    )
    groups = ratings.groupby(facts.neighbourhood_id)

    result = sorted(models.host_adjusted_ratings(spark, data_dir).collect())
    assert_same_rows(
        (row[:3] for row in result), groups.agg(["size", "mean"]).itertuples()
    )
    expected = ratings.mean() + effects[: groups.ngroups]
    assert [row.adjusted_rating for row in result] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("data_dir", ["medium", "awkward"], indirect=True)
def test_adjusted_ratings_match_closed_form_solution(spark, data_dir):
    assert_adjusted_ratings(spark, data_dir)


def test_adjusted_ratings_converge_on_chain_of_large_hosts(spark, tables):
    facts = [
        make_stored_row(
            pseudo_host_id=str(host),
            neighbourhood_id=host + offset,
            review_scores_rating=score,
        )
        for host in range(8)
        for offset, score in ((0, Decimal(2)), (1, Decimal(4 + host % 2)))
    ]
    assert_adjusted_ratings(spark, tables(listing_facts=facts * 400))


def get_latest_new_listing_rows(data_dir: str) -> dict[int, dict]:
    excluded_ids = {
        None,
        *(row["listing_id"] for row in read_rows(data_dir, STAGED_LISTINGS)),
    }
    loads = split_loads(read_rows(data_dir, RAW_LISTINGS))
    return {
        row["id"]: row
        for load in loads
        for row in load
        if row["id"] not in excluded_ids
    }


def test_predicted_ratings_outperform_mean_baseline_on_unseen_listings(
    spark, medium_dir
):
    training_rows = rated(read_rows(medium_dir, STAGED_LISTINGS))
    training_mean = float(mean(row["review_scores_rating"] for row in training_rows))
    scored = models.predict_ratings(spark, medium_dir).dropna().toArrow().to_pandas()

    def compute_rmse(prediction) -> float:
        return ((scored.actual_rating - prediction) ** 2).mean() ** 0.5

    assert len(scored) > 500
    assert compute_rmse(scored.predicted_rating) < 0.94 * compute_rmse(training_mean)


def test_predicts_every_new_listing_without_target_leakage(spark, awkward_dir, tables):
    result_df = models.predict_ratings(spark, awkward_dir)
    actual_ratings = (
        (
            listing_id,
            next(
                (record.review_scores_rating for record in winners([row]).values()),
                None,
            ),
        )
        for listing_id, row in get_latest_new_listing_rows(awkward_dir).items()
    )
    assert_same_rows(result_df.drop("predicted_rating"), actual_ratings)
    assert all(1 <= row.predicted_rating <= 5 for row in result_df.collect())

    modified_dir = tables(
        raw_listings=[
            row | {"review_scores_rating": "1"}
            for row in read_rows(awkward_dir, RAW_LISTINGS)
        ],
        staged_listings=read_rows(awkward_dir, STAGED_LISTINGS),
    )
    rerun_df = models.predict_ratings(spark, modified_dir)
    assert_same_rows(rerun_df.drop("actual_rating"), result_df.drop("actual_rating"))


def test_prediction_defaults_to_scale_midpoint_without_training_data(spark, tables):
    assert_same_rows(
        models.predict_ratings(spark, tables(raw_listings=[make_raw_row()])),
        [(1, 3.0, 4.5)],
    )


def test_delisting_risk_auc_and_calibration_on_holdout_week(spark, large_dir):
    scored = models.predict_delisting(spark, large_dir).toArrow().to_pandas()
    n_pos = scored.delisted.sum()
    n_neg = (~scored.delisted).sum()
    auc = (
        scored.probability.rank()[scored.delisted].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert n_pos > 300 and auc > 0.62
    assert scored.probability.mean() == pytest.approx(scored.delisted.mean(), rel=0.15)


def test_latest_snapshot_does_not_leak_into_delisting_risk(spark, awkward_dir, tables):
    raw_rows = read_rows(awkward_dir, RAW_LISTINGS)
    ids_by_date = defaultdict(set)
    for row in raw_rows:
        ids_by_date[row["snapshot_date"]] |= {row["id"]} - {None}
    *_, scored_date, latest_date = sorted(ids_by_date)

    result_df = models.predict_delisting(spark, awkward_dir)
    labels = (
        (listing_id, listing_id not in ids_by_date[latest_date])
        for listing_id in ids_by_date[scored_date]
    )
    assert_same_rows(result_df.drop("probability"), labels)
    risks = dict(result_df.drop("delisted").collect())
    assert all(0 <= risk <= 1 for risk in risks.values())

    earlier_rows = [row for row in raw_rows if row["snapshot_date"] < latest_date]
    modified_dir = tables(
        raw_listings=[
            *earlier_rows,
            make_raw_row(line_id=10**7, snapshot_date=latest_date),
        ]
    )
    assert dict(
        models.predict_delisting(spark, modified_dir).drop("delisted").collect()
    ) == pytest.approx(risks)


@pytest.mark.parametrize(
    ("ids_by_week", "expected"),
    [
        ([1, 1], []),
        ([1, 1, 2], [(1, 0.0, True)]),
        ([1, 2, 2], [(2, 1.0, False)]),
        ([None, 1, 1], [(1, 0.5, False)]),
    ],
)
def test_delisting_with_minimal_training_data(spark, tables, ids_by_week, expected):
    raw_rows = [
        make_raw_row(id=listing_id, snapshot_date=week(i))
        for i, listing_id in enumerate(ids_by_week)
    ]
    assert_same_rows(
        models.predict_delisting(spark, tables(raw_listings=raw_rows)), expected
    )


@pytest.mark.parametrize("data_dir", ["small", "large", "awkward"], indirect=True)
def test_segmentation_converges_to_compact_clusters(spark, data_dir):
    portfolios = defaultdict(list)
    for fact in read_rows(data_dir, LISTING_FACTS):
        is_short_term = (
            fact["minimum_nights"] is not None and fact["minimum_nights"] < 30
        )
        portfolios[fact["pseudo_host_id"]].append(
            (fact["room_type"] == ENTIRE_HOME, is_short_term)
        )
    result = models.segment_hosts(spark, data_dir).collect()
    expected = (
        (host, log(len(facts)), *np.mean(facts, axis=0))
        for host, facts in portfolios.items()
    )
    assert_same_rows((row[:4] for row in result), expected)

    points = np.array([row[1:4] for row in result])
    segments = np.array([row.segment for row in result])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.01
    assert (assigned_distances**2).sum() <= 0.25 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_rare_outliers_get_separate_segments(spark):
    """Segment four outliers far from a dense cluster of 8,000 distinct points."""
    inliers = np.random.default_rng(0).random((8000, 3)) / 10
    points = np.vstack([inliers, [[9, 0, 0], [9, 9, 0], [0, 9, 9], [9, 0, 9]]]).tolist()
    result_df = assign_segments(
        spark.createDataFrame(points, list(FEATURES)), count=5, seed=0
    )
    assert sorted(
        count for _, count in result_df.groupBy("segment").count().collect()
    ) == [1, 1, 1, 1, 8000]


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, tables, kinds):
    facts = [
        make_stored_row(pseudo_host_id=f"{size}{suffix}")
        for size in range(1, kinds + 1)
        for suffix in "ab"
        for _ in range(size)
    ]
    segment_sizes_df = (
        models.segment_hosts(spark, tables(listing_facts=facts))
        .groupBy("segment")
        .count()
    )
    assert_same_rows(segment_sizes_df, ((segment, 2) for segment in range(kinds)))


@pytest.mark.parametrize(
    ("homes_by_week", "expected"),
    [([2], (2, 0.0, 2.0)), ([1, 2, 3], (3, 1.0, 7.0)), ([3, 1, 0], (0, -1.5, 0.0))],
)
def test_forecast_follows_linear_trend_clamped_at_zero(
    spark, tables, homes_by_week, expected
):
    raw_rows = [
        make_raw_row(
            id=listing_id,
            snapshot_date=week(i),
            minimum_nights="2" if listing_id < home_count else "30",
        )
        for i, home_count in enumerate(homes_by_week)
        for listing_id in range(3)
    ]
    forecast_df = models.forecast_short_term_supply(
        spark, tables(raw_listings=raw_rows)
    )
    assert_same_rows(forecast_df, [("Harbour", *expected)])
