"""Compare the risk ranking bootstrap with a reference row-level Poisson bootstrap."""

from collections import defaultdict
from datetime import timedelta

import numpy as np

from lanewise.plans import confidence, queries
from lanewise.sources.tables import FACTS, read_table
from tests.support import assert_same_rows, read_table_rows, to_tuples

TRIALS = 4000


def resampled_scores(rows):
    """Return each lane's risk score per bootstrap trial, with -1 where the score is undefined."""
    lanes = defaultdict(list)
    rng = np.random.default_rng(0)
    paid_ids = {
        id(row)
        for row in rows
        if row["is_completed"]
        and row["amount_is_valid"]
        and row["amount_usd"] is not None
    }
    anchor = max(
        row["initiated_at"]
        for row in rows
        if id(row) in paid_ids and row["initiated_at"]
    )
    for row in rows:
        age = (
            (anchor - row["initiated_at"]) / timedelta(days=1)
            if row["initiated_at"]
            else np.inf
        )
        recent = id(row) in paid_ids and age <= 30
        prior = id(row) in paid_ids and 30 < age <= 60
        usd = row["amount_usd"] or 0
        if row["payout_method"] is not None:
            metrics = (
                1,
                row["is_failed"],
                age <= 30,
                recent,
                prior,
                recent and usd,
                prior and usd,
            )
            lanes[row["corridor"], row["payout_method"]].append(metrics)

    scores = {}
    for lane, metrics in sorted(lanes.items()):
        weighted_sums = rng.poisson(1, (TRIALS, len(metrics))) @ np.array(
            metrics, float
        )
        total, failed, initiated, recent, prior, recent_usd, prior_usd = weighted_sums.T
        with np.errstate(all="ignore"):
            decline = np.maximum(
                100 * (1 - (recent_usd / recent) / (prior_usd / prior)), 0
            )
            score = np.rint(
                decline * initiated * (1 + np.round(100 * failed / total, 1) / 100)
            )
        scores[lane] = np.where((recent > 0) & (prior > 0), score, -1)
    return scores


def test_confidence_intervals_and_top_three_shares_match_row_level_bootstrap(
    spark, data_dir
):
    scores = resampled_scores(read_table_rows(data_dir, FACTS))
    ranks = np.argsort(
        np.argsort(-np.array(list(scores.values())), axis=0, kind="stable"), axis=0
    )
    expected_shares = {
        lane: np.mean((rank < 3) & (scores[lane] >= 0))
        for lane, rank in zip(scores, ranks)
    }

    result = to_tuples(queries.problem_area_confidence(spark, data_dir))

    point_estimates_df = queries.problem_area_scores(spark, data_dir).select(
        "corridor", "payout_method", "risk_score"
    )
    assert_same_rows([row[:3] for row in result], point_estimates_df)
    for corridor, method, _, low, high, share in result:
        bounds = np.quantile(
            np.maximum(scores[corridor, method], 0),
            [0.005, 0.15, 0.85, 0.995],
            method="inverted_cdf",
        )
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
        assert abs(share - expected_shares[corridor, method]) <= 0.15
    assert sum(row[5] for row in result) <= 3 + 1e-9
    assert_same_rows(
        confidence.bootstrap_ranking_confidence(
            read_table(spark, data_dir, FACTS).repartition(5)
        ),
        result,
    )
