"""Tests for exact and approximate AUC against a pairwise reference implementation."""

import math
import random
import sys

import pytest
from pyspark.sql.functions import col

from stillshelf.operators.auc import approx_auc, exact_auc
from tests.compare import assert_rows_equal, pairwise_auc, collect_rows

SCHEMA = "run string, score double, hit boolean"


@pytest.fixture(scope="module")
def runs() -> dict[str | None, list[tuple]]:
    rng = random.Random(5)
    extremes = [
        -math.inf,
        -1e300,
        -1.0,
        -5e-324,
        -0.0,
        0.0,
        5e-324,
        sys.float_info.max,
        math.inf,
    ]
    score_fns = {
        "spread": lambda p: p,
        "coarse": lambda p: round(p, 1),
        "near zero": lambda p: 10 ** (-300 * (1 - p) - 5),
        "adjacent doubles": lambda p: 0.5 + int(p * 100) * 2.0**-53,
        "extreme": lambda p: extremes[int(p * len(extremes))],
        None: lambda p: p * 2000 - 1000,
    }
    probabilities = [rng.random() for _ in range(400)]
    samples_by_run = {
        name: [(score_fn(p), rng.random() < p) for p in probabilities]
        for name, score_fn in score_fns.items()
    }
    return samples_by_run | {"one class": [(0.1, True), (0.2, True)]}


def make_scores_df(table, runs):
    return table(SCHEMA, [(name, *row) for name, rows in runs.items() for row in rows])


def test_exact_auc_counts_ties_as_half_and_null_scores_separately(table):
    rows = [(0.1, False), (0.4, False), (0.4, True), (0.8, True), (None, True)]
    result_df = exact_auc(
        make_scores_df(table, {"a": rows}), ["run"], col("score"), col("hit")
    )
    assert_rows_equal(result_df, [("a", 2, 2, 1, 0.425, 0.875)])


def test_exact_auc_matches_pairwise_reference_across_double_range(table, runs):
    result_df = exact_auc(
        make_scores_df(table, runs), ["run"], col("score"), col("hit")
    )
    expected = [(name, pairwise_auc(*zip(*rows))) for name, rows in runs.items()]
    assert_rows_equal(result_df.select("run", "auc"), expected, tolerance=1e-12)


def test_approx_auc_is_within_tolerance_when_scores_fall_in_one_bin(table, runs):
    rows = collect_rows(
        approx_auc(make_scores_df(table, runs), ["run"], col("score"), col("hit"))
    )
    assert len(rows) == len(runs)
    for name, positives, negatives, auc in rows:
        scores, labels = zip(*runs[name])
        assert (positives, negatives) == (labels.count(True), labels.count(False))
        expected = pairwise_auc(scores, labels)
        assert auc == (None if expected is None else pytest.approx(expected, rel=0.005))
