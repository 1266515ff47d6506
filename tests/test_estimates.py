"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from stillshelf.operators.rates import LEVELS
from stillshelf.plans import estimates
from stillshelf.plans.cutoffs_sql import THRESHOLD_SWEEP
from stillshelf.plans.evaluation_sql import ROC_AUC
from stillshelf.plans.matching_sql import LISTS
from tests.compare import assert_rows_equal, collect_rows, run_sql


def test_auc(spark, either_data):
    _, exact_rows = run_sql(ROC_AUC, either_data)
    assert_rows_equal(
        estimates.approx_roc_auc(spark, either_data), exact_rows, tolerance=0.005
    )


def test_store_cutoffs(spark, either_data):
    max_f1_sql = (
        f"SELECT segment, club_nbr, max(f1) FROM ({THRESHOLD_SWEEP}) GROUP BY ALL"
    )
    _, exact_rows = run_sql(max_f1_sql, either_data)
    cutoffs_df = estimates.approx_store_cutoffs(spark, either_data)
    approx_rows = collect_rows(cutoffs_df.select("segment", "club_nbr", "f1"))
    for approx, exact in zip(sorted(approx_rows), sorted(exact_rows), strict=True):
        assert approx[:2] == exact[:2] and approx[2] >= exact[2] - 0.01


def test_score_quantiles(spark, either_data):
    _, groups = run_sql(
        f"""SELECT CASE WHEN report_type = 'C' THEN 'cancelled' ELSE 'nosales' END, club_nbr,
                   list(raw_score ORDER BY raw_score)
            FROM ({LISTS}) WHERE raw_score IS NOT NULL GROUP BY ALL""",
        either_data,
    )
    approx_rows = collect_rows(estimates.approx_score_quantiles(spark, either_data))
    for row, (segment, store, scores) in zip(
        sorted(approx_rows), sorted(groups), strict=True
    ):
        n, values = len(scores), list(row[3:])
        assert row[:3] == (segment, store, n) and values == sorted(values)
        for quantile, value in zip(estimates.QUANTILES.values(), values):
            ranks = range(
                bisect_left(scores, value) + 1, bisect_right(scores, value) + 1
            )
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def test_level_sizes(spark, either_data):
    approx_rows = collect_rows(estimates.approx_level_sizes(spark, either_data))
    sizes_by_level = {level: sizes for level, *sizes in approx_rows}
    assert sizes_by_level.keys() == LEVELS.keys()
    for level, columns in LEVELS.items():
        key = " || '|' || ".join(f"{name}::VARCHAR" for name in columns)
        counts_sql = (
            f"count({key}), count(DISTINCT {key}), count(DISTINCT {key} || run_date)"
        )
        _, [(row_count, *distinct_counts)] = run_sql(
            f"SELECT {counts_sql} FROM training_rows", either_data
        )
        assert sizes_by_level[level][0] == row_count
        assert sizes_by_level[level][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
