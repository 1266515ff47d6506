"""Score cutoffs that maximise F1 per group.

Input rows have a nullable ``raw_score`` and a boolean ``action``. They are pre-aggregated by cutoff
before the shuffle, so for scores from 0 to 1 a window partition holds at most about 10,000 rows,
regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_last,
    isnotnull,
    lit,
    rint,
    struct,
    when,
)

from stillshelf.functions.numeric import divide_half_even, round_half_even
from stillshelf.functions.scores import precision_recall_f1

DECIMALS = 4


def _cutoff_windows(
    group_cols: Sequence[str], cutoff_col: str
) -> tuple[WindowSpec, WindowSpec]:
    """Return the running and full-partition windows, which share one sort by descending cutoff."""
    window = Window.partitionBy(*group_cols).orderBy(desc_nulls_last(cutoff_col))
    return (
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )


def _precision_recall_curve(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute metrics per threshold. Null scores yield a null threshold that flags no rows."""
    score = col("raw_score")
    action = col("action")
    threshold = col("threshold")
    # A score meets every lower threshold and no higher one; it fails its own if it was rounded up.
    fails_threshold = score.isNull() | (score < threshold)
    counts = (
        df.withColumn("threshold", round_half_even(score, DECIMALS))
        .groupBy(*group_cols, "threshold")
        .agg(
            F.count("*").alias("rows"),
            count_if(action).alias("actions"),
            count_if(fails_threshold).alias("missed_rows"),
            count_if(fails_threshold & action).alias("missed_actions"),
        )
    )
    running_window, full_window = _cutoff_windows(group_cols, "threshold")

    def count_at_or_above(name: str) -> Column:
        at_or_above = F.sum(name).over(running_window) - col(f"missed_{name}")
        return when(threshold.isNull(), 0).otherwise(at_or_above)

    return counts.select(
        *group_cols,
        "threshold",
        count_at_or_above("rows").alias("flagged"),
        count_at_or_above("actions").alias("true_positives"),
        F.sum("actions").over(full_window).alias("positives"),
        F.sum("rows").over(full_window).alias("n_rows"),
    ).withColumns(precision_recall_f1("true_positives", "flagged", "positives"))


def sweep_cutoffs(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 of ``raw_score >= threshold`` for each candidate.

    The candidates are the group's scores rounded to 4 decimals; scores are compared unrounded.
    """
    return (
        _precision_recall_curve(df, group_cols)
        .filter(isnotnull("threshold"))
        .drop("n_rows")
    )


def best_cutoffs(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's highest-F1 threshold as ``club_thresh``; ties go to the lowest.

    The result includes ``precision`` and ``recall`` rounded to 4 decimals, ``f1``, and the group's
    ``n_rows`` and ``positives``. A group without scores has a null cutoff.
    """
    result_cols = ["threshold", "precision", "recall", "n_rows", "positives"]
    sort_key = struct("f1", -col("threshold"), *result_cols)
    return (
        _precision_recall_curve(df, group_cols)
        .groupBy(*group_cols)
        .agg(F.max(sort_key).alias("best"))
        .select(
            *group_cols,
            col("best.threshold").alias("club_thresh"),
            round_half_even(col("best.precision"), DECIMALS).alias("precision"),
            round_half_even(col("best.recall"), DECIMALS).alias("recall"),
            "best.f1",
            "best.n_rows",
            "best.positives",
        )
    )


def approx_best_cutoffs(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the best 4-decimal ``club_thresh`` and its exact ``f1`` for each group with scores.

    A single histogram at that resolution bounds the work for any number of rows. A coarser one
    costs more than it saves, because bounding its error requires a second pass.
    """
    cutoffs = best_cutoffs(df, group_cols).filter(isnotnull("club_thresh"))
    return cutoffs.select(*group_cols, "n_rows", "positives", "club_thresh", "f1")


def shrink_to_mean(cutoffs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Shrink each cutoff halfway toward its column mean, preserving nulls.

    Sums use integer ten-thousandths, so rounding ties are exact and summation order is irrelevant.
    """
    scale = float(10**DECIMALS)
    scaled_cols = [
        rint(col(name) * scale).try_cast("decimal(18, 0)") for name in columns
    ]
    stats = cutoffs.agg(
        *(struct(F.sum(scaled), F.count(scaled)) for scaled in scaled_cols)
    ).first()
    shrunk_cols = {
        name: divide_half_even(scaled * count + total, lit(count * 2)) / scale
        for name, scaled, (total, count) in zip(columns, scaled_cols, stats)
        if count
    }
    return cutoffs.withColumns(shrunk_cols)
