"""ROC AUC per group: the fraction of positive-negative pairs that the score ranks correctly.

This avoids both enumerating pairs and sorting a whole group. Each score bucket (``band``) is
summarised by its positive count, its negative count and ``points``, twice its Mann-Whitney U
statistic: 2 per correctly ranked pair and 1 per tie. Adjacent buckets are merged into wider ones,
and two merges leave one bucket per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    log,
    rint,
    signum,
    try_divide,
    when,
)

from stillshelf.operators.joins import broadcast_if_small, join_null_safe
from stillshelf.sources.scratch import materialize

# Upper bound on abs(ln(abs(x))) for any finite, non-zero double x.
_LOG_RANGE = 746.0
# Scores in a bucket are within 0.02% of each other, which gives at most a few million buckets.
_BUCKETS_PER_LOG_UNIT = 4096.0


def _pairs(left_count: Column, right_count: Column) -> Column:
    """Multiply two counts as decimals, because a bigint would overflow at a few billion rows."""
    return left_count.cast("decimal(18, 0)") * right_count.cast("decimal(18, 0)")


def _score_bucket(score: Column) -> Column:
    """Map a score to a non-decreasing bigint bucket, log-scaled to keep resolution near 0."""
    magnitude = least(log(F.abs(score)), lit(_LOG_RANGE)) + _LOG_RANGE
    return floor(signum(score) * magnitude * _BUCKETS_PER_LOG_UNIT)


def _merge_buckets(
    buckets_df: DataFrame, group_cols: Sequence[str], merge_key: Column
) -> DataFrame:
    """Merge buckets by ``merge_key``, summing columns and adding cross-bucket ``points``."""
    preceding_window = (
        Window.partitionBy(*group_cols, "wider")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding_window), lit(0))
    sum_cols = [
        name for name in buckets_df.columns if name not in (*group_cols, "band")
    ]
    return (
        buckets_df.withColumn("wider", merge_key)
        .withColumn(
            "points", col("points") + _pairs(col("positives"), negatives_below * 2)
        )
        .groupBy(*group_cols, "wider")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumnRenamed("wider", "band")
    )


def _normalise_u_statistic(points_col: str) -> Column:
    max_points = _pairs(col("positives"), col("negatives") * 2)
    return try_divide(col(points_col).cast("double"), max_points.cast("double"))


def exact_auc(
    df: DataFrame, group_cols: Sequence[str], score: Column, positive: Column
) -> DataFrame:
    """Compute the exact ROC AUC per group.

    Returns ``positives``, ``negatives``, ``unscored``, ``mean_score`` and ``auc``. Rows with a null
    score count only as ``unscored``, and ``auc`` is null if there is no positive-negative pair.
    Equal scores are aggregated before the first shuffle, and a window partition holds only one
    bucket's distinct scores.
    """
    bucket = col("band")
    is_positive = col("is_positive")
    buckets_df = (
        df.select(*group_cols, score.alias("band"), positive.alias("is_positive"))
        .groupBy(*group_cols, "band")
        .agg(
            count_if(bucket.isNotNull() & is_positive).alias("positives"),
            count_if(bucket.isNotNull() & ~is_positive).alias("negatives"),
            count_if(bucket.isNull()).alias("unscored"),
            (bucket * count("*")).alias("score_sum"),
        )
        .withColumn("points", _pairs(col("positives"), col("negatives")))
    )
    for merge_key in (_score_bucket(bucket), lit(0)):
        buckets_df = _merge_buckets(buckets_df, group_cols, merge_key)
    return buckets_df.select(
        *group_cols,
        "positives",
        "negatives",
        "unscored",
        try_divide("score_sum", col("positives") + col("negatives")).alias(
            "mean_score"
        ),
        _normalise_u_statistic("points").alias("auc"),
    )


def approx_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    score: Column,
    positive: Column,
    tolerance: float = 0.005,
    bins: int = 4096,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` per group, within a relative ``tolerance``.

    Scores must not be null. They are aggregated into ``bins`` bins per unit to keep the shuffle
    small. Only pairs within a bin of unequal scores can be miscounted, which bounds the error.
    Groups whose error bound exceeds the tolerance fall back to ``exact_auc``.
    """
    output_cols = [*group_cols, "positives", "negatives", "auc"]
    pairs_in_bin = _pairs(col("positives"), col("negatives"))
    bins_df = (
        df.groupBy(*group_cols, rint(score * bins).alias("band"))
        .agg(
            count_if(positive).alias("positives"),
            count_if(~positive).alias("negatives"),
            (F.min(score) < F.max(score)).alias("mixed"),
        )
        .withColumns(
            {
                "points": pairs_in_bin,
                "doubt": when(col("mixed"), pairs_in_bin).otherwise(0),
            }
        )
        .drop("mixed")
    )
    approx_df = materialize(
        _merge_buckets(bins_df, group_cols, lit(0))
        .withColumns(
            {
                "auc": _normalise_u_statistic("points"),
                "error": _normalise_u_statistic("doubt"),
            }
        )
        .select(*output_cols, "error")
    )
    auc, error = col("auc"), col("error")
    within_tolerance = auc.isNull() | (error <= (auc - error) * tolerance)
    accepted_df = approx_df.filter(within_tolerance).select(*output_cols)
    fallback_groups = approx_df.filter(~within_tolerance).select(*group_cols)
    if fallback_groups.isEmpty():
        return accepted_df
    if group_cols:
        df = join_null_safe(
            df, broadcast_if_small(fallback_groups), group_cols, "left_semi"
        )
    return accepted_df.unionByName(
        exact_auc(df, group_cols, score, positive).select(*output_cols)
    )
