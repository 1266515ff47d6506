"""Confusion matrix counts and the classification report derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from stillshelf.functions.scores import precision_recall_f1

_METRICS = ("precision", "recall", "f1_score")


def confusion_counts(
    df: DataFrame, group_cols: Sequence[str], actual: Column, predicted: Column
) -> DataFrame:
    """Count ``n_rows`` per group, ``actual`` and ``predicted`` label, skipping unlabelled rows."""
    return (
        df.filter(actual.isNotNull())
        .groupBy(*group_cols, actual.alias("actual"), predicted.alias("predicted"))
        .agg(count("*").alias("n_rows"))
    )


def _counts_per_label(confusion_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    label = col("index")
    is_actual = label == col("actual")
    is_predicted = label == col("predicted")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    return (
        confusion_df.withColumn(
            "index", explode(array_distinct(array("actual", "predicted")))
        )
        .groupBy(*group_cols, "index")
        .agg(
            count_where(is_actual).cast("double").alias("support"),
            count_where(is_predicted).alias("claimed"),
            count_where(is_actual & is_predicted).alias("correct"),
        )
        .withColumns(precision_recall_f1("correct", "claimed", "support"))
        .withColumnRenamed("f1", "f1_score")
    )


def _report_row(index: str, metrics: Sequence[Column], support: Column) -> Column:
    metric_cols = [value.alias(name) for name, value in zip(_METRICS, metrics)]
    return struct(lit(index).alias("index"), *metric_cols, support.alias("support"))


def classification_report(
    confusion_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return, per group, a row per label plus ``accuracy``, ``macro avg`` and ``weighted avg``.

    Each row has ``index``, ``precision``, ``recall``, ``f1_score`` and ``support``. The accuracy
    row repeats the same value in all four numeric columns.
    """
    per_label_df = _counts_per_label(confusion_df, group_cols)
    total_support = F.sum("support")
    accuracy = F.sum("correct") / total_support
    weighted_avgs = [
        F.sum(col(name) * col("support")) / total_support for name in _METRICS
    ]
    summary_rows = array(
        _report_row("accuracy", [accuracy] * len(_METRICS), accuracy),
        _report_row("macro avg", [avg(name) for name in _METRICS], total_support),
        _report_row("weighted avg", weighted_avgs, total_support),
    )
    return per_label_df.select(*group_cols, "index", *_METRICS, "support").unionByName(
        per_label_df.groupBy(*group_cols)
        .agg(summary_rows.alias("lines"))
        .select(*group_cols, inline("lines"))
    )
