"""Evaluate each model version on its holdout set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from stillshelf.functions.notes import is_stock_action
from stillshelf.functions.scores import action_score, predicted_note, rank_score
from stillshelf.operators.auc import exact_auc
from stillshelf.operators.classification import classification_report, confusion_counts
from stillshelf.outcomes import NOTES
from stillshelf.plans.features import ROW_KEY
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import METRICS


def auc_per_run(
    holdout_df: DataFrame, group_columns: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Compute the exact AUC of the ranking score per run, with stock corrections as positives."""
    auc_df = exact_auc(
        holdout_df, group_columns, rank_score(), is_stock_action(col("event_note"))
    )
    return auc_df.select(*group_columns, "positives", "negatives", "auc")


def action_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout row's ranking score, cutoff score, predicted class and binary label."""
    return read_input(spark, data_dir, "holdout_scores").select(
        "run_id",
        *ROW_KEY,
        rank_score().alias("rank"),
        action_score().alias("raw_score"),
        predicted_note().alias("predicted"),
        is_stock_action(col("event_note")).cast("int").alias("act_bool"),
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's exact AUC, the metric used for quality gating and promotion."""
    return auc_per_run(read_input(spark, data_dir, "holdout_scores"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout rows by model version, actual class and predicted class."""
    holdout_df = read_input(spark, data_dir, "holdout_scores")
    return confusion_counts(holdout_df, ["run_id"], col("event_note"), predicted_note())


def metrics_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``metrics`` table with each model version's classification report."""
    report_df = classification_report(confusion_matrix(spark, data_dir), ["run_id"])
    return Outputs(spark, output_dir).table("metrics").replace(report_df.to(METRICS))


def probability_calibration(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute the observed outcome rate per model version, class and predicted probability bin.

    Undersampling and class weights distort probabilities. ``calibration_error`` (expected
    calibration error) and ``brier`` (Brier score) summarize the distortion over all bins of a class.
    """
    label = col("event_note")
    p = col("p")
    outcome = col("outcome")
    class_predictions = [
        struct(
            lit(slug).alias("class_slug"),
            coalesce(f"p_{slug}", lit(0.0)).alias("p"),
            (label == text).cast("int").alias("outcome"),
        )
        for slug, text in NOTES.items()
    ]
    bin_index = floor(least(greatest(p * bins, lit(0)), lit(bins - 1))).cast("int")
    class_window = Window.partitionBy("run_id", "class_slug")

    def weighted_mean(metric: Column) -> Column:
        return F.sum(metric * col("n_rows")).over(class_window) / F.sum("n_rows").over(
            class_window
        )

    absolute_error = F.abs(col("mean_probability") - col("observed_rate"))
    return (
        read_input(spark, data_dir, "holdout_scores")
        .filter(label.isNotNull())
        .select("run_id", inline(array(*class_predictions)))
        .groupBy("run_id", "class_slug", bin_index.alias("bin"))
        .agg(
            count("*").alias("n_rows"),
            avg(p).alias("mean_probability"),
            avg(outcome).alias("observed_rate"),
            avg((p - outcome) ** 2).alias("squared_error"),
        )
        .withColumn("calibration_error", weighted_mean(absolute_error))
        .withColumn("brier", weighted_mean(col("squared_error")))
        .drop("squared_error")
    )
