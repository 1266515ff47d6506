"""Monitoring reports for the deployed scores and cutoffs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, when

from stillshelf.functions.dates import week_start
from stillshelf.functions.numeric import nan_to_null
from stillshelf.functions.scores import precision_recall_f1
from stillshelf.operators.auc import exact_auc
from stillshelf.operators.joins import broadcast_if_small
from stillshelf.operators.thresholds import shrink_to_mean
from stillshelf.plans.cutoffs import STORE_SEGMENT, to_published_schema, segment_cutoffs
from stillshelf.plans.matching import DEFAULT_JOB_DATE, SEGMENTS, read_matches
from stillshelf.plans.publishing import read_current_cutoffs
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.scratch import materialize

NORMAL_BAND = (0.2, 0.8)
EXTREME_BAND = (0.15, 0.85)


def store_auc(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_JOB_DATE
) -> DataFrame:
    """Compute the AUC for staff action per store and segment; near 0.5, no cutoff is effective."""
    matches = read_matches(spark, data_dir, as_of)
    return exact_auc(matches, STORE_SEGMENT, col("raw_score"), col("action")).drop(
        "mean_score"
    )


def weekly_score_drift(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_JOB_DATE
) -> DataFrame:
    """Compute the weekly chain-wide action rate, mean score and AUC to detect model drift."""
    week = week_start(col("run_date"))
    matches = read_matches(spark, data_dir, as_of).withColumn("week_start", week)
    weekly_auc = exact_auc(
        matches, ["segment", "week_start"], col("raw_score"), col("action")
    )
    n_rows = col("positives") + col("negatives")
    return weekly_auc.filter(n_rows > 0).select(
        "segment",
        "week_start",
        n_rows.alias("n_rows"),
        (col("positives") / n_rows).alias("action_rate"),
        "mean_score",
        "auc",
    )


def backtest(matches: DataFrame, holdout_start: date) -> DataFrame:
    """Fit raw and shrunk cutoffs on stored matches before ``holdout_start``; evaluate on the rest."""
    is_holdout = col("run_date") >= holdout_start
    train_cutoffs = materialize(
        to_published_schema(segment_cutoffs(matches.filter(~is_holdout)))
    )
    variants = train_cutoffs.select(
        "club_nbr",
        *(
            col(f"{segment}_club_thresh").alias(f"{variant}_{segment}")
            for variant in ("raw", "shrunk")
            for segment in SEGMENTS
        ),
    )
    cutoffs = shrink_to_mean(variants, [f"shrunk_{segment}" for segment in SEGMENTS])

    def select_cutoff(variant: str) -> Column:
        choices = (when(col("segment") == s, col(f"{variant}_{s}")) for s in SEGMENTS)
        return coalesce(*choices).alias(variant)

    flagged = col("raw_score") >= col("cutoff")
    action = col("action")
    return (
        matches.filter(is_holdout)
        .join(broadcast_if_small(cutoffs), "club_nbr")
        .select(
            "segment",
            "raw_score",
            "action",
            select_cutoff("raw"),
            select_cutoff("shrunk"),
        )
        .filter(isnotnull("raw") & isnotnull("shrunk"))
        .unpivot(
            ["segment", "raw_score", "action"], ["raw", "shrunk"], "variant", "cutoff"
        )
        .groupBy("segment", "variant")
        .agg(
            count("*").alias("n_rows"),
            count_if(flagged).alias("flagged"),
            count_if(action).alias("positives"),
            count_if(flagged & action).alias("true_positives"),
        )
        .withColumns(precision_recall_f1("true_positives", "flagged", "positives"))
    )


def cutoff_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_JOB_DATE,
    late_days: int = 14,
) -> DataFrame:
    """Compare raw and shrunk cutoffs, holding out the last ``late_days`` days of the list window."""
    required_columns = [*STORE_SEGMENT, "run_date", "raw_score", "action"]
    matches = materialize(
        read_matches(spark, data_dir, as_of).select(*required_columns)
    )
    return backtest(matches, as_of - timedelta(days=late_days + 1))


def threshold_band_audit(
    spark: SparkSession,
    data_dir: str,
    usual: tuple[float, float] = NORMAL_BAND,
    extreme: tuple[float, float] = EXTREME_BAND,
    results_dir: str | None = None,
) -> DataFrame:
    """Return the stores whose nosales cutoff is outside the ``usual`` band, with their total count.

    Use ``publishing.store_cutoffs`` to inspect both cutoffs for a single store.
    """
    cutoff = col("nosales_club_thresh")
    outliers = read_current_cutoffs(Outputs(spark, results_dir), data_dir).filter(
        ~cutoff.between(*usual)
    )
    return outliers.select(
        "club_nbr",
        cutoff,
        (~cutoff.between(*extreme)).alias("extreme"),
        outliers.agg(count("*")).scalar().alias("outside_count"),
    )


def threshold_reconcile(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_JOB_DATE - timedelta(weeks=1),
    tolerance: float = 0.3,
    results_dir: str | None = None,
) -> DataFrame:
    """Compare the published nosales cutoffs with the legacy system's cutoffs for ``day``."""
    history = read_input(spark, data_dir, "threshold_history")
    published = read_current_cutoffs(Outputs(spark, results_dir), data_dir)
    delta = nan_to_null(F.abs(col("nosales_club_thresh") - col("nosales")))
    compared = (
        history.filter(col("update_ts").contains(day.isoformat()))
        .join(broadcast_if_small(published), "club_nbr")
        .select(
            "club_nbr",
            "update_ts",
            "nosales_club_thresh",
            "nosales",
            delta.alias("delta_nosales"),
            (delta > tolerance).eqNullSafe(True).alias("differs"),
        )
    )
    return compared.withColumn(
        "differs_count", compared.agg(count_if(col("differs"))).scalar()
    )
