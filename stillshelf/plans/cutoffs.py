"""Weekly cutoff job: use staff actions to calibrate the score at which an item is worth checking."""

from datetime import date, datetime, time, timedelta
from functools import partial, reduce
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from stillshelf.concurrency import run_concurrently
from stillshelf.functions.dates import CHAIN_TIME_ZONE
from stillshelf.operators.gathering import gather_by
from stillshelf.operators.thresholds import best_cutoffs, shrink_to_mean, sweep_cutoffs
from stillshelf.plans import matching
from stillshelf.plans.matching import (
    DEFAULT_JOB_DATE,
    SEGMENTS,
    match_answers,
    read_matches,
)
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import PUBLISHED_CUTOFFS
from stillshelf.sources.scratch import materialize

STORE_SEGMENT = ("segment", "club_nbr")
_CUTOFF_RESULT_COLUMNS = ("club_thresh", "precision", "recall")


def scheduled_time(as_of: date) -> datetime:
    """Return the job's scheduled run time on ``as_of``: 14:00 in the chain's time zone."""
    return datetime.combine(as_of, time(14), ZoneInfo(CHAIN_TIME_ZONE))


def weekly_dates(first: date, last: date) -> list[date]:
    """Return the dates at seven-day intervals from ``first`` through ``last``."""
    if last < first:
        raise ValueError(f"the last date, {last}, is before the first, {first}")
    return [
        first + timedelta(days=days) for days in range(0, (last - first).days + 1, 7)
    ]


def segment_cutoffs(matches: DataFrame) -> DataFrame:
    """Return the best-F1 cutoff, with its precision and recall, per segment and store."""
    return best_cutoffs(matches, STORE_SEGMENT).select(
        *STORE_SEGMENT, *_CUTOFF_RESULT_COLUMNS
    )


def pivot_segments(cutoffs: DataFrame) -> DataFrame:
    """Pivot segments into prefixed columns, with one row per store that has a nosales row."""
    pivot_cols = [
        F.max(when(col("segment") == segment, col(name))).alias(f"{segment}_{name}")
        for segment in SEGMENTS
        for name in _CUTOFF_RESULT_COLUMNS
    ]
    has_nosales = bool_or(col("segment") == "nosales").alias("has_nosales")
    pivoted_df = cutoffs.groupBy("club_nbr").agg(has_nosales, *pivot_cols)
    return pivoted_df.filter("has_nosales").drop("has_nosales")


def to_published_schema(cutoffs: DataFrame) -> DataFrame:
    """Convert the raw per-segment cutoffs to the schema of the published table."""
    return pivot_segments(cutoffs).select(*PUBLISHED_CUTOFFS.fieldNames())


def shrunk(cutoffs: DataFrame) -> DataFrame:
    """Shrink each store's two cutoffs halfway toward the chain mean to reduce small-sample noise."""
    return shrink_to_mean(
        pivot_segments(cutoffs), [f"{segment}_club_thresh" for segment in SEGMENTS]
    )


def _write_shrunk_cutoffs(
    cutoffs: DataFrame, outputs: Outputs, job_time: datetime
) -> DataFrame:
    shrunk_df = shrunk(cutoffs).withColumn("update_ts", lit(job_time))
    return outputs.csv("shrunk_cutoffs", shrunk_df.schema).replace(shrunk_df)


def calibrate_cutoffs(
    log: DataFrame, data_dir: str, outputs: Outputs, as_of: date
) -> DataFrame:
    """Run and write every step of the cutoff job except publishing; return the table to publish."""
    spark = outputs.spark
    answers, listings = run_concurrently(
        spark,
        lambda: outputs.table("clean_log").replace(
            matching.clean_log_by_store(log, as_of)
        ),
        partial(matching.clean_scored_items, spark, data_dir, outputs.root, as_of),
    )
    joined_df = match_answers(answers, listings, stored=True)
    matches = outputs.table("matches", per="segment").replace(joined_df)
    cutoffs = outputs.table("segment_cutoffs", per="segment").replace(
        segment_cutoffs(matches)
    )
    _write_shrunk_cutoffs(cutoffs, outputs, scheduled_time(as_of))
    return to_published_schema(cutoffs)


def threshold_sweep(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_JOB_DATE
) -> DataFrame:
    """Compute precision, recall and F1 at every candidate cutoff, per store and segment."""
    return sweep_cutoffs(read_matches(spark, data_dir, as_of), STORE_SEGMENT)


def best_f1_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_JOB_DATE,
) -> DataFrame:
    """Write the best cutoff, precision and recall per segment and store to ``segment_cutoffs``."""
    cutoffs = segment_cutoffs(read_matches(spark, data_dir, as_of))
    return (
        Outputs(spark, output_dir)
        .table("segment_cutoffs", per="segment")
        .replace(cutoffs)
    )


def shrunk_cutoffs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_JOB_DATE,
    job_time: datetime | None = None,
) -> DataFrame:
    """Write the shrunk cutoffs as CSV, timestamped with ``job_time`` (default: scheduled time)."""
    outputs = Outputs(spark, output_dir)
    cutoffs = best_f1_threshold(spark, data_dir, outputs.root, as_of)
    return _write_shrunk_cutoffs(cutoffs, outputs, job_time or scheduled_time(as_of))


def cutoff_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_JOB_DATE,
) -> DataFrame:
    """Publish each store's raw best-F1 cutoffs, and return the published table as read back.

    Publishing is the last step and a single atomic commit: a run that is interrupted, or that fails
    on a duplicate match key, leaves the existing table intact and is safe to rerun.
    """
    outputs = Outputs(spark, output_dir)
    cutoffs = calibrate_cutoffs(
        read_input(spark, data_dir, "action_log"), data_dir, outputs, as_of
    )
    return outputs.published_cutoffs.replace(cutoffs, as_of=as_of.isoformat())


def cutoff_backfill_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = DEFAULT_JOB_DATE - timedelta(weeks=4),
    last: date = DEFAULT_JOB_DATE,
    redo: bool = False,
) -> DataFrame:
    """Backfill ``cutoff_history`` with weekly cutoffs from ``first`` to ``last``, and return it.

    List cleaning is independent per day, so it runs once for all weeks. The log is cleaned within
    each week's own window. Every step is local to a store, so a week's steps share one shuffle.
    Weeks run concurrently and each commits its own partition; a rerun skips completed weeks unless
    ``redo`` is set.
    """
    history = Outputs(spark, output_dir).sliced("cutoff_history", "as_of_date")
    completed = set() if redo else history.slices()
    pending = [
        as_of for as_of in weekly_dates(first, last) if str(as_of) not in completed
    ]
    if not pending:
        return history.read()
    in_any_window = matching.in_log_window(pending[0], until=pending[-1])
    log = read_input(spark, data_dir, "action_log").filter(
        in_any_window & matching.is_answer()
    )
    lists = read_input(spark, data_dir, "scored_items")
    listings = materialize(matching.clean_lists(lists, pending[0], until=pending[-1]))
    store_groups = gather_by([log, listings], "club_nbr")

    def calibrate_group(
        as_of: date, group_log: DataFrame, group_listings: DataFrame
    ) -> DataFrame:
        window_listings = group_listings.filter(matching.in_list_window(as_of))
        matches = match_answers(matching.clean_log(group_log, as_of), window_listings)
        return to_published_schema(segment_cutoffs(matches))

    def backfill_week(as_of: date) -> None:
        group_cutoffs = (calibrate_group(as_of, *group) for group in store_groups)
        # Materialize before writing, because partitions are written one at a time.
        cutoffs = materialize(reduce(DataFrame.unionByName, group_cutoffs))
        partition_df = cutoffs.select(lit(as_of).alias("as_of_date"), "*")
        history.replace_slices(partition_df, covers=[as_of])

    run_concurrently(spark, *(partial(backfill_week, as_of) for as_of in pending))
    return history.read()
