"""Refresh the published cutoffs for a new model and apply them to build store worklists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_sub,
    desc_nulls_last,
    min_by,
    struct,
    when,
)

from stillshelf.concurrency import run_concurrently
from stillshelf.functions.notes import is_action
from stillshelf.functions.scores import action_score
from stillshelf.operators.joins import broadcast_if_small
from stillshelf.operators.ordering import number_rows
from stillshelf.operators.thresholds import best_cutoffs
from stillshelf.plans.matching import deduplicate_listings, is_cancelled, is_special
from stillshelf.plans.promotion import read_current_registry
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.scratch import materialize

RECENT_DAYS = 7


def compute_recent_cutoffs(
    scored: DataFrame, per: Sequence[str] = (), days: int = RECENT_DAYS
) -> DataFrame:
    """Compute each store's best-F1 action score cutoff, grouped by any model keys in ``per``.

    Only uses rows with a ``central_dt`` on or after the model's latest ``run_date`` minus ``days``.
    """
    start_date = date_sub(F.max("run_date"), days).alias("since")
    if per:
        start_dates = broadcast_if_small(
            materialize(scored.groupBy(*per).agg(start_date))
        )
        with_start_date = scored.join(start_dates, list(per))
    else:
        with_start_date = scored.withColumn("since", scored.agg(start_date).scalar())
    recent = with_start_date.filter(col("central_dt") >= col("since")).withColumns(
        {"raw_score": action_score(), "action": is_action(col("event_note"))}
    )
    return best_cutoffs(recent, [*per, "club_nbr"]).select(
        *per, "club_nbr", "n_rows", col("club_thresh").alias("nosales_club_thresh")
    )


def replace_nosales_cutoffs(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace each published store's nosales cutoff with the one in ``fresh``, or null if missing.

    Old cutoffs are on the old model's score scale, so they are never used as a fallback.
    """
    cancelled_cutoffs = published.select("club_nbr", "cancelled_club_thresh")
    return cancelled_cutoffs.join(
        fresh.select("club_nbr", "nosales_club_thresh"), "club_nbr", "left"
    )


def read_current_cutoffs(outputs: Outputs, data_dir: str) -> DataFrame:
    """Read the published cutoffs CSV, falling back to the input table if there is none."""
    if outputs.published_cutoffs.exists():
        return outputs.published_cutoffs.read()
    return read_input(outputs.spark, data_dir, "published_cutoffs")


def refresh_published_cutoffs(
    cutoffs: DataFrame, scored: DataFrame, outputs: Outputs
) -> DataFrame:
    """Publish ``cutoffs`` with nosales cutoffs from one model's scores, and read the table back."""
    refreshed = replace_nosales_cutoffs(cutoffs, compute_recent_cutoffs(scored))
    return outputs.published_cutoffs.replace(refreshed).select(*refreshed.columns)


def applicable_cutoff() -> Column:
    """Return the store's cancelled cutoff for cancelled items and its nosales cutoff otherwise."""
    cancelled = col("cancelled_club_thresh")
    nosales = col("nosales_club_thresh")
    return when(is_cancelled(), cancelled).otherwise(nosales)


def rank_worklists(scored_items: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Rank special items and items that meet their store's cutoff by score, per store and day."""
    cutoff = applicable_cutoff()
    listed = (
        deduplicate_listings(scored_items)
        .join(broadcast_if_small(cutoffs), "club_nbr", "left")
        .filter(is_special() | (col("raw_score") >= cutoff))
        .select("run_date", "club_nbr", "old_nbr", "raw_score", cutoff.alias("cutoff"))
    )
    order = [desc_nulls_last("raw_score"), asc_nulls_last("old_nbr")]
    return number_rows(
        listed, order, "position", within=["run_date", "club_nbr"]
    ).select(
        "run_date",
        "club_nbr",
        col("position").cast("int"),
        "old_nbr",
        "raw_score",
        "cutoff",
    )


def recent_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best-F1 cutoff per model version and store over its last week of holdout rows."""
    return compute_recent_cutoffs(
        read_input(spark, data_dir, "holdout_scores"), per=["run_id"]
    )


def threshold_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the published nosales cutoffs from the latest model that has holdout scores."""
    outputs = Outputs(spark, output_dir)
    holdout = read_input(spark, data_dir, "holdout_scores")
    if not outputs.published_cutoffs.exists():
        outputs.published_cutoffs.replace(
            read_input(spark, data_dir, "published_cutoffs")
        )
    (run_id,) = (
        read_current_registry(outputs, data_dir)
        .join(holdout.select("run_id").distinct(), "run_id", "left_semi")
        .agg(min_by("run_id", struct(-col("version").cast("bigint"), "name", "run_id")))
        .first()
    )
    scored = holdout.filter(col("run_id") == run_id)
    return refresh_published_cutoffs(outputs.published_cutoffs.read(), scored, outputs)


def store_cutoffs(
    spark: SparkSession, data_dir: str, output_dir: str | None, club_nbr: int
) -> DataFrame:
    """Return the current cutoffs for one store."""
    published = read_current_cutoffs(Outputs(spark, output_dir), data_dir)
    return published.filter(col("club_nbr") == club_nbr)


def daily_worklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each store's daily ranked list to ``worklists`` and return the partitions written.

    Every ``run_date`` in the input overwrites its partition, even if no items qualify any more.
    """
    outputs = Outputs(spark, output_dir)
    scored_items = read_input(spark, data_dir, "scored_items")
    worklists, run_dates = run_concurrently(
        spark,
        lambda: rank_worklists(scored_items, read_current_cutoffs(outputs, data_dir)),
        lambda: [
            row.run_date for row in scored_items.select("run_date").distinct().collect()
        ],
    )
    table = outputs.sliced("worklists", "run_date")
    table.replace_slices(worklists, covers=run_dates)
    return table.read(run_dates)
