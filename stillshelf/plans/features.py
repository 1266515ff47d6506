"""Build the feature table (clean training rows plus 45 prior outcome rates) and rate snapshots."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from stillshelf.concurrency import run_concurrently
from stillshelf.functions.notes import normalize_legacy_note
from stillshelf.functions.text import clean_description
from stillshelf.operators import rates as rate_ops
from stillshelf.operators.dedup import asc_nulls_last, first_per_key
from stillshelf.operators.rates import RATE_FEATURES, RATES, key_columns
from stillshelf.outcomes import RATE_CLASSES
from stillshelf.plans.matching import is_cancelled, is_displayed
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import TRAINING_ROWS
from stillshelf.sources.scratch import materialize, scratch_scope
from stillshelf.sources.tables import CsvTable, StagedWrite, Table

HISTORY_DAYS = 182
ROW_KEY = ("club_nbr", "old_nbr", "run_date")
SNAPSHOTS_TABLE = "rate_snapshots"


def is_trainable() -> Column:
    """Whether a row is a displayed no-sales item with a non-negative on-hand quantity."""
    return ~is_cancelled() & is_displayed() & (col("oh_qty") >= 0)


def filter_trailing_days(rows: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Keep the rows in the trailing ``days``-day window ending at the latest ``run_date``."""
    return rows.filter(
        col("run_date") > rows.agg(date_sub(F.max("run_date"), days)).scalar()
    )


def answer_sort_order() -> list[Column]:
    """Return the deduplication order: lowest ``item_nbr``, then earliest answer.

    The remaining columns break ties deterministically.
    """
    sort_keys = ("item_nbr", "event_ts", "log_id")
    tiebreakers = [
        name for name in TRAINING_ROWS.fieldNames() if name not in ROW_KEY + sort_keys
    ]
    return asc_nulls_last(*sort_keys, *tiebreakers)


def deduplicate_answers(rows: DataFrame) -> DataFrame:
    """Keep one row per store, item and day."""
    return first_per_key(rows, ROW_KEY, answer_sort_order())


def clean_rows(rows: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Filter to recent trainable rows, deduplicate them, and normalize notes and descriptions."""
    return deduplicate_answers(
        filter_trailing_days(rows.filter(is_trainable()), days)
    ).withColumns(
        {
            "event_note": normalize_legacy_note(col("event_note")),
            "item_desc": clean_description(col("item_desc")),
        }
    )


def with_rate_features(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the 45 rate features and fill missing numeric values with 0, as the models expect."""
    enriched = rate_ops.attach_rates(rows, rates, same_day=True, missing=0.0)
    return enriched.fillna(0, subset=rows.columns)


def stage_snapshots(rates: DataFrame, snapshot_path: str) -> list[StagedWrite]:
    """Stage a lookup table of the latest rates per level, plus a CSV copy in ``<path>_csv``.

    All nine levels are committed atomically, so scoring never sees a mix of old and new levels.
    """
    spark = rates.sparkSession
    latest = rate_ops.latest_rates(rates).select(
        "level",
        rate_ops.level_key().alias("level_key"),
        *key_columns(),
        "run_date",
        *RATES,
    )
    tables = [
        CsvTable(spark, f"{snapshot_path.rstrip('/')}_csv", latest.schema, per="level"),
        Table(spark, snapshot_path, per="level"),
    ]
    with scratch_scope():
        rebalanced = materialize(latest).hint("rebalance", "level")
        return run_concurrently(
            spark, *(partial(table.stage, rebalanced) for table in tables)
        )


def write_snapshots(rates: DataFrame, snapshot_path: str) -> DataFrame:
    """Overwrite the snapshots with the latest of the materialized ``rates`` and read them back."""
    for commit in stage_snapshots(rates, snapshot_path):
        commit()
    return Table(rates.sparkSession, snapshot_path).read()


def join_snapshots(rows: DataFrame, snapshot_path: str) -> DataFrame:
    """Join the 45 snapshot rates to new list rows; unmatched keys get nulls.

    A streaming query uses its own copy, so training can overwrite the snapshots while it runs.
    """
    snapshots = Table(rows.sparkSession, snapshot_path).read()
    if rows.isStreaming:
        snapshots = materialize(snapshots, per="level")
    return rate_ops.attach_rates(rows, snapshots, same_day=False)


def clean_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 182 days of trainable rows, one per store, item and day."""
    return clean_rows(read_input(spark, data_dir, "training_rows"))


def daily_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each logged outcome per key and day, for all nine aggregation levels."""
    return rate_ops.daily_counts(clean_training_rows(spark, data_dir)).select(
        "level",
        rate_ops.level_key().alias("level_key"),
        "run_date",
        "n_logged",
        *(f"n_{slug}" for slug in RATE_CLASSES),
    )


def prior_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outcome's share of answers from strictly earlier days, per level, key and day."""
    return rate_ops.prior_rates(clean_training_rows(spark, data_dir)).select(
        "level",
        rate_ops.level_key().alias("level_key"),
        "run_date",
        "prior_count",
        *RATES,
    )


def rate_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each level's latest rates for scoring new lists, and read all nine levels back."""
    rates = materialize(rate_ops.prior_rates(clean_training_rows(spark, data_dir)))
    return write_snapshots(
        rates, Outputs(spark, output_dir).path(SNAPSHOTS_TABLE)
    ).drop(*key_columns())


def snapshot_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the snapshots, then look up the 45 stored rates for every candidate item."""
    outputs = Outputs(spark, output_dir)
    rate_snapshots(spark, data_dir, outputs.root)
    candidates = read_input(spark, data_dir, "candidate_items")
    enriched = join_snapshots(candidates, outputs.path(SNAPSHOTS_TABLE))
    return enriched.select("candidate_id", *RATE_FEATURES)


def feature_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table for training and the rate snapshots for scoring."""
    outputs = Outputs(spark, output_dir)
    rows = materialize(clean_training_rows(spark, data_dir))
    rates = rate_ops.stored_rates(rows)
    features, _ = run_concurrently(
        spark,
        lambda: outputs.table("features").replace(with_rate_features(rows, rates)),
        lambda: write_snapshots(rates, outputs.path(SNAPSHOTS_TABLE)),
    )
    return features
