"""Split the features by time and undersample the training rows for the stage-1 learners."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_sub,
    lit,
    try_divide,
    when,
)

from stillshelf.concurrency import run_concurrently
from stillshelf.functions.draws import DEFAULT_SEED, random_fold
from stillshelf.functions.notes import class_index
from stillshelf.operators import sampling
from stillshelf.operators.rates import stored_rates
from stillshelf.outcomes import NO_ACTION
from stillshelf.plans.features import (
    ROW_KEY,
    clean_rows,
    clean_training_rows,
    is_trainable,
    filter_trailing_days,
    with_rate_features,
)
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.scratch import materialize

log = logging.getLogger(__name__)

TEST_DAYS = 50
UNDERSAMPLING_FACTOR = 11


@dataclass(frozen=True)
class Splits:
    """The stored train, test and undersampled tables, plus the ``rates`` for scoring new rows."""

    train: DataFrame
    test: DataFrame
    undersampled: DataFrame
    rates: DataFrame | None = None


def is_train() -> Column:
    """Return whether a row belongs to the train split."""
    return col("split") == "train"


def _split_date(test_days: int) -> Column:
    return date_sub(F.max("run_date"), test_days)


def with_split(rows: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Add ``split``: test on or after the latest date minus ``test_days``, otherwise train."""
    is_test = col("run_date") >= rows.agg(_split_date(test_days)).scalar()
    return rows.withColumn("split", when(is_test, "test").otherwise("train"))


def count_clean_rows_per_day(training_rows: DataFrame) -> DataFrame:
    """Count the rows per day that remain after cleaning, deduplicating only the key columns."""
    keys = training_rows.filter(is_trainable()).select(*ROW_KEY).distinct()
    return keys.groupBy("run_date").count()


def summarize_split(days: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Compute the split date, train and test sizes and train percentage from daily row counts."""

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    return with_split(days, test_days).agg(
        _split_date(test_days).alias("split_date"),
        count_where(is_train()).alias("train_rows"),
        count_where(~is_train()).alias("test_rows"),
        try_divide(count_where(is_train()) * 100, F.sum("count")).alias(
            "train_percent"
        ),
    )


def with_sampled_flag(
    rows: DataFrame, key: Sequence[str] = ROW_KEY, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag train rows as ``sampled``, undersampling each store's no-action rows to one in 11."""
    is_majority = is_train() & (col("event_note") == NO_ACTION)
    flagged = sampling.mark_undersampled(
        rows, is_majority, ["club_nbr"], key, UNDERSAMPLING_FACTOR, seed
    )
    return flagged.withColumn("sampled", is_train() & col("sampled"))


def build_features_and_sample(
    rows: DataFrame, key: Sequence[str] = ROW_KEY, known_rates: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return features flagged with ``sampled``, and rates, for materialized rows with ``split``."""
    flagged, rates = run_concurrently(
        rows.sparkSession,
        lambda: with_sampled_flag(rows, key),
        lambda: stored_rates(rows) if known_rates is None else known_rates,
    )
    return with_rate_features(flagged, rates), rates


def write_splits(
    rows: DataFrame, outputs: Outputs, key: Sequence[str] = ROW_KEY, **notes: Any
) -> Splits:
    """Write rows with ``split`` and ``sampled`` columns as the train, test and undersampled tables.

    Train and test are partitions of ``split_rows``, so it also serves as the full feature table
    without a second copy. ``undersampled`` is written in random order.
    """
    split_rows = outputs.table("split_rows", per="split").replace(rows, **notes)
    sampled = split_rows.filter(is_train() & col("sampled"))
    outputs.table("undersampled").replace(sampling.in_random_order(sampled, key))
    return read_splits(outputs)


def read_splits(outputs: Outputs) -> Splits:
    """Read the previously written train, test and undersampled tables."""
    rows = outputs.table("split_rows").read()
    undersampled = outputs.table("undersampled").read()
    return Splits(rows.filter(is_train()), rows.filter(~is_train()), undersampled)


def prepare_splits(
    training_rows: DataFrame, outputs: Outputs, known_rates: DataFrame | None = None
) -> Splits:
    """Clean, enrich, split, undersample and write training rows, reusing any ``known_rates``."""
    rows = materialize(clean_rows(training_rows))
    (features, rates), summary = run_concurrently(
        outputs.spark,
        lambda: build_features_and_sample(with_split(rows), known_rates=known_rates),
        summarize_split(rows.groupBy("run_date").count()).first,
    )
    log.info("split at %s; train share %s%%", summary.split_date, summary.train_percent)
    metadata = {
        "split_date": str(summary.split_date),
        "train_percent": summary.train_percent,
    }
    return replace(write_splits(features, outputs, **metadata), rates=rates)


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows with their ``split``, writing only temporary scratch tables."""
    rows = materialize(clean_training_rows(spark, data_dir))
    return with_rate_features(with_split(rows), stored_rates(rows))


def split_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train, test and undersampled feature tables and return each row's assignment."""
    rows = read_input(spark, data_dir, "training_rows")
    splits = prepare_splits(rows, Outputs(spark, output_dir))
    return splits.train.unionByName(splits.test).select(
        *ROW_KEY, "event_note", "split", "sampled"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split date and the train and test sizes without building features."""
    rows = read_input(spark, data_dir, "training_rows")
    return summarize_split(
        filter_trailing_days(materialize(count_clean_rows_per_day(rows)))
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class sizes of the undersampled set and the weights that balance them.

    Neither depends on which rows are sampled, so both come from per-store counts without sampling.
    """
    required_cols = ["club_nbr", "run_date", "event_note"]
    rows = materialize(clean_training_rows(spark, data_dir).select(*required_cols))
    note, count = col("event_note"), col("count")
    sampled_count = call_function("div", count, lit(UNDERSAMPLING_FACTOR))
    class_sizes = (
        with_split(rows)
        .filter(is_train() & class_index(note).isNotNull())
        .groupBy("club_nbr", "event_note")
        .count()
        .groupBy("event_note")
        .agg(
            F.sum(when(note == NO_ACTION, sampled_count).otherwise(count)).alias(
                "n_rows"
            )
        )
    )
    return sampling.with_balancing_weight(class_sizes.filter(col("n_rows") > 0))


def shuffle_rows(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each cleaned training row a position in a reproducible random order."""
    rows = clean_training_rows(spark, data_dir).select(*ROW_KEY, "event_note")
    return sampling.with_random_position(rows, ROW_KEY, seed)


def kfold_assign(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each cleaned training row to a random cross-validation fold."""
    fold = random_fold(ROW_KEY, folds, seed).alias("fold")
    return clean_training_rows(spark, data_dir).select(*ROW_KEY, "event_note", fold)
