"""Reproducible undersampling, shuffling and class weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    row_number,
    shiftright,
    struct,
)

from stillshelf.functions.draws import DEFAULT_SEED, seeded_hash
from stillshelf.operators.joins import broadcast_if_small, join_null_safe
from stillshelf.operators.ordering import number_rows
from stillshelf.sources.scratch import materialize

# The leading bits of the 64-bit hash spread the sort keys uniformly over 65,536 buckets.
_BUCKET_SHIFT = 48


def _find_sampling_thresholds(
    sort_keys: DataFrame, group_cols: Sequence[str], one_in: int
) -> DataFrame:
    """Return the sort key at ascending rank ``n // one_in`` in each group of n rows, if any.

    Per-bucket counts identify the bucket containing that rank, so only that bucket is sorted.
    """
    bucket_cols = [*group_cols, "_bucket"]
    sort_keys = sort_keys.withColumn(
        "_bucket", shiftright("_ticket.draw", _BUCKET_SHIFT)
    )
    running_window = Window.partitionBy(*group_cols).orderBy("_bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sample_size = call_function("div", F.sum("count").over(full_window), lit(one_in))
    preceding_count = F.sum("count").over(running_window) - col("count")
    boundary_buckets = (
        sort_keys.groupBy(*bucket_cols)
        .count()
        .withColumn("_wanted", sample_size - preceding_count)
        .filter(col("_wanted").between(1, col("count")))
    )
    return (
        join_null_safe(sort_keys, boundary_buckets, bucket_cols, "inner")
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(*bucket_cols).orderBy("_ticket")),
        )
        .filter(col("_place") == col("_wanted"))
        .select(*group_cols, col("_ticket").alias("_last_winner"))
    )


def mark_undersampled(
    df: DataFrame,
    is_majority: Column,
    group_cols: Sequence[str],
    key: Sequence[str],
    one_in: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``sampled`` flag, true for exactly ``n // one_in`` of each group's n majority rows.

    Majority rows are sampled uniformly without replacement; all other rows are always flagged.
    ``key`` must uniquely identify a row. Each row gets a random sort key that is compared with its
    group's threshold, so only the sort keys are shuffled, not the full rows.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    is_majority = is_majority.eqNullSafe(True)
    sort_key = struct(seeded_hash(key, seed, "sample").alias("draw"), *key)
    sort_keys = df.filter(is_majority).select(*group_cols, sort_key.alias("_ticket"))
    thresholds = broadcast_if_small(
        materialize(_find_sampling_thresholds(sort_keys, group_cols, one_in))
    )
    is_selected = (sort_key <= col("_last_winner")).eqNullSafe(True)
    return join_null_safe(df, thresholds, group_cols, "left").select(
        *df.columns, (~is_majority | is_selected).alias("sampled")
    )


def in_random_order(
    df: DataFrame, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Repartition and sort within partitions by a seeded hash, to write rows in random order."""
    order_hash = seeded_hash(key, seed, "order")
    return df.repartition(order_hash).sortWithinPartitions(order_hash)


def with_random_position(
    df: DataFrame, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``position``, each row's 1-based index in a uniformly random permutation of all rows."""
    hashed_df = df.withColumn("_draw", seeded_hash(key, seed, "order"))
    return number_rows(hashed_df, ["_draw", *key], "position").drop("_draw")


def with_balancing_weight(class_counts: DataFrame) -> DataFrame:
    """Add a class ``weight``: the largest ``n_rows`` divided by the class's own ``n_rows``."""
    return class_counts.withColumn(
        "weight", class_counts.agg(F.max("n_rows")).scalar() / col("n_rows")
    )
