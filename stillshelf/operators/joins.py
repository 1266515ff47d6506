"""Join helpers for size-checked broadcasts, null-safe keys and one-to-one validation."""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    first,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    raise_error,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

BROADCAST_LIMIT_SETTING = "spark.stillshelf.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Hot keys are salted so that no salt bucket holds more than 1/N of the rows.
# N is the number of shuffle partitions, clamped to these bounds.
_LEAST_LANES, _MOST_LANES = 500, 5000
# A lookup shares the shuffle of one with a shorter key only if at most this many times as large.
_MAX_FAN_OUT = 128


class Lookup(NamedTuple):
    """A lookup ``table``, its join ``key``, and its measured ``size`` in bytes."""

    table: DataFrame
    key: tuple[str, ...]
    size: int


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a flat row: 8 bytes per column plus its string data."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    fixed_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    return sum(
        (coalesce(octet_length(name), lit(0)) for name in string_cols), fixed_bytes
    )


def measure_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of a flat table, which its compressed file size understates."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def broadcast_if_small(df: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint to ``df`` if its ``size``, measured unless given, is within the limit.

    A larger table falls back to a shuffle join, where adaptive query execution splits hot keys.
    Measuring executes the query plan, so pass a materialized or cached DataFrame.
    """
    if size is None:
        size = measure_bytes(df)
    return broadcast(df) if size <= _get_broadcast_limit(df) else df


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def _compute_salt_counts(
    df: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[Column]:
    """Return each row's salt bucket count for each join key, counting all keys in one pass."""
    key_hashes = [
        xxhash64(*(col(name).cast("string") for name in key)) for key in join_keys
    ]
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_buckets = min(max(shuffle_partitions, _LEAST_LANES), _MOST_LANES)
    # The leading constant yields the total row count, so it sorts first.
    exploded_hashes = posexplode(array(lit(0), *key_hashes)).alias("key", "digest")
    counts_df = df.select(exploded_hashes).groupBy("key", "digest").count()
    top_counts = (
        counts_df.orderBy(desc("count"), "key")
        .limit(max_buckets * len(join_keys) + 1)
        .collect()
    )
    rows_per_bucket = math.ceil(top_counts[0][2] / max_buckets) if top_counts else 1

    def build_salt_count(key_index: int, key_hash: Column) -> Column:
        hot_counts = {
            value: n
            for index, value, n in top_counts
            if index == key_index and n > rows_per_bucket
        }
        hashes_by_bucket_count = defaultdict(list)
        for value, n in hot_counts.items():
            hashes_by_bucket_count[
                2 ** math.ceil(math.log2(n / rows_per_bucket))
            ].append(value)
        salt_count = when(~key_hash.isin(list(hot_counts)), 1)
        for num_buckets, hashes in hashes_by_bucket_count.items():
            salt_count = salt_count.when(key_hash.isin(hashes), num_buckets)
        return salt_count

    return [
        build_salt_count(key_index, key_hash)
        for key_index, key_hash in enumerate(key_hashes, start=1)
    ]


def _salted_join(
    df: DataFrame,
    lookups: Sequence[Lookup],
    shared_key: Sequence[str],
    salt_count: Column,
) -> DataFrame:
    """Left join ``lookups`` with a single shuffle and sort of ``df``, on the salted ``shared_key``.

    The salt is derived from a row's values and its source partition. This distributes even exact
    duplicates and stays deterministic when a lost task is retried.
    """
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("int", "bigint", "date", "timestamp")
    ]
    salt = pmod(F.hash(spark_partition_id(), *hash_cols), salt_count)
    joined_df = df.withColumn("_lane", salt)
    for lookup_df, key, _ in lookups:
        right_names = {name: f"_right_{name}" for name in (*key, "_lane")}
        replicated_df = lookup_df.withColumn(
            "_lane", explode(sequence(lit(0), salt_count - 1))
        )
        equi_conditions = [
            col(name) == col(right_names[name]) for name in (*shared_key, "_lane")
        ]
        # Another equality would trigger a new shuffle, whereas a range is only applied as a filter.
        range_conditions = [
            col(c).between(*[col(right_names[c])] * 2)
            for c in key
            if c not in shared_key
        ]
        # Without the hint, Spark would broadcast a large table whose compressed files look small.
        joined_df = joined_df.join(
            replicated_df.withColumnsRenamed(right_names).hint("merge"),
            equi_conditions + range_conditions,
            "left",
        )
        joined_df = joined_df.drop(*right_names.values())
    return joined_df.drop("_lane")


def join_lookups(
    df: DataFrame, lookups: Sequence[Lookup], base_df: DataFrame | None = None
) -> DataFrame:
    """Left join several lookup tables with as few shuffles of ``df`` as their keys allow.

    The smallest tables are broadcast while their combined size fits the limit. The rest are joined
    first, while the rows are narrow, and a table whose key extends another's shares its shuffle.
    Hot keys are salted and their lookup rows replicated, which requires no session configuration.
    If ``df`` is the result of other joins, pass their input as ``base_df`` so that counting keys
    does not recompute them. Streaming DataFrames are not salted.
    """
    by_size = sorted(lookups, key=lambda lookup: lookup.size)
    broadcast_limit = _get_broadcast_limit(df)
    num_broadcast = sum(
        total <= broadcast_limit
        for total in accumulate(lookup.size for lookup in by_size)
    )
    broadcast_lookups = by_size[:num_broadcast]
    shuffle_lookups = by_size[num_broadcast:]

    if df.isStreaming:
        for lookup_df, key, _ in shuffle_lookups:
            df = df.join(lookup_df, list(key), "left")
    elif shuffle_lookups:
        shuffle_groups = defaultdict(list)
        for lookup in shuffle_lookups:
            coarser_lookups = [
                o for o in shuffle_lookups if set(o.key) <= set(lookup.key)
            ]
            candidates = [
                o for o in coarser_lookups if lookup.size <= _MAX_FAN_OUT * o.size
            ]
            shared_key = min(
                candidates, key=lambda other: (len(other.key), -other.size)
            ).key
            shuffle_groups[shared_key].append(lookup)
        salt_counts = _compute_salt_counts(
            df if base_df is None else base_df, list(shuffle_groups)
        )
        for (shared_key, group), salt_count in zip(shuffle_groups.items(), salt_counts):
            df = _salted_join(df, group, shared_key, salt_count)
    for lookup_df, key, _ in broadcast_lookups:
        df = df.join(broadcast(lookup_df), list(key), "left")
    return df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    size: int,
    base_df: DataFrame | None = None,
) -> DataFrame:
    """Left join ``lookup_df``, using a broadcast if its ``size`` allows and salting otherwise."""
    return join_lookups(df, [Lookup(lookup_df, tuple(key), size)], base_df)


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on shared column names."""
    right_names = {name: f"_right_{name}" for name in key}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_names), conditions, how).drop(
        *right_names.values()
    )


def count_rows_per_side(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for each key on either side, treating nulls as equal.

    The sides must not share non-key column names. Non-key columns are carried through, and hold a
    side's original values wherever that side has exactly one row for the key.
    """
    tagged_df = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False)), allowMissingColumns=True
    )
    non_key_cols = [name for name in (*left.columns, *right.columns) if name not in key]
    return tagged_df.groupBy(*key).agg(
        count_if(col("_is_left")).alias("left_rows"),
        count_if(~col("_is_left")).alias("right_rows"),
        *(first(name, ignorenulls=True).alias(name) for name in non_key_cols),
    )


def is_one_to_one_match(key: Sequence[str]) -> Column:
    """Return whether a ``count_rows_per_side`` row has both sides; duplicate keys fail the job."""
    left_rows = col("left_rows")
    right_rows = col("right_rows")
    details = to_json(
        struct(*key, left_rows, right_rows), {"ignoreNullFields": "false"}
    )
    duplicate_error = raise_error(concat(lit("match key repeats: "), details))
    return when((left_rows > 1) | (right_rows > 1), duplicate_error).otherwise(
        left_rows == right_rows
    )


def join_one_to_one(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Perform a null-safe inner join that fails on a duplicate key on either side, matched or not.

    The validation and the join share one shuffle. Duplicate keys are reduced to a count before the
    shuffle, so they can neither overload a task nor cause a join explosion.
    """
    return (
        count_rows_per_side(left, right, key)
        .filter(is_one_to_one_match(key))
        .drop("left_rows", "right_rows")
    )


def join_stored_one_to_one(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like ``join_one_to_one``, but for tables that are cheap to read twice.

    If the key hashes are unique on each side, so are the keys, and the rows need no aggregation.
    """
    # xxhash64 ignores nulls, so hash a null flag for each key column too.
    left_hashes, right_hashes = (
        df.select(xxhash64(lit(side_index), *key, *map(isnull, key)).alias("digest"))
        for side_index, df in enumerate([left, right])
    )
    if (
        left_hashes.union(right_hashes)
        .groupBy("digest")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        return join_null_safe(left, right, key, "inner")
    return join_one_to_one(left, right, key)


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Eagerly raise ``ValueError`` if ``key`` has duplicates, treating nulls as equal."""
    duplicate = df.groupBy(*key).count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(f"match key repeats: {duplicate.asDict()}")
