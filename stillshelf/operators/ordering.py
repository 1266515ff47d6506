"""Assign row numbers without sorting a whole table or group in a single task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from stillshelf.operators.joins import broadcast_if_small, join_null_safe
from stillshelf.sources.scratch import materialize


def _with_group_offsets(
    sorted_df: DataFrame, stats_df: DataFrame, within: Sequence[str]
) -> DataFrame:
    # Each group has at most one stats row per partition, so this window is small.
    running_count = F.sum("_rows").over(Window.partitionBy(*within).orderBy("_part"))
    offsets_df = materialize(
        stats_df.select(
            *within, "_part", (running_count - col("_last")).alias("_shift")
        )
    )
    return join_null_safe(
        sorted_df, broadcast_if_small(offsets_df), [*within, "_part"], "inner"
    )


def _with_global_offsets(sorted_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    # Without groups there is one stats row per partition at any data size, so collecting is safe.
    offsets, running_count = [], 0
    for partition_id, row_count, last_id in sorted(stats_df.collect()):
        running_count += row_count
        offsets += [running_count - last_id] * (partition_id + 1 - len(offsets))
    offsets_array = from_json(lit(json.dumps(offsets)), "array<bigint>")
    return sorted_df.withColumn("_shift", get(offsets_array, "_part"))


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the 1-based row number by ``order_by``, globally or ``within`` groups.

    Range partitioning distributes the rows evenly, splitting large groups across partitions. Each
    partition numbers its own rows, which are then offset by the group's row count in earlier
    partitions. The sorted rows are materialized first, as a second sort could move the boundaries.
    """
    sorted_df = materialize(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    stats_df = sorted_df.groupBy(*within, "_part").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    if within:
        with_offsets_df = _with_group_offsets(sorted_df, stats_df, within)
    else:
        with_offsets_df = _with_global_offsets(sorted_df, stats_df)
    return with_offsets_df.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def top_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered from 1. Each task emits at most ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(lit(0)).orderBy(*order_by))
    return top_df.select(row_number.alias(output_col), *df.columns)
