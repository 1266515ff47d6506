"""Deduplicate rows by key, or number exact duplicates to make them distinct."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence


def asc_nulls_last(*col_names: str) -> list[Column]:
    """Return an ascending sort order with nulls last in every column."""
    return [F.asc_nulls_last(col_name) for col_name in col_names]


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per ``key`` according to ``order_by``, treating null keys as equal.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each input task
    emits one row per key, however often the key repeats.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def number_duplicates(
    df: DataFrame, output_col: str, block_size: int = 100_000
) -> DataFrame:
    """Add ``output_col``, numbering each row's exact duplicates from 1 to make all rows distinct.

    Duplicates are counted instead of being shuffled to one task. A row with more than
    ``block_size`` duplicates is re-expanded in blocks that are distributed across the cluster.
    """
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    num_copies = col("_copies")
    block_start = col("_first")
    one = lit(1).cast("bigint")
    # Fix the partition count: the blocks look tiny until exploded and would be coalesced into one.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    single_block_df = counts_df.filter(num_copies <= block_size).withColumn(
        "_first", one
    )
    multi_block_df = (
        counts_df.filter(num_copies > block_size)
        .withColumn("_first", explode(sequence(one, num_copies, lit(block_size))))
        .repartition(num_partitions, "_first", *df.columns)
    )
    copy_numbers = sequence(
        block_start, least(block_start + block_size - 1, num_copies)
    )
    return single_block_df.unionByName(multi_block_df).select(
        *df.columns, explode(copy_numbers).alias(output_col)
    )
