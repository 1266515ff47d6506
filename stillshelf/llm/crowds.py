"""Salt heavily duplicated rows to prevent partition skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from stillshelf.operators.dedup import number_duplicates
from stillshelf.operators.joins import broadcast_if_small
from stillshelf.sources.scratch import materialize


def salt_duplicate_rows(
    df: DataFrame, row_size: Column, skew_threshold: int
) -> DataFrame:
    """Add a ``repeat`` salt column that numbers heavily duplicated rows from 1 and is otherwise null.

    Identical rows are salted when the total ``row_size`` of their extra copies exceeds
    ``skew_threshold``. Hashing rows together with the salt spreads them across partitions
    deterministically. Other rows are only aggregated by hash and are not shuffled.
    """
    row_hash = xxhash64(*df.columns)
    duplicate_size = (F.sum(row_size) - F.max(row_size)).alias("extra")
    sizes_df = df.groupBy(row_hash.alias("crowd")).agg(duplicate_size)
    hot_keys_df = materialize(sizes_df.filter(col("extra") > skew_threshold))
    null_salt = lit(None).cast("bigint")
    if hot_keys_df.isEmpty():
        return df.withColumn("repeat", null_salt)
    hot_keys_df = broadcast_if_small(hot_keys_df)
    is_hot_key = row_hash == col("crowd")
    unsalted_df = df.join(hot_keys_df, is_hot_key, "left_anti").withColumn(
        "repeat", null_salt
    )
    return unsalted_df.union(
        number_duplicates(df.join(hot_keys_df, is_hot_key, "left_semi"), "repeat")
    )
