"""Repartition tables once by a column that is part of every downstream key."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64


def gather_by(
    tables: Sequence[DataFrame], name: str, rows_per_task: int = 1_000_000
) -> list[list[DataFrame]]:
    """Split materialized ``tables`` consistently into one or two subsets, disjoint on ``name``.

    The first subset is partitioned by that column, so windows and aggregations whose keys include
    it need no further shuffle. Hot values with more than ``rows_per_task`` rows would overload a
    task. They form the second subset, if any, which each later step partitions by its own key.
    """
    key_hash = xxhash64(col(name).cast("string"))
    row_count = col("count")
    hashes_df = reduce(
        DataFrame.union, (df.select(key_hash.alias("value")) for df in tables)
    )
    hot_hashes_agg = collect_list(when(row_count > rows_per_task, col("value")))
    regular_rows_agg = F.sum(when(row_count <= rows_per_task, row_count))
    hot_hashes, num_regular_rows = (
        hashes_df.groupBy("value").count().agg(hot_hashes_agg, regular_rows_agg).first()
    )

    parallelism = hashes_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil((num_regular_rows or 0) / rows_per_task), parallelism
    )
    partitioned_dfs = [
        df.filter(~key_hash.isin(hot_hashes)).repartition(num_partitions, name)
        for df in tables
    ]
    if not hot_hashes:
        return [partitioned_dfs]
    return [partitioned_dfs, [df.filter(key_hash.isin(hot_hashes)) for df in tables]]
