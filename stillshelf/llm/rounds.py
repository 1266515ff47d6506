"""Utilities for iterative jobs and for routing requests to stored shards."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from stillshelf.operators.joins import broadcast_if_small
from stillshelf.sources.files import TemporaryFolder
from stillshelf.sources.scratch import materialize, create_scratch_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


class CheckpointTable:
    """Loop state checkpointed to shared storage, so losing an executor costs only one iteration."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = create_scratch_folder(spark)
        self._latest = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint and return ``df``, then delete the previous checkpoint, which it may read."""
        folder = TemporaryFolder(self._spark, self._root)
        with eager_shuffle_cleanup(self._spark):
            df.write.parquet(f"{folder.path}/rows")
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return self._spark.read.schema(df.schema).parquet(f"{folder.path}/rows")


def cogroup_with_shards(
    requests: DataFrame, shards: DataFrame, salt_source_col: str, requests_per_task: int
) -> PandasCogroupedOps:
    """Cogroup ``requests`` with the rows of their target ``shard``, salting hot shards.

    A shard with more than ``requests_per_task`` requests is replicated once per salt value
    (``lane``), and its requests are distributed by the hash of ``salt_source_col``. A shard without
    requests is not shuffled.
    """
    required_salts = requests.groupBy("shard").agg(
        ceil(count("*") / requests_per_task).alias("lanes")
    )
    salt_counts = broadcast_if_small(materialize(required_salts))
    salted_requests = requests.join(salt_counts, "shard").withColumn(
        "lane", pmod(xxhash64(salt_source_col), "lanes")
    )
    all_salts = sequence(lit(0).cast("bigint"), col("lanes") - 1)
    replicated_shards = shards.join(salt_counts, "shard").withColumn(
        "lane", explode(all_salts)
    )
    left, right = (
        df.drop("lanes").groupBy("shard", "lane")
        for df in (salted_requests, replicated_shards)
    )
    return left.cogroup(right)
