"""Compute the SHA-256 of each group's concatenated values in constant memory."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

EMPTY_SHA256 = hashlib.sha256().hexdigest()
_GROUPS_PER_BATCH = 10_000


def sha256_by_key(
    df: DataFrame, key: Sequence[str], order_by: str, value_col: Column, separator: str
) -> DataFrame:
    """Return the hex ``sha256`` per ``key`` of non-null values concatenated in ``order_by`` order.

    SHA-256 cannot be parallelized, so each group is streamed through a single task that keeps only
    the hash state.
    """
    schema = df.select(*key).schema.toNullable().add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)
    separator_bytes = separator.encode()

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        for group_key, group_records in groupby(records, itemgetter(slice(-1))):
            hasher = hashlib.sha256(next(group_records)[-1])
            for record in group_records:
                hasher.update(separator_bytes)
                hasher.update(record[-1])
            yield *group_key, hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = hash_groups(batches)
        while chunk := list(islice(digests, _GROUPS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    values_df = df.select(*key, order_by, value_col.cast("binary").alias("piece"))
    sorted_df = values_df.repartition(*key).sortWithinPartitions(*key, order_by)
    return sorted_df.select(*key, "piece").mapInArrow(hash_partition, schema)
