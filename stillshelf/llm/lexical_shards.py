"""Partition a corpus into equal-sized shards that tend to co-locate lexically similar documents.

Documents are sorted by three MinHash values of their terms, then range-partitioned by size. The
probability that two documents share a value equals the Jaccard similarity of their terms,
regardless of the shard count. Ties on one value are broken by the next, so common words and groups
of duplicates do not skew a shard.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from stillshelf.llm.batches import with_small_arrow_batches
from stillshelf.llm.bm25 import normalize_terms
from stillshelf.llm.crowds import salt_duplicate_rows
from stillshelf.llm.encoders import WordBatch
from stillshelf.operators.joins import broadcast_if_small
from stillshelf.operators.ordering import number_rows
from stillshelf.sources.scratch import materialize

# Sizes are rounded up to whole units, which also bounds the number of rows per shard.
_UNIT_BYTES = 512
# Odd multipliers, each defining a different permutation of the term hashes.
_MINHASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_VALUE_BITS = 21
_NO_TERM = np.iinfo(np.uint64).max


def _compute_minhash_signatures(texts: pa.Array) -> pa.Array:
    """Pack the low bits of each text's three MinHash values into a single integer."""
    words = WordBatch(texts)
    terms = normalize_terms(words).to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(terms, categorize=False)
    packed = np.zeros(len(texts), np.uint64)
    for multiplier in _MINHASH_MULTIPLIERS:
        permuted = np.where(terms != "", hashes * np.uint64(multiplier), _NO_TERM)[
            words.numbers.values
        ]
        min_hashes = np.minimum.reduceat(
            np.append(permuted, _NO_TERM), words.numbers.offsets[:-1]
        )
        packed = packed << _VALUE_BITS | min_hashes % 2**_VALUE_BITS * (
            words.numbers.lengths > 0
        )
    return pa.array(packed.astype(np.int64))


def shard_by_minhash(texts: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the ``doc_id`` and ``text`` rows with a zero-based ``shard``, and the shard count.

    A shard exceeds its target size by at most one document. The ``repeat`` column from
    ``salt_duplicate_rows`` is also added, and salted duplicates are spread across shards. Only the
    signatures are sorted, and the result does not depend on input row order.
    """
    row_bytes = greatest(octet_length("text"), lit(_UNIT_BYTES))
    salted_df = salt_duplicate_rows(
        with_small_arrow_batches(texts), row_bytes, shard_bytes // 4
    )
    salted_df = salted_df.withColumn("row", xxhash64("doc_id", "text", "repeat"))
    signature = when(
        isnull("repeat"), arrow_udf(_compute_minhash_signatures, "bigint")("text")
    )
    signatures_df = materialize(
        salted_df.withColumn(
            "signature", coalesce(signature, shiftrightunsigned("row", 1))
        )
        .groupBy("row")
        .agg(F.min("signature"), F.sum(ceil(row_bytes / _UNIT_BYTES)))
        .toDF("row", "signature", "units")
    )
    total_units = signatures_df.agg(F.sum("units")).first()[0] or 1
    n_shards = math.ceil(total_units * _UNIT_BYTES / shard_bytes)
    units_df = signatures_df.withColumn(
        "unit", explode(sequence(lit(1), "units"))
    ).drop("units")
    offsets_df = number_rows(units_df, ["signature", "row", "unit"], "place").where(
        col("unit") == 1
    )
    shard = (
        expr(f"(place - 1) div {math.ceil(total_units / n_shards)}")
        .cast("int")
        .alias("shard")
    )
    return (
        salted_df.join(broadcast_if_small(offsets_df.select("row", shard)), "row").drop(
            "row"
        ),
        n_shards,
    )
