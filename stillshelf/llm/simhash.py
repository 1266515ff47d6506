"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Distinct fingerprints form the leaves of binary tries, which are self-joined. A distance bound prunes
nothing near the root, so several tries are used: the bits are split into blocks, any close pair must
match exactly on some of them, and each trie uses one combination of blocks as an exact-match prefix.
Spark sorts the leaves and splits them into runs of bounded size, at subtree boundaries where
subtrees are small and inside any large cluster of near duplicates. Tasks then self-join each run,
and join each pair of runs that is not pruned by a traversal of the trie's upper levels.
"""

import operator
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stillshelf.llm.batches import with_small_arrow_batches
from stillshelf.llm.columns import document_key, sanitize_text
from stillshelf.llm.components import (
    EDGES_SCHEMA,
    to_star_edges,
    find_connected_components,
)
from stillshelf.llm.ragged import Ragged
from stillshelf.llm.trie import Trie
from stillshelf.operators.dedup import asc_nulls_last, first_per_key
from stillshelf.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536
# More blocks mean more tries with smaller subtrees. This subtree size minimizes the total cost.
_LEAVES_PER_SUBTREE = 256
_RUNS_SCHEMA = "trie int, first bigint, last bigint, keys array<bigint>, fingerprints array<bigint>"


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + n : start + n + _SHINGLE_BATCH_SIZE] for n in range(width)
        )
        hashes = map(
            xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of a non-null text column as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, so a tie gives 0.
    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than
    ``shingle_words`` is a single shingle, and a text without words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        binary_texts = texts.cast(pa.large_binary())
        packed = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in binary_texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return fingerprint(text)


def choose_block_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the smallest block count that keeps subtrees small, up to twice ``max_distance``."""
    num_blocks = max_distance + 1
    while num_blocks < 2 * max_distance:
        if (
            num_fingerprints >> _exact_match_bits(num_blocks, max_distance)
            <= _LEAVES_PER_SUBTREE
        ):
            break
        num_blocks += 1
    return num_blocks


def _exact_match_bits(num_blocks: int, max_distance: int) -> int:
    return (num_blocks - max_distance) * (64 // num_blocks)


def _build_trie_leaves(
    fingerprints: DataFrame, num_blocks: int, max_distance: int
) -> DataFrame:
    """Emit each fingerprint once per ``trie``, with that trie's prefix blocks first in ``key``."""
    width = 64 // num_blocks
    fingerprint = col("fingerprint")
    remainder_bits = fingerprint.bitwiseAND(2 ** (64 - num_blocks * width) - 1)

    def shift_block(block: int) -> Column:
        block_bits = shiftrightunsigned(
            shiftleft(fingerprint, block * width), 64 - width
        )
        return call_function("shiftleft", block_bits, col("shifts")[block])

    # Pass the permutations as data: one expression each would generate code too large to JIT-compile.
    shifts = []
    for prefix_blocks in combinations(range(num_blocks), num_blocks - max_distance):
        permutation = [
            *prefix_blocks,
            *(block for block in range(num_blocks) if block not in prefix_blocks),
        ]
        shifts.append(
            lit(
                [
                    64 - (permutation.index(block) + 1) * width
                    for block in range(num_blocks)
                ]
            )
        )
    tries = posexplode(array(*shifts)).alias("trie", "shifts")
    key = reduce(operator.add, map(shift_block, range(num_blocks)), remainder_bits)
    return fingerprints.select(fingerprint, tries).select(
        "trie", key.alias("key"), fingerprint
    )


def _find_run_starts(
    trie_ids: np.ndarray, subtree_ids: np.ndarray, run_length: int
) -> np.ndarray:
    """Start a run at each trie and every ``run_length`` leaves, aligned to nearby subtree starts."""
    is_trie_start = np.diff(trie_ids, prepend=-1) != 0
    subtree_starts = np.flatnonzero(
        is_trie_start | (subtree_ids != np.roll(subtree_ids, 1))
    )
    splits = np.arange(0, len(trie_ids), run_length)
    preceding_starts = subtree_starts[
        np.searchsorted(subtree_starts, splits, side="right") - 1
    ]
    aligned_splits = np.where(
        splits - preceding_starts < run_length, preceding_starts, splits
    )
    return np.union1d(aligned_splits, np.flatnonzero(is_trie_start))


def _build_leaf_runs(leaves: DataFrame, run_length: int, exact_bits: int) -> DataFrame:
    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trie_ids, keys, fingerprints = (
                column.to_numpy() for column in batch.columns
            )
            starts = _find_run_starts(trie_ids, keys >> (64 - exact_bits), run_length)
            lengths = np.diff(starts, append=len(keys))
            yield pa.record_batch(
                {
                    "trie": trie_ids[starts],
                    "first": keys[starts],
                    "last": keys[starts + lengths - 1],
                    "keys": Ragged(keys, lengths).to_arrow(),
                    "fingerprints": Ragged(fingerprints, lengths).to_arrow(),
                }
            )

    # Sorting is fast only if the first column determines the order, which the trie id alone does not.
    sort_prefix = shiftleft(col("trie").cast("bigint"), 32) + shiftright("key", 32)
    sorted_leaves = leaves.repartitionByRange("trie", "key").sortWithinPartitions(
        sort_prefix, "key"
    )
    return sorted_leaves.mapInArrow(split_into_runs, _RUNS_SCHEMA)


def _find_candidate_run_pairs(
    runs: DataFrame, max_distance: int, exact_bits: int
) -> DataFrame:
    """Return pairs of distinct runs that may hold close keys, as first keys ``one`` and ``other``.

    Two runs can only share the subtree in which one of them ends and the other begins.
    """

    def find_pairs_in_subtree(subtree: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("first")
        range_trie = Trie(subtree["first"].to_numpy(), subtree["last"].to_numpy())
        left_keys, right_keys = range_trie.join(range_trie, max_distance, exact_bits)
        trie_ids = pa.repeat(subtree["trie"][0], len(left_keys))
        return pa.table({"trie": trie_ids, "one": left_keys, "other": right_keys})

    boundary_subtrees = array(
        *(shiftright(bound, 64 - exact_bits) for bound in ("first", "last"))
    )
    # Fix the partition count: the rows are tiny, so Spark would coalesce all the work into one task.
    num_partitions = runs.sparkSession.sparkContext.defaultParallelism
    return (
        runs.select(
            "trie",
            "first",
            "last",
            explode(array_distinct(boundary_subtrees)).alias("subtree"),
        )
        .repartition(num_partitions, "trie", "subtree")
        .withColumn("n_runs", count("*").over(Window.partitionBy("trie", "subtree")))
        .filter(col("n_runs") > 1)
        .groupBy("trie", "subtree")
        .applyInArrow(find_pairs_in_subtree, "trie int, one bigint, other bigint")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    num_blocks: int | None = None,
    run_length: int = 1024,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be distinct and materialized. A task emits at most one edge per fingerprint,
    however many pairs it finds. ``num_blocks`` and ``run_length`` affect only performance.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance lies between 0 and 31 bits")
    num_blocks = num_blocks or choose_block_count(fingerprints.count(), max_distance)
    exact_bits = _exact_match_bits(num_blocks, max_distance)
    leaves = _build_trie_leaves(fingerprints, num_blocks, max_distance)
    runs = materialize(_build_leaf_runs(leaves, run_length, exact_bits))

    def self_join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in zip(*batch.columns):
                keys, values = (field.values.to_numpy() for field in run)
                trie = Trie(keys)
                matches = trie.join(trie, max_distance, exact_bits)
                yield to_star_edges(
                    *(
                        values[np.searchsorted(keys, matched_keys)]
                        for matched_keys in matches
                    )
                )

    def join_run_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                left_keys, left_values, right_keys, right_values = (
                    field.values.to_numpy() for field in pair
                )
                left_matches, right_matches = Trie(left_keys).join(
                    Trie(right_keys), max_distance, exact_bits
                )
                yield to_star_edges(
                    left_values[np.searchsorted(left_keys, left_matches)],
                    right_values[np.searchsorted(right_keys, right_matches)],
                )

    pairs = _find_candidate_run_pairs(runs, max_distance, exact_bits)
    for side in ("one", "other"):
        run = struct("keys", "fingerprints").alias(f"{side}_run")
        pairs = pairs.join(
            runs.select("trie", col("first").alias(side), run), ["trie", side]
        )
    rebalanced_pairs = pairs.hint("rebalance", "trie", "one", "other")
    cross_run_edges = rebalanced_pairs.select(
        "one_run.*",
        col("other_run.keys").alias("other_keys"),
        col("other_run.fingerprints").alias("other_fingerprints"),
    ).mapInArrow(join_run_pairs, EDGES_SCHEMA)
    return cross_run_edges.union(
        runs.select("keys", "fingerprints").mapInArrow(self_join_runs, EDGES_SCHEMA)
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return (``key``, ``fingerprint``) per row, and (first ``key``, ``root``) per fingerprint."""
    fingerprint = simhash(sanitize_text(), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        with_small_arrow_batches(docs).select(document_key().alias("key"), fingerprint)
    )
    distinct_fingerprints = materialize(
        _first_per_group(doc_fingerprints, "fingerprint")
    )
    components = find_connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    clustered = distinct_fingerprints.join(components, "fingerprint", "left")
    return doc_fingerprints, materialize(
        clustered.withColumn("root", coalesce("root", "fingerprint"))
    )


def _first_per_group(df: DataFrame, group_col: str) -> DataFrame:
    keys_df = df.select(group_col, "key", "key.doc_id")
    return first_per_key(keys_df, [group_col], asc_nulls_last("doc_id", "key")).drop(
        "doc_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within ``max_distance`` bits are linked, and no such pair is missed. Each connected
    component is labelled with its smallest id, or null if all its ids are null. Null and empty texts
    share fingerprint 0, and duplicate rows each produce an output row. Long texts are hashed in
    full, other columns are ignored, and empty input gives empty output.
    """
    doc_fingerprints, fingerprints = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    # Materialize both sides so Spark can split skewed joins, which it cannot do over an aggregate.
    component_ids = materialize(
        fingerprints.groupBy("root").agg(F.min("key.doc_id").alias("component_id"))
    )
    labelled_fingerprints = materialize(
        fingerprints.join(component_ids, "root").select("fingerprint", "component_id")
    )
    return doc_fingerprints.join(labelled_fingerprints, "fingerprint").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each group of ``find_near_duplicate_groups``.

    Null ids sort last. Ties on id are broken by content hashes, and exact duplicates collapse to one
    row. All columns are preserved regardless of their names, and empty input gives empty output.
    """
    _, fingerprints = _cluster_fingerprints(docs, shingle_words, max_distance)
    # Matching the key types exactly lets deduplication and the join share one shuffle of the texts.
    key = document_key().cast(fingerprints.schema["key"].dataType)
    keyed_docs = docs.select(struct("*").alias("row"), key.alias("key"))
    content_hash = xxhash64(col("row").dropFields("text").cast("string"))
    distinct_docs = first_per_key(keyed_docs, ["key"], [content_hash])
    return distinct_docs.join(
        _first_per_group(fingerprints, "root"), "key", "left_semi"
    ).select("row.*")
