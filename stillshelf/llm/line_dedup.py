"""Deduplicate lines across documents, keeping each line only in the first document that has it.

Distinct lines are counted by 128-bit hash, and those found in multiple documents are partitioned
into shards. Within a shard, a minimal perfect hash maps each line to a slot in the fingerprint,
count and owner arrays; a 64-bit fingerprint rejects lines that are not indexed. Shards are stored
in the shared scratch directory. Documents are not shuffled: each task sorts its probes by shard
and loads the shards on demand. The Python UDF returns one flag per line, and Spark removes the
flagged lines.
"""

import logging
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    inline,
    lit,
    pmod,
    size,
    split,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from stillshelf.llm.batches import with_small_arrow_batches
from stillshelf.llm.columns import document_key, sanitize_text, with_struct_fields
from stillshelf.llm.perfect_hash import PerfectHash
from stillshelf.llm.ragged import Ragged
from stillshelf.llm.rounds import cogroup_with_shards
from stillshelf.sources.scratch import materialize

_log = logging.getLogger(__name__)

_MAX_COUNT = 255
# Bytes of text to buffer for each pass over the shards.
_SWEEP_BYTES = 32 * 1024 * 1024
_MAX_DOC_ID = 2**63 - 1
_SHARD_ARRAY_COLUMNS = ("bits", "fingerprints", "counts", "owners")
_SHARD_SCHEMA = "shard bigint, level_sizes array<bigint>, " + ", ".join(
    f"{a} binary" for a in _SHARD_ARRAY_COLUMNS
)


@dataclass(frozen=True)
class LineIndex:
    """A materialized table of shard arrays, one shard per row and file, and its build parameters."""

    shards: DataFrame
    n_shards: int
    min_chars: int


class _LineBatch:
    """The lines of a batch of texts, with ``hashes`` for those that meet the minimum length."""

    def __init__(self, texts: pa.Array, min_chars: int):
        line_counts, line_numbers, digests = [], [], []
        for text in texts.cast(pa.large_binary()):
            keys = [line.strip() for line in text.as_py().lower().split(b"\n")]
            line_counts.append(len(keys))
            line_numbers.append(
                [n for n, key in enumerate(keys) if _has_min_chars(key, min_chars)]
            )
            digests.extend(xxh3_128_digest(keys[n]) for n in line_numbers[-1])
        self.counts = np.array(line_counts, np.int64)
        self.numbers = Ragged.from_lists(line_numbers)
        self.hashes = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def _has_min_chars(key: bytes, min_chars: int) -> bool:
    return len(key) >= 4 * min_chars or len(key.decode()) >= min_chars


def _build_drop_flags(line_counts: np.ndarray, dropped: Ragged) -> pa.ListArray:
    """Return one flag per line of each text, true if the line's number is in ``dropped``."""
    flags = Ragged(np.zeros(line_counts.sum(), bool), line_counts)
    flags.values[flags.offsets[dropped.owners()] + dropped.values] = True
    return flags.to_arrow()


def _remove_flagged_lines(docs: DataFrame, flags: Column) -> DataFrame:
    """Remove the flagged lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    This runs in Spark rather than in the UDF. A Python worker that returns full texts while more
    input is pending fills its socket buffers in both directions, which can stall the task.
    """
    # Store the flags under an output column name, since any input column of that name is replaced.
    flagged_docs = with_struct_fields(docs, struct(flags.alias("n_dropped")))
    drop_flags = col("n_dropped")
    kept_lines = F.filter(split(sanitize_text(), "\n"), lambda _, i: ~drop_flags[i])
    text = when(
        array_contains(drop_flags, True), array_join(kept_lines, "\n")
    ).otherwise(sanitize_text())
    n_lines = size(drop_flags).cast("bigint").alias("n_lines")
    n_dropped = size(array_remove(drop_flags, False)).cast("bigint").alias("n_dropped")
    return with_struct_fields(
        flagged_docs, struct(text.alias("text"), n_lines, n_dropped)
    )


class _IndexShard:
    """One shard of the line index, loaded into memory."""

    def __init__(self, row: dict):
        self.n_bytes = sum(len(row[name]) for name in _SHARD_ARRAY_COLUMNS)
        self._hash = PerfectHash(row["level_sizes"], row["bits"])
        self._fingerprints = np.frombuffer(row["fingerprints"], "<i8")
        self._counts = np.frombuffer(row["counts"], np.uint8)
        self._owners = np.frombuffer(row["owners"], "<i8")

    def must_go(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Flag lines that occur in at least ``min_documents`` documents and are owned by another."""
        slots = self._hash.slots(hashes)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self._counts[slots] >= min_documents)
            & (self._owners[slots] != doc_ids)
        )


class _ShardCache:
    """A per-task shard cache. Shards that fit stay in memory; the rest are reloaded on demand.

    Every pass scans the shards in the same order, so LRU eviction would never produce a cache hit.
    """

    def __init__(self, files: Mapping[int, str], n_shards: int, cache_bytes: int):
        self._files = files
        self._n_shards = n_shards
        self._room = cache_bytes
        self._kept = {}

    def must_go(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        shard_ids = hashes[:, 0] % self._n_shards
        drop_mask = np.zeros(len(hashes), bool)
        unique_ids, counts = np.unique(shard_ids, return_counts=True)
        for shard_id, indices in zip(
            unique_ids.tolist(), np.split(np.argsort(shard_ids), counts.cumsum())
        ):
            if shard_id in self._files:
                drop_mask[indices] = self._shard(shard_id).must_go(
                    hashes[indices], doc_ids[indices], min_documents
                )
        return drop_mask

    def _shard(self, shard_id: int) -> _IndexShard:
        if shard_id in self._kept:
            return self._kept[shard_id]
        with pq.ParquetFile(self._files[shard_id]) as file:
            shard = _IndexShard(*file.read(use_threads=False).to_pylist())
        if shard.n_bytes <= self._room:
            self._kept[shard_id], self._room = shard, self._room - shard.n_bytes
        return shard


def _extract_hashes(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()])


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = _extract_hashes(lines)
    perfect_hash = PerfectHash.build(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    counts = np.minimum(lines["count"].to_numpy()[slot_order], _MAX_COUNT)
    row = {
        "shard": lines["shard"][0].as_py(),
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits,
        "fingerprints": hashes[slot_order, 1].astype("<i8").tobytes(),
        "counts": counts.astype(np.uint8).tobytes(),
        "owners": lines["owner"].to_numpy()[slot_order].astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([row])


def _owner_id() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("holder")


def _explode_distinct_lines(min_chars: int) -> Column:
    """Explode a text into one row per distinct line, with its hash halves and line ``numbers``."""
    fields = {"high": pa.int64(), "low": pa.int64(), "numbers": pa.list_(pa.int32())}

    @arrow_udf("array<struct<high: bigint, low: bigint, numbers: array<int>>>")
    def hash_lines(texts: pa.Array) -> pa.Array:
        lines = _LineBatch(texts, min_chars)
        occurrences = [{} for _ in range(len(texts))]
        doc_indices = lines.numbers.owners().tolist()
        line_numbers = lines.numbers.values.tolist()
        for doc_index, line_number, (high, low) in zip(
            doc_indices, line_numbers, lines.hashes.tolist()
        ):
            occurrences[doc_index].setdefault((high, low), []).append(line_number)
        rows = [
            [(*line_hash, line_numbers) for line_hash, line_numbers in by_hash.items()]
            for by_hash in occurrences
        ]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return inline(hash_lines(sanitize_text()))


def build_line_index(
    docs: DataFrame, min_chars: int = 10, lines_per_shard: int = 250_000
) -> LineIndex:
    """Index every distinct line of at least ``min_chars`` code points found in multiple rows.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z.
    Counts are partially aggregated before the shuffle, so frequent lines do not cause skew.
    """
    repeated_lines = materialize(
        with_small_arrow_batches(docs)
        .select(_owner_id(), _explode_distinct_lines(min_chars))
        .groupBy("high", "low")
        .agg(count("*").alias("count"), F.min("holder").alias("owner"))
        .filter(col("count") > 1)
    )
    n_shards = max(math.ceil(repeated_lines.count() / lines_per_shard), 1)
    lines_by_shard = repeated_lines.withColumn(
        "shard", pmod("high", lit(n_shards))
    ).groupBy("shard")
    shards = materialize(
        lines_by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA), per="shard"
    )
    return LineIndex(shards, n_shards, min_chars)


def _is_pyarrow_readable(files: Sequence[str]) -> bool:
    """Check whether PyArrow can read the files; it supports fewer file systems than Spark."""
    try:
        return not files or pq.read_metadata(files[0]) is not None
    except (OSError, pa.ArrowException):
        return False


def _group_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[list[tuple]]:
    group, group_bytes = [], 0
    for ids, texts in batches:
        group.append((ids, texts))
        group_bytes += ids.nbytes + texts.nbytes
        if group_bytes >= _SWEEP_BYTES:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _probe_map_side(
    docs: DataFrame, index: LineIndex, min_documents: int, cache_bytes: int
) -> DataFrame:
    files = {
        int(re.findall("/shard=([0-9]+)/", f)[-1]): f for f in index.shards.inputFiles()
    }
    n_shards = index.n_shards
    min_chars = index.min_chars

    @arrow_udf("array<boolean>")
    def flag_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        cache = _ShardCache(files, n_shards, cache_bytes)
        for group in _group_batches(batches):
            line_batches = [_LineBatch(texts, min_chars) for _, texts in group]
            hashes = [batch.hashes for batch in line_batches]
            doc_ids = [
                ids.to_numpy()[batch.numbers.owners()]
                for (ids, _), batch in zip(group, line_batches)
            ]
            drop_mask = cache.must_go(
                np.vstack(hashes), np.concatenate(doc_ids), min_documents
            )
            batch_masks = np.split(
                drop_mask, np.cumsum([len(batch_hashes) for batch_hashes in hashes])
            )
            for batch, mask in zip(line_batches, batch_masks):
                dropped = Ragged(
                    batch.numbers.values[mask],
                    Ragged(mask, batch.numbers.lengths).sums(),
                )
                yield _build_drop_flags(batch.counts, dropped)

    return _remove_flagged_lines(docs, flag_lines(_owner_id(), sanitize_text()))


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int, probes_per_task: int
) -> DataFrame:
    def probe_shard(probes: pa.Table, shard_table: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probes), bool)
        for row in shard_table.to_pylist():
            doc_ids = probes["holder"].to_numpy()
            drop_mask = _IndexShard(row).must_go(
                _extract_hashes(probes), doc_ids, min_documents
            )
        return probes.select(["key", "numbers"]).filter(drop_mask)

    @arrow_udf("array<boolean>")
    def flag_lines(line_counts: pa.Array, dropped: pa.Array) -> pa.Array:
        line_numbers = Ragged.from_lists(
            [numbers or () for numbers in dropped.to_pylist()]
        )
        return _build_drop_flags(line_counts.to_numpy(), line_numbers)

    key = document_key().alias("key")
    probes = docs.select(key, _owner_id(), _explode_distinct_lines(index.min_chars))
    probes = materialize(probes.withColumn("shard", pmod("high", lit(index.n_shards))))
    dropped = (
        cogroup_with_shards(probes, index.shards, "key", probes_per_task)
        .applyInArrow(probe_shard, probes.select("key", "numbers").schema)
        .groupBy("key")
        .agg(flatten(collect_set("numbers")).alias("numbers"))
    )
    # Nest the line numbers under an output column name, since any input column of that name is replaced.
    drop_lookup = dropped.select(struct("key", "numbers").alias("n_dropped"))
    joined = docs.drop("n_dropped").join(
        drop_lookup, document_key() == col("n_dropped.key"), "left"
    )
    return _remove_flagged_lines(
        joined, flag_lines(size(split(sanitize_text(), "\n")), "n_dropped.numbers")
    )


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = 2,
    cache_bytes: int = 128 * 1024 * 1024,
    send_probes: bool = False,
    probes_per_task: int = 1_000_000,
) -> DataFrame:
    """Remove repeated lines from ``text``; add ``n_lines`` (the original count) and ``n_dropped``.

    A line found in at least ``min_documents`` rows is kept only in the row with the smallest
    ``doc_id``, which keeps every occurrence. Null ids sort last, and duplicate rows keep the same
    lines. A null or empty text counts as one empty line, and long texts are not truncated. Every
    row is returned, even if all its lines are removed, and empty input produces empty output.
    Existing columns named like the three output columns are replaced; all others are preserved.

    ``index`` is built from ``docs`` by default; pass the index of an earlier corpus to remove that
    corpus's repeated lines. Regardless of index size, no text is shuffled and each task caches up
    to ``cache_bytes`` of the index; the rest is reread for every 32 MB of text. If that costs more
    than shuffling the texts, set ``send_probes`` to shuffle the probes to the shards instead. This
    is also the fallback, with a warning, if only Spark can read the shared scratch directory.
    """
    if not 2 <= min_documents <= _MAX_COUNT:
        raise ValueError(f"min_documents lies between 2 and {_MAX_COUNT}")
    docs, index = with_small_arrow_batches(docs), index or build_line_index(docs)
    if not send_probes:
        if _is_pyarrow_readable(index.shards.inputFiles()):
            return _probe_map_side(docs, index, min_documents, cache_bytes)
        _log.warning(
            "PyArrow cannot open the shared folder, so probes and texts are shuffled"
        )
    return _probe_with_shuffle(docs, index, min_documents, probes_per_task)
