"""Pack documents into training sequences, grouping documents that share rare words.

Documents are sharded by MinHash, and each shard gets its own BM25 index. The first document of a
sequence is its seed, and the seed's highest-scoring unused neighbours fill the context window. A
document that overflows is split and its remainder seeds the next sequence, so only the last
sequence of a shard needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from stillshelf.llm.bm25 import Bm25Index
from stillshelf.llm.columns import sanitize_text
from stillshelf.llm.encoders import WordBatch, load_encoder
from stillshelf.llm.lexical_shards import shard_by_minhash
from stillshelf.llm.ragged import Ragged, ranges

_CHUNKS_SCHEMA = (
    "doc_id bigint, copy bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
_MAX_TASKS = 100_000


def _fill_windows(
    doc_lengths: list[int], index: Bm25Index, first_occurrences: np.ndarray, window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the document index, start and length of each chunk, in packing order."""
    unused = np.ones(len(doc_lengths), bool)
    offset, doc, seed, relevance = 0, 0, 0, None
    for _ in doc_lengths:
        if offset:
            if relevance is None:
                relevance = index.scores(seed)
            # Rank duplicates last: they would be the top match and only teach the model to copy.
            relevance[first_occurrences == first_occurrences[doc]] = -1
            doc = int(np.where(unused, relevance, -2).argmax())
        else:
            doc = int(unused.argmax())
        unused[doc] = False
        start = 0
        while start < doc_lengths[doc]:
            if not offset:
                seed, relevance = doc, None
            length = min(doc_lengths[doc] - start, window - offset)
            yield doc, start, length
            start = start + length
            offset = (offset + length) % window


def _originals(shard: pa.Table) -> np.ndarray:
    """Return, for each row, the index of the first row with the same id and text."""
    first_seen = {}
    keys = zip(shard["doc_id"].to_pylist(), shard["digest"].to_pylist())
    return np.array([first_seen.setdefault(key, row) for row, key in enumerate(keys)])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    window: int = 4096,
    shard_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Pack documents into sequences of up to ``window`` tokens, returning one row per chunk.

    Each document is tokenized and ``separator_id`` is appended, giving ``doc_tokens`` tokens. A
    null or empty text has only the separator. A chunk covers ``length`` tokens from ``start``,
    stored in ``ids`` as little-endian 32-bit integers, and sits at ``offset`` in ``sequence_id``.

    Every row is packed, including rows with a null id. Duplicate rows are numbered from 0 in
    ``copy`` and share a sequence only if no other document is left. Ties between neighbours are
    broken by hash, so the result is independent of row order and partitioning. Neighbour search is
    limited to the seed's shard, which holds most close matches but only some of the weak ones.
    Long texts are split into as many chunks as needed, other columns are ignored, and empty input
    produces empty output.
    """
    encoder = load_encoder(tokenizer_path)
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sharded, n_shards = shard_by_minhash(texts, shard_bytes)

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("digest", "doc_id", "repeat")]
        )
        words = WordBatch(shard["text"].combine_chunks())
        first_occurrences = _originals(shard)
        text_ids = encoder.encode(words)
        ids = Ragged(
            np.insert(text_ids.values, text_ids.offsets[1:], separator_id),
            text_ids.lengths + 1,
        )
        spans = _fill_windows(
            ids.lengths.tolist(), Bm25Index(words), first_occurrences, window
        )
        doc, start, length = np.array(list(spans)).T
        chunks = Ragged(
            ids.values[ranges(ids.offsets[doc] + start, length)].astype("<u4"), length
        )
        sequence, offset = np.divmod(chunks.offsets[:-1], window)
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(doc),
                "copy": pc.coalesce(
                    pc.add(shard["repeat"].take(doc), -1), doc - first_occurrences[doc]
                ),
                "start": start,
                "length": length,
                "doc_tokens": ids.lengths[doc],
                "sequence_id": sequence * n_shards + key[0].as_py(),
                "offset": offset,
                "ids": chunks.to_binary().cast(pa.binary()),
            }
        )

    return (
        sharded.withColumn("digest", xxhash64("doc_id", "text"))
        # Hash partitioning would cause skew, giving some tasks several times the average load.
        .repartitionById(min(n_shards, _MAX_TASKS), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _CHUNKS_SCHEMA)
    )
