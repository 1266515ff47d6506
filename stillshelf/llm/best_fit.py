"""Pack whole documents into sequences using vector best-fit decreasing bin packing.

A sequence has three capacities: tokens, documents and attention cost. Chunks of equal length have
the same demand, and sequences with the same placement history have the same remaining capacity. A
global best-fit pass can therefore be planned from a histogram of chunk lengths, whose size is
bounded by the context window. Spark tokenizes, splits, counts and ranks the chunks, then assigns
each to a sequence by rank.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, spark_partition_id

from stillshelf.llm.batches import with_small_arrow_batches
from stillshelf.llm.columns import sanitize_text
from stillshelf.llm.encoders import TextEncoder, load_encoder
from stillshelf.llm.ragged import Ragged, ranges
from stillshelf.operators.joins import broadcast_if_small
from stillshelf.sources.scratch import materialize
from stillshelf.sources.tables import create_small_df

_CHUNKS_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids binary, earlier bigint"
)
_RUNS_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)
FIT_RULES = ("norm", "dot")


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits on tokens, documents and attention cost.

    Attention does not cross chunk boundaries, so its cost is the sum of the squared chunk lengths.
    The default limit is the cost of a single chunk that fills the sequence.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None

    def __post_init__(self) -> None:
        if self.limits.min() < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def limits(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention], np.int64)

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def plan_runs(
    counts: Mapping[int, int], capacity: SequenceCapacity, rule: str = "norm"
) -> list[tuple]:
    """Plan the best-fit decreasing placement of ``counts[length]`` chunks of each length.

    Returns one ``_RUNS_SCHEMA`` row per run of placements. Among the sequences that fit a chunk in
    all three dimensions, ``norm`` minimizes the weighted squared norm of the residual capacity, and
    ``dot`` minimizes its weighted dot product with the chunk's demand. Ties go to the lowest
    sequence ID. Each dimension is weighted by the corpus's total demand for it.

    A placement only tightens the chosen sequence's fit, so it takes equal-length chunks until no
    more fit, followed by the sequences identical to it. Each length splits at most one group of
    identical sequences, which bounds the work regardless of the counts.
    """
    limits = capacity.limits
    lengths = sorted(counts, reverse=True)
    demands = np.array(
        [(length, 1, length**2) for length in lengths], np.int64
    ).reshape(-1, 3)
    weights = np.array([counts[length] for length in lengths], float) @ (
        demands / limits
    )
    # Track the remaining capacity, first sequence ID and size of each group of identical sequences.
    # Group 0 initially holds all the unopened sequences.
    remaining = np.zeros((2 * len(lengths) + 1, 3), np.int64)
    first_ids, group_sizes = np.zeros((2, len(remaining)), np.int64)
    remaining[0], group_sizes[0], num_groups, runs = limits, sum(counts.values()), 1, []

    for length, demand in zip(lengths, demands):
        feasible = np.flatnonzero((remaining[:num_groups] >= demand).all(axis=1))
        residual = (remaining[feasible] - demand) / limits
        scores = (
            residual * (residual if rule == "norm" else demand / limits) * weights
        ).sum(axis=1)
        candidates = feasible[np.lexsort((first_ids[feasible], scores))].tolist()[::-1]
        rank = 0
        while num_unplaced := counts[length] - rank:
            group = candidates.pop()
            per_sequence = min(int((remaining[group] // demand).min()), num_unplaced)
            num_used = min(int(group_sizes[group]), num_unplaced // per_sequence)
            if num_used < group_sizes[group]:
                remaining[num_groups], first_ids[num_groups] = (
                    remaining[group],
                    first_ids[group] + num_used,
                )
                group_sizes[num_groups], group_sizes[group] = (
                    group_sizes[group] - num_used,
                    num_used,
                )
                candidates.append(num_groups)
                num_groups += 1
            offset = int(limits[0] - remaining[group, 0])
            runs.append(
                (
                    length,
                    rank,
                    rank + num_used * per_sequence,
                    per_sequence,
                    int(first_ids[group]),
                    offset,
                )
            )
            remaining[group] -= per_sequence * demand
            rank += num_used * per_sequence
    return runs


def _split_into_chunks(
    docs: DataFrame, encoder: TextEncoder, separator_id: int, max_length: int
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``max_length`` tokens.

    ``part`` is the chunk's partition ID, and ``earlier`` is the number of preceding chunks of the
    same length in that partition.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(max_length + 1, np.int64)
        for batch in batches:
            encoded = encoder.encode_texts(batch["text"])
            token_ids = np.insert(
                encoded.values, encoded.offsets[1:], separator_id
            ).astype("<u4")
            num_full_chunks = encoded.lengths // max_length
            first_length = encoded.lengths % max_length + 1
            doc_idx = np.repeat(np.arange(len(encoded)), num_full_chunks + 1)
            chunk_idx = ranges(np.zeros_like(num_full_chunks), num_full_chunks + 1)
            lengths = np.where(chunk_idx == 0, first_length[doc_idx], max_length)
            batch_counts = np.bincount(lengths, minlength=len(running_counts))
            local_ranks = np.empty_like(lengths)
            local_ranks[np.argsort(lengths, kind="stable")] = ranges(
                running_counts, batch_counts
            )
            running_counts += batch_counts
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": first_length[doc_idx] + chunk_idx * max_length - lengths,
                    "length": lengths,
                    "ids": Ragged(token_ids, lengths).to_binary().cast(pa.binary()),
                    "earlier": local_ranks,
                }
            )

    texts_df = with_small_arrow_batches(docs).select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return texts_df.mapInArrow(chunk_batches, _CHUNKS_SCHEMA).withColumn(
        "part", spark_partition_id()
    )


def pack_best_fit(
    docs: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: str = "norm",
) -> DataFrame:
    """Return one row per document chunk (``piece``), with its ``sequence_id`` and ``offset``.

    Each document is tokenized and terminated with ``separator_id``, so a null or empty text yields
    only the separator. A document is split only if it exceeds the sequence capacity: the first
    chunk holds the remainder and the rest have the maximum length. ``ids`` holds the chunk's
    ``length`` token IDs, beginning at ``start``, as little-endian 32-bit integers. See
    ``plan_runs`` for ``rule``.

    Every row is packed, including duplicates and rows with a null ID. Other columns are ignored,
    and empty input gives an empty result. Equal-length chunks are placed in input order, but the
    chunk lengths in each sequence are independent of input order and partitioning.
    """
    if rule not in FIT_RULES:
        raise ValueError(f"the rule is one of {FIT_RULES}, not {rule!r}")
    encoder = load_encoder(tokenizer_path)
    chunks_df = materialize(
        _split_into_chunks(docs, encoder, separator_id, capacity.longest_piece)
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    partition_counts_df = chunks_df.groupBy("length", "part").count()
    rank_offsets_df = materialize(
        partition_counts_df.withColumn("shift", running_count - col("count"))
    )
    counts = dict(rank_offsets_df.groupBy("length").agg(F.sum("count")).collect())
    runs_df = create_small_df(
        docs.sparkSession, plan_runs(counts, capacity, rule), _RUNS_SCHEMA
    )

    rank = col("shift") + col("earlier")
    per_sequence = col("per_sequence")
    rank_in_run = rank - col("first_rank")
    return (
        chunks_df.join(broadcast_if_small(rank_offsets_df), ["length", "part"])
        .join(broadcast_if_small(runs_df), "length")
        .filter((rank_in_run >= 0) & (rank < col("end_rank")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids",
            (
                col("first_sequence") + call_function("div", rank_in_run, per_sequence)
            ).alias("sequence_id"),
            (col("first_offset") + rank_in_run % per_sequence * col("length")).alias(
                "offset"
            ),
        )
    )
