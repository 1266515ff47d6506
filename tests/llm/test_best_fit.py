"""Test vector best-fit packing against a naive reference implementation and the tokenizer."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stillshelf.llm import queries
from stillshelf.llm.best_fit import (
    FIT_RULES,
    SequenceCapacity,
    pack_best_fit,
    plan_runs,
)
from stillshelf.llm.encoders import ByteLevelWordEncoder, load_encoder
from tests.llm.corpus import make_edge_case_texts, to_multiset, make_random_text

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎　aZéàß×09.,'-東🙂",
    "'s",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path(vocabulary) -> str:
    return vocabulary(queries.BEST_FIT_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path) -> ByteLevelWordEncoder:
    return load_encoder(path)


def reference_best_fit(
    lengths: list[int], capacity: SequenceCapacity, rule: str
) -> list[list[int]]:
    """Return the chunk lengths in each sequence, scanning every sequence for every chunk."""
    limits = capacity.limits
    counts = Counter(sorted(lengths, reverse=True))
    demands = {length: np.array([length, 1, length**2]) for length in counts}
    weights = np.array(list(counts.values()), float) @ (
        np.array(list(demands.values())) / limits
    )
    remaining_capacity = np.tile(limits, (len(lengths), 1))
    sequences = defaultdict(list)
    for length in counts.elements():
        residual = (remaining_capacity - demands[length]) / limits
        scores = (
            residual
            * (residual if rule == "norm" else demands[length] / limits)
            * weights
        ).sum(1)
        best_sequence = np.where(residual.min(axis=1) >= 0, scores, np.inf).argmin()
        remaining_capacity[best_sequence] -= demands[length]
        sequences[best_sequence].append(length)
    return [sequences[sequence_id] for sequence_id in range(len(sequences))]


def lengths_per_sequence(placements: list[tuple]) -> list[list[int]]:
    """Group chunk lengths by sequence, asserting that the offsets are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return [sequences[sequence_id] for sequence_id in range(len(sequences))]


def reference_chunks(
    tokenizer: Tokenizer, texts: list[tuple], max_length: int
) -> list[tuple]:
    chunks = []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -max_length)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_word_encoder_matches_tokenizer_ids(encoder, tokenizer, texts):
    assert isinstance(encoder, ByteLevelWordEncoder)
    encoded = encoder.encode_texts(pa.array(texts))
    for row, text in enumerate(texts):
        assert (
            encoded.row(row).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("rule", FIT_RULES)
@pytest.mark.parametrize(
    "capacity",
    [SequenceCapacity(40), SequenceCapacity(40, 3), SequenceCapacity(40, 6, 500)],
)
def test_plan_runs_matches_reference_best_fit(capacity, rule):
    for rng in map(random.Random, range(40)):
        length_pool = rng.choices(
            range(1, capacity.longest_piece + 1), k=rng.randint(1, 25)
        )
        lengths = rng.choices(length_pool, k=rng.randint(1, 200))
        runs = plan_runs(Counter(lengths), capacity, rule)
        placements = [
            (
                first_sequence + n // per_sequence,
                offset + n % per_sequence * length,
                length,
            )
            for length, start, end, per_sequence, first_sequence, offset in runs
            for n in range(end - start)
        ]
        assert lengths_per_sequence(placements) == reference_best_fit(
            lengths, capacity, rule
        )


def test_plan_stays_small_for_a_trillion_chunks():
    runs = plan_runs(
        {length: 10**11 // length for length in range(1, 1025)}, SequenceCapacity()
    )
    assert len(runs) < 20_000


@pytest.mark.parametrize(
    "capacity", [SequenceCapacity(), SequenceCapacity(64, 3, 1700)]
)
def test_packs_edge_case_documents_losslessly_within_capacity(
    documents, configure, path, tokenizer, capacity
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 9})
    texts = make_edge_case_texts() + [
        (100 + n, make_random_text(n, n % 23)) for n in range(100)
    ]
    packed_df = pack_best_fit(documents(texts), path, 2, capacity)
    expected = reference_chunks(tokenizer, texts, capacity.longest_piece)
    assert to_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(expected)
    sequences = lengths_per_sequence(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert sequences == reference_best_fit(
        [chunk[3] for chunk in expected], capacity, "norm"
    )
    used_capacity = np.array(
        [(sum(s), len(s), sum(n * n for n in s)) for s in sequences]
    )
    assert (used_capacity <= capacity.limits).all()


def test_handles_empty_input_and_rejects_invalid_settings(documents, path):
    assert pack_best_fit(documents([]), path, 2).isEmpty()
    with pytest.raises(ValueError, match="rule"):
        pack_best_fit(documents([]), path, 2, rule="first")
    with pytest.raises(ValueError, match="capacity"):
        SequenceCapacity(documents=0)


def test_packs_sample_corpus_with_minimal_padding(spark, small_data, tokenizer):
    texts = (
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_chunks(tokenizer, texts, 1024)
    ]
    packed_df = queries.best_fit_sequences(spark, small_data)
    assert to_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(expected)
    sequences = lengths_per_sequence(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert max(map(sum, sequences)) <= 1024
    assert sum(map(sum, sequences)) > 0.99 * 1024 * len(sequences)
