import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stillshelf.llm.bm25 import Bm25Index
from stillshelf.llm.encoders import WordEncoder, WordBatch, load_encoder
from stillshelf.llm.lexical_shards import shard_by_minhash
from stillshelf.llm.packing import _fill_windows, pack_documents
from stillshelf.llm.queries import PACKING_VOCABULARY, packed_sequences
from tests.llm.corpus import make_edge_case_texts, to_multiset, make_random_text


@pytest.fixture(scope="module")
def path(vocabulary):
    return vocabulary(PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return load_encoder(path)


def sequence_lengths(pieces) -> list[int]:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


_FRAGMENTS = st.sampled_from(
    ["'s", "'LL", " ", "\n", "<|endoftext|>", "ß", "É", "Σ", "42", "the"]
)
_TEXTS = st.lists(
    _FRAGMENTS | st.text(st.characters(max_codepoint=255)) | st.text()
).map("".join)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(_TEXTS, min_size=1, max_size=4))
def test_word_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    assert isinstance(encoder, WordEncoder)
    encoded = encoder.encode(WordBatch(pa.array(texts))).to_arrow().to_pylist()
    assert encoded == [ids_of(text) for text in texts]


def test_whitespace_preserving_vocabulary_matches_reference_tokenizer(vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    text = "Two  spaces\n\nand a break"
    encoded = load_encoder(path).encode(WordBatch(pa.array([text])))
    assert list(encoded.values) == Tokenizer.from_file(path).encode(text).ids


def test_scores_match_bm25_formula():
    docs = [
        make_random_text(seed, 5 + 3 * seed, vocabulary=60).split()
        for seed in range(12)
    ]
    avg_doc_len = sum(map(len, docs)) / len(docs)

    def score_term(term: str, doc: list[str]) -> float:
        doc_freq = sum(term in other for other in docs)
        term_freq = doc.count(term)
        idf = math.log(1 + (len(docs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(doc) / avg_doc_len))
        )

    index = Bm25Index(
        WordBatch(pa.array([" ".join(doc).capitalize() + "." for doc in docs]))
    )
    expected = [sum(score_term(term, doc) for term in set(docs[0])) for doc in docs[1:]]
    assert list(index.scores(0)[1:]) == pytest.approx(expected)


def test_fill_windows_matches_greedy_reference_ignoring_stop_words():
    docs = [
        ["the"] * (n % 3) + make_random_text(n, 9 + n % 50, vocabulary=400).split()
        for n in range(150)
    ]
    doc_freqs = Counter(t for doc in docs for t in set(doc))
    avg_doc_len = sum(map(len, docs)) / len(docs)

    def score_document(doc: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(docs[doc]) / avg_doc_len)
        return math.fsum(
            math.log((len(docs) + 1) / (doc_freqs[term] + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
            for term, term_freq in Counter(docs[doc]).items()
            if term in docs[seed_doc] and doc_freqs[term] <= 32
        )

    remaining, tokens = list(range(len(docs))), []
    while remaining:
        seed_doc = tokens[len(tokens) // 128 * 128][0] if len(tokens) % 128 else None
        remaining.remove(
            doc := (
                remaining[0] if seed_doc is None else max(remaining, key=score_document)
            )
        )
        tokens += [(doc, pos) for pos in range(len(docs[doc]))]
    index = Bm25Index(WordBatch(pa.array(map(" ".join, docs))))
    pieces = _fill_windows(list(map(len, docs)), index, np.arange(len(docs)), 128)
    assert [
        (doc, start + n) for doc, start, length in pieces for n in range(length)
    ] == tokens
    assert doc_freqs["the"] > 32


@pytest.mark.parametrize("shard_bytes, count", [(512_000, 4), (40_000, 52)])
def test_minhash_shards_are_balanced_and_colocate_near_duplicates(
    table, shard_bytes, count
):
    texts = [
        (n, f"the {make_random_text(n // 2, 110)} {make_random_text(n + 5000, 2)}")
        for n in range(2000)
    ]
    sharded_df, n_shards = shard_by_minhash(
        table("doc_id bigint, text string", texts), shard_bytes
    )
    shard_by_doc = dict(sharded_df.select("doc_id", "shard").collect())
    assert (
        n_shards == count
        and max(Counter(shard_by_doc.values()).values()) <= 2000 / count + 1
    )
    assert sum(
        shard_by_doc[n] == shard_by_doc[n ^ 1] for n in shard_by_doc
    ) >= 0.85 * len(shard_by_doc)


def test_packs_same_topic_documents_into_one_window(documents, path):
    topics = ["red green blue", "cat dog horse", "north south east", "one two three"]
    docs_df = documents([(n, topics[n % 4]) for n in range(20)])
    topics_by_sequence = defaultdict(set)
    for piece in pack_documents(docs_df, path, 2, window=20).collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 4)
    assert sorted(map(sorted, topics_by_sequence.values())) == [[0], [1], [2], [3]]


def test_packs_duplicate_rows_into_separate_sequences(documents, path):
    docs_df = documents([(1, "red green blue"), (2, "cat dog horse")] * 2)
    pieces_df = pack_documents(docs_df, path, 2, window=8)
    assert set(to_multiset(pieces_df, "sequence_id", "doc_id").values()) == {1}
    assert set(to_multiset(pieces_df, "doc_id", "copy")) == {
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    }


def test_heavily_duplicated_row_is_distributed_across_shards(documents, path):
    docs_df = documents([(None, None)] * 300 + [(n, "word") for n in range(600)])
    pieces = pack_documents(docs_df, path, 2, shard_bytes=100 * 512).collect()
    assert max(Counter(piece.sequence_id for piece in pieces).values()) < 150
    assert sorted(piece.copy for piece in pieces if piece.doc_id is None) == list(
        range(300)
    )


def test_edge_case_documents_round_trip_through_full_sequences(documents, path, ids_of):
    docs_df = documents(make_edge_case_texts())
    pieces = pack_documents(docs_df, path, 2, window=64, shard_bytes=80_000).collect()
    rebuilt, n_shards = [], 3
    for piece in sorted(
        pieces, key=lambda p: (p.sequence_id % n_shards, p.sequence_id, p.offset)
    ):
        if piece.start == 0:
            rebuilt.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.start == len(rebuilt[-1][2]) and len(piece.ids) == 4 * piece.length
        rebuilt[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    expected = [
        (i, len(ids_of(text)) + 1, [*ids_of(text), 2])
        for i, text in make_edge_case_texts()
    ]
    assert sorted(rebuilt, key=str) == sorted(expected, key=str)
    assert set(sequence_lengths(pieces)[n_shards:]) == {64}

    repartitioned_pieces = pack_documents(
        docs_df.repartition(5), path, 2, window=64, shard_bytes=80_000
    ).collect()
    assert sorted(repartitioned_pieces, key=str) == sorted(pieces, key=str)


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "")]])
def test_input_without_words_returns_only_separators(documents, path, texts):
    pieces = pack_documents(documents(texts), path, 2).collect()
    assert [bytes(piece.ids) for piece in pieces] == [b"\2\0\0\0"] * len(texts)


def test_sample_corpus_checksums_match_token_ids(spark, tiny_data, ids_of):
    rows = pq.read_table(f"{tiny_data}/documents.parquet").to_pylist()
    token_ids = {
        row["doc_id"]: np.array([*ids_of(row["text"]), 2], "<u4") for row in rows
    }
    pieces = packed_sequences(spark, tiny_data).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert sum(sequence_lengths(pieces)) == sum(map(len, token_ids.values()))
    assert set(sequence_lengths(pieces)[1:]) == {4096}
