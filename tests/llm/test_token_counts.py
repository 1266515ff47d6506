import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stillshelf.llm.merging import MergeTable
from stillshelf.llm.queries import COUNTING_VOCABULARY, token_counts
from stillshelf.llm.ragged import Ragged
from stillshelf.llm.token_counts import SentencePieceCounter, count_tokens
from tests.llm.corpus import make_edge_case_texts, to_multiset


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(model_file=vocabulary(COUNTING_VOCABULARY))


@pytest.fixture(scope="module")
def counter(vocabulary):
    return SentencePieceCounter(vocabulary(COUNTING_VOCABULARY))


def test_merge_order_is_lowest_rank_then_leftmost():
    merge_table = MergeTable([(0, 1, 3, 1), (1, 2, 4, 0), (0, 0, 5, 2)])
    merged = merge_table.merge(
        Ragged.from_lists([[0, 1, 2], [0, 0, 0], [2], [0, 1], [0] * 1001])
    )
    assert merged.to_arrow().to_pylist() == [[0, 4], [5, 0], [2], [3], [5] * 500 + [0]]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" ▁\n\r\tthea.=-0é"), min_size=1))
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert list(counter.count(texts)) == [len(library.encode(text)) for text in texts]


def test_counts_match_sentencepiece_for_character_runs_of_varying_length(
    counter, library
):
    rng = random.Random(0)
    texts = [
        char * n + "x" for char in " =a" for n in [*range(70), 511, 512, 513, 2000]
    ]
    texts += ["".join(rng.choices("etaoinsh", k=n)) for n in (500, 600, 20_000)]
    assert list(counter.count(texts)) == [len(library.encode(text)) for text in texts]


def test_count_tokens_handles_edge_cases_and_preserves_columns(
    documents, vocabulary, library
):
    docs_df = documents(make_edge_case_texts())
    counts_df = count_tokens(docs_df, vocabulary(COUNTING_VOCABULARY))
    expected = [
        (doc_id, len(library.encode(text or "")))
        for doc_id, text in make_edge_case_texts()
    ]
    assert to_multiset(counts_df, "doc_id", "n_tokens") == Counter(expected)
    assert sorted(counts_df.columns) == sorted(docs_df.columns)


def test_empty_input_returns_no_rows(documents, vocabulary):
    assert count_tokens(documents([]), vocabulary(COUNTING_VOCABULARY)).collect() == []


def test_counts_match_sentencepiece_for_sample_corpus(spark, small_data, library):
    expected = Counter()
    for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        n_tokens = len(library.encode(row["text"]))
        expected[
            row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 4096
        ] += 1
    assert to_multiset(token_counts(spark, small_data)) == expected
