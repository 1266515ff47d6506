"""Tests for the corpus pipeline. All documents, including the toxic ones, are synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stillshelf.llm import queries
from stillshelf.sources.outputs import Outputs
from tests.llm.corpus import (
    make_document_rows,
    make_edge_case_texts,
    to_multiset,
    make_random_text,
    split_words,
)

PASSAGE = make_random_text(999, 60)


def store(data_dir, documents, table, texts, labels) -> str:
    documents(texts).write.parquet(f"{data_dir}/documents.parquet")
    table("doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(
    spark, documents, table, tmp_path, out
):
    texts = {n: make_random_text(n, 80) for n in range(100, 160)}
    texts |= {
        n: f"{make_random_text(n, 50)} grolch {make_random_text(-n - 50, 30)} grolch"
        for n in range(200, 212)
    }
    texts |= {n: f"{make_random_text(n, 40)}\n{PASSAGE}" for n in (300, 301)}
    texts |= {
        400: make_random_text(400, 4000),
        401: f"{make_random_text(400, 4000)} more",
    }
    labels = [(n, int(n >= 200)) for n in [*range(100, 150), *range(200, 209)]]
    data_dir = store(tmp_path, documents, table, texts.items(), labels)
    pieces = corpus_pipeline.run(spark, data_dir, out).collect()

    stage_dfs = [
        Outputs(spark, out).table(name).read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        tuple(df.columns) == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_dfs
    )
    non_toxic, line_deduped, near_deduped, mixed = (df.collect() for df in stage_dfs)
    expected = {n: text for n, text in texts.items() if n // 100 != 2}
    assert {row.doc_id: row.text for row in non_toxic} == expected
    expected[301] = make_random_text(301, 40)
    assert {row.doc_id: row.text for row in line_deduped} == expected
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    del expected[401]
    assert {row.doc_id: row.text for row in near_deduped} == expected

    copy_counts = Counter(row.doc_id for row in mixed)
    word_counts = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    ]
    assert set(mixed) <= set(near_deduped) and max(copy_counts.values()) == 2
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=4000 / 2 + 80)
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == copy_counts


@pytest.fixture
def on_awkward_rows(spark, documents, table, tmp_path):
    data_dir = store(tmp_path, documents, table, [], [(None, None), (5, 0)])

    def run_stage(name: str, texts: list[tuple]):
        result_df = dict(corpus_pipeline.STAGES)[name](
            spark, documents(texts), data_dir
        )
        assert (
            name == "packing"
            or tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        )
        return result_df

    return run_stage


def test_toxicity_stage_drops_only_toxic_edge_case_row(on_awkward_rows):
    non_toxic_df = on_awkward_rows(
        "toxicity", [*make_edge_case_texts(), (None, "you stupid idiot")]
    )
    assert to_multiset(non_toxic_df) == Counter(
        make_document_rows(make_edge_case_texts())
    )


def test_line_dedup_stage_drops_only_lines_seen_in_earlier_documents(on_awkward_rows):
    # Document 6 and those with a null id each have one line, which also occurs in document 5 or 2**62.
    expected = Counter(
        (doc_id, deduped_text, lang, source, len(deduped_text))
        for doc_id, text, lang, source, _ in make_document_rows(make_edge_case_texts())
        for deduped_text in ["" if text is None or doc_id in (6, None) else text]
    )
    assert (
        to_multiset(on_awkward_rows("line_dedup", make_edge_case_texts())) == expected
    )


def test_near_dedup_stage_keeps_one_row_per_duplicate_group(on_awkward_rows):
    expected_texts = [make_edge_case_texts()[n] for n in (0, 3, 4, 6, 8, 11, 12, 13)]
    deduped_df = on_awkward_rows("simhash_near_dedup", make_edge_case_texts())
    assert to_multiset(deduped_df) == Counter(make_document_rows(expected_texts))


def test_mixing_stage_row_counts_match_sampling_decisions(on_awkward_rows, documents):
    decisions = queries.build_source_mix(
        documents(make_edge_case_texts())
    ).decisions.collect()
    copy_counts = {(d.doc_id, *d.sources, d.size): len(d.taken_for) for d in decisions}
    expected = Counter()
    for row in make_document_rows(make_edge_case_texts()):
        expected[row] += copy_counts[row[0], row[3], len(split_words(row[1]))]
    mixed = to_multiset(on_awkward_rows("source_mixing", make_edge_case_texts()))
    assert mixed == expected and 2**62 in {row[0] for row in mixed}
    assert all(split_words(row[1]) for row in mixed) and max(copy_counts.values()) == 2


def test_packing_stage_packs_each_token_exactly_once(on_awkward_rows, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary(queries.PACKING_VOCABULARY))
    expected = Counter()
    for doc_id, text in make_edge_case_texts():
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        expected.update((doc_id, n_tokens, pos) for pos in range(n_tokens))
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + pos)
        for piece in on_awkward_rows("packing", make_edge_case_texts()).collect()
        for pos in range(piece.length)
    )


def test_empty_input_returns_no_pieces(spark, documents, table, tmp_path):
    assert (
        corpus_pipeline.run(spark, store(tmp_path, documents, table, [], [])).collect()
        == []
    )
