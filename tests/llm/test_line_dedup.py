from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from stillshelf.llm.line_dedup import build_line_index, drop_repeated_lines
from stillshelf.llm.line_dedup_sql import LINE_DEDUP_SQL
from stillshelf.llm.perfect_hash import PerfectHash
from stillshelf.llm.queries import line_dedup
from tests.llm.corpus import (
    ascii_lower,
    make_edge_case_texts,
    to_multiset,
    make_random_text,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")
PARAMETRIZE_STRATEGIES = pytest.mark.parametrize(
    "way",
    [{}, {"cache_bytes": 100}, {"send_probes": True, "probes_per_task": 100}],
    ids=["in_place", "small_cache", "at_shards"],
)


def reference_line_dedup(texts: list[tuple]) -> Counter:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    owners, rows = {}, Counter()
    for doc_id, text in sorted(texts, key=lambda row: (row[0] is None, row[0])):
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if len(normalize(x)) < 10
            or owners.setdefault(normalize(x), doc_id) == doc_id
        ]
        rows[
            doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        ] += 1
    return rows


@pytest.mark.parametrize("count", [1, 2, 63, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, (count, 2))
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 3.5 * count + 256


@PARAMETRIZE_STRATEGIES
def test_edge_case_dedup_matches_reference(documents, way):
    texts = make_edge_case_texts() + [
        (20, "ten chars!\nnine char\nÉÉÉÉÉÉÉÉÉ\nÉTÉ en France\nten chars!\n"),
        (
            21,
            "\tTEN Chars!\r\nnine char\nÉÉÉÉÉÉÉÉÉ\nété en france\nten  chars!\nten chars!",
        ),
        *(
            (n, f"{make_random_text(n, 5)}\nA line that all share\n\n{n % 7:012}")
            for n in range(30, 330)
        ),
    ]
    docs_df = documents(texts)
    index = build_line_index(docs_df, lines_per_shard=2)
    deduped_df = drop_repeated_lines(docs_df, index, **way)
    assert index.n_shards > 3
    assert to_multiset(deduped_df, *RESULT_COLUMNS) == reference_line_dedup(texts)
    assert sorted(deduped_df.columns) == sorted(map(str.lower, docs_df.columns))


@PARAMETRIZE_STRATEGIES
def test_prebuilt_index_drops_only_indexed_lines_meeting_min_documents(documents, way):
    second_lines = {1: "", 2: "in two of them", 3: "in two of them"}
    indexed_texts = [
        (n, f"in all three of them\n{line}\n{make_random_text(n, 5)}")
        for n, line in second_lines.items()
    ]
    rare_lines = "\n".join(make_random_text(n, 5) for n in range(1, 300))
    new_df = documents([(9, f"in all three of them\nin two of them\n{rare_lines}")])
    index = build_line_index(documents(indexed_texts), lines_per_shard=1)
    deduped_df = drop_repeated_lines(new_df, index, min_documents=3, **way)
    assert deduped_df.first().text == f"in two of them\n{rare_lines}"


@PARAMETRIZE_STRATEGIES
@pytest.mark.parametrize("texts", [[], [(1, None), (2, "short\nshort"), (3, "short")]])
def test_drops_nothing_from_input_without_long_lines(documents, texts, way):
    assert to_multiset(
        drop_repeated_lines(documents(texts), **way), *RESULT_COLUMNS
    ) == reference_line_dedup(texts)


def test_sample_corpus_matches_reference_sql(spark, small_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
        expected = conn.sql(LINE_DEDUP_SQL).fetchall()
    assert to_multiset(line_dedup(spark, small_data)) == Counter(expected)


def test_index_larger_than_cache_does_not_shuffle_text(
    documents, configure, monkeypatch, capsys
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})
    monkeypatch.setattr("stillshelf.llm.line_dedup._SWEEP_BYTES", 9000)
    texts = [
        (n, "\n".join(make_random_text(n * line % 997, 4) for line in range(20)))
        for n in range(300)
    ]
    index = build_line_index(documents(texts), lines_per_shard=100)
    deduped_df = drop_repeated_lines(documents(texts), index, cache_bytes=4000)
    deduped_df.explain()
    assert index.n_shards > 8 and "Exchange" not in capsys.readouterr().out
    assert to_multiset(deduped_df, *RESULT_COLUMNS) == reference_line_dedup(texts)


@PARAMETRIZE_STRATEGIES
def test_udfs_do_not_return_string_or_binary_types(documents, monkeypatch, way):
    arrow_udf, return_types = F.arrow_udf, []
    monkeypatch.setattr(
        F, "arrow_udf", lambda dtype: return_types.append(dtype) or arrow_udf(dtype)
    )
    texts = [
        (n, f"\nA line that all share\r\n{make_random_text(n, 5)}\n\n")
        for n in range(1, 4)
    ]
    assert to_multiset(
        drop_repeated_lines(documents(texts), **way), *RESULT_COLUMNS
    ) == reference_line_dedup(texts)
    assert return_types and not any(
        "string" in dtype or "binary" in dtype for dtype in return_types
    )
