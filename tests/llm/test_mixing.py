import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from stillshelf.llm.flow import (
    STEPS_PER_EPOCH,
    allocate_capped_quotas,
    solve_min_cost_flow,
)
from stillshelf.llm.mixing import mix_sources
from stillshelf.llm.queries import build_source_mix, source_mix
from tests.llm.corpus import (
    make_edge_case_texts,
    to_multiset,
    make_random_text,
    split_words,
)


def test_quota_above_cap_is_redistributed_by_weight():
    weights = {"a": 5, "b": 2, "c": 1, "d": 1}
    caps = {"a": 10, "b": 40, "c": 99, "d": 99, "e": 5}
    assert allocate_capped_quotas(Fraction(100), weights, caps) == dict(
        a=10, b=40, c=25, d=25, e=0
    )


@pytest.mark.parametrize("seed", range(12))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    sizes = {pattern: rng.randint(1, 5) for pattern in [("a", "b"), ("a",), ("b",)]}
    quotas = {source: rng.randint(0, 14) for source in "ab"}

    def compute_cost(n_words: int, size: int) -> int:
        return sum(-(-word * STEPS_PER_EPOCH // size) for word in range(1, n_words + 1))

    def score_allocation(
        both_a: int, both_b: int, only_a: int, only_b: int
    ) -> tuple[int, int]:
        allocated = [both_a + both_b, only_a, only_b]
        within_quotas = (
            both_a + only_a <= quotas["a"] and both_b + only_b <= quotas["b"]
        )
        if not within_quotas or any(
            n_words > 2 * size for n_words, size in zip(allocated, sizes.values())
        ):
            return -1, 0
        return sum(allocated), -sum(map(compute_cost, allocated, sizes.values()))

    flow = solve_min_cost_flow(sizes, quotas, max_epochs=2)
    actual = flow["a"]["a", "b"], flow["b"]["a", "b"], flow["a"]["a",], flow["b"]["b",]
    assert score_allocation(*actual) == max(
        score_allocation(*amounts) for amounts in product(range(11), repeat=4)
    )


def test_shared_documents_are_assigned_to_avoid_upsampling(table):
    tags = [["web"]] * 100 + [["web", "code"]] * 100 + [["code"]] * 20 + [[], None]
    rows = [(n, make_random_text(n, 16), doc_tags) for n, doc_tags in enumerate(tags)]
    docs_df = table("doc_id bigint, text string, tags array<string>", rows)
    mix = mix_sources(docs_df, {"web": 1, "code": 1}, col("tags"))
    decisions = mix.decisions.collect()
    assert Counter(len(row.taken_for) for row in decisions) == {1: 220, 0: 2}
    assert Counter(s for row in decisions for s in row.taken_for) == {
        "web": 110,
        "code": 110,
    }
    assert all(set(row.taken_for) <= set(row.sources or ()) for row in decisions)
    assert to_multiset(mix.sources) == Counter(
        [("web", 3200, 1760.0, 1760), ("code", 1920, 1760.0, 1760)]
    )


def test_sampling_depends_on_seed_not_partitioning(documents):
    docs_df = documents([(n, make_random_text(n, 10)) for n in range(200)])

    def sample_doc_ids(df, seed):
        weights = {"web": 1, "books": 1, None: 1}
        return to_multiset(
            mix_sources(df, weights, volume=0.5, seed=seed).documents, "doc_id"
        )

    assert (
        sample_doc_ids(docs_df, 1)
        == sample_doc_ids(docs_df.repartition(7), 1)
        != sample_doc_ids(docs_df, 2)
    )


def test_edge_case_documents_are_sampled_whole_and_at_most_twice(documents):
    docs_df = documents(make_edge_case_texts())
    mix = build_source_mix(docs_df)
    sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text in make_edge_case_texts()
    )
    assert to_multiset(mix.decisions, "doc_id", "size") == sizes
    decisions = mix.decisions.collect()
    assert all(row.taken in (0, row.size, 2 * row.size) for row in decisions)
    assert not any(row.taken_for for row in decisions if row.size == 0)
    copy_counts = Counter((row.doc_id,) for row in decisions for _ in row.taken_for)
    assert to_multiset(mix.documents, "doc_id") == copy_counts
    assert mix.documents.columns == docs_df.columns
    assert {row.source for row in mix.sources.collect()} == {"web", "books", None}


@pytest.mark.parametrize("texts", [[], [(1, None), (2, " ")]])
def test_input_without_words_returns_empty_mix(documents, texts):
    mix = build_source_mix(documents(texts))
    assert [row.taken for row in mix.decisions.collect()] == [0] * len(texts)
    assert mix.documents.isEmpty()


def test_sample_corpus_sources_are_within_half_a_document_of_target(spark, small_data):
    sizes = Counter()
    for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        sizes[row["source"]] += len(split_words(row["text"]))
    weights, capped_sources = dict(zip(sorted(sizes), cycle([5, 2, 1]))), set()
    for _ in sizes:
        remaining_budget = 1.5 * sizes.total() - sum(
            2 * sizes[source] for source in capped_sources
        )
        per_weight = remaining_budget / sum(
            weights[source] for source in set(sizes) - capped_sources
        )
        capped_sources |= {
            source
            for source in sizes
            if per_weight * weights[source] > 2 * sizes[source]
        }

    rows = source_mix(spark, small_data).collect()
    for source, size in sizes.items():
        source_rows = [row for row in rows if row.source == source]
        target = min(2 * size, per_weight * weights[source])
        assert (source_rows[0].source_size, source_rows[0].target) == (
            size,
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
