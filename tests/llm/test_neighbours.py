import logging
import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from stillshelf.llm.neighbours import RecallTarget, build_graph, search_graph
from stillshelf.llm.queries import nearest_neighbours
from stillshelf.llm.recall import RecallProbe
from tests.llm.corpus import with_colliding_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            i: sum(map(math.prod, zip(vectors[query_id], v)))
            for i, v in vectors.items()
        }
        nearest = sorted(set(vectors) - {query_id}, key=lambda i: (-scores[i], i))[:k]
        rows += [(query_id, rank, i, scores[i]) for rank, i in enumerate(nearest, 1)]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert len(actual) == len(expected)
    pairs = {(query, neighbour) for query, _, neighbour, _ in actual}
    return sum(
        (query, neighbour) in pairs for query, _, neighbour, _ in expected
    ) / len(expected)


def test_skips_invalid_vectors_and_ranks_valid_ones_exactly(table):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [-2.0, 0.5],
        4: [3.0],
        5: [1.0, 1.0, 4.0],
    }
    valid_vectors |= {-6: [1.0, 7.0]} | {n: [0.5, 0.5] for n in range(100, 140)}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [1.0, 0.0]),
        (2, [9.0, 9.0]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = with_colliding_columns(
        table(VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    )
    actual = search_graph(
        build_graph(vectors_df, max_results=8), vectors_df, k=8
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_neighbours(
        valid_vectors, sorted(valid_vectors), 8
    )


@pytest.mark.parametrize("count", [0, 2])
def test_table_smaller_than_k_returns_all_neighbours(table, count):
    vectors_df = table(VECTORS_SCHEMA, [(n, [1e60, float(n)]) for n in range(count)])
    graph = build_graph(vectors_df)
    assert search_graph(graph, vectors_df, k=20).count() == count * (count - 1)
    with pytest.raises(ValueError, match="max_results"):
        search_graph(graph, vectors_df, k=101)


def test_narrow_beam_maintains_recall_with_hubs_and_near_duplicates(table):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 12)) * rng.lognormal(0, 0.3, (3000, 1))
    points[::3] = points[0] + rng.normal(0, 0.01, (1000, 12))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(VECTORS_SCHEMA, list(vectors.items()))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    graph = build_graph(vectors_df, degree=16)
    fixed_beam_target = RecallTarget(recall=0)
    actual = search_graph(
        graph, queries_df, k=10, beam=48, target=fixed_beam_target
    ).collect()
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, 3000, 50), 10)) >= 0.9
    )


def test_low_recall_widens_beam_or_falls_back_to_exact_search(table, caplog):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(1000, 48)).tolist()))
    vectors_df = table(VECTORS_SCHEMA, list(vectors.items()))
    expected = brute_force_neighbours(vectors, range(40), 10)
    graph = build_graph(vectors_df, degree=8, max_rounds=2)
    queries_df = vectors_df.filter("vec_id < 40")
    fallback_df = search_graph(
        graph, queries_df, k=10, beam=24, target=RecallTarget(max_beam=24)
    )
    assert float(re.search("a beam of 24 has a recall of (.*);", caplog.text)[1]) < 0.9
    assert recall(fallback_df.collect(), expected) == 1
    assert (
        recall(search_graph(graph, queries_df, k=10, beam=24).collect(), expected)
        >= 0.94
    )


def test_recall_probe_matches_ids_across_blocks_and_caps_depth_at_node_count(
    table, monkeypatch
):
    monkeypatch.setattr("stillshelf.llm.recall._BLOCK_NUMBERS", 1)
    schema = "id bigint, code array<float>"
    nodes_df = table(schema, list(enumerate([[3.0], [2.0], [2.0], [-1.0]])))
    queries_df = table(schema, [(7, [1.0]), (8, [-1.0])])
    beams_df = table(
        "id bigint, neighbours array<bigint>", [(7, [0, 1, 2]), (8, [2, 0])]
    )
    assert RecallProbe(nodes_df, queries_df, depth=2, size=5).recall(beams_df) == 2 / 4
    assert RecallProbe(nodes_df, queries_df, depth=9, size=5).recall(beams_df) == 5 / 8


@pytest.mark.parametrize(
    "rows, value", [(slice(None), 1e3), (slice(None), 1e4), (7, 3e38)]
)
def test_large_vector_component_does_not_degrade_recall(table, caplog, rows, value):
    caplog.set_level(logging.INFO, "stillshelf")
    points = np.random.default_rng(2).normal(0, 0.1, (800, 16)).astype(np.float32)
    points[rows, 0] = value
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table("vec_id bigint, embedding array<float>", list(vectors.items()))
    result_df = search_graph(
        build_graph(vectors_df), vectors_df.filter("vec_id % 20 = 0"), k=20, beam=64
    )
    actual_recall = recall(
        result_df.collect(), brute_force_neighbours(vectors, range(0, 800, 20), 20)
    )
    logged_recall = float(re.search(r"has a recall of ([0-9.]+)$", caplog.text)[1])
    assert actual_recall >= 0.95 and logged_recall == pytest.approx(
        actual_recall, abs=0.01
    )


def test_sample_embeddings_search_returns_exact_scores(spark, small_data):
    columns = pq.read_table(f"{small_data}/embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"]))
    actual = nearest_neighbours(spark, small_data).collect()
    assert (
        recall(
            actual,
            brute_force_neighbours(vectors, [i for i in vectors if i % 20 == 0], 20),
        )
        >= 0.9
    )
    for row in actual:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )
