"""Test the conversation prefix trie and tree contraction against brute-force references."""

import random
from collections import Counter

import pytest

from stillshelf.llm.contraction import contract_forest, compute_subtree_totals
from stillshelf.llm.prefix_trie import build_prefix_trie
from stillshelf.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.chats import (
    TURNS_SCHEMA,
    make_edge_case_turns,
    group_sorted_turns,
    reference_trie,
)
from tests.llm.corpus import to_multiset, with_colliding_columns

FOREST_SCHEMA = "node bigint, parent bigint, depth int, n_children bigint, value bigint"


def make_forest_rows(parents: list[int | None]) -> list[tuple]:
    depths, child_counts = [], Counter(parents)
    for parent in parents:
        depths.append(0 if parent is None else depths[parent] + 1)
    return [
        (n, parent, depths[n], child_counts[n], n % 7 - 2)
        for n, parent in enumerate(parents)
    ]


def test_subtree_totals_with_chains_stars_and_isolated_roots(table):
    rng, parents = random.Random(3), [None]
    for node in range(1, 1500):
        parents.append(
            rng.choice([node - 1] * 60 + [0, None, rng.randrange(node), node // 2])
        )
    rows = make_forest_rows([*parents, None, *[5] * 300])
    totals = Counter()
    for node, parent, _, _, value in reversed(rows):
        totals[node] += value
        totals[parent] += totals[node]
    result_df = compute_subtree_totals(table(FOREST_SCHEMA, rows), ["value"])
    assert to_multiset(result_df) == Counter((row[0], totals[row[0]]) for row in rows)


def test_contraction_halves_chain_each_round(table):
    rounds = contract_forest(
        table(FOREST_SCHEMA, make_forest_rows([None, *range(255)])), ["value"]
    )
    assert [nodes_df.count() for nodes_df in rounds] == [256, 128, 64, 32, 16, 8, 4, 2]


@pytest.mark.parametrize("block_turns, broadcast_bytes", [(4096, 2**26), (3, -1)])
def test_edge_case_trie_matches_reference(
    table, configure, block_turns, broadcast_bytes
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_bytes})
    rows = make_edge_case_turns()
    conv_ids_df = table("conv_id bigint", [(-99,), (-99,), (3,)])
    trie = build_prefix_trie(
        with_colliding_columns(table(TURNS_SCHEMA, rows)), conv_ids_df, block_turns
    )
    nodes, ends = reference_trie(group_sorted_turns(rows) | {-99: []})
    assert max(node[3] for node in nodes if node[1] > 1) > 1
    assert to_multiset(trie.nodes) == Counter(nodes) and to_multiset(
        trie.ends
    ) == Counter(ends)


def test_nodes_distinguish_role_text_boundary_and_turn_order(table):
    # Synthetic turns.
    rows = [(1, 0, "a", "bc"), (2, 0, "ab", "c"), (1, 1, "ab", "c"), (2, 1, "a", "bc")]
    nodes_df = build_prefix_trie(table(TURNS_SCHEMA, rows)).nodes
    assert to_multiset(nodes_df, "depth", "n_convs") == {
        (0, 2): 1,
        (1, 1): 2,
        (2, 1): 2,
    }


def test_empty_input_returns_empty_trie(table):
    trie = build_prefix_trie(table(TURNS_SCHEMA, []))
    assert trie.nodes.isEmpty() and trie.ends.isEmpty()
