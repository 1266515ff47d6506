"""Test conversation repair against an exhaustive edit search. All chat turns are synthetic."""

import hashlib
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, nullif

from stillshelf.llm.digests import sha256_by_key
from stillshelf.llm.edits import find_min_cost_routes
from stillshelf.llm.lattice import Edge, Lattice
from stillshelf.llm.repair import repair_conversations
from tests.llm.chats import (
    TURNS_SCHEMA,
    make_edge_case_turns,
    group_sorted_turns,
    reference_repair,
)
from tests.llm.corpus import to_multiset, with_colliding_columns


@pytest.mark.parametrize("letters, length", [("suaxSUAX-", 3), ("suaU-", 5), ("uA", 9)])
def test_short_shapes_get_lexicographically_smallest_min_cost_audit(letters, length):
    for shape in map("".join, product(letters, repeat=length)):
        texts = [
            "" if c == "-" else f"{n}" + "." * c.islower() for n, c in enumerate(shape)
        ]
        report, _ = reference_repair(list(zip(range(length), shape.lower(), texts)))
        ((_, _, cost, audit, _),) = find_min_cost_routes(
            shape, is_first=True, may_go_on=False
        )
        assert (cost, audit) == report[-2:], shape


def test_shortest_path_breaks_cost_ties_by_label_order():
    edges = [
        (0, 9, 2, "z"),
        (0, 1, 1, "a"),
        (1, 2, 0, "b"),
        (2, 3, 0, "c"),
        (3, 9, 1, "d"),
    ]
    lattice = Lattice(
        Edge((tail,), (head,), cost, label) for tail, head, cost, label in edges
    )
    assert [edge.label for edge in lattice.least_path((0,), (9,))] == list("abcd")
    assert lattice.least_path((9,), (0,)) is None


@pytest.mark.parametrize("stretch_rows", [512, 3, 1])
def test_edge_case_repair_matches_reference_for_any_chunk_size(table, stretch_rows):
    rows = make_edge_case_turns(seed=stretch_rows)
    repair = repair_conversations(
        with_colliding_columns(table(TURNS_SCHEMA, rows)), stretch_rows
    )
    expected = {
        conv_id: reference_repair(turns)
        for conv_id, turns in group_sorted_turns(rows).items()
    }
    assert to_multiset(repair.report) == Counter(
        (c, *report) for c, (report, _) in expected.items()
    )
    assert to_multiset(repair.turns) == Counter(
        (c, n, *turn)
        for c, (_, repaired) in expected.items()
        for n, turn in enumerate(repaired)
    )


def test_empty_input_returns_no_repairs(table):
    repair = repair_conversations(table(TURNS_SCHEMA, []))
    assert repair.report.isEmpty() and repair.turns.isEmpty()


def test_digest_accumulates_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    df = spark.range(100).withColumn("key", nullif(col("id") % 3, lit(0)))
    digests_df = sha256_by_key(df, ["key"], "id", col("id").cast("string"), ",")
    text_by_key = {
        key or None: ",".join(map(str, range(key, 100, 3))) for key in range(3)
    }
    expected = {
        key: hashlib.sha256(text.encode()).hexdigest()
        for key, text in text_by_key.items()
    }
    assert dict(digests_df.collect()) == expected
