"""Tests for row numbering by distributed sort and for numbering duplicate rows."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import desc

from stillshelf.operators.dedup import number_duplicates
from stillshelf.operators.ordering import number_rows
from tests.compare import assert_rows_equal


@pytest.fixture(autouse=True)
def many_parts(configure):
    """Disable AQE partition coalescing so that groups in small tables span multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("count", [0, 3, 500])
def test_all_rows_are_numbered_without_gaps(table, count):
    values = random.Random(1).sample(range(10_000), count)
    numbered = number_rows(table("x int", [(x,) for x in values]), [desc("x")], "place")
    assert_rows_equal(
        numbered, [(x, i + 1) for i, x in enumerate(sorted(values, reverse=True))]
    )


def test_group_spanning_partitions_is_numbered_consecutively(table):
    rng = random.Random(2)
    rows = [(rng.choice([7, 7, None, rng.randrange(30)]), x) for x in range(900)]
    expected = [
        (*row, row_number)
        for _, group in groupby(
            sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
        )
        for row_number, row in enumerate(group, start=1)
    ]
    rng.shuffle(rows)
    assert_rows_equal(
        number_rows(table("g int, x int", rows), ["x"], "place", within=["g"]), expected
    )


def test_duplicates_are_numbered_across_blocks(table):
    value_counts = {"once": 1, "a block": 10, "blocks": 35, None: 11}
    df = table(
        "x string", [(x,) for x, count in value_counts.items() for _ in range(count)]
    )
    expected = [(x, i + 1) for x, count in value_counts.items() for i in range(count)]
    assert_rows_equal(number_duplicates(df, "copy", block_size=10), expected)
