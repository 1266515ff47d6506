"""Tests for time gaps between an actor's consecutive events, computed per time slice."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id, timestamp_millis, when

from stillshelf.operators.gaps import gap_micros, is_rapid, with_previous_time
from tests.compare import assert_rows_equal
from tests.tables import NOON

SCHEMA = "id int, user int, at timestamp"


@pytest.mark.parametrize("ignore_days, kept", [(True, [0, 4]), (False, [0, 4, 5])])
def test_consecutive_rapid_clicks_are_all_flagged(table, ignore_days, kept):
    offsets = [0, 3, 7, 12.9, 19, 86_421]
    events = table(
        SCHEMA, [(i, 1, NOON + timedelta(seconds=s)) for i, s in enumerate(offsets)]
    )
    rapid = is_rapid(gap_micros("at"), ignore_days=ignore_days)
    non_rapid_df = with_previous_time(events, ["user"], "at", "id").filter(~rapid)
    assert_rows_equal(non_rapid_df.select("id"), [(i,) for i in kept])


@pytest.mark.parametrize("slice_seconds", [1, 60, 10**9])
def test_previous_time_is_independent_of_slice_width(table, slice_seconds):
    rng = random.Random(7)
    events = [
        (
            i,
            rng.choice([1, 1, 2, 3, None]),
            NOON + timedelta(seconds=rng.randrange(2000) / 2),
        )
        for i in range(600)
    ]
    expected, last_seen = [], {}
    for event_id, user, event_ts in sorted(
        events, key=lambda event: (event[2], event[0])
    ):
        expected.append((event_id, None if user is None else last_seen.get(user)))
        last_seen[user] = event_ts
    actual = with_previous_time(
        table(SCHEMA, events), ["user"], "at", "id", slice_seconds
    )
    assert_rows_equal(actual.select("id", "previous_ts"), expected)


def test_only_first_tied_event_on_the_hour_gets_earlier_timestamp(table):
    before = NOON - timedelta(seconds=1)
    after = NOON + timedelta(seconds=1)
    events = [(900, 1, before), *((i, 1, NOON) for i in range(1, 600)), (0, 1, after)]
    actual = with_previous_time(table(SCHEMA, events), ["user"], "at", "id")
    expected = [
        (900, None),
        (1, before),
        *((i, NOON) for i in range(2, 600)),
        (0, NOON),
    ]
    assert_rows_equal(actual.select("id", "previous_ts"), expected)


def test_bulk_load_with_one_timestamp_does_not_skew_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    is_bulk = col("id") % 3 == 0
    events = spark.range(30_000).select(
        "id",
        when(is_bulk, 0).otherwise(col("id") % 500).alias("user"),
        timestamp_millis(when(is_bulk, 12_345).otherwise(col("id"))).alias("at"),
    )
    lagged_df = with_previous_time(events, ["user"], "at", "id").filter(
        "previous_ts IS NOT NULL"
    )
    partition_sizes = lagged_df.groupBy(spark_partition_id()).count().collect()
    assert max(count for _, count in partition_sizes) < 30_000 / 6
