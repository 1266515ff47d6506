"""Tests for join key uniqueness checks, broadcast size limits and skew handling."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from stillshelf.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_null_safe,
    join_one_to_one,
    join_lookup,
    require_unique,
)
from stillshelf.operators.rates import LEVELS, attach_rates, prior_rates
from stillshelf.sources.scratch import materialize
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import PICKLIST


def get_executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_null_keys_match_each_other(table):
    left = table("key int, a string", [(1, "x"), (None, None), (2, "unmatched")])
    right = table("key int, b string", [(1, None), (None, "y"), (3, "unmatched")])
    expected = [(1, "x", None), (None, None, "y")]
    assert_rows_equal(join_one_to_one(left, right, ["key"]), expected)
    assert_rows_equal(join_null_safe(left, right, ["key"], "inner"), expected)


@pytest.mark.parametrize(
    "left, right", [([1, 1], [1]), ([1], [1, 1]), ([1], [1, 9, 9]), ([None, None], [])]
)
def test_one_to_one_join_rejects_duplicate_keys_even_if_unmatched(table, left, right):
    sides = (table("key int", [(key,) for key in keys]) for keys in (left, right))
    with pytest.raises(SparkRuntimeException, match="match key repeats"):
        join_one_to_one(*sides, ["key"]).count()


def test_require_unique_eagerly_rejects_duplicate_keys(table):
    require_unique(table("key int", [(1,), (None,)]), ["key"])
    with pytest.raises(ValueError, match="match key repeats"):
        require_unique(table("key int", [(None,), (None,)]), ["key"])


@pytest.mark.parametrize("text_length, broadcast", [(10, True), (5000, False)])
def test_broadcast_limit_accounts_for_string_length(
    spark, configure, capsys, text_length, broadcast
):
    configure(
        {BROADCAST_LIMIT_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    lookup = spark.range(3).withColumn("text", repeat(lit("x"), text_length))
    joined = spark.range(100).join(broadcast_if_small(lookup), "id")
    assert ("BroadcastHashJoin" in get_executed_plan(joined, capsys)) == broadcast


def test_aqe_splits_skewed_key_when_table_is_too_large_to_broadcast(
    spark, configure, capsys
):
    configure(
        {
            BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    store = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("store")
    facts = spark.range(90_000, numPartitions=8).select(
        store, xxhash64("id").alias("value")
    )
    stores = broadcast_if_small(spark.range(1000).toDF("store"))
    joined = join_null_safe(facts, stores, ["store"], "inner").agg(F.max("value"))
    assert "skew=true" in get_executed_plan(joined, capsys)


def test_lookup_join_distributes_skewed_key_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    store = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 2000)
    facts = spark.range(30_000).withColumn("store", store)
    stores = spark.range(1500).selectExpr("id AS store", "2 * id AS twice")
    joined = join_lookup(facts, stores, ["store"], size=2**40)
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 6
    assert joined.filter("NOT twice <=> IF(store < 1500, 2 * store, NULL)").isEmpty()


def test_large_measured_size_prevents_auto_broadcast(spark, capsys):
    joined = join_lookup(
        spark.range(100), spark.range(9).selectExpr("id", "-id"), ["id"], size=2**40
    )
    assert "Broadcast" not in get_executed_plan(joined, capsys)


def test_lookup_join_distributes_exact_duplicates_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    duplicates = spark.range(32_000, numPartitions=32).select(lit(7).alias("store"))
    joined = join_lookup(
        duplicates,
        spark.range(9).selectExpr("id AS store", "id"),
        ["store"],
        size=2**40,
    )
    assert (
        joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 10_000
    )


@pytest.mark.parametrize(
    "names, shuffles", [(["club_nbr", "club_nbr_cat"], 1), (list(LEVELS), 5)]
)
def test_large_rate_levels_share_shuffles_and_distribute_skewed_store(
    spark, configure, capsys, names, shuffles
):
    def hash_bucket(name: str, num_buckets: int) -> Column:
        return pmod(F.hash("id", lit(name)), lit(num_buckets)).alias(name)

    cardinalities = {"mkt": 9, "reg": 3, "cat": 12, "state": 5, "item_nbr": 50}
    df = spark.range(30_000).select(
        col("id").alias("log_id"),
        when(col("id") % 3 == 0, 7)
        .otherwise(hash_bucket("store", 200))
        .alias("club_nbr"),
        date_from_unix_date(hash_bucket("day", 2)).alias("run_date"),
        when(hash_bucket("note", 3) == 0, PICKLIST).alias("event_note"),
        *(hash_bucket(*column_spec) for column_spec in cardinalities.items()),
    )
    levels = {name: LEVELS[name] for name in names}
    rates = materialize(prior_rates(df, levels))
    broadcast_result = sorted(
        collect_rows(attach_rates(df, rates, same_day=True, levels=levels))
    )

    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({BROADCAST_LIMIT_SETTING: "0", "spark.sql.shuffle.partitions": "20"})
    joined = attach_rates(df, rates, same_day=True, levels=levels)
    joined.explain()
    assert (
        capsys.readouterr().out.count("Exchange hashpartitioning")
        == len(levels) + shuffles
    )
    actual = sorted(collect_rows(joined.withColumn("task", spark_partition_id())))
    assert [row[:-1] for row in actual] == broadcast_result
    assert max(Counter(row[-1] for row in actual).values()) < 30_000 / 12
