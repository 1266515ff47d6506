"""Order conversation turns while avoiding a shuffle of their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    length,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from stillshelf.llm.columns import sanitize_text
from stillshelf.operators.joins import broadcast_if_small, join_null_safe
from stillshelf.operators.ordering import number_rows
from stillshelf.sources.scratch import materialize

_TURN_COLUMNS = ("conv_id", "turn", "role")


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text becomes empty."""
    return turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )


def turn_hash(*context: Column) -> Column:
    """Hash a normalized turn's role and text, plus any ``context``, to 128 bits of SHA-256."""
    serialized = concat_ws(":", *context, length("role"), "role", "text")
    return unhex(substring(sha2(serialized, 256), 1, 32))


def number_turns(turns: DataFrame, digest: Column, *metrics: Column) -> DataFrame:
    """Add a 1-based ``place`` to normalized turns, replacing text with ``digest`` and ``metrics``.

    Each conversation is ordered by turn (nulls first), then by role and text. Text is shuffled only
    where it is needed to break a tie. The sort can split long conversations and large groups of
    duplicates across partitions.
    """
    projected = materialize(
        turns.select(*_TURN_COLUMNS, digest.alias("digest"), *metrics)
    )
    digest_hash = xxhash64("digest")
    turn_keys = projected.groupBy(*_TURN_COLUMNS).agg(
        (F.min(digest_hash) != F.max(digest_hash)).alias("tied")
    )
    tied_keys = materialize(turn_keys.filter("tied"))
    sort_cols = ["turn", "role"]
    if not tied_keys.isEmpty():
        tied = join_null_safe(
            turns, broadcast_if_small(tied_keys), _TURN_COLUMNS, "left_semi"
        )
        untied = join_null_safe(
            projected, broadcast_if_small(tied_keys), _TURN_COLUMNS, "left_anti"
        )
        with_text = tied.select(
            *_TURN_COLUMNS, digest.alias("digest"), *metrics, "text"
        )
        projected = with_text.unionByName(untied, allowMissingColumns=True)
        sort_cols = [*sort_cols, "text"]
    with_partition_id = projected.withColumn("origin", spark_partition_id())
    return number_rows(
        with_partition_id, [*sort_cols, "origin"], "place", ["conv_id"]
    ).drop("text", "origin")
