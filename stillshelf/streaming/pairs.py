"""Join the answer stream to the list stream, regardless of arrival order or delay."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from stillshelf.concurrency import run_concurrently
from stillshelf.functions.notes import is_action
from stillshelf.operators.merge import (
    DatedTable,
    build_value_filter,
    build_daily_range_filter,
)
from stillshelf.plans import matching
from stillshelf.plans.matching import MATCH_KEY
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.scratch import cached, materialize
from stillshelf.streaming.answers import answer_date, weekly_event_table
from stillshelf.streaming.runtime import merge_batches, replay_input

_ANSWER_COLUMNS = ("log_id", *MATCH_KEY, "event_ts", "action")
_LISTING_COLUMNS = (*MATCH_KEY, "run_date", "raw_score")
_PAIR_COLUMNS = ("log_id", *_LISTING_COLUMNS, "action")
_FLAG_COLUMNS = ("in_batch", "stored")


def _weekly_list_table(outputs: Outputs, name: str) -> DatedTable:
    return DatedTable.weekly(outputs.spark, outputs.path(name), col("run_date"))


def labelled_scores(outputs: Outputs) -> DatedTable:
    """Return the output table of the streaming join."""
    return _weekly_list_table(outputs, "labelled_scores")


def _union_with_history(
    batch: DataFrame, state_tables: Sequence[DatedTable]
) -> DataFrame:
    """Union a batch with the relevant stored rows, deduplicated and partitioned by join ``key``.

    The ``in_batch`` and ``stored`` flags mark whether a row is in the batch, the state or both.
    """
    combined_df = batch.withColumn("in_batch", lit(True))
    if existing_tables := [table for table in state_tables if table.stored.exists()]:
        history_filter = build_daily_range_filter(
            batch, "uuid", coalesce("run_date", answer_date())
        )
        history_filter &= build_value_filter(batch, "club_nbr")
        for table in existing_tables:
            history_df = (
                table.read().filter(history_filter).withColumn("in_batch", lit(False))
            )
            combined_df = combined_df.unionByName(history_df, allowMissingColumns=True)
    non_key_columns = [name for name in batch.columns if name not in MATCH_KEY]
    in_batch = col("in_batch")
    # Struct equality is null-safe, so a plain equi-join on the key can reuse this partitioning.
    return (
        combined_df.select(struct(*MATCH_KEY).alias("key"), *non_key_columns, in_batch)
        .repartition("key")
        .groupBy("key", *non_key_columns)
        .agg(bool_or(in_batch).alias("in_batch"), bool_or(~in_batch).alias("stored"))
    )


def join_and_merge_batch(outputs: Outputs, batch: DataFrame) -> None:
    """Store a batch's answers and list rows, and join each to all known rows of the other side.

    Duplicates and join matches share the same key, so one shuffle deduplicates and joins both sides.
    """
    answer_state = weekly_event_table(outputs, "state/paired_answers")
    listing_state = _weekly_list_table(outputs, "state/paired_listings")

    def append_new_rows(
        table: DatedTable, df: DataFrame, columns: Sequence[str]
    ) -> None:
        table.append(df.filter(~col("stored")).select("*", "key.*").select(*columns))

    with cached(
        _union_with_history(batch, [answer_state, listing_state])
    ) as combined_df:
        answers = combined_df.filter(isnotnull("log_id"))
        listings = combined_df.filter(isnull("log_id"))
        left_df = answers.select(
            "key", "log_id", "action", struct(*_FLAG_COLUMNS).alias("answer")
        )
        joined_df = left_df.join(
            listings.select("key", "run_date", "raw_score", *_FLAG_COLUMNS), "key"
        )
        batch_matches = joined_df.filter(col("answer.in_batch") | col("in_batch"))
        both_stored = (col("answer.stored") & col("stored")).alias("seen")
        pairs = materialize(
            batch_matches.select("*", "key.*").select(*_PAIR_COLUMNS, both_stored)
        )
        run_concurrently(
            outputs.spark,
            partial(append_new_rows, answer_state, answers, _ANSWER_COLUMNS),
            partial(append_new_rows, listing_state, listings, _LISTING_COLUMNS),
        )
    # State is written before output, so a pair can only be a duplicate if both sides were stored.
    output_table = labelled_scores(outputs)
    possible_duplicates = pairs.filter("seen").drop("seen")
    if not possible_duplicates.isEmpty():
        output_table.add_new(possible_duplicates, ["log_id", "run_date", "raw_score"])
    output_table.append(pairs.filter(~col("seen")).drop("seen"))


def start_match_actions(
    action_log: DataFrame,
    lists: DataFrame,
    outputs: Outputs,
    interval: str | None = None,
) -> StreamingQuery:
    """Join staff answers to the scores of matching list rows and write to ``labelled_scores``."""
    answers = matching.rename_to_list_keys(
        action_log.filter(matching.is_staff_answer())
    )
    answers = answers.withColumn("action", is_action(col("event_note"))).select(
        *_ANSWER_COLUMNS
    )
    listings = lists.filter(matching.is_displayed() & ~matching.is_special()).select(
        *_LISTING_COLUMNS
    )
    combined_df = answers.unionByName(listings, allowMissingColumns=True)
    return merge_batches(
        combined_df,
        partial(join_and_merge_batch, outputs),
        outputs,
        "labelled_scores",
        interval,
    )


def stream_match_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the action log and the scored lists as two streams and return the joined rows."""
    outputs = Outputs(spark, output_dir)
    replay_tasks = [
        partial(replay_input, outputs, data_dir, name)
        for name in ("action_log", "scored_items")
    ]
    start_match_actions(
        *run_concurrently(spark, *replay_tasks), outputs
    ).awaitTermination()
    return labelled_scores(outputs).read()
