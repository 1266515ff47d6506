"""Stream the action log into staff answer tables: all answers, latest answers and daily counts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull
from pyspark.sql.streaming import StreamingQuery

from stillshelf.functions.dates import local_date
from stillshelf.functions.notes import class_counts, class_index, normalize_legacy_note
from stillshelf.operators.merge import DatedTable, build_value_filter
from stillshelf.plans.matching import ANSWER_KEY, is_staff_answer
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.scratch import materialize
from stillshelf.streaming.keyed import (
    merge_updates,
    get_latest_event_updates,
    store_winners,
)
from stillshelf.streaming.runtime import merge_batches, replay_input

_STORE_SORT_COLUMNS = ("club_nbr",)


def answer_date() -> Column:
    """Return the event date in the retail chain's local time zone."""
    return local_date(col("event_ts"))


def batch_store_filter(batch: DataFrame) -> Column:
    """Build a filter on the batch's stores, for data skipping in tables sorted by store."""
    return build_value_filter(batch, "club_nbr")


def weekly_event_table(outputs: Outputs, name: str) -> DatedTable:
    """Return an event table partitioned by local week and sorted by store."""
    return DatedTable.weekly(
        outputs.spark, outputs.path(name), answer_date(), _STORE_SORT_COLUMNS
    )


def daily_event_table(outputs: Outputs, name: str) -> DatedTable:
    """Return an event table partitioned by local date and sorted by store."""
    return DatedTable(
        outputs.spark,
        outputs.path(name),
        "central_dt",
        answer_date(),
        _STORE_SORT_COLUMNS,
    )


def landed_answers_table(outputs: Outputs) -> DatedTable:
    """Return the output table of the ingest stream."""
    return DatedTable(outputs.spark, outputs.path("answers"), "central_dt")


def start_log_ingest(
    log: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Write each staff answer to ``answers`` exactly once, partitioned by local date."""
    event_date = answer_date().alias("central_dt")
    answers_df = log.filter(is_staff_answer()).select(
        "log_id", "event_ts", event_date, "event_user", *ANSWER_KEY, "event_note"
    )
    insert_new = partial(landed_answers_table(outputs).add_new, key=["log_id"])
    return merge_batches(answers_df, insert_new, outputs, "answers", interval)


def stream_log_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the action log through the ingest stream and return the ingested answers."""
    outputs = Outputs(spark, output_dir)
    start_log_ingest(
        replay_input(outputs, data_dir, "action_log"), outputs
    ).awaitTermination()
    return landed_answers_table(outputs).read()


def latest_answers_table(outputs: Outputs) -> DatedTable:
    """Return the output table of the latest-answer stream."""
    return daily_event_table(outputs, "latest_answers")


def get_latest_answer_updates(answers_df: DataFrame) -> DataFrame:
    """Return a stream of updates to the latest answer for each listed item."""
    return get_latest_event_updates(
        answers_df, ANSWER_KEY, "event_ts", "log_id", answer_date()
    )


def start_latest_action(
    log: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Upsert each listed item's latest answer, by event time, into ``latest_answers``."""
    answers_df = log.filter(is_staff_answer()).select(
        "log_id", *ANSWER_KEY, "event_ts", "event_user", "event_note"
    )
    table = latest_answers_table(outputs)
    updates_df = get_latest_answer_updates(answers_df)
    upsert = partial(store_winners, table, key=ANSWER_KEY)
    return merge_updates(updates_df, upsert, table, outputs, "latest_answers", interval)


def stream_latest_action(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the action log through the latest-answer stream and return the output table."""
    outputs = Outputs(spark, output_dir)
    start_latest_action(
        replay_input(outputs, data_dir, "action_log"), outputs
    ).awaitTermination()
    return latest_answers_table(outputs).read()


def answer_counts_table(outputs: Outputs) -> DatedTable:
    """Return the output table of the outcome counts stream."""
    return DatedTable(outputs.spark, outputs.path("answer_counts"), "central_dt")


def start_outcome_counts(
    log: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily per-store counts of the five outcomes in ``answer_counts``.

    Counts for each store and date in a batch are recomputed from deduplicated event history rather
    than incremented, so duplicate events and retried batches are not double-counted.
    """
    history = daily_event_table(outputs, "state/counted_answers")
    counts = answer_counts_table(outputs)
    note = col("event_note")
    answers_df = log.filter(is_staff_answer() & isnotnull("club_nbr")).select(
        "log_id",
        "club_nbr",
        "event_ts",
        normalize_legacy_note(note).alias("event_note"),
    )

    def update_counts(batch: DataFrame) -> None:
        dates = history.add_new(batch, ["log_id"])
        key = ["club_nbr", "central_dt"]
        batch_keys_df = batch.select(
            "club_nbr", answer_date().alias("central_dt")
        ).distinct()
        history_df = history.stored.read(dates).filter(batch_store_filter(batch))
        grouped = history_df.join(batch_keys_df, key, "left_semi").groupBy(*key)
        other_count = count_if(class_index(note).isNull()).alias("n_other")
        counts_df = grouped.agg(
            count("*").alias("n_events"), *class_counts(note), other_count
        )
        counts.upsert(materialize(counts_df), key, dates)

    return merge_batches(answers_df, update_counts, outputs, "answer_counts", interval)


def stream_outcome_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the action log through the outcome counts stream and return the counts."""
    outputs = Outputs(spark, output_dir)
    start_outcome_counts(
        replay_input(outputs, data_dir, "action_log"), outputs
    ).awaitTermination()
    return answer_counts_table(outputs).read()
