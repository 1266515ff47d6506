"""Flag rapid clicks as events stream in, and correct the flags when late events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_set,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stillshelf.operators.gaps import is_rapid
from stillshelf.operators.joins import broadcast_if_small, join_null_safe
from stillshelf.operators.merge import DatedTable
from stillshelf.plans.matching import USER_KEY, is_staff_answer, with_click_gaps
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.scratch import materialize
from stillshelf.streaming.answers import (
    answer_date,
    daily_event_table,
    batch_store_filter,
)
from stillshelf.streaming.keyed import merge_updates
from stillshelf.streaming.runtime import replay_input

_EVENT_COLUMNS = ("log_id", *USER_KEY, "event_ts")


def click_gaps(outputs: Outputs) -> DatedTable:
    """Return the output table of the debounce stream."""
    return daily_event_table(outputs, "click_gaps")


def get_active_days(events_df: DataFrame) -> DataFrame:
    """Collect the ``days`` with a click per store and user. When streaming, this is the state."""
    return events_df.groupBy(*USER_KEY).agg(collect_set(answer_date()).alias("days"))


def _get_affected_days(events_df: DataFrame, active_days_df: DataFrame) -> DataFrame:
    """Return each user's days with new events, plus the previous and next active days.

    ``is_open`` marks days whose gaps may change. The previous day is only needed to compute the
    first gap of the day after it.
    """
    day = col("day")
    prev_day = array_max(F.filter("days", lambda d: d < day))
    next_day = array_min(F.filter("days", lambda d: d > day))
    new_days_df = events_df.select(*USER_KEY, answer_date().alias("day")).distinct()
    return (
        join_null_safe(new_days_df, active_days_df, USER_KEY, "inner")
        .select(
            *USER_KEY, posexplode(array(prev_day, day, next_day)).alias("side", "day")
        )
        .filter(day.isNotNull())
        .groupBy(*USER_KEY, "day")
        .agg((F.max("side") > 0).alias("is_open"))
    )


def merge_clicks(
    outputs: Outputs, events_df: DataFrame, active_days_df: DataFrame
) -> None:
    """Merge new events into ``click_gaps`` and recompute the gaps of the events that follow them.

    ``active_days_df`` must hold all active days (see ``get_active_days``) of the users in
    ``events_df``, because it determines which partitions are read.
    """
    table = click_gaps(outputs)
    affected_df = materialize(_get_affected_days(events_df, active_days_df))
    null_ts = lit(None).cast("timestamp").alias("settled_ts")
    timeline_df = events_df.select(
        *_EVENT_COLUMNS, null_ts, lit(False).alias("is_stored")
    )
    timeline_df = timeline_df.withColumn("is_open", lit(True))
    if table.stored.exists():
        days = [row.day for row in affected_df.select("day").distinct().collect()]
        stored_df = (
            table.read(days)
            .filter(batch_store_filter(affected_df))
            .withColumn("day", answer_date())
        )
        matched_df = join_null_safe(
            stored_df, broadcast_if_small(affected_df), [*USER_KEY, "day"], "inner"
        )
        timeline_df = timeline_df.union(
            matched_df.select(*_EVENT_COLUMNS, "previous_ts", lit(True), "is_open")
        )
    helper_cols = ("settled_ts", "is_stored", "is_open")
    deduped_df = timeline_df.groupBy(*_EVENT_COLUMNS).agg(
        *(F.max(name).alias(name) for name in helper_cols)
    )

    is_stored = col("is_stored")
    is_unchanged = is_stored & col("previous_ts").eqNullSafe(col("settled_ts"))
    changed_df = (
        with_click_gaps(deduped_df)
        .filter(col("is_open") & ~is_unchanged)
        .withColumn("spurious", is_rapid(col("gap_us")))
        .withColumn("rival_dates", array_compact(array(when(is_stored, answer_date()))))
    )
    table.correct(materialize(changed_df.drop(*helper_cols)), ["log_id"], "rival_dates")


def start_debounce(
    log: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Maintain each staff answer's event-time gap and ``spurious`` flag in ``click_gaps``."""
    events_df = log.filter(is_staff_answer()).select(*_EVENT_COLUMNS)
    combined_df = get_active_days(events_df).unionByName(
        events_df, allowMissingColumns=True
    )

    def merge_batch(batch: DataFrame) -> None:
        is_event = isnull("days")
        merge_clicks(
            outputs,
            batch.filter(is_event),
            batch.filter(~is_event).select(*USER_KEY, "days"),
        )

    return merge_updates(
        combined_df, merge_batch, click_gaps(outputs), outputs, "click_gaps", interval
    )


def stream_debounce(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the action log through the debounce stream and return the flagged events."""
    outputs = Outputs(spark, output_dir)
    start_debounce(
        replay_input(outputs, data_dir, "action_log"), outputs
    ).awaitTermination()
    return click_gaps(outputs).read()
