"""Stateful streams that track keys in Spark's state store to avoid scanning history per batch."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bitwise_not,
    col,
    collect_set,
    current_timestamp,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stillshelf.operators.clustered import ClusteredTable
from stillshelf.operators.merge import DatedTable
from stillshelf.sources.files import SharedPath
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.scratch import create_scratch_folder, scratch_scope
from stillshelf.streaming.runtime import checkpoint_path, build_stream_writer

# Keys never expire, so keep state on disk in RocksDB and checkpoint only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


def get_latest_event_updates(
    events_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    id_col: str,
    event_date: Column,
) -> DataFrame:
    """Emit each batch's events that become the latest for their ``key``; ties go to the lowest ID.

    Adds two columns: ``batch``, the micro-batch the event arrived in, and ``rival_dates``, the
    candidate ``event_date`` values of the event it replaces (empty for a new key). Batches are
    identified by Spark's batch timestamp, which is stable across retries. The timestamp need not
    be monotonic; if it decreases, ``rival_dates`` just includes more dates.
    """
    batch_ts = unix_millis(current_timestamp())
    batch_col = col("batch")
    neg_batch = (-batch_col).alias("since")
    event = struct(*events_df.drop(*key).columns).alias("event")
    state_df = (
        events_df.withColumn("batch", batch_ts)
        .groupBy(*key)
        .agg(
            F.max(
                struct(time_col, bitwise_not(id_col).alias("order"), neg_batch, event)
            ).alias("winner"),
            F.min(batch_col).alias("first_batch"),
            F.min(struct(neg_batch, event_date.alias("first_day"))).alias("last_batch"),
            collect_set(event_date).alias("days"),
        )
    )
    # The replaced event had the key's latest date: in this batch's range, or the last one before it.
    is_last_batch = col("last_batch.since") == -batch_col
    prev_date = array_max(F.filter("days", lambda d: d < col("last_batch.first_day")))
    min_date = when(is_last_batch, prev_date)
    key_exists = ~is_last_batch | (col("first_batch") != batch_col)
    candidate_dates = F.filter(
        "days", lambda d: key_exists & (min_date.isNull() | (d >= min_date))
    )
    return (
        state_df.withColumn("batch", batch_ts)
        .filter(col("winner.since") == -batch_col)
        .select(*key, "winner.event.*", batch_col, candidate_dates.alias("rival_dates"))
        .select(*events_df.columns, batch_col, "rival_dates")
    )


def store_winners(table: DatedTable, winners: DataFrame, key: Sequence[str]) -> None:
    """Upsert one batch from ``get_latest_event_updates``, skipping it if already applied."""
    first_row = winners.select("batch").first()
    batch_ts = first_row and first_row.batch
    if not table.stored.exists() or batch_ts not in (
        None,
        table.stored.notes().get("batch"),
    ):
        table.correct(winners.drop("batch"), key, "rival_dates", batch=batch_ts)


def merge_updates(
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], object],
    table: DatedTable | ClusteredTable,
    outputs: Outputs,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stateful query that calls ``merge_fn`` with each batch's materialized updates.

    The checkpointed state must match ``table``, so this raises if the table exists but the state
    is missing. State is stored in RocksDB unless the session configures another provider.
    """
    spark = outputs.spark
    state_path = SharedPath(spark, checkpoint_path(outputs, name)) / "state"
    if table.stored.exists() and not state_path.exists():
        raise FileNotFoundError(
            f"{table.stored.path} has no state; replay into a new folder"
        )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            # Re-read in the main session: the merge relies on AQE, which the batch's session disables.
            batch.write.parquet(path := f"{create_scratch_folder(spark)}/rows")
            merge_fn(spark.read.schema(batch.schema).parquet(path))

    writer = (
        build_stream_writer(updates_df, outputs, name, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    with _start_lock:
        unset_settings = [
            setting
            for setting in _STATE_SETTINGS
            if spark.conf.get(setting, None) is None
        ]
        for setting in unset_settings:
            spark.conf.set(setting, _STATE_SETTINGS[setting])
        try:
            return writer.start()
        finally:
            for setting in unset_settings:
                spark.conf.unset(setting)
