"""Streaming sources, writers and micro-batch execution."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stillshelf.sources.files import SharedPath
from stillshelf.sources.inputs import (
    CATALOG_PREFIX,
    input_path,
    nans_as_nulls,
    read_input,
)
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import INPUT_TABLES
from stillshelf.sources.scratch import materialize, scratch_scope
from stillshelf.sources.tables import Table

REPLAY_BATCHES = 3
# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "365000d"
_DELIVERY_GLOB = "[0-9]*"


class _LandingTable(Table):
    """A table that is split into roughly ``files`` or more files on write, without a shuffle."""

    def __init__(self, spark: SparkSession, path: str, files: int):
        super().__init__(spark, path)
        self._files = files

    def _write(self, df: DataFrame, folder: str) -> None:
        rows_per_file = math.ceil(df.count() / self._files)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)


def _read_parquet_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(INPUT_TABLES[name]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return nans_as_nulls(
        reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    )


def read_input_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in an input table's directory, using its schema."""
    return _read_parquet_stream(
        spark, input_path(data_dir, name), name, files_per_batch
    )


def replay_input(
    outputs: Outputs, data_dir: str, name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored input table as a stream of about ``batches`` micro-batches, for backfills.

    A directory is streamed in place, whatever its file count. Spark cannot stream a single file or
    a catalog table, so each run writes the rows not yet landed as files in a landing directory.
    """
    spark = outputs.spark
    df = read_input(spark, data_dir, name)
    landing_dir = SharedPath(spark, outputs.path(f"landing/{name}"))
    num_deliveries = len(landing_dir.glob(_DELIVERY_GLOB))
    in_catalog = data_dir.startswith(CATALOG_PREFIX)
    if (
        not (num_deliveries or in_catalog)
        and SharedPath(spark, input_path(data_dir, name)).is_folder()
    ):
        return read_input_stream(
            spark, data_dir, name, math.ceil(len(df.inputFiles()) / batches) or 1
        )

    if num_deliveries:
        df = df.exceptAll(
            spark.read.schema(df.schema).parquet(f"{landing_dir}/{_DELIVERY_GLOB}")
        )
        df = materialize(df)
    if not num_deliveries or not df.isEmpty():
        _LandingTable(spark, f"{landing_dir}/{num_deliveries:06d}", batches).replace(df)
    return _read_parquet_stream(
        spark,
        f"{landing_dir}/{_DELIVERY_GLOB}",
        name,
        _files_per_batch(landing_dir, batches),
    )


def _files_per_batch(landing_dir: SharedPath, batches: int) -> int:
    latest_delivery = max(landing_dir.glob(_DELIVERY_GLOB))
    return (
        math.ceil(len(landing_dir.glob(f"{latest_delivery}/*.parquet")) / batches) or 1
    )


def checkpoint_path(outputs: Outputs, name: str) -> str:
    """Return the checkpoint location for the named stream's offsets and state."""
    return outputs.path(f"checkpoints/{name}")


def build_stream_writer(
    stream: DataFrame, outputs: Outputs, name: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints to ``checkpoints/<name>`` and resumes from there.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one, it
    processes all available data in micro-batches and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = checkpoint_path(outputs, name)
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def merge_batches(
    stream: DataFrame,
    merge_fn: Callable[[DataFrame], object],
    outputs: Outputs,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``merge_fn`` on each deduplicated micro-batch. A batch may be replayed after a restart.

    The batch, and anything else ``merge_fn`` materializes, is retained until the batch completes.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            merge_fn(materialize(batch.distinct()))

    return (
        build_stream_writer(stream, outputs, name, interval)
        .foreachBatch(process_batch)
        .start()
    )
