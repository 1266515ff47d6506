"""Run a streaming job that watches the input directories for new Parquet files."""

from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from stillshelf.plans.features import SNAPSHOTS_TABLE
from stillshelf.plans.training import LATEST_MODEL
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.streaming import (
    answers,
    debounce,
    live_cutoffs,
    live_listing,
    live_scoring,
    pairs,
)
from stillshelf.streaming.runtime import read_input_stream

_LOG_ONLY_STREAMS = {
    "ingest": answers.start_log_ingest,
    "latest": answers.start_latest_action,
    "counts": answers.start_outcome_counts,
    "debounce": debounce.start_debounce,
}
STREAMS = (*_LOG_ONLY_STREAMS, "pairs", "cutoffs", "scores", "listings")


def run_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    name: str,
    interval: str | None = None,
    as_of: date | None = None,
    model_path: str | None = None,
    snapshot_path: str | None = None,
) -> None:
    """Run the named streaming job on files as they arrive in the input table directories.

    ``cutoffs`` requires ``as_of``. ``scores`` defaults to the latest model and snapshots in the
    output directory. ``listings`` picks up each new release automatically.
    """
    outputs = Outputs(spark, output_dir)
    read_stream = partial(read_input_stream, spark, data_dir)
    if name == "pairs":
        log_df = read_stream("action_log")
        lists_df = read_stream("scored_items")
        query = pairs.start_match_actions(log_df, lists_df, outputs, interval)
    elif name == "cutoffs":
        if as_of is None:
            raise ValueError(
                "the cutoffs stream needs the date of the job that it keeps current"
            )
        log_df = read_stream("action_log")
        lists_df = read_input(spark, data_dir, "scored_items")
        query = live_cutoffs.start_store_cutoffs(
            log_df, lists_df, outputs, as_of, interval
        )
    elif name == "scores":
        artifact_paths = model_path or outputs.path(
            LATEST_MODEL
        ), snapshot_path or outputs.path(SNAPSHOTS_TABLE)
        query = live_scoring.start_scoring(
            read_stream("candidate_items"), *artifact_paths, outputs, interval
        )
    elif name == "listings":
        query = live_listing.start_listing(
            read_stream("candidate_items"), data_dir, outputs, interval
        )
    else:
        query = _LOG_ONLY_STREAMS[name](read_stream("action_log"), outputs, interval)
    query.awaitTermination()
