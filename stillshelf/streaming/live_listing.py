"""Score and list candidates as they arrive, using the current release for each micro-batch."""

from datetime import date
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from stillshelf.ml.stack import StackedModel
from stillshelf.ml.store import SavedModel
from stillshelf.operators.merge import DatedTable
from stillshelf.plans.matching import DEFAULT_JOB_DATE
from stillshelf.plans.serving import score_and_apply_cutoffs, get_current_release
from stillshelf.plans.training import LATEST_MODEL, TrainingOptions, combined_job
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.scratch import materialize
from stillshelf.streaming.runtime import merge_batches, replay_input


def listings_table(outputs: Outputs) -> DatedTable:
    """Return the output table of the listing stream."""
    return DatedTable(
        outputs.spark, outputs.path("listings"), "run_date", sorted_by=["club_nbr"]
    )


def start_listing(
    candidates_df: DataFrame,
    data_dir: str,
    outputs: Outputs,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert each candidate into ``listings`` once, with its scores, cutoff and ``release``.

    A new release or rates delivery takes effect on the next batch without a restart, and a batch
    never mixes versions. A redelivered candidate, e.g. after a restart, keeps its first result.
    Each batch is materialized, so its lookup joins reuse shuffles and handle skewed keys as they
    would in a batch job.
    """
    listings = listings_table(outputs)
    saved_model = SavedModel(outputs.spark, outputs.path(LATEST_MODEL))
    load_model = lru_cache(maxsize=1)(lambda _release: saved_model.load(StackedModel))

    def score_batch(batch: DataFrame) -> DataFrame:
        release_number = get_current_release(outputs)["number"]
        model = load_model(release_number)
        release_col = lit(release_number).alias("release")
        return materialize(
            score_and_apply_cutoffs(
                batch, model, release_col, data_dir, outputs, ["run_date"]
            )
        )

    def write_batch(batch: DataFrame) -> None:
        listings.add_new(
            outputs.read_consistently(partial(score_batch, batch)), ["candidate_id"]
        )

    return merge_batches(candidates_df, write_batch, outputs, "listings", interval)


def stream_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_JOB_DATE,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Replay the candidates through the listing stream and return the listings.

    Runs both weekly jobs first if no release exists yet.
    """
    outputs = Outputs(spark, output_dir)
    if not outputs.releases.latest():
        combined_job(spark, data_dir, outputs.root, as_of, options)
    candidates_df = replay_input(outputs, data_dir, "candidate_items")
    start_listing(candidates_df, data_dir, outputs).awaitTermination()
    return listings_table(outputs).read()
