"""Score new list rows as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stillshelf.ml.learners import Settings
from stillshelf.ml.store import SavedModel
from stillshelf.plans.features import SNAPSHOTS_TABLE
from stillshelf.plans.scoring import score_candidates, train_for_scoring
from stillshelf.plans.training import LATEST_MODEL, STACKED_MODEL
from stillshelf.sources.outputs import Outputs
from stillshelf.streaming.runtime import replay_input, build_stream_writer

SCORES_TABLE = "streamed_scores"


def start_scoring(
    candidates: DataFrame,
    model_path: str,
    snapshot_path: str,
    outputs: Outputs,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each candidate's scores to ``streamed_scores``, using the batch scoring plan.

    The model and snapshots are loaded once at query start. Rows are scored independently, so the
    query is stateless, and Spark's file sink writes each micro-batch exactly once.
    """
    build_scores = partial(score_candidates, candidates, model_path, snapshot_path)
    scored_df = outputs.read_consistently(build_scores).drop("predicted")
    return (
        build_stream_writer(scored_df, outputs, SCORES_TABLE, interval)
        .format("parquet")
        .start(outputs.path(SCORES_TABLE))
    )


def stream_score_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Replay the candidates through the scoring stream, training first if no model is saved."""
    outputs = Outputs(spark, output_dir)
    model_name = LATEST_MODEL if outputs.releases.latest() else STACKED_MODEL
    model_path = outputs.path(model_name)
    snapshot_path = outputs.path(SNAPSHOTS_TABLE)
    if not (
        SavedModel(spark, model_path).exists()
        and outputs.table(SNAPSHOTS_TABLE).exists()
    ):
        model_path, snapshot_path = train_for_scoring(data_dir, outputs, settings)
    candidates = replay_input(outputs, data_dir, "candidate_items")
    start_scoring(candidates, model_path, snapshot_path, outputs).awaitTermination()
    return spark.read.parquet(outputs.path(SCORES_TABLE))
