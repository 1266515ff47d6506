"""Score candidate items using only saved artifacts: the stacked model and the rate snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stillshelf.functions.scores import action_score, predicted_note
from stillshelf.ml.learners import Settings
from stillshelf.ml.stack import StackedModel
from stillshelf.ml.store import SavedModel
from stillshelf.outcomes import PROBABILITY_COLUMNS
from stillshelf.plans.features import SNAPSHOTS_TABLE, join_snapshots, write_snapshots
from stillshelf.plans.splits import prepare_splits
from stillshelf.plans.training import (
    STACKED_MODEL,
    TrainingOptions,
    train_or_load_stack,
)
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import CANDIDATE_ITEMS


def score_with_stack(
    candidates: DataFrame,
    stack: StackedModel,
    snapshot_path: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return class probabilities, action score and prediction for batch or streaming candidates."""
    return stack.transform(join_snapshots(candidates, snapshot_path)).select(
        "candidate_id",
        "club_nbr",
        *extra_cols,
        *PROBABILITY_COLUMNS,
        action_score().alias("raw_score"),
        predicted_note().alias("predicted"),
    )


def score_candidates(
    candidates: DataFrame, model_path: str, snapshot_path: str
) -> DataFrame:
    """Score the candidates with the stacked model saved at ``model_path``."""
    stack = SavedModel(candidates.sparkSession, model_path).load(StackedModel)
    return score_with_stack(candidates, stack, snapshot_path)


def score_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model_path: str,
    snapshot_path: str,
    table: str = "candidate_items",
) -> DataFrame:
    """Write ``scored_candidates`` using the model and snapshots saved by a training run."""
    candidates = read_input(spark, data_dir, table, CANDIDATE_ITEMS)
    outputs = Outputs(spark, output_dir)
    scores_table = outputs.table("scored_candidates")
    artifact_paths = (model_path, snapshot_path)
    outputs.read_consistently(
        lambda: scores_table.stage(score_candidates(candidates, *artifact_paths))
    )()
    return scores_table.read()


def train_for_scoring(
    data_dir: str, outputs: Outputs, settings: Settings
) -> tuple[str, str]:
    """Train and save the stacked model, write the rate snapshots, and return both paths."""
    rows = read_input(outputs.spark, data_dir, "training_rows")
    splits = prepare_splits(rows, outputs)
    train_or_load_stack(splits, outputs, TrainingOptions(settings=settings))
    write_snapshots(splits.rates, outputs.path(SNAPSHOTS_TABLE))
    return outputs.path(STACKED_MODEL), outputs.path(SNAPSHOTS_TABLE)


def batch_score_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and save a model, then score the candidate items using the saved artifacts."""
    outputs = Outputs(spark, output_dir)
    return score_job(
        spark, data_dir, outputs.root, *train_for_scoring(data_dir, outputs, settings)
    )
