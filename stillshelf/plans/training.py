"""Weekly training job: build features, fit both stages, evaluate, refresh cutoffs and register."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stillshelf.concurrency import run_concurrently
from stillshelf.functions.notes import is_stock_action
from stillshelf.functions.scores import rank_score
from stillshelf.ml.learners import LEARNERS, Settings
from stillshelf.ml.stack import (
    STACK,
    StackedModel,
    Stage1,
    fit_stage1,
    fit_stage2,
    with_stage1_ranks,
)
from stillshelf.ml.store import SavedModel
from stillshelf.operators.auc import exact_auc
from stillshelf.operators.registry import MIN_AUC, register_version
from stillshelf.outcomes import PROBABILITY_COLUMNS
from stillshelf.plans.cutoffs import calibrate_cutoffs
from stillshelf.plans.features import ROW_KEY, SNAPSHOTS_TABLE, stage_snapshots
from stillshelf.plans.matching import DEFAULT_JOB_DATE
from stillshelf.plans.promotion import read_current_registry
from stillshelf.plans.publishing import (
    read_current_cutoffs,
    compute_recent_cutoffs,
    replace_nosales_cutoffs,
)
from stillshelf.plans.splits import Splits, prepare_splits, read_splits
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import TRAINING_ROWS
from stillshelf.sources.scratch import materialize
from stillshelf.sources.tables import StagedWrite

log = logging.getLogger(__name__)

STAGE1_MODELS = "models/stage1"
STACKED_MODEL = "models/stack"
LATEST_MODEL = "models/latest"
REGISTERED_MODELS = "models/registered"
TEST_COLUMNS = (*ROW_KEY, "event_note", "act_bool", *PROBABILITY_COLUMNS, "rank")


@dataclass(frozen=True)
class TrainingOptions:
    """Configuration for a training run.

    In ``test`` mode the latest weeks are held out, and each stage is either trained and saved to
    its path or loaded from it. In ``prod`` mode both stages are trained regardless of the flags,
    and stage 2 is fitted on all rows. The paths default to subdirectories of the output directory.
    """

    mode: str = "test"
    stage1: str = "train"
    stage2: str = "train"
    stage1_path: str | None = None
    stack_path: str | None = None
    model_name: str = "shelf_prod"
    training_table: str = "training_rows"
    settings: Settings = Settings()

    def __post_init__(self) -> None:
        if self.mode not in ("test", "prod"):
            raise ValueError(f"the mode is test or prod, not {self.mode!r}")
        if not {self.stage1, self.stage2} <= {"train", "load"}:
            raise ValueError("each stage's flag is train or load")


@dataclass(frozen=True)
class TrainingRun:
    """A saved stacked model that is not yet deployed, and its training artifacts.

    The artifacts are the persisted test scores, each model's test AUC if the test set was held out,
    and the rates used in training if they should also be used to score new rows.
    """

    saved: SavedModel
    scored: DataFrame
    aucs: dict[str, float | None]
    rates: DataFrame | None = None

    @property
    def auc(self) -> float | None:
        return self.aucs.get(STACK)


def save_stage1(
    spark: SparkSession, stage1: Stage1, path: str, settings: Settings
) -> None:
    """Save each stage-1 model under its name in ``path``."""
    save_tasks = [
        partial(
            SavedModel(spark, f"{path}/{name}").replace,
            model,
            settings=asdict(settings),
        )
        for name, model in stage1.items()
    ]
    run_concurrently(spark, *save_tasks)


def load_stage1(spark: SparkSession, path: str) -> Stage1:
    """Load the four stage-1 models, failing if any is missing."""
    load_tasks = [
        partial(SavedModel(spark, f"{path}/{name}").load, learner.model_type)
        for name, learner in LEARNERS.items()
    ]
    return dict(zip(LEARNERS, run_concurrently(spark, *load_tasks)))


def write_test_scores(
    stack: StackedModel,
    test_df: DataFrame,
    outputs: Outputs,
    stage1: Stage1 | None = None,
) -> DataFrame:
    """Write ``scored_test``: the test rows with the stack's probabilities and each model's rank.

    Stage-1 ranks come from ``stage1`` if given, otherwise from the stack's own stage-1 models.
    """
    scored = stack.transform(test_df)
    if stage1 and stage1 is not stack.stage1:
        scored = with_stage1_ranks(scored, stage1)
    act_bool = is_stock_action(col("event_note")).cast("int")
    labelled_df = scored.withColumns({"act_bool": act_bool, "rank": rank_score()})
    return outputs.table("scored_test").replace(labelled_df)


def compare_models(scored: DataFrame) -> DataFrame:
    """Compute the AUC of each stage-1 model and of the stack from ``scored_test``."""
    rank_cols = [
        *(col(f"{name}_rank").alias(name) for name in LEARNERS),
        col("rank").alias(STACK),
    ]
    unpivoted_df = scored.select("act_bool", *rank_cols).unpivot(
        "act_bool", None, "model", "rank"
    )
    return exact_auc(unpivoted_df, ["model"], col("rank"), col("act_bool") == 1).select(
        "model",
        (col("positives") + col("negatives")).alias("test_rows"),
        "positives",
        "auc",
    )


def _train_for_production(
    splits: Splits, outputs: Outputs, settings: Settings
) -> TrainingRun:
    stage1 = fit_stage1(splits.undersampled, settings)
    stage2 = fit_stage2(splits.train.unionByName(splits.test), stage1, settings)
    saved_model = SavedModel(outputs.spark, Outputs(outputs.spark).path(STACKED_MODEL))
    saved_model.replace(
        StackedModel(stage1, stage2.model),
        settings=asdict(settings),
        stage2_rows=stage2.fit_rows + stage2.validation_rows,
    )
    scored = write_test_scores(saved_model.load(StackedModel), splits.test, outputs)
    return TrainingRun(saved_model, scored, aucs={}, rates=splits.rates)


def _saved_stack(outputs: Outputs, options: TrainingOptions) -> SavedModel:
    return SavedModel(outputs.spark, options.stack_path or outputs.path(STACKED_MODEL))


def train_or_load_stack(
    splits: Splits, outputs: Outputs, options: TrainingOptions
) -> tuple[Stage1, StackedModel]:
    """Train and save, or load, each stage according to ``options``. Never fits on test rows.

    A loaded stack has its own stage-1 models, which may differ from the ones returned.
    """
    spark, settings = outputs.spark, options.settings
    stage1_path = options.stage1_path or outputs.path(STAGE1_MODELS)
    saved_stack = _saved_stack(outputs, options)

    def train_or_load_stage2(stage1: Stage1) -> StackedModel:
        if options.stage2 == "load":
            return saved_stack.load(StackedModel)
        stack = StackedModel(stage1, fit_stage2(splits.train, stage1, settings).model)
        saved_stack.replace(stack, settings=asdict(settings))
        return stack

    if options.stage1 == "load":
        stage1 = load_stage1(spark, stage1_path)
        return stage1, train_or_load_stage2(stage1)
    stage1 = fit_stage1(splits.undersampled, settings)
    save_task = partial(save_stage1, spark, stage1, stage1_path, settings)
    return (
        stage1,
        run_concurrently(spark, partial(train_or_load_stage2, stage1), save_task)[0],
    )


def train_and_test(
    splits: Splits, outputs: Outputs, options: TrainingOptions
) -> TrainingRun:
    """Train or load the models and score the test set, without changing anything deployed."""
    if options.mode == "prod":
        return _train_for_production(splits, outputs, options.settings)
    stage1, stack = train_or_load_stack(splits, outputs, options)
    scored = write_test_scores(stack, splits.test, outputs, stage1)
    aucs = dict(compare_models(scored).select("model", "auc").collect())
    log.info("test AUC per model: %s", aucs)
    return TrainingRun(_saved_stack(outputs, options), scored, aucs, splits.rates)


def get_registered_model(outputs: Outputs, run_id: str) -> SavedModel:
    """Return a handle to the saved stack of a registered run."""
    return SavedModel(outputs.spark, outputs.path(f"{REGISTERED_MODELS}/{run_id}"))


def stage_registration(
    run: TrainingRun, name: str, run_id: str, data_dir: str, outputs: Outputs
) -> list[StagedWrite]:
    """Stage a copy of the stack under ``run_id`` and a registry update if the run meets ``MIN_AUC``.

    Rerunning a run ID keeps its original stack, so a version always refers to the same model.
    """
    if run.auc is None or run.auc < MIN_AUC:
        log.info("run %s is not registered; its held-out AUC is %s", run_id, run.auc)
        return []
    registered = get_registered_model(outputs, run_id)
    model_writes = (
        []
        if registered.exists()
        else [registered.stage_copy(run.saved, stack_auc=run.auc)]
    )
    auc = registered.notes().get("stack_auc", run.auc)
    registry_df = register_version(
        read_current_registry(outputs, data_dir), name, run_id, auc
    )
    return [*model_writes, outputs.registry.stage(registry_df)]


def deploy_model(
    run: TrainingRun,
    cutoffs: DataFrame | None,
    outputs: Outputs,
    stage_extra_writes: Callable[[], list[StagedWrite]] = list,
    **notes: Any,
) -> None:
    """Release a run's stack as the latest model, with its snapshots and recalibrated ``cutoffs``.

    These and any writes from ``stage_extra_writes`` commit atomically, even if the job fails midway.
    """
    latest_model = SavedModel(outputs.spark, outputs.path(LATEST_MODEL))
    metrics = {"stack_auc": run.auc, "test_aucs": run.aucs} if run.aucs else {}
    staging_tasks = [
        lambda: [latest_model.stage_copy(run.saved, **metrics)],
        stage_extra_writes,
    ]
    if run.rates is not None:
        staging_tasks.append(
            lambda: stage_snapshots(run.rates, outputs.path(SNAPSHOTS_TABLE))
        )
    if cutoffs is not None:
        updated_cutoffs = replace_nosales_cutoffs(
            cutoffs, compute_recent_cutoffs(run.scored)
        )
        staging_tasks.append(lambda: [outputs.published_cutoffs.stage(updated_cutoffs)])
    staged_writes = chain.from_iterable(run_concurrently(outputs.spark, *staging_tasks))
    release_number = outputs.releases.publish(staged_writes, stack_auc=run.auc, **notes)
    log.info("release %s is in service", release_number)


def run_training(
    training_rows: DataFrame,
    data_dir: str,
    outputs: Outputs,
    options: TrainingOptions,
    run_id: str,
    known_rates: DataFrame | None = None,
) -> TrainingRun:
    """Run the full training pipeline, computing the rates unless ``known_rates`` is given."""
    outputs.releases.roll_forward()
    run = train_and_test(
        prepare_splits(training_rows, outputs, known_rates), outputs, options
    )
    registration_task = partial(
        stage_registration, run, options.model_name, run_id, data_dir, outputs
    )
    deploy_model(
        run,
        read_current_cutoffs(outputs, data_dir),
        outputs,
        registration_task,
        run_id=run_id,
    )
    return run


def training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: TrainingOptions = TrainingOptions(),
    run_id: str | None = None,
) -> DataFrame:
    """Train and evaluate the stack, refresh the cutoffs, and register it if it meets ``MIN_AUC``.

    The latest model and the cutoffs are updated regardless of AUC; only registration is gated.
    Returns the scored test rows.
    """
    training_rows = read_input(spark, data_dir, options.training_table, TRAINING_ROWS)
    outputs = Outputs(spark, output_dir)
    run = run_training(
        training_rows, data_dir, outputs, options, run_id or uuid.uuid4().hex
    )
    return run.scored.select(*TEST_COLUMNS)


def training_job_prod(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Run the training job in production mode. With no holdout set, the model is not registered.

    Returns the latest weeks as scored by the reloaded model, with the stage-2 row count.
    """
    outputs = Outputs(spark, output_dir)
    scored = training_job(spark, data_dir, outputs.root, replace(options, mode="prod"))
    stage2_rows = lit(
        SavedModel(spark, outputs.path(LATEST_MODEL)).notes()["stage2_rows"]
    )
    return scored.drop("act_bool", "rank").withColumn(
        "stage2_rows", stage2_rows.cast("bigint")
    )


def training_job_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train in three runs that share only saved files: stage 1, stage 2, then evaluation only.

    Returns each test row's ranking score from the second and third runs.
    """
    outputs = Outputs(spark, output_dir)
    splits = prepare_splits(read_input(spark, data_dir, "training_rows"), outputs)
    stage1 = fit_stage1(splits.undersampled, settings)
    save_stage1(spark, stage1, outputs.path(STAGE1_MODELS), settings)

    def resume_and_score(stage2_mode: str, rank_col: str) -> DataFrame:
        options = TrainingOptions(stage1="load", stage2=stage2_mode, settings=settings)
        run = train_and_test(read_splits(outputs), outputs, options)
        deploy_model(run, None, outputs)
        return materialize(
            run.scored.select(*ROW_KEY, "act_bool", col("rank").alias(rank_col))
        )

    resumed_df = resume_and_score("train", "rank_resumed")
    return resumed_df.join(
        resume_and_score("load", "rank_loaded"), [*ROW_KEY, "act_bool"]
    )


def combined_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_JOB_DATE,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Run both weekly jobs, and update the model, snapshots and cutoffs only if both succeed.

    Cancelled cutoffs come from the action log and nosales cutoffs from the new model. A duplicate
    match key fails the job before any model is fitted. Returns the published table as read back.
    """
    outputs = Outputs(spark, output_dir)
    outputs.releases.roll_forward()
    training_rows = read_input(spark, data_dir, options.training_table, TRAINING_ROWS)
    cutoffs, splits = run_concurrently(
        spark,
        partial(
            calibrate_cutoffs,
            read_input(spark, data_dir, "action_log"),
            data_dir,
            outputs,
            as_of,
        ),
        partial(prepare_splits, training_rows, outputs),
    )
    deploy_model(train_and_test(splits, outputs, options), cutoffs, outputs)
    published_df = outputs.published_cutoffs.read()
    return published_df.select(
        "club_nbr", "cancelled_club_thresh", "nosales_club_thresh"
    )
