"""Score candidate items with the deployed model: a production version or the latest release."""

import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from stillshelf.concurrency import run_concurrently
from stillshelf.ml.stack import StackedModel
from stillshelf.ml.store import SavedModel
from stillshelf.operators.joins import join_lookup, measure_bytes
from stillshelf.operators.registry import PRODUCTION, UNSTAGED, latest_version_in_stage
from stillshelf.outcomes import PROBABILITY_COLUMNS
from stillshelf.plans.features import SNAPSHOTS_TABLE, write_snapshots
from stillshelf.plans.matching import DEFAULT_JOB_DATE
from stillshelf.plans.presplit import prepare_presplit_tables
from stillshelf.plans.promotion import read_current_registry
from stillshelf.plans.publishing import read_current_cutoffs, applicable_cutoff
from stillshelf.plans.scoring import score_with_stack
from stillshelf.plans.splits import Splits, prepare_splits
from stillshelf.plans.training import (
    LATEST_MODEL,
    TrainingOptions,
    TrainingRun,
    combined_job,
    get_registered_model,
    train_and_test,
)
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import CANDIDATE_ITEMS, MODEL_VERSIONS, TRAINING_ROWS
from stillshelf.sources.scratch import materialize
from stillshelf.sources.tables import OverwriteFolder, StagedWrite, create_small_df

_RELEASES_SCHEMA = (
    "release int, run_id string, stack_auc double, output string, current boolean"
)


def score_and_apply_cutoffs(
    candidates: DataFrame,
    stack: StackedModel,
    version: Column,
    data_dir: str,
    outputs: Outputs,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Score the candidates and flag those that meet their store's cutoff as ``listed``."""
    scored = score_with_stack(
        candidates, stack, outputs.path(SNAPSHOTS_TABLE), ["report_type", *extra_cols]
    )
    cutoffs = read_current_cutoffs(outputs, data_dir)
    return join_lookup(scored, cutoffs, ["club_nbr"], measure_bytes(cutoffs)).select(
        "candidate_id",
        "club_nbr",
        *extra_cols,
        version,
        *PROBABILITY_COLUMNS,
        "raw_score",
        applicable_cutoff().alias("cutoff"),
        coalesce(col("raw_score") >= applicable_cutoff(), lit(False)).alias("listed"),
    )


def score_with_production(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    name: str,
    table: str = "candidate_items",
) -> DataFrame:
    """Write ``served_scores`` using the latest production version of the model ``name``.

    A row is ``listed`` if its score meets its store's published cutoff. Nothing is written if the
    model has no production version, or if that version's saved model is missing.
    """
    outputs = Outputs(spark, output_dir)
    scores_table = outputs.table("served_scores")
    candidates = read_input(spark, data_dir, table, CANDIDATE_ITEMS)

    def stage_scores() -> StagedWrite:
        versions = read_current_registry(outputs, data_dir).filter(col("name") == name)
        (production,) = versions.agg(latest_version_in_stage(PRODUCTION)).first()
        if not production:
            raise LookupError(f"no version of {name} is in production")
        stack = get_registered_model(outputs, production.run_id).load(StackedModel)
        version_col = lit(production.version).alias("version")
        scored = score_and_apply_cutoffs(
            candidates, stack, version_col, data_dir, outputs
        )
        return scores_table.stage(scored, name=name, run_id=production.run_id)

    outputs.read_consistently(stage_scores)()
    return scores_table.read()


def get_current_release(outputs: Outputs) -> dict[str, Any]:
    """Return the latest release, or raise ``LookupError`` if there is none."""
    if release := outputs.releases.latest():
        return release
    raise LookupError(f"no model has been released in {outputs.root}")


def score_with_release(
    spark: SparkSession, data_dir: str, output_dir: str, table: str = "candidate_items"
) -> DataFrame:
    """Write ``released_scores`` using the latest release's model, rates and cutoffs.

    Each row records its ``release``. Scoring is retried if a new release is published meanwhile,
    and a release left partially committed by an interrupted training job is still read in full.
    """
    outputs = Outputs(spark, output_dir)
    scores_table = outputs.table("released_scores")
    candidates = read_input(spark, data_dir, table, CANDIDATE_ITEMS)

    def stage_scores() -> StagedWrite:
        release = get_current_release(outputs)
        stack = SavedModel(spark, outputs.path(LATEST_MODEL)).load(StackedModel)
        release_col = lit(release["number"]).alias("release")
        scored = score_and_apply_cutoffs(
            candidates, stack, release_col, data_dir, outputs
        )
        return scores_table.stage(scored, **release["notes"])

    outputs.read_consistently(stage_scores)()
    return scores_table.read()


def release_history(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Complete any interrupted release, then list each release's outputs and which are current."""
    outputs = Outputs(spark, output_dir)
    outputs.releases.roll_forward()
    get_content_id = cache(
        lambda name: OverwriteFolder(spark, outputs.path(name)).content_id()
    )
    records = [
        (
            release["number"],
            *run_info,
            output["name"],
            get_content_id(output["name"]) == output["id"],
        )
        for release in outputs.releases.history()
        for run_info in [
            [release["notes"].get(name) for name in ("run_id", "stack_auc")]
        ]
        for output in release["outputs"]
    ]
    return create_small_df(spark, records, _RELEASES_SCHEMA)


def released_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_JOB_DATE,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Run both weekly jobs as one release, then score the candidates and apply its cutoffs."""
    outputs = Outputs(spark, output_dir)
    combined_job(spark, data_dir, outputs.root, as_of, options)
    return score_with_release(spark, data_dir, outputs.root)


def production_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Dry-run a model promotion and return the candidates' scores ``before`` and ``after`` it.

    A model trained on the legacy system's split is registered in production, and one trained on
    the training table as the next version. Both are registered regardless of AUC, so the job is
    isolated in the ``rehearsal`` directory and uses copies of the registry and the cutoffs.
    """
    live_outputs = Outputs(spark, output_dir)
    outputs = Outputs(spark, live_outputs.path("rehearsal"))
    name = options.model_name
    rows = read_input(spark, data_dir, options.training_table, TRAINING_ROWS)
    old_run_id = uuid.uuid4().hex
    new_run_id = uuid.uuid4().hex

    def train(run_id: str, build_splits: Callable[[Outputs], Splits]) -> TrainingRun:
        temp_outputs = Outputs(spark)
        splits = build_splits(temp_outputs)
        tasks = [partial(train_and_test, splits, temp_outputs, options)]
        if splits.rates is not None:
            tasks.append(
                partial(write_snapshots, splits.rates, outputs.path(SNAPSHOTS_TABLE))
            )
        run, *_ = run_concurrently(spark, *tasks)
        get_registered_model(outputs, run_id).stage_copy(run.saved, stack_auc=run.auc)()
        return run

    old_run, new_run = run_concurrently(
        spark,
        partial(train, old_run_id, partial(prepare_presplit_tables, data_dir)),
        partial(train, new_run_id, partial(prepare_splits, rows)),
    )
    outputs.published_cutoffs.replace(read_current_cutoffs(live_outputs, data_dir))
    registry = read_current_registry(live_outputs, data_dir)
    max_version = (
        registry.filter(col("name") == name).agg(F.max("version")).first()[0] or 0
    )

    def score_phase(phase: str, new_stage: str) -> DataFrame:
        new_versions = [
            (old_run_id, name, max_version + 1, PRODUCTION, old_run.auc),
            (new_run_id, name, max_version + 2, new_stage, new_run.auc),
        ]
        outputs.registry.replace(
            registry.unionByName(create_small_df(spark, new_versions, MODEL_VERSIONS))
        )
        scored = score_with_production(spark, data_dir, outputs.root, name)
        return scored.select(lit(phase).alias("phase"), "*")

    return materialize(score_phase("before", UNSTAGED)).unionByName(
        score_phase("after", PRODUCTION)
    )
