"""Learning curves of the stack's two full-depth networks, used to choose the number of epochs."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp, get

from stillshelf.concurrency import run_concurrently
from stillshelf.ml import inputs
from stillshelf.ml.deep import DeepNetworkModel, mean_loss_per_epoch, score_by_epoch
from stillshelf.ml.learners import (
    LEARNERS,
    Settings,
    count_class_sizes,
    fit_deep_stage1_epochs,
)
from stillshelf.ml.stack import (
    STACK,
    fit_deep_stage2_epochs,
    prepare_stage2_examples,
    with_stage2_inputs,
)
from stillshelf.ml.store import SavedModel
from stillshelf.outcomes import PROBABILITY_COLUMNS
from stillshelf.plans.evaluation import auc_per_run
from stillshelf.plans.experiments import (
    prepare_experiment_splits,
    get_experiment_outputs,
)
from stillshelf.plans.features import ROW_KEY
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.scratch import materialize
from stillshelf.sources.tables import create_small_df

_STAGE1_NETWORK_NAME = "stage1_network"
_CURVES_SCHEMA = (
    "stage int, epoch int, n_parameters int, fit_rows bigint, fit_loss double, "
    "validation_loss double, test_auc double, kept boolean"
)


def _test_aucs(
    test: DataFrame, epochs: Sequence[DeepNetworkModel]
) -> dict[int, float | None]:
    probabilities = {
        name: exp(get("log_probabilities", i))
        for i, name in enumerate(PROBABILITY_COLUMNS)
    }
    aucs = auc_per_run(
        score_by_epoch(test, epochs).withColumns(probabilities), ["epoch"]
    )
    return dict(aucs.select("epoch", "auc").collect())


def _build_stage_curve(
    outputs: Outputs,
    settings: Settings,
    stage: int,
    epochs: Sequence[DeepNetworkModel],
    fitted: DataFrame,
    validation: DataFrame | None,
    test: DataFrame,
) -> list[tuple]:
    """Return one stage's learning curve rows; save the selected checkpoint and its test scores."""
    test = materialize(test.select(*ROW_KEY, "event_note", epochs[0].getFeaturesCol()))
    fit_rows, fit_losses, aucs, val_losses = run_concurrently(
        outputs.spark,
        fitted.count,
        partial(mean_loss_per_epoch, fitted, epochs),
        partial(_test_aucs, test, epochs),
        lambda: (
            [None] * len(epochs)
            if validation is None
            else mean_loss_per_epoch(validation, epochs)
        ),
    )
    selected_epoch = (
        len(epochs) if validation is None else val_losses.index(min(val_losses)) + 1
    )

    saved_model = SavedModel(outputs.spark, outputs.path(f"deep/stage{stage}/network"))
    saved_model.replace(
        epochs[selected_epoch - 1], settings=asdict(settings), epoch=selected_epoch
    )
    predictions = saved_model.load(DeepNetworkModel).transform(test)
    scored_df = inputs.with_class_probabilities(
        predictions, _STAGE1_NETWORK_NAME if stage == 1 else STACK
    )
    scores = scored_df.select(*ROW_KEY, "event_note", *PROBABILITY_COLUMNS)
    outputs.table(f"deep/stage{stage}/scored_test").replace(scores)
    return [
        (
            stage,
            epoch,
            epochs[0].n_parameters,
            fit_rows,
            *losses,
            aucs.get(epoch),
            epoch == selected_epoch,
        )
        for epoch, losses in enumerate(zip(fit_losses, val_losses), start=1)
    ]


def deep_learning_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Report the losses and test AUC of both deep networks after each epoch, without dropout.

    Stage 1 keeps its last epoch. Stage 2 trains on the outputs of that network and the three other
    base learners, and keeps the epoch with the lowest validation loss. Both networks are saved to
    ``experiments/deep``.
    """
    outputs = get_experiment_outputs(spark, output_dir)
    splits = prepare_experiment_splits(data_dir, outputs)
    examples = materialize(inputs.prepare_examples(splits.undersampled))
    class_sizes = count_class_sizes(examples)
    other_names = [name for name in LEARNERS if name != _STAGE1_NETWORK_NAME]
    stage1_epochs, *other_models = run_concurrently(
        spark,
        partial(fit_deep_stage1_epochs, examples, settings),
        *(
            partial(LEARNERS[name].fit, examples, class_sizes, settings)
            for name in other_names
        ),
    )
    stage1_models = dict(zip(other_names, other_models)) | {
        _STAGE1_NETWORK_NAME: stage1_epochs[-1]
    }
    build_curve = partial(_build_stage_curve, outputs, settings)

    def build_stage2_curve() -> list[tuple]:
        train, validation, _, _ = prepare_stage2_examples(splits.train, stage1_models)
        test = with_stage2_inputs(splits.test, stage1_models)
        return build_curve(
            2, fit_deep_stage2_epochs(train, settings), train, validation, test
        )

    build_stage1_curve = partial(
        build_curve, 1, stage1_epochs, examples, None, inputs.with_features(splits.test)
    )
    curves = run_concurrently(spark, build_stage1_curve, build_stage2_curve)
    return create_small_df(spark, [*curves[0], *curves[1]], _CURVES_SCHEMA)
