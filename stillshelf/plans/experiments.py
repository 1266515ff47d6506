"""Train and evaluate the stacked model's components individually, on the training job's split."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from stillshelf.functions.draws import random_fold
from stillshelf.ml import inputs
from stillshelf.ml.learners import LEARNERS, Settings, count_class_sizes, fit_forest
from stillshelf.ml.naive_bayes import GaussianNaiveBayes
from stillshelf.ml.stack import StackedModel, fit_stage1, fit_stage2
from stillshelf.ml.store import SavedModel
from stillshelf.ml.tuning import cross_validate
from stillshelf.outcomes import PROBABILITY_COLUMNS
from stillshelf.plans.features import ROW_KEY
from stillshelf.plans.splits import Splits, is_train, prepare_splits, split_features
from stillshelf.plans.training import compare_models, write_test_scores
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.scratch import cached, materialize
from stillshelf.sources.tables import create_small_df

log = logging.getLogger(__name__)

C_VALUES = (0.01, 0.1, 1.0, 10.0)

_HISTORY_SCHEMA = "round int, fit_rows bigint, validation_rows bigint, validation_loss double, chosen boolean"
_IMPORTANCES_SCHEMA = (
    "position int, feature string, in_stage2 boolean, importance double"
)


def get_experiment_outputs(spark: SparkSession, output_dir: str | None) -> Outputs:
    """Return outputs in a separate directory, so experiments never overwrite weekly job outputs."""
    return Outputs(spark, Outputs(spark, output_dir).path("experiments"))


def prepare_experiment_splits(data_dir: str, outputs: Outputs) -> Splits:
    """Prepare the same data splits as the weekly training job."""
    return prepare_splits(read_input(outputs.spark, data_dir, "training_rows"), outputs)


def _save_and_score(
    name: str, model: Transformer, test_df: DataFrame, outputs: Outputs, **notes: Any
) -> DataFrame:
    """Save a stage-1 model, then reload it and score the test set."""
    saved_model = SavedModel(outputs.spark, outputs.path(name))
    saved_model.replace(model, **notes)
    scored_df = saved_model.load(type(model)).transform(inputs.with_features(test_df))
    return inputs.with_class_probabilities(scored_df, name).select(
        *ROW_KEY, "event_note", *PROBABILITY_COLUMNS
    )


def _train_and_score(
    name: str, data_dir: str, outputs: Outputs, settings: Settings
) -> DataFrame:
    log.info("fitting %s with %s", name, settings)
    splits = prepare_experiment_splits(data_dir, outputs)
    with cached(inputs.prepare_examples(splits.undersampled)) as examples_df:
        model = LEARNERS[name].fit(
            examples_df, count_class_sizes(examples_df), settings
        )
    return _save_and_score(name, model, splits.test, outputs, settings=asdict(settings))


def random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train the class-weighted random forest and return its test set class probabilities."""
    return _train_and_score(
        "random_forest", data_dir, get_experiment_outputs(spark, output_dir), settings
    )


def logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train the class-weighted logistic regression and return its test set class probabilities."""
    return _train_and_score(
        "logistic_regression",
        data_dir,
        get_experiment_outputs(spark, output_dir),
        settings,
    )


def stage1_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train the stage-1 network and return its test set class probabilities."""
    return _train_and_score(
        "stage1_network", data_dir, get_experiment_outputs(spark, output_dir), settings
    )


def gaussian_nb(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train Gaussian naive Bayes without undersampling and return its test set class probabilities."""
    required_columns = [*ROW_KEY, "split", "event_note", *inputs.STAGE1_FEATURES]
    features_df = materialize(split_features(spark, data_dir).select(*required_columns))
    train_df = features_df.filter(is_train())
    test_df = features_df.filter(~is_train())
    estimator = GaussianNaiveBayes(
        probabilityCol=inputs.probability_column("gaussian_nb")
    )
    model = estimator.fit(inputs.prepare_examples(train_df))
    return _save_and_score(
        "gaussian_nb", model, test_df, get_experiment_outputs(spark, output_dir)
    )


def stage2_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train the stage-2 network, save the best model and return the validation loss per round."""
    log.info("fitting stage2_network with %s", settings)
    outputs = get_experiment_outputs(spark, output_dir)
    splits = prepare_experiment_splits(data_dir, outputs)
    result = fit_stage2(
        splits.train, fit_stage1(splits.undersampled, settings), settings
    )
    saved_model = SavedModel(spark, outputs.path("stage2_network"))
    saved_model.replace(
        result.model, settings=asdict(settings), chosen_round=result.chosen_round
    )
    history = [
        (
            round_number,
            result.fit_rows,
            result.validation_rows,
            loss,
            round_number == result.chosen_round,
        )
        for round_number, loss in enumerate(result.validation_losses, start=1)
    ]
    return create_small_df(spark, history, _HISTORY_SCHEMA)


def stage1_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compare each stage-1 model's test AUC with the stacked model's, to measure the stacking gain."""
    outputs = get_experiment_outputs(spark, output_dir)
    splits = prepare_experiment_splits(data_dir, outputs)
    stage1 = fit_stage1(splits.undersampled, settings)
    stacked_model = StackedModel(
        stage1, fit_stage2(splits.train, stage1, settings).model
    )
    return compare_models(write_test_scores(stacked_model, splits.test, outputs))


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return the random forest's impurity-based importances, for checking the fixed feature order."""
    splits = prepare_experiment_splits(
        data_dir, get_experiment_outputs(spark, output_dir)
    )
    examples_df = inputs.prepare_examples(splits.undersampled)
    importances = fit_forest(
        examples_df, count_class_sizes(examples_df), settings
    ).featureImportances.toArray()
    importance_rows = [
        (position, name, position < inputs.STAGE2_FEATURE_COUNT, float(importance))
        for position, (name, importance) in enumerate(
            zip(inputs.STAGE1_FEATURES, importances)
        )
    ]
    return create_small_df(spark, importance_rows, _IMPORTANCES_SCHEMA)


def cv_grid_search(
    spark: SparkSession,
    data_dir: str,
    c_values: Sequence[float] = C_VALUES,
    folds: int = 5,
    settings: Settings = Settings(),
    at_once: int | None = None,
) -> DataFrame:
    """Return the logistic regression's cross-validated AUC on the train split for each value of C."""
    train_df = split_features(spark, data_dir).filter(is_train())
    folds_df = train_df.withColumn("fold", random_fold(ROW_KEY, folds, settings.seed))
    return cross_validate(
        materialize(inputs.prepare_examples(folds_df, "fold")),
        c_values,
        settings,
        at_once,
    )
