"""The stacked classifier: a neural network trained on the four stage-1 models' probabilities.

Stage 1 trains on class-balanced data, which helps it separate the rare classes but inflates their
probabilities. Stage 2 trains on the original class distribution, which recalibrates them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, concat, monotonically_increasing_id

from stillshelf.concurrency import run_concurrently
from stillshelf.ml import inputs
from stillshelf.ml.deep import DeepNetworkModel, mean_loss_per_epoch, train_deep_network
from stillshelf.ml.inputs import STAGE2_FEATURE_COUNT, probability_column
from stillshelf.ml.learners import (
    LEARNERS,
    Settings,
    count_class_sizes,
    build_network_stages,
)
from stillshelf.ml.perceptron import train_on_derived_features
from stillshelf.ml.predictors import Predictor, log_scale, predicted, make_predictor
from stillshelf.operators.ordering import number_rows
from stillshelf.outcomes import CLASSES, PROBABILITY_COLUMNS, STOCK_CLASSES
from stillshelf.sources.scratch import cached, materialize

Stage1 = Mapping[str, Transformer]

STACK = "stack"
TRAIN_PERCENT = 80
_STAGE1_OUTPUT_WIDTH = len(LEARNERS) * len(CLASSES)
_STAGE2_WIDTH = _STAGE1_OUTPUT_WIDTH + STAGE2_FEATURE_COUNT
_ORDER_WITHIN_DAY = ("club_nbr", "item_nbr", "event_ts")


@dataclass(frozen=True)
class Stage2Fit:
    """The model from the best training round, and the validation loss of every round."""

    model: PipelineModel
    fit_rows: int
    validation_rows: int
    validation_losses: list[float]
    chosen_round: int


def _make_stage1_predictor(spark: SparkSession, stage1: Stage1) -> Predictor:
    """Build a predictor that concatenates the four stage-1 models' probabilities.

    A model that rules out every class contributes zeros.
    """
    predictors = [make_predictor(spark, stage1[name]) for name in LEARNERS]
    return lambda features: np.hstack([predict(features) for predict in predictors])


def _make_stage2_input_fn(spark: SparkSession, stage1: Stage1) -> Predictor:
    """Build a function from raw features to stage-1 probabilities and leading scaled features."""
    predict_stage1 = _make_stage1_predictor(spark, stage1)

    def build_inputs(raw_features: np.ndarray) -> np.ndarray:
        features = log_scale(raw_features)
        return np.hstack([predict_stage1(features), features[:, :STAGE2_FEATURE_COUNT]])

    return build_inputs


def _predict_from_features(predict: Predictor) -> Column:
    """Return an array column with ``predict`` applied to each row's raw features."""
    return predicted(predict, inputs.raw_feature_values(), len(inputs.STAGE1_FEATURES))


def with_stage2_inputs(df: DataFrame, stage1: Stage1) -> DataFrame:
    """Add ``stage2_inputs``: the stage-1 probabilities followed by the leading features."""
    stage2_inputs = _predict_from_features(
        _make_stage2_input_fn(df.sparkSession, stage1)
    )
    return df.withColumn("stage2_inputs", array_to_vector(stage2_inputs))


def _stage1_ranks() -> list[Column]:
    first_label, second_label = (CLASSES.index(slug) for slug in STOCK_CLASSES)
    probs = col("_shares")
    offsets = range(0, _STAGE1_OUTPUT_WIDTH, len(CLASSES))
    return [
        (probs[offset + first_label] + probs[offset + second_label]).alias(
            f"{name}_rank"
        )
        for offset, name in zip(offsets, LEARNERS)
    ]


def with_stage1_ranks(df: DataFrame, stage1: Stage1) -> DataFrame:
    """Add each stage-1 model's ranking score to the feature rows as ``<model>_rank``."""
    df = df.drop(*(f"{name}_rank" for name in LEARNERS))
    predict_stage1 = _make_stage1_predictor(df.sparkSession, stage1)
    scored_df = df.withColumn(
        "_shares", _predict_from_features(lambda raw: predict_stage1(log_scale(raw)))
    )
    return scored_df.select(*df.columns, *_stage1_ranks())


class StackedModel(Model, MLReadable, MLWritable):
    """Adds the five ``p_<slug>`` columns to a batch or streaming DataFrame of features.

    It also adds each stage-1 model's ranking score as ``<model>_rank``.
    """

    def __init__(self, stage1: Stage1, stage2: PipelineModel):
        super().__init__()
        self.stage1 = stage1
        self.stage2 = stage2

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spark = dataset.sparkSession
        input_fn = _make_stage2_input_fn(spark, self.stage1)
        predict_stage2 = make_predictor(spark, self.stage2)

        def predict(raw_features: np.ndarray) -> np.ndarray:
            stage2_inputs = input_fn(raw_features)
            return np.hstack(
                [stage2_inputs[:, :_STAGE1_OUTPUT_WIDTH], predict_stage2(stage2_inputs)]
            )

        indexed_names = enumerate(PROBABILITY_COLUMNS, start=_STAGE1_OUTPUT_WIDTH)
        probability_cols = [
            col("_shares")[index].alias(name) for index, name in indexed_names
        ]
        scored_df = dataset.withColumn("_shares", _predict_from_features(predict))
        return scored_df.select(*dataset.columns, *probability_cols, *_stage1_ranks())

    def write(self) -> MLWriter:
        return _StackWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StackReader()


class _StackWriter(MLWriter):
    def __init__(self, model: StackedModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        submodels = {**self.model.stage1, "stage2_network": self.model.stage2}
        run_concurrently(
            self.sparkSession,
            partial(
                DefaultParamsWriter.saveMetadata, self.model, path, self.sparkSession
            ),
            *(
                partial(submodel.save, f"{path}/{name}")
                for name, submodel in submodels.items()
            ),
        )


class _StackReader(MLReader):
    def load(self, path: str) -> StackedModel:
        stage2, *stage1 = run_concurrently(
            self.sparkSession,
            partial(PipelineModel.load, f"{path}/stage2_network"),
            *(
                partial(learner.model_type.load, f"{path}/{name}")
                for name, learner in LEARNERS.items()
            ),
        )
        return StackedModel(dict(zip(LEARNERS, stage1)), stage2)


def fit_stage1(undersampled_df: DataFrame, settings: Settings = Settings()) -> Stage1:
    """Fit the four learners concurrently on materialized, undersampled feature rows."""
    with cached(inputs.prepare_examples(undersampled_df)) as examples:
        class_sizes = count_class_sizes(examples)
        fit_tasks = [
            partial(learner.fit, examples, class_sizes, settings)
            for learner in LEARNERS.values()
        ]
        return dict(zip(LEARNERS, run_concurrently(examples.sparkSession, *fit_tasks)))


def chronological_split(df: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Split a materialized DataFrame into its earliest 80% of rows, rounded down, and the rest.

    Returns both splits and their row counts. Rows are ordered by date, store, pack, time and a
    unique ``row_id``, which defaults to storage order. Daily counts assign every day except the
    cutoff day entirely to one split, so only that day is sorted.
    """
    daily_counts = sorted(df.groupBy("run_date").count().collect())
    total = sum(count for _, count in daily_counts)
    train_count = total * TRAIN_PERCENT // 100
    if not train_count:
        raise ValueError(f"stage 2 needs at least two labelled rows, and has {total}")
    cumulative_counts = accumulate(count for _, count in daily_counts)
    cutoff_day, rows_before = next(
        (day, end - count)
        for (day, count), end in zip(daily_counts, cumulative_counts)
        if end >= train_count
    )
    run_date = col("run_date")
    cutoff_df = df.filter(run_date == cutoff_day)
    if "row_id" not in df.columns:
        cutoff_df = materialize(
            cutoff_df.withColumn("row_id", monotonically_increasing_id())
        )
    cutoff_df = number_rows(cutoff_df, [*_ORDER_WITHIN_DAY, "row_id"], "place")
    is_train = col("place") <= train_count - rows_before
    return (
        df.filter(run_date < cutoff_day).unionByName(
            cutoff_df.filter(is_train).select(*df.columns)
        ),
        df.filter(run_date > cutoff_day).unionByName(
            cutoff_df.filter(~is_train).select(*df.columns)
        ),
        train_count,
        total - train_count,
    )


def _validation_losses(
    networks: list[Transformer], df: DataFrame, input_fn: Predictor
) -> list[float]:
    """Compute each network's mean log loss in a single pass over the data."""
    predictors = [make_predictor(df.sparkSession, network) for network in networks]

    def compute_losses(batch: np.ndarray) -> np.ndarray:
        true_class_index = np.arange(len(batch)), batch[:, 0].astype(int)
        stage2_inputs = input_fn(batch[:, 1:])
        probs = np.column_stack(
            [predict(stage2_inputs)[true_class_index] for predict in predictors]
        )
        return -np.log(np.maximum(probs, np.finfo(float).tiny))

    label_and_features = concat(array("label"), inputs.raw_feature_values())
    width = len(inputs.STAGE1_FEATURES) + 1
    losses_df = df.select(
        predicted(compute_losses, label_and_features, width).alias("losses")
    )
    return list(
        losses_df.agg(*(avg(col("losses")[i]) for i in range(len(networks)))).first()
    )


def prepare_stage2_examples(
    df: DataFrame, stage1: Stage1
) -> tuple[DataFrame, DataFrame, int, int]:
    """Materialize the labelled rows' stage-2 inputs and split them with ``chronological_split``."""
    examples = materialize(
        with_stage2_inputs(inputs.with_label(df), stage1).select(
            "run_date",
            *_ORDER_WITHIN_DAY,
            monotonically_increasing_id().alias("row_id"),
            "label",
            "stage2_inputs",
        )
    )
    return chronological_split(examples)


def fit_deep_stage2_epochs(
    examples: DataFrame, settings: Settings
) -> list[DeepNetworkModel]:
    """Train the deep stage-2 network and return the model after each epoch."""
    output_col = probability_column(STACK)
    return train_deep_network(
        examples, "stage2_inputs", output_col, settings.deep_stage2, settings.seed
    )


def _fit_shallow_rounds(
    train_df: DataFrame,
    train_count: int,
    validation_df: DataFrame,
    stage1: Stage1,
    settings: Settings,
) -> tuple[list[PipelineModel], list[float]]:
    scaler, classifier = build_network_stages(
        STACK,
        "stage2_inputs",
        _STAGE2_WIDTH,
        settings.stage2_hidden,
        settings.stage2_steps_per_round,
        settings.seed,
    )
    raw_features = inputs.raw_feature_values()
    input_fn = _make_stage2_input_fn(train_df.sparkSession, stage1)
    # Centre without scaling. Stage 1 was trained on many of these rows, so scaling up its
    # probabilities would make the network rely on overfitted predictions.
    models = train_on_derived_features(
        train_df,
        train_count,
        raw_features,
        input_fn,
        scaler,
        classifier,
        settings.stage2_rounds,
    )
    return models, _validation_losses(models, validation_df, input_fn)


def fit_stage2(
    df: DataFrame, stage1: Stage1, settings: Settings = Settings()
) -> Stage2Fit:
    """Train stage 2 on the earlier rows and keep the round with the lowest loss on the latest."""
    if settings.deep:
        train_df, validation_df, train_count, validation_count = (
            prepare_stage2_examples(df, stage1)
        )
        epoch_models = fit_deep_stage2_epochs(train_df, settings)
        models = [PipelineModel([m]) for m in epoch_models]
        losses = mean_loss_per_epoch(validation_df, epoch_models)
    else:
        required_cols = [
            "run_date",
            *_ORDER_WITHIN_DAY,
            "label",
            *inputs.STAGE1_FEATURES,
        ]
        labelled_df = inputs.with_label(df).select(*required_cols)
        train_df, validation_df, train_count, validation_count = chronological_split(
            labelled_df
        )
        models, losses = _fit_shallow_rounds(
            train_df, train_count, validation_df, stage1, settings
        )
    best_index = losses.index(min(losses))
    return Stage2Fit(
        models[best_index],
        train_count,
        validation_count,
        losses,
        chosen_round=best_index + 1,
    )
