"""Train Spark's multilayer perceptron in rounds, packing the rows into matrices only once."""

from contextlib import AbstractContextManager
from functools import lru_cache, partial

import numpy as np
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, concat, lit

from stillshelf.concurrency import run_concurrently
from stillshelf.ml import dense
from stillshelf.ml.descent import minimise, pack_matrices, search, sum_over_matrices
from stillshelf.ml.predictors import Predictor, make_predictor
from stillshelf.sources.tables import create_small_df

_ROWS_PER_BATCH = 1024


def train_perceptron(
    examples: DataFrame,
    row_count: int,
    scaler: StandardScaler,
    classifier: MultilayerPerceptronClassifier,
    rounds: int = 1,
) -> list[PipelineModel]:
    """Train on ``row_count`` examples and return one scaler and network pipeline per round.

    Each round matches ``classifier.fit`` warm-started from the previous round's weights. As in
    Spark, the loss is averaged over row blocks, and a partition's shorter last block has the same
    weight as a full one.
    """
    spark = examples.sparkSession
    scaler_model = scaler.fit(examples)
    features = vector_to_array(col(scaler.getInputCol()))
    with _pack_labelled_matrices(
        examples, features, row_count, make_predictor(spark, scaler_model)
    ) as matrices:
        return _train_rounds(
            spark,
            matrices,
            np.zeros(len(scaler_model.mean)),
            scaler_model,
            classifier,
            rounds,
        )


def train_on_derived_features(
    df: DataFrame,
    row_count: int,
    features: Column,
    feature_fn: Predictor,
    scaler: StandardScaler,
    classifier: MultilayerPerceptronClassifier,
    rounds: int = 1,
) -> list[PipelineModel]:
    """Train like ``train_perceptron`` on ``feature_fn`` applied to the ``features`` arrays.

    The derived features are centred but not scaled. They are computed in the tasks that cache
    them, so they are never converted to Spark rows.
    """
    spark = df.sparkSession
    with _pack_labelled_matrices(
        df, features, row_count, partial(dense.apply_in_blocks, feature_fn)
    ) as matrices:
        scaler_model = _fit_centring_scaler(spark, matrices, row_count, scaler)
        return _train_rounds(
            spark,
            matrices,
            scaler_model.mean.toArray(),
            scaler_model,
            classifier,
            rounds,
        )


def _pack_labelled_matrices(
    df: DataFrame, features: Column, row_count: int, feature_fn: Predictor
) -> AbstractContextManager[RDD]:
    def prepare_matrix(matrix: np.ndarray) -> np.ndarray:
        # Use column-major order to match how the layers read their inputs.
        return np.asfortranarray(np.hstack([matrix[:, :1], feature_fn(matrix[:, 1:])]))

    return pack_matrices(
        df, concat(array("label"), features), row_count, prepare_matrix
    )


def _fit_centring_scaler(
    spark: SparkSession, matrices: RDD, row_count: int, scaler: StandardScaler
) -> StandardScalerModel:
    def sum_moments(matrix: np.ndarray) -> np.ndarray:
        return np.array([matrix.sum(axis=0), np.einsum("ij,ij->j", matrix, matrix)])

    mean, mean_square = sum_over_matrices(matrices, sum_moments)[:, 1:] / row_count
    # Spark can only create a scaler model by fitting, so fit on two synthetic rows that have the
    # same mean and standard deviation as the full dataset.
    offset = np.sqrt(
        np.maximum(mean_square - mean**2, 0) * row_count / max(row_count - 1, 1) / 2
    )
    synthetic_rows = [((mean + sign * offset).tolist(),) for sign in (-1, 1)]
    vector = array_to_vector(col("inputs")).alias(scaler.getInputCol())
    synthetic_df = create_small_df(
        spark, synthetic_rows, "inputs array<double>"
    ).select(vector)
    return scaler.fit(synthetic_df, {scaler.withMean: True, scaler.withStd: False})


def _train_rounds(
    spark: SparkSession,
    matrices: RDD,
    centre: np.ndarray,
    scaler_model: StandardScalerModel,
    classifier: MultilayerPerceptronClassifier,
    rounds: int,
) -> list[PipelineModel]:
    """Run the training rounds on matrices of labels and features.

    Subtracting ``centre`` from the features must give the output of ``scaler_model``.
    """
    layer_sizes = classifier.getLayers()
    block_size = classifier.getBlockSize()
    zeros = array_to_vector(array_repeat(lit(0.0), layer_sizes[0])).alias(
        scaler_model.getOutputCol()
    )
    dummy_df = spark.range(0, 1, 1, 1).select(zeros, lit(0.0).alias("label"))

    def build_model(weights: np.ndarray) -> PipelineModel:
        # Spark can only create a model by fitting; maxIter=0 preserves the initial weights.
        params = {
            classifier.maxIter: 0,
            classifier.initialWeights: Vectors.dense(weights),
        }
        return PipelineModel([scaler_model, classifier.fit(dummy_df, params)])

    def sum_loss_and_gradient(weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        row_weights = 1 / np.minimum(
            len(matrix) - np.arange(len(matrix)) // block_size * block_size, block_size
        )
        batches = (
            slice(n, n + _ROWS_PER_BATCH)
            for n in range(0, len(matrix), _ROWS_PER_BATCH)
        )
        labels = matrix[:, 0].astype(int)
        sums = sum(
            dense.sigmoid_loss_and_gradient(
                weights,
                layer_sizes,
                matrix[batch, 1:],
                labels[batch],
                row_weights[batch],
            )
            for batch in batches
        )
        return np.append(sums, row_weights.sum())

    # Cache the last result, because each round starts at the last point the previous one evaluated.
    @lru_cache(maxsize=1)
    def mean_loss_and_gradient(weight_bytes: bytes) -> np.ndarray:
        shifted_weights = dense.fold_centring_into_biases(
            np.frombuffer(weight_bytes), layer_sizes, centre
        )
        sums = sum_over_matrices(
            matrices, partial(sum_loss_and_gradient, shifted_weights)
        )
        sums[1:-1] = dense.centred_gradient(sums[1:-1], layer_sizes, centre)
        return sums[None, :-1] / sums[-1]

    weight_history = [
        classifier.fit(dummy_df, {classifier.maxIter: 0}).weights.toArray()
    ]
    for _ in range(rounds):
        optimiser = search(weight_history[-1], classifier.getMaxIter())
        weight_history += minimise(
            [optimiser], lambda _, points: mean_loss_and_gradient(points.tobytes())
        )
    return run_concurrently(
        spark, *(partial(build_model, weights) for weights in weight_history[1:])
    )
