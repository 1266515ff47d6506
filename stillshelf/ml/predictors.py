"""Vectorised predictors that map a feature matrix to a matrix of class probabilities.

Spark's models score one row at a time, and each converts the row to a vector and back. That overhead
far exceeds the cost of the arithmetic, so the stacked model scores rows in batches instead.
"""

import sys
from collections.abc import Callable, Sequence
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from stillshelf.ml import dense
from stillshelf.ml.deep import DeepNetworkModel
from stillshelf.ml.naive_bayes import (
    MIN_LOG_SCORE,
    MIN_PROBABILITY,
    GaussianNaiveBayesModel,
)
from stillshelf.sources.scratch import create_scratch_folder, scratch_scope

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Predictor = Callable[[np.ndarray], np.ndarray]


def predicted(predict: Predictor, features: Column, num_features: int) -> Column:
    """Apply ``predict`` to an array column of length ``num_features``, passing nulls as NaN."""

    @arrow_udf("array<double>")
    def score(arrays: pa.Array) -> pa.Array:
        flat_values = arrays.flatten().to_numpy(zero_copy_only=False)
        predictions = dense.apply_in_blocks(
            predict, flat_values.reshape(-1, num_features)
        )
        offsets = np.arange(len(predictions) + 1, dtype=np.int32) * predictions.shape[1]
        return pa.ListArray.from_arrays(offsets, predictions.ravel())

    return score(features)


def log_scale(raw_features: np.ndarray) -> np.ndarray:
    """Log-scale a batch of ``inputs.raw_feature_values`` to match ``inputs.feature_values``."""
    return np.log1p(np.minimum(np.fmax(raw_features, 0), np.finfo(float).max))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise softmax.

    An infinite logit, such as from a model trained on a single class, gets probability 1.
    """
    logits = np.minimum(logits, np.finfo(float).max)
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    row_sums = weights.sum(axis=1, keepdims=True)
    return weights / np.where(row_sums > 0, row_sums, 1)


@lru_cache(maxsize=4)
def _make_forest_predictor(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Predictor:
    # Spark only exposes the class weights of the leaves in the saved model files.
    with scratch_scope():
        path = f"{create_scratch_folder(spark)}/forest"
        model.save(path)
        nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        nodes = sorted(nodes_df.collect(), key=lambda node: (node.treeID, node.id))
    roots = np.flatnonzero([node.id == 0 for node in nodes])
    node_probs = _normalise_rows(np.array([node.impurityStats for node in nodes]))
    # Leaves point to themselves, so every row can traverse every tree in the same number of steps.
    children = np.arange(len(nodes)).repeat(2).reshape(-1, 2)
    split_features = np.zeros(len(nodes), int)
    thresholds = np.zeros(len(nodes))
    for index, node in enumerate(nodes):
        if node.leftChild >= 0:
            children[index] = roots[node.treeID] + [node.leftChild, node.rightChild]
            split_features[index] = node.split.featureIndex
            (thresholds[index],) = node.split.leftCategoriesOrThreshold
    max_depth = model.getMaxDepth()

    def predict(inputs: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(len(inputs)) * inputs.shape[1]
        current_nodes = roots[:, None].repeat(len(inputs), axis=1)
        for _ in range(max_depth):
            goes_right = inputs.take(
                split_features.take(current_nodes) + row_offsets
            ) > thresholds.take(current_nodes)
            current_nodes = children.take(2 * current_nodes + goes_right)
        return _normalise_rows(node_probs.take(current_nodes, axis=0).sum(axis=0))

    return predict


def _make_naive_bayes_predictor(profiles: Sequence[dict | None]) -> Predictor:
    class_params = {
        label: (
            profile["prior"],
            np.array(profile["means"]),
            np.array(profile["variances"]),
        )
        for label, profile in enumerate(profiles)
        if profile
    }

    def predict(inputs: np.ndarray) -> np.ndarray:
        log_scores = np.full((len(inputs), len(profiles)), MIN_LOG_SCORE)
        for label, (prior, means, variances) in class_params.items():
            offset = np.log(prior) - np.log(2 * np.pi * variances).sum() / 2
            log_scores[:, label] = offset - (inputs - means) ** 2 @ (0.5 / variances)
        weights = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        probs = _normalise_rows(weights * (log_scores > MIN_LOG_SCORE))
        return probs * (probs >= MIN_PROBABILITY)

    return predict


def make_predictor(spark: SparkSession, model: Transformer) -> Predictor:
    """Build a NumPy function that computes the same probabilities as ``model.transform``.

    Rows for which the model rules out every class get all zeros.
    """
    match model:
        case PipelineModel():
            steps = [make_predictor(spark, stage) for stage in model.stages]
            return lambda inputs: reduce(
                lambda values, step: step(values), steps, inputs
            )
        case StandardScalerModel():
            centre = model.mean.toArray() * model.getWithMean()
            scale = (
                dense.inverse_or_zero(model.std.toArray()) if model.getWithStd() else 1
            )
            return lambda inputs: (inputs - centre) * scale
        case RandomForestClassificationModel():
            return _make_forest_predictor(spark, model)
        case LogisticRegressionModel():
            coefficients = model.coefficientMatrix.toArray()
            intercepts = model.interceptVector.toArray()
            return lambda inputs: softmax(inputs @ coefficients.T + intercepts)
        case MultilayerPerceptronClassificationModel():
            weights, layer_sizes = model.weights.toArray(), model.getLayers()
            return lambda inputs: np.exp(
                dense.sigmoid_activations(weights, layer_sizes, inputs)[-1]
            ).T
        case DeepNetworkModel():
            weights, layer_sizes = np.array(
                model.getOrDefault("weights")
            ), model.getOrDefault("sizes")
            return lambda inputs: np.exp(
                dense.log_probabilities(weights, layer_sizes, inputs)
            )
        case GaussianNaiveBayesModel():
            return _make_naive_bayes_predictor(model.getOrDefault("profiles"))
    raise TypeError(f"a {type(model).__name__} cannot be part of the stack")
