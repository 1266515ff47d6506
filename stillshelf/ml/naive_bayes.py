"""Gaussian naive Bayes that returns null for rows that are implausible under every class.

Spark's implementation always predicts a class. It also computes variances as differences of large
sums, which loses the small variances of the regional rates to catastrophic cancellation.
"""

import math

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasProbabilityCol
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, exp, expr, greatest, lit, try_divide, when

from stillshelf.ml.stage import Stage
from stillshelf.outcomes import CLASSES

# Fraction of the largest feature variance that is added to every variance.
VARIANCE_SMOOTHING = 1e-9
# Classes with a joint log-likelihood at or below this threshold are ruled out.
MIN_LOG_SCORE = -10_000.0
# Probabilities below this threshold are underflow noise and are set to 0.
MIN_PROBABILITY = 1e-300


def _joint_log_likelihood(class_stats: dict | None) -> Column:
    """Return a class's log prior plus its log densities at the ``_values`` array column."""
    if class_stats is None:
        return lit(-math.inf)
    gaussians = list(zip(class_stats["means"], class_stats["variances"]))
    offset = (
        math.log(class_stats["prior"])
        - sum(math.log(2 * math.pi * v) for _, v in gaussians) / 2
    )
    # Unroll the terms so Spark can use codegen; a higher-order function would be interpreted.
    terms = (
        f"pow(_values[{i}] - {m!r}D, 2) * {0.5 / v!r}D"
        for i, (m, v) in enumerate(gaussians)
    )
    return offset - expr(" + ".join(terms))


class GaussianNaiveBayesModel(Stage, Model, HasFeaturesCol, HasProbabilityCol):
    """Adds a vector of class probabilities, which is null if every class is ruled out."""

    profiles = Param(
        Params._dummy(), "profiles", "per class, its prior, means and variances"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores = [
            _joint_log_likelihood(stats) for stats in self.getOrDefault(self.profiles)
        ]
        class_indices = range(len(scores))
        max_score = col("_best")
        total = col("_total")
        weights = [
            when(score > MIN_LOG_SCORE, exp(score - max_score)).otherwise(0.0)
            for score in (col("_scores")[i] for i in class_indices)
        ]
        probabilities = [
            when(
                weight >= total * MIN_PROBABILITY, try_divide(weight, total)
            ).otherwise(0.0)
            for weight in (col("_weights")[i] for i in class_indices)
        ]
        return (
            dataset.withColumn("_values", vector_to_array(col(self.getFeaturesCol())))
            .withColumns({"_scores": array(*scores), "_best": greatest(*scores)})
            .withColumn("_weights", array(*weights))
            .withColumn("_total", sum(col("_weights")[i] for i in class_indices))
            .withColumn("_shares", array_to_vector(array(*probabilities)))
            .withColumn(self.getProbabilityCol(), when(total > 0, col("_shares")))
            .drop("_values", "_scores", "_best", "_weights", "_total", "_shares")
        )


class GaussianNaiveBayes(
    Stage, Estimator, HasFeaturesCol, HasLabelCol, HasProbabilityCol
):
    """Fits each class's prior, means and population variances in one aggregation."""

    def _fit(self, dataset: DataFrame) -> GaussianNaiveBayesModel:
        summarizer = Summarizer.metrics("count", "mean", "variance")
        by_label = dataset.groupBy(self.getLabelCol())
        class_stats = _build_class_stats(
            by_label.agg(summarizer.summary(col(self.getFeaturesCol()))).collect()
        )
        return GaussianNaiveBayesModel(
            featuresCol=self.getFeaturesCol(),
            probabilityCol=self.getProbabilityCol(),
            profiles=[class_stats.get(label) for label in range(len(CLASSES))],
        )


def _build_class_stats(label_summaries: list[Row]) -> dict[float, dict]:
    """Return each label's prior, means and smoothed variances, or ``{}`` if no feature varies."""
    if not label_summaries:
        return {}
    labels, summaries = zip(*sorted(label_summaries))
    counts = np.array([[summary["count"]] for summary in summaries], dtype=float)
    priors = counts / counts.sum()
    means = np.array([summary["mean"].toArray() for summary in summaries])
    variances = np.array([summary["variance"].toArray() for summary in summaries])
    variances *= (counts - 1) / counts

    # Shift by the first class's means so a constant feature gets a variance of exactly 0.
    offsets = means - means[0]
    offsets -= (priors * offsets).sum(axis=0)
    max_variance = (priors * (variances + offsets**2)).sum(axis=0).max()
    if not max_variance:
        return {}
    variances += VARIANCE_SMOOTHING * max_variance
    return {
        label: {
            "prior": prior.item(),
            "means": mean.tolist(),
            "variances": variance.tolist(),
        }
        for label, prior, mean, variance in zip(labels, priors, means, variances)
    }
