"""Tune the logistic regression's regularisation strength by cross-validated AUC.

On large datasets, the models for all folds and ``c`` values are trained jointly, sharing one copy
of the data and every pass over it. Each matches ``fit_logistic`` up to rounding error. Small
datasets need hundreds of iterations, over which that error accumulates, so they use
``fit_logistic`` directly.
"""

import math
import sys
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    isnotnull,
    lit,
    posexplode_outer,
)

from stillshelf.concurrency import run_concurrently
from stillshelf.functions.scores import rank_score
from stillshelf.ml import dense
from stillshelf.ml.descent import minimise, pack_matrices, search, sum_over_matrices
from stillshelf.ml.inputs import with_class_probabilities
from stillshelf.ml.learners import Settings, fit_logistic
from stillshelf.ml.predictors import predicted, softmax
from stillshelf.operators.auc import exact_auc
from stillshelf.outcomes import CLASSES, STOCK_CLASSES
from stillshelf.sources.tables import create_small_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FEW_ROWS = 200_000
_SUMMARY_SCHEMA = "c double, n_rows bigint, mean_auc double, min_auc double, max_auc double, best boolean"
_STOCK_LABELS = [CLASSES.index(slug) for slug in STOCK_CLASSES]


class _TrainingFold(NamedTuple):
    """Class sizes, class weights and per-class weighted sums of the rows outside ``fold``.

    Each row is an intercept term of 1 followed by its features. ``standardise`` is the matrix that
    centres and scales the features.
    """

    fold: int
    sizes: np.ndarray
    weights: np.ndarray
    sums: np.ndarray
    standardise: np.ndarray


def _build_training_fold(fold: int, cells: Sequence[Row]) -> _TrainingFold:
    """Build a fold's training statistics from the ``moments`` of each (fold, label) cell."""
    cells = [cell for cell in cells if cell.fold != fold]
    one_hot = np.eye(len(CLASSES))[[int(cell.label) for cell in cells]]
    counts = np.array([cell.moments["count"] for cell in cells])
    means = np.array([cell.moments["mean"].toArray() for cell in cells])
    variances = np.array([cell.moments["variance"].toArray() for cell in cells])
    class_sizes = counts @ one_hot
    class_weights = class_sizes.max() * dense.inverse_or_zero(class_sizes)
    row_weights = one_hot @ class_weights
    cell_weights = row_weights * counts

    # Average relative to the first cell's means, so a constant feature has exactly zero variance.
    centre = means[0] + cell_weights @ (means - means[0]) / cell_weights.sum()
    sum_squares = (cell_weights - row_weights) @ variances + cell_weights @ (
        means - centre
    ) ** 2
    scale = np.sqrt(
        (cell_weights.sum() - cell_weights @ row_weights / cell_weights.sum())
        * dense.inverse_or_zero(sum_squares)
    )
    standardise = np.diag(np.append(1, scale))
    standardise[1:, 0] = -centre * scale
    class_sums = one_hot.T * cell_weights @ np.insert(means, 0, 1, axis=1)
    return _TrainingFold(fold, class_sizes, class_weights, class_sums, standardise)


def _values() -> Column:
    return concat(array("fold", "label", lit(1.0)), vector_to_array(col("features")))


def _expected_sums(
    models: np.ndarray, folds: np.ndarray, weights: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Return each model's weighted log-sum-exp total and probability-weighted feature sums."""
    coefficients = models.reshape(-1, models.shape[2])
    log_sums = 0
    feature_sums = 0
    for block in np.split(
        matrix, range(dense.BLOCK_ROWS, len(matrix), dense.BLOCK_ROWS)
    ):
        row_weights = weights[:, block[:, 1].astype(int)] * (
            folds[:, None] != block[:, 0]
        )
        scores = (coefficients @ block[:, 2:].T).reshape(len(models), -1, len(block))
        max_logits = scores.max(axis=1)
        scores -= max_logits[:, None]
        sum_exp = np.exp(scores, out=scores).sum(axis=1)
        log_sums += (row_weights * (max_logits + np.log(sum_exp))).sum(axis=1)
        scores *= (row_weights / sum_exp)[:, None]
        feature_sums += scores.reshape(-1, len(block)) @ block[:, 2:]
    return np.column_stack([log_sums, feature_sums.reshape(len(models), -1)])


def _fit_jointly(
    matrices: RDD, trials: Sequence[tuple[_TrainingFold, float]], steps: int
) -> list[np.ndarray]:
    """Fit one model per (training fold, ``c``) trial, sharing each pass over the data.

    Each model is a matrix with one row per class: the intercept followed by the coefficients.
    """

    def to_model(index: int, point: np.ndarray) -> np.ndarray:
        return point.reshape(len(CLASSES), -1) @ trials[index][0].standardise

    def objective(index: int, model: np.ndarray, expected: np.ndarray) -> np.ndarray:
        train_fold, c = trials[index]
        coefficients = np.insert(model[:, 1:], 0, 0, axis=1)
        loss = (
            expected[0]
            - (model * train_fold.sums).sum()
            + (coefficients**2).sum() / (2 * c)
        )
        gradient = (
            expected[1:].reshape(model.shape) - train_fold.sums + coefficients / c
        )
        return np.append(loss, gradient @ train_fold.standardise.T) / (
            train_fold.sizes @ train_fold.weights
        )

    def evaluate(indices: list[int], points: np.ndarray) -> np.ndarray:
        models = np.array(list(map(to_model, indices, points)))
        folds = np.array([trials[index][0].fold for index in indices])
        weights = np.array([trials[index][0].weights for index in indices])
        expected = sum_over_matrices(
            matrices, partial(_expected_sums, models, folds, weights)
        )
        return np.array(list(map(objective, indices, models, expected)))

    optimisers = []
    for train_fold, _ in trials:
        initial = np.zeros_like(train_fold.sums)
        initial[:, 0] = np.log1p(train_fold.sizes * train_fold.weights)
        # Skip optimisation when there is only one class; all rows then get the same score.
        max_steps = steps if np.count_nonzero(train_fold.sizes) > 1 else 0
        optimisers.append(search((initial - initial.mean(axis=0)).ravel(), max_steps))
    return [to_model(*result) for result in enumerate(minimise(optimisers, evaluate))]


def _score_folds_jointly(
    examples: DataFrame,
    cells: Sequence[Row],
    c_values: list[float],
    settings: Settings,
    at_once: int | None,
) -> DataFrame:
    """Compute each row's out-of-fold ``rank`` per ``c``, with models that share data passes."""
    folds = sorted({cell.fold for cell in cells})
    trials = [
        (_build_training_fold(fold, cells), c) for fold in folds for c in c_values
    ]
    models = []
    at_once = at_once or len(trials)
    with pack_matrices(
        examples, _values(), sum(cell.moments["count"] for cell in cells)
    ) as matrices:
        for start in range(0, len(trials), at_once):
            trial_batch = trials[start : start + at_once]
            models += _fit_jointly(matrices, trial_batch, settings.logistic_iterations)
    coefficients = np.vstack(models)

    def predict_ranks(block: np.ndarray) -> np.ndarray:
        logits = (block[:, 2:] @ coefficients.T).reshape(len(block), len(folds), -1)
        held_out_logits = logits[
            np.arange(len(block)), (block[:, :1] == folds).argmax(axis=1)
        ]
        probs = softmax(held_out_logits.reshape(-1, len(CLASSES)))
        return probs[:, _STOCK_LABELS].sum(axis=1).reshape(-1, len(c_values))

    return (
        examples.withColumn(
            "ranks", predicted(predict_ranks, _values(), coefficients.shape[1] + 2)
        )
        .select("fold", "label", posexplode_outer("ranks").alias("number", "rank"))
        .withColumn("c", get(lit(c_values), "number"))
    )


def _score_folds_separately(
    examples: DataFrame,
    cells: Sequence[Row],
    c_values: list[float],
    settings: Settings,
    at_once: int | None,
) -> DataFrame:
    """Compute each row's out-of-fold ``rank`` per ``c``, with each fit caching its own data."""

    def score_held_out_fold(fold: int, c: float) -> DataFrame:
        is_held_out = col("fold") == fold
        class_sizes = Counter()
        for cell in cells:
            if cell.fold != fold:
                class_sizes[cell.label] += cell.moments["count"]
        model = fit_logistic(
            examples.filter(~is_held_out), class_sizes, replace(settings, logistic_c=c)
        )
        scored_df = model.transform(examples.filter(is_held_out))
        return with_class_probabilities(scored_df, "logistic_regression").select(
            lit(c).alias("c"), "fold", "label", rank_score().alias("rank")
        )

    folds = sorted({cell.fold for cell in cells})
    trials = [
        partial(score_held_out_fold, fold, c)
        for c in reversed(c_values)
        for fold in folds
    ]
    score_dfs = run_concurrently(examples.sparkSession, *trials, at_once=at_once or 8)
    return reduce(DataFrame.unionByName, score_dfs)


def _fold_aucs(scores: DataFrame) -> list[Row]:
    """Return ``c`` and the AUC for every held-out fold that has both positives and negatives."""
    auc_df = exact_auc(
        scores, ["c", "fold"], col("rank"), col("label").isin(_STOCK_LABELS)
    )
    return auc_df.filter(isnotnull("auc")).select("c", "auc").collect()


def cross_validate(
    examples: DataFrame,
    c_values: Sequence[float],
    settings: Settings = Settings(),
    at_once: int | None = None,
) -> DataFrame:
    """Return ``n_rows``, the mean, min and max AUC across folds, and a ``best`` flag per ``c``.

    ``examples`` is a materialized DataFrame with a ``fold`` column. ``at_once`` limits the number
    of concurrent fits; it defaults to all of them on large datasets and eight on small ones.
    """
    c_values = sorted(set(map(float, c_values)))
    if min(c_values, default=1) <= 0:
        raise ValueError(f"every c must be positive, and {c_values[0]} is not")
    moments = Summarizer.metrics("count", "mean", "variance").summary(col("features"))
    cells = examples.groupBy("fold", "label").agg(moments.alias("moments")).collect()
    n_rows = sum(cell.moments["count"] for cell in cells)
    cells = sorted(cell for cell in cells if cell.fold is not None)

    results = []
    if c_values and len({cell.fold for cell in cells}) > 1:
        score_folds = (
            _score_folds_jointly if n_rows > _FEW_ROWS else _score_folds_separately
        )
        assigned_df = examples.filter(isnotnull("fold"))
        results = _fold_aucs(
            score_folds(assigned_df, cells, c_values, settings, at_once)
        )

    aucs_by_c = {c: [auc for trial_c, auc in results if trial_c == c] for c in c_values}
    mean_aucs = {
        c: math.fsum(aucs) / len(aucs) for c, aucs in aucs_by_c.items() if aucs
    }
    best_c = max(mean_aucs, key=mean_aucs.get, default=None)
    summary = [
        (
            c,
            n_rows,
            mean_aucs.get(c),
            min(aucs, default=None),
            max(aucs, default=None),
            c == best_c,
        )
        for c, aucs in aucs_by_c.items()
    ]
    return create_small_df(examples.sparkSession, summary, _SUMMARY_SCHEMA)
