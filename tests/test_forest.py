"""Tests for the histogram-based random forest, compared with Spark ML on synthetic data."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, get, lit, randn, rint

from stillshelf.ml import forest, inputs, learners
from stillshelf.ml.learners import Settings, count_class_sizes, fit_forest
from stillshelf.ml.predictors import make_predictor
from stillshelf.outcomes import NOTES
from tests.compare import collect_rows


@pytest.fixture(scope="module")
def examples(spark):
    """Examples of three imbalanced classes, with two informative and two uninformative features."""
    label = get(lit([0, 1, 1, 3, 3, 3, 3, 3]), (col("id") % 8).cast("int"))
    note = get(lit(list(NOTES.values())), label).alias("event_note")
    features = array(randn(1) + label, rint(randn(2) + label % 2), randn(3), lit(2.0))
    df = spark.range(0, 20_000, 1, 2).select(
        note, array_to_vector(features).alias("features")
    )
    return inputs.with_label(df).drop("event_note")


def predict_probabilities(model, examples) -> np.ndarray:
    scored = model.transform(examples).select(inputs.probability_array("random_forest"))
    return np.array(collect_rows(scored))[:, 0]


def test_histogram_forest_approximates_spark_ml_and_can_be_saved(
    spark, examples, monkeypatch, out
):
    class_sizes = count_class_sizes(examples)
    spark_model = fit_forest(examples, class_sizes, Settings())
    monkeypatch.setattr(learners, "_FEW_ROWS", 0)
    model = fit_forest(examples, class_sizes, Settings())
    assert not model.hasSummary and [tree.depth for tree in model.trees] == [7] * 50

    actual = predict_probabilities(model, examples)
    np.testing.assert_allclose(actual.sum(axis=1), 1)
    assert not actual[:, [2, 4]].any()
    assert np.abs(actual - predict_probabilities(spark_model, examples)).mean() < 0.015
    np.testing.assert_allclose(
        model.featureImportances, spark_model.featureImportances, atol=0.02
    )

    model.save(out)
    assert (
        predict_probabilities(RandomForestClassificationModel.load(out), examples)
        == actual
    ).all()
    features = np.array(collect_rows(examples.select(vector_to_array("features"))))[
        :, 0
    ]
    np.testing.assert_allclose(make_predictor(spark, model)(features), actual)
    roots = (
        spark.read.parquet(f"{out}/data")
        .filter("nodeData.id = 0")
        .select("nodeData.rawCount")
    )
    bootstrap_sizes = np.array(collect_rows(roots))
    assert (
        bootstrap_sizes.mean() == pytest.approx(20_000, rel=0.005)
        and bootstrap_sizes.std() > 50
    )


def test_forest_is_deterministic_and_does_not_split_a_single_class(
    examples, monkeypatch
):
    monkeypatch.setattr(learners, "_FEW_ROWS", 0)
    settings = Settings(trees=3, tree_depth=2)
    single_class_df = examples.filter("label = 1")
    first, second = (
        fit_forest(examples, count_class_sizes(examples), settings) for _ in range(2)
    )
    assert (
        predict_probabilities(first, examples)
        == predict_probabilities(second, examples)
    ).all()
    model = fit_forest(single_class_df, count_class_sizes(single_class_df), settings)
    assert (
        model.totalNumNodes == 3
        and (predict_probabilities(model, examples) == [0, 1, 0, 0, 0]).all()
    )


def test_best_split_minimises_weighted_gini_impurity():
    # Histograms of the same rows for each feature: 3 features x 4 nodes x 5 classes x 6 bins.
    rng = np.random.default_rng(5)
    counts = rng.multinomial(rng.integers(5, 30, (4, 5)), [1 / 6] * 6, (3, 4, 5)) * 1.0
    candidate_features = np.arange(12).reshape(1, 3, 4)
    weights = np.array([1, 5, 2, 9, 1.5])

    def impurity(bins: np.ndarray) -> float:
        weighted_counts = bins.sum(axis=1) * weights
        return weighted_counts.sum() * (
            1 - ((weighted_counts / weighted_counts.sum()) ** 2).sum()
        )

    _, level = forest._find_best_splits(candidate_features, weights, (0, counts))
    for node in range(4):
        costs = {
            (feature, split): impurity(hist[:, : split + 1])
            + impurity(hist[:, split + 1 :])
            for feature, hist in zip(candidate_features[0, :, node], counts[:, node])
            for split in range(5)
        }
        assert (level.feature[node], level.last_left[node]) == min(costs, key=costs.get)
