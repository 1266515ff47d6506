"""Tests for the learners on small synthetic datasets, checked against reference calculations."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, lit

from stillshelf.concurrency import run_concurrently
from stillshelf.ml import inputs, tuning
from stillshelf.ml.learners import (
    LEARNERS,
    Settings,
    count_class_sizes,
    fit_forest,
    fit_logistic,
)
from stillshelf.ml.naive_bayes import GaussianNaiveBayes
from stillshelf.ml.stack import (
    StackedModel,
    fit_stage1,
    fit_stage2,
    chronological_split,
)
from stillshelf.ml.tuning import cross_validate
from stillshelf.outcomes import NO_ACTION, PROBABILITY_COLUMNS
from tests.compare import assert_rows_equal, pairwise_auc, collect_rows
from tests.tables import PICKLIST


def make_examples_df(table, features, labels):
    rows = [(i, float(labels[i]), list(map(float, x))) for i, x in enumerate(features)]
    df = table("id int, label double, x array<double>", rows).coalesce(1)
    return df.select("id", "label", array_to_vector(col("x")).alias("features"))


def fit_predict_naive_bayes(
    table, train_features, labels, test_features
) -> list[tuple]:
    learner = GaussianNaiveBayes(probabilityCol=inputs.probability_column("bayes"))
    model = learner.fit(make_examples_df(table, train_features, labels))
    scored = model.transform(
        make_examples_df(table, test_features, [0] * len(test_features))
    )
    probabilities = inputs.with_class_probabilities(scored, "bayes").orderBy("id")
    return collect_rows(probabilities.select(*PROBABILITY_COLUMNS))


@pytest.fixture(scope="module")
def clouds() -> tuple[np.ndarray, np.ndarray]:
    """Five overlapping, imbalanced Gaussian classes with features on different scales."""
    rng = np.random.default_rng(4)
    labels = rng.choice(5, size=300, p=[0.1, 0.1, 0.1, 0.5, 0.2])
    return (rng.normal(size=(300, 3)) + rng.normal(size=(5, 3))[labels]) * [
        0.1,
        1,
        5,
    ], labels


def test_logistic_regression_minimises_weighted_loss_with_l2_penalty(table, clouds):
    features, labels = clouds
    examples = make_examples_df(table, features, labels)
    model = fit_logistic(
        examples, count_class_sizes(examples), Settings(logistic_c=0.1)
    )
    coefficients = model.coefficientMatrix.toArray()

    exp_logits = np.exp(features @ coefficients.T + model.interceptVector.toArray())
    class_sizes = np.bincount(labels)
    weights = class_sizes.max() / class_sizes[labels]
    errors = (
        exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(5)[labels]
    ).T * weights
    l2_gradient = coefficients / 0.1
    assert (
        np.abs(errors @ features + l2_gradient).max() < 0.02 * np.abs(l2_gradient).max()
    )
    assert np.abs(errors.sum(axis=1)).max() < 0.02 * np.abs(l2_gradient).max()


def test_forest_has_fifty_trees_of_depth_seven_and_balanced_class_weights(
    table, clouds
):
    features, labels = clouds
    examples = make_examples_df(table, features, labels)
    forest = fit_forest(examples, count_class_sizes(examples), Settings())
    assert [tree.depth for tree in forest.trees] == [7] * 50

    # Without class weights, depth-0 trees would predict the majority class (half of the examples).
    root_only_forest = fit_forest(
        examples, count_class_sizes(examples), Settings(tree_depth=0)
    )
    probabilities = root_only_forest.predictProbability(examples.first().features)
    np.testing.assert_allclose(probabilities.toArray(), 0.2, atol=0.03)


def test_naive_bayes_matches_reference_formula(table, clouds):
    features, labels = clouds
    joint = []
    for label in range(5):
        samples = features[labels == label]
        variance = samples.var(axis=0) + 1e-9 * features.var(axis=0).max()
        density = np.exp(
            -((features - samples.mean(axis=0)) ** 2) / variance / 2
        ) / np.sqrt(variance)
        joint.append(len(samples) * density.prod(axis=1))
    expected = (joint / np.sum(joint, axis=0)).T
    np.testing.assert_allclose(
        fit_predict_naive_bayes(table, features, labels, features), expected, rtol=1e-9
    )


def test_naive_bayes_excludes_absent_and_zero_likelihood_classes(table):
    features = [[0], [2], [100], [102]]
    labels = [0, 0, 3, 3]
    null_row = (None,) * 5
    probabilities = fit_predict_naive_bayes(
        table, features, labels, [[1], [51], [1000]]
    )
    assert probabilities == [
        (1, 0, 0, 0, 0),
        pytest.approx((0.5, 0, 0, 0.5, 0)),
        null_row,
    ]
    assert fit_predict_naive_bayes(
        table, [[0.1]] * 7, [0, 0, 0, 1, 1, 2, 2], [[0.1]]
    ) == [null_row]
    assert fit_predict_naive_bayes(table, [], [], [[0.1]]) == [null_row]


@pytest.mark.parametrize("notes", [[PICKLIST, NO_ACTION, None, "other"], [PICKLIST]])
@pytest.mark.parametrize(
    "name", ["random_forest", "logistic_regression", "stage1_network"]
)
def test_learners_return_five_probabilities_with_absent_classes_and_edge_cases(
    table, name, notes
):
    edge_cases = [1.0, 50.0, -3.0, None, float("nan"), float("inf")]
    schema = ", ".join(
        ["event_note string", *(f"{n} double" for n in inputs.STAGE1_FEATURES)]
    )
    df = table(
        schema, [(note, *[value] * 40) for note in notes for value in edge_cases]
    ).coalesce(1)
    examples = inputs.prepare_examples(df)
    model = LEARNERS[name].fit(examples, count_class_sizes(examples), Settings())
    scored = inputs.with_class_probabilities(
        model.transform(inputs.with_features(df)), name
    )
    probabilities = np.array(collect_rows(scored.select(*PROBABILITY_COLUMNS)))
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert probabilities[:, [1, 2, 4]].max() <= (0 if name == "random_forest" else 0.02)


def test_chronological_split_holds_out_exactly_the_latest_fifth(table):
    rows = [
        (date(2024, 1, 1 + min(i % 7, 3)), i % 5, i % 2, None, i) for i in range(101)
    ]
    schema = "run_date date, club_nbr int, item_nbr int, event_ts timestamp, row_id int"
    train_df, validation_df, *counts = chronological_split(table(schema, rows))
    sorted_rows = sorted(rows)
    assert counts == [80, 21]
    assert_rows_equal(train_df, sorted_rows[:80])
    assert_rows_equal(validation_df, sorted_rows[80:])


def test_stage2_keeps_earlier_network_when_validation_loss_increases(table):
    # Labels are inverted on the last day, which is the 20% validation split.
    rows = []
    for i, features in enumerate(
        np.random.default_rng(8).uniform(size=(200, 40)).tolist()
    ):
        day, signal = 1 + i // 40, i % 2
        note = PICKLIST if signal != (day == 5) else NO_ACTION
        rows.append(
            (date(2024, 1, day), 1, i, None, note, 20.0 * signal, *features[1:])
        )
    base_schema = "run_date date, club_nbr int, item_nbr int, event_ts timestamp, event_note string"
    schema = ", ".join(
        [base_schema, *(f"{name} double" for name in inputs.STAGE1_FEATURES)]
    )
    df = table(schema, rows).coalesce(1)

    stage1 = fit_stage1(df)
    stage2 = fit_stage2(df, stage1)
    assert (
        stage2.validation_losses[stage2.chosen_round - 1] < stage2.validation_losses[-1]
    )
    scored = (
        StackedModel(stage1, stage2.model)
        .transform(df.where("day(run_date) = 5"))
        .toPandas()
    )
    true_class_probability = scored.p_add_to_picklist.where(
        scored.event_note == PICKLIST, scored.p_no_action_taken
    )
    assert -np.log(true_class_probability).mean() == pytest.approx(
        min(stage2.validation_losses)
    )


def test_cross_validation_uses_out_of_fold_predictions(table, clouds):
    features, labels = clouds
    examples = make_examples_df(table, features, labels).withColumn(
        "fold", col("id") % 2
    )
    aucs = []
    for fold in (0, 1):
        train_df = examples.where(col("fold") != fold)
        model = fit_logistic(
            train_df, Counter(labels[1 - fold :: 2].tolist()), Settings()
        )
        coefficients = model.coefficientMatrix.toArray()
        exp_logits = np.exp(features @ coefficients.T + model.interceptVector.toArray())
        rank_scores = (exp_logits[:, 0] + exp_logits[:, 4]) / exp_logits.sum(axis=1)
        aucs.append(
            pairwise_auc(rank_scores[fold::2], np.isin(labels[fold::2], [0, 4]))
        )

    strong_l2, weak_l2 = sorted(collect_rows(cross_validate(examples, [1, 1e-5])))
    assert weak_l2[:5] == pytest.approx((1, 300, np.mean(aucs), min(aucs), max(aucs)))
    assert (strong_l2[5], weak_l2[5]) == (
        strong_l2[2] >= weak_l2[2],
        strong_l2[2] < weak_l2[2],
    )


def test_cross_validation_shares_data_passes_on_large_input(
    spark, table, clouds, monkeypatch
):
    examples = make_examples_df(table, *clouds).withColumn("fold", col("id") % 3)
    cv_args = [0.01, 10], Settings(logistic_iterations=12)
    expected = collect_rows(cross_validate(examples, *cv_args))
    monkeypatch.setattr(tuning, "_FEW_ROWS", 100)

    def run_grid_search() -> list[int]:
        spark.sparkContext.setJobGroup("penalties", "six fits of twelve steps")
        assert_rows_equal(cross_validate(examples, *cv_args), expected)
        return spark.sparkContext.statusTracker().getJobIdsForGroup("penalties")

    assert 12 < len(run_concurrently(spark, run_grid_search)[0]) < 36


def test_shared_passes_give_tied_scores_when_training_folds_have_one_class(
    table, monkeypatch
):
    monkeypatch.setattr(tuning, "_FEW_ROWS", 0)
    examples = make_examples_df(
        table, [[1.0, 7], [2.0, 7], [4.0, 7], [8.0, 7]], [0, 3, 3, 3]
    )
    folds_df = examples.withColumn("fold", col("id") % 2)
    assert_rows_equal(
        cross_validate(folds_df, [1], at_once=1), [(1.0, 4, 0.5, 0.5, 0.5, True)]
    )


def test_cross_validation_selects_no_penalty_without_a_valid_fold(table):
    examples = make_examples_df(table, [[1.0]], [0]).withColumn("fold", lit(0))
    assert_rows_equal(
        cross_validate(examples, [1]), [(1.0, 1, None, None, None, False)]
    )
