"""Tests that vectorized scoring matches the models' row-by-row predictions."""

import numpy as np
import pytest

from stillshelf.ml import inputs
from stillshelf.ml.learners import LEARNERS, Settings
from stillshelf.ml.stack import StackedModel, fit_stage1, with_stage2_inputs
from stillshelf.outcomes import NOTES, PROBABILITY_COLUMNS
from tests.compare import collect_rows

FAST_SETTINGS = Settings(trees=5, logistic_iterations=5, stage1_steps=3)


@pytest.fixture(scope="module", params=[5, 1])
def fitted(request, table):
    """Five-class or single-class rows ending in an outlier, and stage 1 models fit without it."""
    notes = list(NOTES.values())[: request.param]
    features = [
        *np.random.default_rng(2).uniform(size=(500, 40)).tolist(),
        [float("inf")] * 40,
    ]
    schema = ", ".join(f"{name} double" for name in inputs.STAGE1_FEATURES)
    rows = [(i, notes[i % len(notes)], *values) for i, values in enumerate(features)]
    df = table(f"id int, event_note string, {schema}", rows).coalesce(1)
    return df, fit_stage1(df.filter("id < 500"), FAST_SETTINGS)


def test_stage2_inputs_contain_stage1_probabilities(fitted):
    df, stage1 = fitted
    expected = []
    for name in LEARNERS:
        scored = stage1[name].transform(inputs.with_features(df))
        probabilities = collect_rows(scored.select(inputs.probability_array(name)))
        expected.append([values or [0] * 5 for (values,) in probabilities])
    expected.append(
        [values[:20] for (values,) in collect_rows(df.select(inputs.feature_values()))]
    )
    actual = [
        row.stage2_inputs.toArray() for row in with_stage2_inputs(df, stage1).collect()
    ]
    np.testing.assert_allclose(actual, np.hstack(expected), rtol=0, atol=1e-12)


def test_stacked_model_uses_one_arrow_udf_and_scores_rows_independently(fitted, capsys):
    df, stage1 = fitted
    model = StackedModel(stage1, stage1["stage1_network"])
    scored = model.transform(df).select(*PROBABILITY_COLUMNS)
    scored.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan
    single_row_scores = model.transform(df.filter("id = 387")).select(
        *PROBABILITY_COLUMNS
    )
    assert collect_rows(single_row_scores) == [collect_rows(scored)[387]]


def test_vectorized_scaling_matches_row_by_row_scaling_on_edge_cases(
    fitted, table, capsys
):
    _, stage1 = fitted
    edge_cases = [
        None,
        float("nan"),
        -3.0,
        float("-inf"),
        0.0,
        0.25,
        99999.0,
        float("inf"),
    ]
    schema = ", ".join(f"{name} double" for name in inputs.STAGE1_FEATURES)
    df = table(schema, [(value,) * 40 for value in edge_cases]).repartition(1)
    scored = with_stage2_inputs(df, stage1)
    scored.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    expected = [
        values[:20] for (values,) in collect_rows(df.select(inputs.feature_values()))
    ]
    actual = [row.stage2_inputs.toArray()[20:] for row in scored.collect()]
    np.testing.assert_allclose(actual, expected, rtol=1e-15)
