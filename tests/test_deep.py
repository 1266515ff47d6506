"""Tests for deep network numerics and distributed training."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, octet_length, spark_partition_id

from stillshelf.ml import deep, dense
from stillshelf.ml.deep import (
    DeepNetworkModel,
    DeepSettings,
    mean_loss_per_epoch,
    train_deep_network,
)
from stillshelf.ml.inputs import log_loss

SMALL_SETTINGS = DeepSettings(
    hidden=(32, 16), epochs=3, learning_rate=0.02, sync_batches=16
)


@pytest.fixture(scope="module")
def quadrants(table):
    """Return 2D points labelled by the XOR of their signs, which is not linearly separable."""
    points = np.random.default_rng(0).normal(size=(12_000, 2))
    rows = [(float((x > 0) != (y > 0)), [x, y]) for x, y in points.tolist()]
    return table("label double, x array<double>", rows).withColumn(
        "x", array_to_vector("x")
    )


def test_gradient_with_dropout_matches_finite_differences():
    rng = np.random.default_rng(1)
    sizes = [4, 6, 5, 3]
    parameters = rng.normal(size=dense.count_parameters(sizes))
    inputs = rng.normal(size=(7, 4))
    labels = rng.integers(3, size=7)
    masks = [(rng.random((7, units)) < 0.8) / 0.8 for units in sizes[1:-1]]

    def loss(flat_parameters: np.ndarray) -> float:
        blocks = zip(np.split(flat_parameters, [30, 65]), sizes[1:])
        layer1, layer2, layer3 = (block.reshape(-1, units) for block, units in blocks)
        hidden = np.maximum(inputs @ layer1[:-1] + layer1[-1], 0) * masks[0]
        hidden = np.maximum(hidden @ layer2[:-1] + layer2[-1], 0) * masks[1]
        exp_logits = np.exp(hidden @ layer3[:-1] + layer3[-1])
        return -np.log(exp_logits[range(7), labels] / exp_logits.sum(axis=1)).mean()

    deltas = 1e-6 * np.eye(len(parameters))
    expected = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6 for delta in deltas
    ]
    actual = dense.gradient(parameters, sizes, inputs, labels, masks)
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_adam_step_size_equals_learning_rate_for_constant_gradient():
    state = np.zeros((3, 2))
    for step in range(1, 11):
        dense.adam_step(state, np.array([300.0, -0.2]), step, learning_rate=0.01)
    np.testing.assert_allclose(state[0], [-0.1, 0.1], rtol=1e-4)


def test_distributed_training_uses_all_rows_and_learns_xor(quadrants, monkeypatch, out):
    original_run_round = deep._run_round
    counts_by_round = []

    def spy_run_round(shards_df, *args):
        row_count = F.sum(octet_length("matrix")) / 12
        counts_by_round.append(
            shards_df.groupBy(spark_partition_id()).agg(row_count).collect()
        )
        return original_run_round(shards_df, *args)

    monkeypatch.setattr(deep, "_run_round", spy_run_round)
    epoch_models = train_deep_network(quadrants, "x", "p", SMALL_SETTINGS, seed=5)
    assert len(counts_by_round) == 2 * SMALL_SETTINGS.epochs and all(
        len(partitions) > 1 for partitions in counts_by_round
    )
    assert (
        sum(count for partitions in counts_by_round[:2] for _, count in partitions)
        == 12_000
    )
    losses = mean_loss_per_epoch(quadrants, epoch_models)
    assert losses == sorted(losses, reverse=True) and losses[-1] < 0.15

    epoch_models[-1].save(out)
    scored_df = DeepNetworkModel.load(out).transform(quadrants)
    assert scored_df.agg(avg(log_loss("p"))).first()[0] == pytest.approx(
        losses[-1], rel=1e-9
    )


@pytest.mark.parametrize("count", [0, 1, 384, 1000])
def test_blockwise_scoring_matches_reference_forward_pass(count):
    rng, sizes = np.random.default_rng(3), [4, 6, 5]
    parameters = rng.normal(size=65)
    inputs = rng.normal(size=(count, 4))
    layer1 = parameters[:30].reshape(5, 6)
    layer2 = parameters[30:].reshape(7, 5)
    exp_logits = np.exp(
        np.maximum(inputs @ layer1[:-1] + layer1[-1], 0) @ layer2[:-1] + layer2[-1]
    )

    def forward(block: np.ndarray) -> np.ndarray:
        assert len(block) == dense.BLOCK_ROWS
        return np.exp(dense.log_probabilities(parameters, sizes, block))

    expected = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(
        dense.apply_in_blocks(forward, inputs), expected, rtol=1e-12
    )


def test_training_is_deterministic_per_seed_and_rejects_empty_input(quadrants):
    def train_weights(seed: int) -> list[float]:
        (model,) = train_deep_network(
            quadrants, "x", "p", replace(SMALL_SETTINGS, epochs=1), seed
        )
        return model.getOrDefault("weights")

    assert train_weights(1) == train_weights(1) != train_weights(-2)
    with pytest.raises(ValueError, match="at least one"):
        train_deep_network(quadrants.limit(0), "x", "p", SMALL_SETTINGS, seed=1)
