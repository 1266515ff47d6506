"""Deep networks with ReLU activations and dropout, trained data-parallel with Adam.

The examples are randomly partitioned into shards, which are materialized once. In each round,
several tasks start from the same state and train on one shard each in mini-batches, after which
their parameters and moments are averaged. An epoch consists of the rounds needed to cover every
shard. Tasks return only model state, and all randomness is seeded by epoch and shard, so a retried
task gives the same result.

Parallel tasks take fewer sequential steps than a single task would. To compensate, the learning
rate scales with the square root of the task count, and inputs are mean-centred during training.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasProbabilityCol
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    concat,
    exp,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from stillshelf.ml import dense
from stillshelf.ml.stage import Stage
from stillshelf.outcomes import CLASSES
from stillshelf.sources.scratch import materialize, scratch_scope

# The number of tasks per round scales as sqrt(batches per epoch / _BATCHES_PER_TASK).
_BATCHES_PER_TASK = 16


@dataclass(frozen=True)
class DeepSettings:
    """Hidden layer sizes and training hyperparameters for a network.

    A round has at most ``max_tasks`` tasks, each processing up to about ``sync_batches`` batches.
    """

    hidden: tuple[int, ...]
    epochs: int
    dropout: float = 0.2
    batch_size: int = 128
    learning_rate: float = 0.001
    sync_batches: int = 256
    max_tasks: int = 256


def _log_probabilities(
    features_col: str, sizes: Sequence[int], param_sets: Sequence[Sequence]
) -> Column:
    """Return the log probabilities for a vector column, concatenated across parameter sets."""
    stacked_params = np.array(param_sets, np.float64)

    def predict_all(inputs: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                dense.log_probabilities(params, sizes, inputs)
                for params in stacked_params
            ]
        )

    @arrow_udf("array<double>")
    def forward(vectors: pa.Array) -> pa.Array:
        log_probs = dense.apply_in_blocks(
            predict_all, vectors.flatten().to_numpy().reshape(-1, sizes[0])
        )
        offsets = np.arange(len(log_probs) + 1, dtype=np.int32) * log_probs.shape[1]
        return pa.ListArray.from_arrays(offsets, log_probs.ravel())

    return forward(vector_to_array(col(features_col)))


class DeepNetworkModel(Stage, Model, HasFeaturesCol, HasProbabilityCol):
    """Adds a vector of class probabilities to a batch or streaming DataFrame."""

    sizes = Param(
        Params._dummy(), "sizes", "the units per layer, from the inputs to the classes"
    )
    weights = Param(
        Params._dummy(), "weights", "all weights and biases, layer by layer"
    )

    @property
    def n_parameters(self) -> int:
        return len(self.getOrDefault(self.weights))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sizes = self.getOrDefault(self.sizes)
        weights = self.getOrDefault(self.weights)
        log_probs = _log_probabilities(self.getFeaturesCol(), sizes, [weights])
        probs = array_to_vector(transform(log_probs, lambda value: exp(value)))
        return dataset.withColumn(self.getProbabilityCol(), probs)


def score_by_epoch(rows: DataFrame, epochs: Sequence[DeepNetworkModel]) -> DataFrame:
    """Return each row once per 1-based ``epoch``, with that model's five ``log_probabilities``."""
    first_model, n_classes = epochs[0], len(CLASSES)
    weights = [model.getOrDefault("weights") for model in epochs]
    log_probs = _log_probabilities(
        first_model.getFeaturesCol(), first_model.getOrDefault("sizes"), weights
    )
    epoch_log_probs = F.slice(
        "log_probabilities", (col("epoch") - 1) * n_classes + 1, n_classes
    )
    return (
        rows.withColumn("log_probabilities", log_probs)
        .withColumn("epoch", explode(sequence(lit(1), lit(len(epochs)))))
        .withColumn("log_probabilities", epoch_log_probs)
    )


def mean_loss_per_epoch(
    examples: DataFrame, epochs: Sequence[DeepNetworkModel]
) -> list[float]:
    """Return each epoch's mean cross-entropy loss, computed in a single pass."""
    loss = -get("log_probabilities", col("label").cast("int"))
    mean_losses = score_by_epoch(examples, epochs).groupBy("epoch").agg(avg(loss))
    return [mean for _, mean in sorted(mean_losses.collect())]


def _store_shards(
    examples: DataFrame,
    features_col: str,
    feature_means: np.ndarray,
    n_tasks: int,
    rounds: int,
    seed: int,
) -> DataFrame:
    """Write one row and file per shard, with its ``round`` and packed labels and centred inputs."""

    def pack_shard(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        values = rows.sort_by("draw")["values"].combine_chunks().flatten().to_numpy()
        matrix = values.reshape(len(rows), -1) - np.append(0, feature_means)
        return pa.table(
            {"shard": pa.array(key), "matrix": [matrix.astype(np.float32).tobytes()]}
        )

    values = concat(array("label"), vector_to_array(col(features_col))).alias("values")
    # Materialize the random keys before use, so a retried shuffle assigns rows to the same shards.
    random_key = xxhash64(lit(seed), monotonically_increasing_id()).alias("draw")
    shards = (
        materialize(examples.select(values, random_key))
        .withColumn("shard", pmod("draw", lit(n_tasks * rounds)).cast("int"))
        .repartitionById(n_tasks * rounds, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "shard int, matrix binary")
    )
    return materialize(shards.withColumn("round", col("shard") % rounds), per="round")


def _run_round(
    shards: DataFrame,
    state: np.ndarray,
    steps: int,
    sizes: Sequence[int],
    settings: DeepSettings,
    seed: Sequence[int],
) -> tuple[np.ndarray, int]:
    """Train on each shard from ``state``; return the row-weighted mean state and total steps."""
    batch_size = settings.batch_size
    learning_rate = settings.learning_rate
    keep_prob = 1 - settings.dropout

    def train_shard(shard: int, matrix: bytes) -> pa.RecordBatch:
        rng = np.random.default_rng([*seed, shard])
        local_state = state.copy()
        rows = rng.permutation(
            np.frombuffer(matrix, np.float32).reshape(-1, sizes[0] + 1)
        )
        for step, start in enumerate(range(0, len(rows), batch_size), start=steps + 1):
            labels, inputs = (
                rows[start : start + batch_size, 0],
                rows[start : start + batch_size, 1:],
            )
            masks = [
                (rng.random((len(labels), units)) < keep_prob) / keep_prob
                for units in sizes[1:-1]
            ]
            gradient = dense.gradient(
                local_state[0], sizes, inputs, labels.astype(int), masks
            )
            dense.adam_step(local_state, gradient, step, learning_rate)
        return pa.record_batch(
            {"rows": [len(rows)], "state": [local_state.astype(np.float32).tobytes()]}
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            train_shard(**shard) for batch in batches for shard in batch.to_pylist()
        )

    results_df = shards.select("shard", "matrix").mapInArrow(
        train_partition, "rows bigint, state binary"
    )
    if not (results := sorted(results_df.collect())):
        return state, steps
    row_counts, states = zip(
        *((n, np.frombuffer(packed, np.float32)) for n, packed in results)
    )
    mean_state = np.average(states, axis=0, weights=row_counts).reshape(state.shape)
    return mean_state, steps + math.ceil(max(row_counts) / batch_size)


def train_deep_network(
    examples: DataFrame,
    features_col: str,
    probability_col: str,
    settings: DeepSettings,
    seed: int,
) -> list[DeepNetworkModel]:
    """Train a network on the unweighted cross-entropy of ``label`` and return one model per epoch.

    Each model reads the vector column ``features_col`` and adds ``probability_col``. Raises
    ``ValueError`` if ``examples`` is empty.
    """
    if not (n_examples := examples.count()):
        raise ValueError("a network needs at least one labelled row")
    # Round the means so that they do not depend on the order in which partial sums are merged.
    feature_means = (
        examples.select(Summarizer.mean(col(features_col)))
        .first()[0]
        .toArray()
        .round(6)
    )
    n_batches = math.ceil(n_examples / settings.batch_size)
    n_tasks = min(
        math.ceil(math.sqrt(n_batches / _BATCHES_PER_TASK)), settings.max_tasks
    )
    rounds = math.ceil(n_batches / (n_tasks * settings.sync_batches))
    settings = replace(
        settings, learning_rate=settings.learning_rate * math.sqrt(n_tasks)
    )

    sizes = [len(feature_means), *settings.hidden, len(CLASSES)]
    unsigned_seed = seed % 2**64
    state = np.zeros((3, dense.count_parameters(sizes)))
    steps = 0
    epoch_models = []
    rng = np.random.default_rng(unsigned_seed)
    state[0] = dense.init_parameters(sizes, rng)
    column_params = {"featuresCol": features_col, "probabilityCol": probability_col}
    with scratch_scope():
        shards = _store_shards(
            examples, features_col, feature_means, n_tasks, rounds, seed
        )
        for epoch in range(1, settings.epochs + 1):
            for round_idx in rng.permutation(rounds).tolist():
                round_shards = shards.filter(col("round") == round_idx)
                state, steps = _run_round(
                    round_shards, state, steps, sizes, settings, [unsigned_seed, epoch]
                )
            weights = dense.fold_centring_into_biases(
                state[0], sizes, feature_means
            ).tolist()
            epoch_models.append(
                DeepNetworkModel(sizes=sizes, weights=weights, **column_params)
            )
    return epoch_models
