"""Tests that perceptron training on packed matrices matches Spark ML's trainer."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, cos, lit, sin

from stillshelf.ml.descent import MATRIX_ROWS, minimise, pack_matrices, search
from stillshelf.ml.learners import build_network_stages
from stillshelf.ml.perceptron import train_on_derived_features, train_perceptron


def test_weights_match_spark_ml_after_every_round(spark, configure):
    # Neither the Arrow batch size nor the two partition sizes are multiples of the block size.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    num_rows = 2 * MATRIX_ROWS + 301
    label = (col("id") % 5).cast("double")
    features = array(sin("id") + label, cos("id") * 9, lit(2.0))
    examples = spark.range(0, num_rows, 1, 2).select(
        label.alias("label"), array_to_vector(features).alias("x")
    )
    scaler, network = build_network_stages("small", "x", 3, (6, 4), steps=6, seed=1)
    for pipeline_model in train_perceptron(
        examples, num_rows, scaler, network, rounds=2
    ):
        scaler_model, network_model = pipeline_model.stages
        expected = network.fit(scaler_model.transform(examples)).weights
        np.testing.assert_allclose(
            network_model.weights.toArray(), expected.toArray(), atol=1e-9
        )
        network.setInitialWeights(expected)


def test_training_derives_features_once_and_matches_precomputed_features(spark):
    num_rows = MATRIX_ROWS + 301
    label = (col("id") % 5).cast("double")
    df = spark.range(0, num_rows, 1, 2).select(
        label.alias("label"), (sin("id") + label).alias("a")
    )
    precomputed_df = df.withColumn(
        "x", array_to_vector(array("a", col("a") * col("a")))
    )
    scaler, network = build_network_stages("small", "x", 2, (6,), steps=6, seed=1)
    derived_count = spark.sparkContext.accumulator(0)

    def append_squares(features: np.ndarray) -> np.ndarray:
        derived_count.add(int(np.count_nonzero(features)))
        return np.hstack([features, features**2])

    round_models = train_on_derived_features(
        df, num_rows, array("a"), append_squares, scaler, network, rounds=2
    )
    assert derived_count.value == df.filter("a != 0").count()
    spark_scaler = scaler.setWithStd(False).fit(precomputed_df)
    for pipeline_model in round_models:
        scaler_model, network_model = pipeline_model.stages
        assert not scaler_model.getWithStd()
        np.testing.assert_allclose(
            [scaler_model.mean, scaler_model.std],
            [spark_scaler.mean, spark_scaler.std],
            1e-12,
        )
        expected = network.fit(spark_scaler.transform(precomputed_df)).weights
        np.testing.assert_allclose(
            network_model.weights.toArray(), expected.toArray(), atol=1e-9
        )
        network.setInitialWeights(expected)


def test_searches_share_data_passes_and_stop_independently_on_convergence():
    minima = np.array([[0.0, 0.0], [3.0, -40.0], [-1.0, 2.0]])
    calls = []

    def evaluate_quadratics(search_ids: list[int], points: np.ndarray) -> np.ndarray:
        calls.append(search_ids)
        offsets = points - minima[search_ids]
        return np.column_stack([offsets**2 @ [1, 50], offsets * [2, 100]])

    solutions = minimise(
        [search(np.zeros(2), 1000) for _ in minima], evaluate_quadratics
    )
    np.testing.assert_allclose(solutions, minima, atol=1e-6)
    assert calls[:2] == [[0, 1, 2], [1, 2]] and len(calls) < 50


def test_pack_matrices_repartitions_large_input_evenly(spark):
    num_rows = 50 * MATRIX_ROWS + 7
    with pack_matrices(
        spark.range(0, num_rows, 1, 1), array(col("id").cast("double")), num_rows
    ) as matrices:
        partition_sizes = matrices.map(len).glom().map(sum).collect()
        assert matrices.map(np.sum).sum() == num_rows * (num_rows - 1) / 2
    assert sum(partition_sizes) == num_rows and len(partition_sizes) > 1
    assert max(partition_sizes) - min(partition_sizes) < 2 * MATRIX_ROWS
