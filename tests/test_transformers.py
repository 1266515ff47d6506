"""Tests for the feature transformers and their use in persisted ML pipelines."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, spark_partition_id

from stillshelf.ml.one_hot import OneHot
from stillshelf.ml.sparse import SparseAssembler
from stillshelf.ml.transformers import (
    Aisle,
    Clip,
    KeepColumns,
    LogScale,
    RangeScaler,
    Weekday,
)
from stillshelf.plans import encoding
from stillshelf.plans.features import ROW_KEY
from stillshelf.plans.features_sql import FEATURES
from stillshelf.plans.splits import split_features
from stillshelf.sources.scratch import materialize
from tests.compare import assert_rows_equal, collect_rows, run_sql


def test_pipeline_with_all_transformers_round_trips_through_save_and_load(table, out):
    schema = "qty int, place string, day date"
    train_df = table(
        schema, [(1, "A1-2", date(2024, 4, 1)), (9, None, date(2024, 4, 7))]
    )
    stages = [
        Clip(bounds={"qty": (None, 5)}),
        LogScale(inputCols=["qty"]),
        RangeScaler(inputCols=["qty"]),
        Aisle(inputCols=["place"]),
        Weekday(inputCols=["day"]),
        OneHot(inputCols=["place_proc", "day_proc"]),
        KeepColumns(
            inputCols=["qty_log", "qty", "place_proc", "hot_positions", "width"]
        ),
    ]
    Pipeline(stages=stages).fit(train_df).save(out)
    test_df = table(schema, [(3, "FRONT", date(2024, 4, 14)), (None, "Z-1", None)])
    assert_rows_equal(
        PipelineModel.load(out).transform(test_df),
        [(math.log(4), 0.5, "na_place", [1, 3], 4), (0.0, None, "Z", [], 4)],
    )


def test_range_scaler_handles_constant_missing_and_out_of_range_values(table):
    schema = "varied double, constant double, empty double"
    train_df = table(
        schema, [(2.0, 7.0, None), (6.0, 7.0, math.nan), (math.nan, None, None)]
    )
    model = RangeScaler(inputCols=train_df.columns).fit(train_df)
    scaled_df = model.transform(
        table(schema, [(10.0, 7.0, 1.0), (math.nan, 9.0, None)])
    )
    assert_rows_equal(scaled_df, [(2.0, 0.0, None), (None, 2.0, None)])


def test_one_hot_sorts_numbers_by_value_and_strings_by_code_point(table):
    schema = "n bigint, s string"
    train_df = table(schema, [(10, "a"), (9, "B"), (-1, ""), (9, None)])
    model = OneHot(inputCols=["s", "n"]).fit(train_df)
    feature_names = collect_rows(
        model.levels.orderBy("position").selectExpr("column || '_' || level")
    )
    assert feature_names == [
        ("s_",),
        ("s_B",),
        ("s_a",),
        ("n_-1",),
        ("n_9",),
        ("n_10",),
    ]

    levels_by_column = {"s": ["", "B", "a"], "n": [-1, 9, 10]}
    encoded_df = model.indicator_columns(
        table(schema, [(9, "a"), (5, None)]), levels_by_column
    )
    assert encoded_df.columns[2:] == [name for (name,) in feature_names]
    assert_rows_equal(
        encoded_df, [(9, "a", 0, 0, 1, 0, 1, 0), (5, None, 0, 0, 0, 0, 0, 0)]
    )


def test_design_matrix_encodes_cluster_as_last_categorical_feature(spark, awkward_data):
    features_df = materialize(split_features(spark, awkward_data))
    encoded_df = (
        encoding.design_matrix(with_clusters=True)
        .fit(features_df)
        .transform(features_df)
    )
    assert_rows_equal(
        encoded_df.selectExpr("width - array_max(hot_positions)").distinct(),
        [(1,), (2,)],
    )


def test_rows_are_assigned_to_nearest_centroid(spark, either_data):
    columns = ", ".join([*ROW_KEY, *encoding.NUMERIC_FEATURES])
    feature_rows = sorted(
        run_sql(f"SELECT {columns} FROM ({FEATURES})", either_data)[1]
    )
    clustered_rows = sorted(collect_rows(encoding.cluster_feature(spark, either_data)))
    assert [row[:3] for row in clustered_rows] == [row[:3] for row in feature_rows]

    cluster_ids = np.array([row[3] for row in clustered_rows])
    values = np.array([row[3:] for row in feature_rows], float)
    scaled = (values - values.min(axis=0)) / np.maximum(np.ptp(values, axis=0), 1e-300)
    assert set(cluster_ids) == {0, 1}
    distances = [
        np.linalg.norm(scaled - scaled[cluster_ids == c].mean(axis=0), axis=1)
        for c in (0, 1)
    ]
    assert (np.argmin(distances, axis=0) == cluster_ids).mean() >= 0.99


def test_clustering_limits_partition_size_for_highly_compressible_vectors(
    spark, configure
):
    configure({"spark.sql.files.minPartitionNum": 1})
    vector = array_to_vector(array(col("id") % 2 * 1.0)).alias("scaled")
    vectors_df = spark.range(250_000, numPartitions=1).select(vector)
    model = encoding.build_clustering_pipeline().getStages()[-1].fit(vectors_df)
    partition_counts = (
        model.summary.predictions.groupBy(spark_partition_id()).count().collect()
    )
    assert sorted(centroid[0] for centroid in model.clusterCenters()) == pytest.approx(
        [0, 1]
    )
    assert sum(count for _, count in partition_counts) == 250_000
    assert max(count for _, count in partition_counts) <= 100_000


@pytest.mark.parametrize("start, end", [(0, 2), (2, 10**9), (0, 10**9)])
def test_sparse_assembler_slices_high_dimensional_features_exactly(table, start, end):
    rows = [(0.1 + 0.2, 0.0, [2, 999_999_999]), (5e-324, 700.5, [])]
    assembler = SparseAssembler(inputCols=["a", "b"], start=start, end=end)
    vectors_df = assembler.transform(
        table("a double, b double, hot_positions array<int>", rows)
    )
    for a, b, hot_positions, vector in vectors_df.collect():
        values_by_index = {0: a, 1: b} | dict.fromkeys(hot_positions, 1.0)
        expected = {
            i - start: value for i, value in values_by_index.items() if start <= i < end
        }
        assert (vector.size, dict(zip(vector.indices, vector.values))) == (
            end - start,
            expected,
        )


def test_sparse_assembler_plan_has_one_arrow_udf_and_no_json(table, capsys):
    df = table("a double, hot_positions array<int>", [(0.5, [3])]).repartition(1)
    SparseAssembler(inputCols=["a"], end=5).transform(df).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "json" not in plan.lower()
