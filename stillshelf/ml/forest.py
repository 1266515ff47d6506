"""Train a random forest on large datasets from class histograms per node, feature and bin.

Rows are binned and bootstrapped for every tree once, then cached on the executors at one byte per
value. Each level of the forest takes one Spark job: tasks build partial histograms, these are
reduced by tree, and only the best splits are collected to the driver.
"""

import math
import sys
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, concat, lit

from stillshelf.ml.descent import pack_matrices
from stillshelf.sources.scratch import create_scratch_folder, scratch_scope

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches the sample size that Spark ML uses to compute bin edges.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_MATRICES_PER_BATCH = 3
# Sentinel ``last_left`` value that marks a leaf; no bin index can exceed it.
_NO_SPLIT = 255


class _TreeLevel(NamedTuple):
    """A tree's splits at one depth. Node n has the children 2n and 2n + 1 on the next level.

    A row goes left if its bin for ``feature`` is at most ``last_left``. ``sides`` holds the class
    counts of the left and right children.
    """

    feature: np.ndarray
    last_left: np.ndarray
    sides: np.ndarray


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, bins: int
) -> np.ndarray:
    """Return weighted quantile bin edges, placed at midpoints between distinct values."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return midpoints
    cdf = np.bincount(inverse, weights).cumsum()[:-1] / weights.sum()
    return midpoints[
        np.unique(np.abs(cdf - np.arange(1, bins)[:, None] / bins).argmin(axis=1))
    ]


def _bin_and_bootstrap(
    edges: list[np.ndarray], trees: int, seed: int, matrix: np.ndarray
) -> np.ndarray:
    """Encode each row as its label, a bin index per feature and a bootstrap count per tree."""
    # Seed from the data's checksum so a retried task draws the same sample.
    rng = np.random.default_rng([seed, zlib.crc32(matrix)])
    bin_indices = [
        np.searchsorted(feature_edges, column)
        for feature_edges, column in zip(edges, matrix.T[1:])
    ]
    bootstrap_counts = rng.poisson(size=(trees, len(matrix)))
    return np.array([matrix[:, 0], *bin_indices, *bootstrap_counts], np.uint8).T.copy()


def _build_histograms(
    grown: list[list[_TreeLevel]],
    tried: np.ndarray,
    bins: int,
    classes: int,
    matrices: Iterator,
) -> Iterator[tuple[int, np.ndarray]]:
    """Return (tree index, histogram) pairs for the next level of each tree.

    A histogram counts the bootstrap sample by candidate feature (``tried``), node, class and bin.
    """
    num_trees, _, num_nodes = tried.shape
    histograms = np.zeros((*tried.shape[:2], num_nodes * classes * bins))
    matrices = iter(matrices)
    while batch := list(islice(matrices, _MATRICES_PER_BATCH)):
        rows = np.vstack(batch)
        for tree, bootstrap_counts in enumerate(rows[:, -num_trees:].T.copy()):
            in_bag = np.flatnonzero(bootstrap_counts > 0)
            in_bag_counts = bootstrap_counts.take(in_bag).astype(float)
            offsets = in_bag * rows.shape[1] + 1
            node = np.zeros(len(in_bag), int)
            for feature, last_left, _ in grown[tree]:
                node += node + (
                    rows.take(feature.take(node) + offsets) > last_left.take(node)
                )
            base_index = (node * classes + rows.take(offsets - 1)) * bins
            for feature, histogram in zip(tried[tree], histograms[tree]):
                flat_index = base_index + rows.take(feature.take(node) + offsets)
                histogram += np.bincount(flat_index, in_bag_counts, len(histogram))
    return enumerate(histograms.reshape(*tried.shape, classes, bins))


def _weighted_gini_purity(weighted_counts: np.ndarray) -> np.ndarray:
    """Return total weight * (1 - Gini impurity), with the classes on the last axis."""
    return (weighted_counts**2).sum(axis=-1) / np.maximum(
        weighted_counts.sum(axis=-1), np.finfo(float).tiny
    )


def _find_best_splits(
    tried: np.ndarray, weights: np.ndarray, counted: tuple
) -> tuple[int, _TreeLevel]:
    """Find the split that most reduces weighted impurity at each node of a tree, if any does."""
    tree, histogram = counted
    left_counts = histogram.transpose(1, 0, 3, 2).cumsum(axis=2)
    nodes = np.arange(len(left_counts))
    num_bins = left_counts.shape[2]
    parent_counts = left_counts[:, 0, -1]
    child_counts = np.stack(
        [left_counts, parent_counts[:, None, None] - left_counts], axis=3
    )
    purity = _weighted_gini_purity(child_counts * weights).sum(axis=3)
    best_candidate, last_left = np.divmod(
        purity.reshape(len(nodes), -1).argmax(axis=1), num_bins
    )
    has_gain = ~np.isclose(
        purity[nodes, best_candidate, last_left],
        _weighted_gini_purity(parent_counts * weights),
        1e-12,
        0,
    )
    last_left = np.where(has_gain, last_left, _NO_SPLIT).astype(np.uint8)
    best_child_counts = child_counts[
        nodes, best_candidate, np.minimum(last_left, num_bins - 1)
    ]
    return tree, _TreeLevel(
        tried[tree, best_candidate, nodes], last_left, best_child_counts
    )


def _to_spark_nodes(
    levels: list[_TreeLevel], edges: list[np.ndarray], weights: np.ndarray
) -> list[dict]:
    """Convert a tree to the node records of Spark's saved model format.

    As in Spark, sibling leaves with the same prediction are merged.
    """

    def build_subtree(
        node_id: int, depth: int, position: int, counts: np.ndarray
    ) -> list[dict]:
        weighted_counts = counts * weights
        total_weight = weighted_counts.sum() or 1
        leaf = {
            "id": node_id,
            "prediction": float(weighted_counts.argmax()),
            "impurity": float(
                1 - _weighted_gini_purity(weighted_counts) / total_weight
            ),
            "impurityStats": weighted_counts.tolist(),
            "rawCount": int(counts.sum()),
            "gain": -1.0,
            "leftChild": -1,
            "rightChild": -1,
            "split": (-1, [], -1),
        }
        if depth == len(levels) or levels[depth].last_left[position] == _NO_SPLIT:
            return [leaf]
        feature, last_left, child_counts = (field[position] for field in levels[depth])
        left = build_subtree(node_id + 1, depth + 1, 2 * position, child_counts[0])
        right = build_subtree(
            node_id + 1 + len(left), depth + 1, 2 * position + 1, child_counts[1]
        )
        if (
            len(left) == len(right) == 1
            and left[0]["prediction"] == right[0]["prediction"]
        ):
            return [leaf]
        split = {
            "gain": float(
                (
                    _weighted_gini_purity(child_counts * weights).sum()
                    - _weighted_gini_purity(weighted_counts)
                )
                / total_weight
            ),
            "leftChild": left[0]["id"],
            "rightChild": right[0]["id"],
            "split": (int(feature), [float(edges[feature][last_left])], -1),
        }
        return [leaf | split, *left, *right]

    return build_subtree(0, 0, 0, levels[0].sides[0].sum(axis=0))


def _to_spark_model(
    spark: SparkSession,
    trees: list[list[dict]],
    num_features: int,
    estimator: RandomForestClassifier,
) -> RandomForestClassificationModel:
    """Build a Spark forest model from the node records in ``trees``.

    Spark can only create a model by fitting or loading, so this saves a placeholder model,
    overwrites its node data and loads it back.
    """
    label_attr = {"type": "nominal", "num_vals": len(trees[0][0]["impurityStats"])}
    placeholder_df = spark.range(0, 1, 1, 1).select(
        lit(0.0).alias("label", metadata={"ml_attr": label_attr}),
        array_to_vector(array_repeat(lit(0.0), num_features)).alias("features"),
        lit(1.0).alias(estimator.getWeightCol()),
    )
    nodes = [(tree_id, node) for tree_id, tree in enumerate(trees) for node in tree]
    with scratch_scope():
        path = f"{create_scratch_folder(spark)}/forest"
        estimator.fit(placeholder_df).save(path)
        schema = spark.read.parquet(f"{path}/data").schema
        nodes_df = spark.createDataFrame(
            spark.sparkContext.parallelize(nodes, 1), schema
        )
        nodes_df.write.parquet(f"{path}/data", mode="overwrite")
        return RandomForestClassificationModel.load(path)


def _label_and_features() -> Column:
    return concat(array("label"), vector_to_array(col("features")))


def train_random_forest(
    examples: DataFrame,
    row_count: int,
    class_weights: list[float],
    estimator: RandomForestClassifier,
) -> RandomForestClassificationModel:
    """Train a Gini forest on all examples, with the tree count, depth and bins of ``estimator``.

    Each split is the best among a random subset of sqrt(n) features. The algorithm matches
    ``estimator.fit`` except for the random draws. Requires a depth of at least 1 and at most 256 bins.
    """
    num_trees = estimator.getNumTrees()
    max_bins = estimator.getMaxBins()
    seed = estimator.getSeed() % 2**63
    sample_df = examples.sample(
        min(_BIN_EDGE_SAMPLE_ROWS / row_count, 1.0), seed
    ).select(_label_and_features())
    labels, *columns = np.array([values for (values,) in sample_df.collect()]).T
    weights = np.array(class_weights)
    num_features = len(columns)
    edges = [
        _compute_bin_edges(column, weights[labels.astype(int)], max_bins)
        for column in columns
    ]

    tree_levels = [[] for _ in range(num_trees)]
    rng = np.random.default_rng(seed)
    spark = examples.sparkSession
    num_partitions = min(num_trees, spark.sparkContext.defaultParallelism)
    with pack_matrices(
        examples,
        _label_and_features(),
        row_count,
        partial(_bin_and_bootstrap, edges, num_trees, seed),
    ) as matrices:
        for depth in range(estimator.getMaxDepth()):
            shuffled_features = rng.random(
                (num_trees, num_features, 2**depth)
            ).argsort(axis=1)
            candidate_features = shuffled_features[
                :, : math.ceil(math.sqrt(num_features))
            ]
            histograms = matrices.mapPartitions(
                partial(
                    _build_histograms,
                    tree_levels,
                    candidate_features,
                    max_bins,
                    len(weights),
                )
            )
            splits = histograms.reduceByKey(add, num_partitions).map(
                partial(_find_best_splits, candidate_features, weights)
            )
            for tree, level in splits.collect():
                tree_levels[tree].append(level)
    return _to_spark_model(
        spark,
        [_to_spark_nodes(levels, edges, weights) for levels in tree_levels],
        num_features,
        estimator,
    )
