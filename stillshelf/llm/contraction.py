"""Compute subtree totals in a forest using parallel tree contraction (Miller and Reif, 1985).

Each round rakes leaves into their parents, then compresses chains by splicing out non-adjacent
single-child nodes. Each node tracks ``own``, its value plus everything raked into it, and
``above``, the sum of the values spliced out between it and its current parent. The rounds are then
expanded in reverse order, with each spliced node adding its child's total to the partial sums it
had when it was removed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stillshelf.llm.rounds import CheckpointTable, eager_shuffle_cleanup
from stillshelf.sources.scratch import materialize, scratch_scope

_LIVE = "live"
_RAKED = "raked"
_SPLICED = "spliced"
_MAX_SPLICE_LEVEL = 2**62


def _splice_level(depth: Column) -> Column:
    """Return the lowest set bit of ``depth``. Splicing low levels first halves a chain each round."""
    return when(depth > 0, depth.bitwiseAND(-depth)).otherwise(_MAX_SPLICE_LEVEL)


def _rake(live_df: DataFrame, value_indices: range) -> DataFrame:
    """Add each leaf's values to its parent and aggregate the parent's remaining children.

    Both use sums and maxima, so partial aggregation reduces high-degree parents before the shuffle.
    """
    is_leaf = col("n_children") == 0
    is_self = col("is_self")
    is_inner_child = ~is_self & ~is_leaf

    def max_if(condition: Column, name: str) -> Column:
        return F.max(when(condition, col(name)))

    def sum_with_leaves(n: int) -> Column:
        own = col(f"own_{n}")
        return F.sum(when(is_self, own).when(is_leaf, own + col(f"above_{n}")))

    return (
        live_df.withColumn("is_self", explode(lit([True, False])))
        .filter(is_self | isnotnull("parent"))
        .groupBy(when(is_self, col("node")).otherwise(col("parent")).alias("receiver"))
        .agg(
            *(
                max_if(is_self, name).alias(name)
                for name in ("parent", "rung", "parent_rung")
            ),
            bool_or(is_self & is_leaf).alias("was_leaf"),
            count_if(is_inner_child).alias("n_children"),
            max_if(is_inner_child, "node").alias("child"),
            max_if(is_inner_child, "rung").alias("child_rung"),
            *(sum_with_leaves(n).alias(f"own_{n}") for n in value_indices),
            *(max_if(is_self, f"above_{n}").alias(f"above_{n}") for n in value_indices),
            *(
                max_if(is_inner_child, f"above_{n}").alias(f"below_{n}")
                for n in value_indices
            ),
        )
        .withColumnRenamed("receiver", "node")
    )


def _node_action(round_idx: int) -> Column:
    """Classify each node as raked, spliced or live after a rake step.

    Of two adjacent nodes, only the one with the lower (level, hash) key can be spliced.
    """
    node_key, child_key, parent_key = (
        struct(
            col(level_col).alias("rung"),
            xxhash64(lit(round_idx), node_col).alias("draw"),
        )
        for node_col, level_col in [
            ("node", "rung"),
            ("child", "child_rung"),
            ("parent", "parent_rung"),
        ]
    )
    num_children = col("n_children")
    is_root = isnull("parent")
    return (
        when(col("was_leaf") | is_root & (num_children == 0), _RAKED)
        .when(
            (num_children == 1)
            & ~is_root
            & (node_key < child_key)
            & (node_key < parent_key),
            _SPLICED,
        )
        .otherwise(_LIVE)
    )


def _compress(nodes_df: DataFrame, value_indices: range) -> DataFrame:
    """Return the live nodes, reattaching each spliced node's child to its grandparent."""
    child_updates_df = nodes_df.filter(col("fate") == _SPLICED).select(
        col("child").alias("node"),
        col("parent").alias("grandparent"),
        col("parent_rung").alias("grandparent_rung"),
        *(
            (col(f"own_{n}") + col(f"above_{n}")).alias(f"skipped_{n}")
            for n in value_indices
        ),
    )
    updated_cols = {
        "parent": coalesce("grandparent", "parent"),
        "parent_rung": coalesce("grandparent_rung", "parent_rung"),
        **{
            f"above_{n}": col(f"above_{n}") + zeroifnull(f"skipped_{n}")
            for n in value_indices
        },
    }
    live_df = nodes_df.filter(col("fate") == _LIVE)
    return live_df.join(child_updates_df, "node", "left").withColumns(updated_cols)


def _expand(
    nodes_df: DataFrame, next_totals_df: DataFrame | None, value_indices: range
) -> DataFrame:
    """Compute subtree totals for all nodes in a round, given the totals from the next round."""
    raked_df = nodes_df.filter(col("fate") == _RAKED)
    raked_totals_df = raked_df.select(
        "node", *(col(f"own_{n}").alias(f"total_{n}") for n in value_indices)
    )
    if next_totals_df is None:
        return raked_totals_df
    child_totals_df = next_totals_df.withColumnRenamed("node", "child")
    spliced_df = nodes_df.filter(col("fate") == _SPLICED).join(child_totals_df, "child")
    total_cols = (
        col(f"own_{n}") + col(f"below_{n}") + col(f"total_{n}") for n in value_indices
    )
    return next_totals_df.union(raked_totals_df).union(
        spliced_df.select("node", *total_cols)
    )


def contract_forest(forest_df: DataFrame, columns: Sequence[str]) -> list[DataFrame]:
    """Return one materialized DataFrame per round, with its input nodes and their ``fate``."""
    value_indices = range(len(columns))
    depth = col("depth").cast("bigint")
    live_df = forest_df.select(
        "node",
        "parent",
        "n_children",
        _splice_level(depth).alias("rung"),
        _splice_level(depth - 1).alias("parent_rung"),
        *(
            zeroifnull(name).cast("bigint").alias(f"own_{n}")
            for n, name in enumerate(columns)
        ),
        *(lit(0).cast("bigint").alias(f"above_{n}") for n in value_indices),
    )
    rounds = []
    while not rounds or not rounds[-1].filter(col("fate") == _LIVE).isEmpty():
        with eager_shuffle_cleanup(forest_df.sparkSession):
            rounds.append(
                materialize(
                    _rake(live_df, value_indices).withColumn(
                        "fate", _node_action(len(rounds))
                    )
                )
            )
        live_df = _compress(rounds[-1], value_indices)
    return rounds


def compute_subtree_totals(forest_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum the integer ``columns`` over the subtree of each ``node``, treating null as 0.

    ``forest_df`` has one row per ``node``, with its ``parent`` (null for a root), ``depth`` and
    ``n_children``. The number of rounds is logarithmic in the forest's size, regardless of depth.
    Each round is materialized in the shared scratch directory.
    """
    checkpoint = CheckpointTable(forest_df.sparkSession)
    totals_df = None
    with scratch_scope():
        for nodes_df in reversed(contract_forest(forest_df, columns)):
            totals_df = checkpoint.advance(
                _expand(nodes_df, totals_df, range(len(columns)))
            )
    return totals_df.toDF("node", *columns)
