"""Connected components of a graph represented as an edge list.

Each iteration has two steps, based on the large-star/small-star algorithm (Kiveris et al., 2014).
First, edges are partitioned by node and each task contracts its local components into stars. Then
pointer jumping redirects each edge to its parent's parent. The edge count never increases.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from stillshelf.llm.rounds import CheckpointTable

EDGES_SCHEMA = "node bigint, parent bigint"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return edges with the same connectivity, linking each node to its component's smallest node."""
    nodes, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[parent[is_child]]})


def _contract_edges(edges_df: DataFrame, edges_per_block: int) -> DataFrame:
    def contract_block(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        return to_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(block).columns)
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= edges_per_block:
                yield contract_block(block)
                block = []
        if block:
            yield contract_block(block)

    # Unlike repartition, rebalance handles skew by splitting a high-degree node's edges across tasks.
    return (
        edges_df.hint("rebalance", "node")
        .sortWithinPartitions("node")
        .mapInArrow(contract_partition, EDGES_SCHEMA)
    )


def find_connected_components(
    edges_df: DataFrame, edges_per_block: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component as ``parent``, omitting that root.

    ``edges_df`` has the same two columns and is treated as undirected. Each task buffers about
    ``edges_per_block`` edges at a time.
    """
    edge_checkpoint = CheckpointTable(edges_df.sparkSession)
    node_checkpoint = CheckpointTable(edges_df.sparkSession)
    while True:
        edges_df = edge_checkpoint.advance(
            _contract_edges(edges_df.select("node", "parent"), edges_per_block)
        )
        parents_df = edges_df.select(col("parent").alias("node"))
        nodes_df = node_checkpoint.advance(
            edges_df.unionByName(parents_df, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("parent").alias("above"), count("*").alias("degree"))
            .filter(isnotnull("above"))
        )
        if nodes_df.filter(col("degree") > 1).isEmpty():
            return edges_df
        grandparents_df = nodes_df.select(col("node").alias("parent"), "above")
        new_parent = coalesce("above", "parent").alias("parent")
        edges_df = edges_df.join(grandparents_df, "parent", "left").select(
            "node", new_parent
        )
