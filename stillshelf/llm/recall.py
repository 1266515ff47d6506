"""Blocked exact k-NN search: the ground truth for graph search recall, and its fallback."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from stillshelf.llm.shortlists import to_matrix, inner_products
from stillshelf.sources.scratch import materialize

_BLOCK_NUMBERS = 2_000_000
_MAX_SCORES_PER_BLOCK = 2_000_000


def find_exact_neighbours(
    nodes: DataFrame, queries: DataFrame, depth: int
) -> DataFrame:
    """Return an (``id``, ``neighbour``) row for each of a query's ``depth`` nearest nodes.

    Both inputs have ``id`` and ``code`` columns. Every query block is scored against every node
    block, and each block pair emits up to ``depth`` rows per query. Ties go to the smaller id.
    """

    def block_columns(df: DataFrame) -> tuple[Column, Column]:
        num_blocks = math.ceil(
            (df.agg(F.sum(F.size("code"))).first()[0] or 1) / _BLOCK_NUMBERS
        )
        return pmod(F.hash("id"), lit(num_blocks)), explode(
            sequence(lit(0), lit(num_blocks - 1))
        )

    def find_block_top_k(query_table: pa.Table, node_table: pa.Table) -> pa.Table:
        node_table = node_table.sort_by("id")
        k = min(depth, len(node_table))
        top_indices = np.empty((len(query_table), k), np.int64)
        scores = np.empty((len(query_table), k))
        if top_indices.size:
            query_codes = to_matrix(query_table["code"])
            node_codes = to_matrix(node_table["code"]).astype(np.float64)
            chunk_size = max(_MAX_SCORES_PER_BLOCK // len(node_table), 1)
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(query_table), chunk_size)
            ):
                products = inner_products(query_codes[chunk], node_codes)
                top_indices[chunk] = np.argsort(-products, axis=1, kind="stable")[:, :k]
                scores[chunk] = np.take_along_axis(products, top_indices[chunk], axis=1)
        query_ids = np.repeat(query_table["id"].to_numpy(), k)
        neighbour_ids = node_table["id"].take(top_indices.ravel())
        return pa.table(
            {"id": query_ids, "neighbour": neighbour_ids, "score": scores.ravel()}
        )

    (query_block, all_query_blocks), (node_block, all_node_blocks) = block_columns(
        queries
    ), block_columns(nodes)
    blocked_queries = queries.select(
        "id", "code", query_block.alias("row"), all_node_blocks.alias("column")
    )
    blocked_nodes = nodes.select(
        "id", "code", all_query_blocks.alias("row"), node_block.alias("column")
    )
    rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("score"), "neighbour")
    )
    return (
        blocked_queries.groupBy("row", "column")
        .cogroup(blocked_nodes.groupBy("row", "column"))
        .applyInArrow(find_block_top_k, "id bigint, neighbour bigint, score double")
        .withColumn("place", rank)
        .filter(col("place") <= depth)
        .select("id", "neighbour")
    )


class RecallProbe:
    """The exact ``depth`` nearest neighbours of a deterministic sample of up to ``size`` queries."""

    def __init__(self, nodes: DataFrame, queries: DataFrame, depth: int, size: int):
        sampled_queries = materialize(
            queries.select("id", "code").orderBy(xxhash64("id")).limit(size)
        )
        neighbours_by_query = find_exact_neighbours(
            nodes, sampled_queries, depth
        ).groupBy("id")
        self._wanted = materialize(
            neighbours_by_query.agg(collect_list("neighbour").alias("wanted"))
        )

    def recall(self, beams: DataFrame) -> float:
        """Return the fraction of the ground-truth neighbours that appear in the beams."""
        num_hits = F.size(array_intersect("neighbours", "wanted"))
        sampled_beams = beams.join(broadcast(self._wanted), "id")
        return sampled_beams.agg(F.sum(num_hits) / F.sum(F.size("wanted"))).first()[0]
