"""Approximate nearest neighbour search by inner product, on a k-NN graph built with NN-descent.

A node's neighbourhood consists of the node, its neighbours and its top reverse neighbours. Each
round joins the neighbourhoods that have a new member to their members' vectors and scores the new
members against the others, until few neighbour lists improve (Dong et al., 2011). Queries then run
a greedy beam search: each round expands the neighbourhoods of the nodes just added to the beam.
The required beam width depends on the data, so the search estimates its own recall and widens the
beam until it meets the target. If no width does, it falls back to brute-force search.

Neighbourhoods are grouped into shards of bounded size, and each vector is sent to a shard only
once, in encoded form (``code``). The encoding is lossless, and all scores use double precision.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
    zip_with,
)

from stillshelf.llm import shortlists
from stillshelf.llm.recall import RecallProbe, find_exact_neighbours
from stillshelf.llm.rounds import CheckpointTable, cogroup_with_shards
from stillshelf.llm.shortlists import (
    EDGES_SCHEMA,
    CANDIDATES_SCHEMA,
    MEMBERSHIPS_SCHEMA,
    NeighbourhoodShard,
    get_shard_id,
)
from stillshelf.operators.dedup import first_per_key
from stillshelf.operators.joins import join_lookup
from stillshelf.sources.scratch import materialize

_log = logging.getLogger(__name__)

_SHARD_BYTES = 128 * 1024 * 1024
_ENTRIES_PER_TASK = 100_000
_ENTRY_POINTS = 16
# Iteration stops once a round replaces at most this fraction of the neighbour list entries.
_GRAPH_CONVERGENCE_THRESHOLD = 0.1
_SEARCH_CONVERGENCE_THRESHOLD = 0.02


@dataclass(frozen=True)
class NeighbourGraph:
    """Materialized k-NN graph. Identical vectors share one node, keyed by their smallest id.

    ``nodes`` holds each ``id``, its ``vector`` and the smallest ids with that vector (``copies``).
    ``shards`` holds the neighbourhoods. Encoded vectors are zero-padded to ``dimensions`` and have
    the element type ``precision``.
    """

    nodes: DataFrame
    shards: DataFrame
    n_nodes: int
    n_shards: int
    dimensions: int
    precision: str
    max_results: int


@dataclass(frozen=True)
class RecallTarget:
    """Target ``recall`` on a seeded sample of ``probes`` queries, with a beam up to ``max_beam``.

    Ground truth for the sample is computed by brute force. Set ``recall`` to 0 to skip that pass.
    """

    recall: float = 0.95
    probes: int = 256
    max_beam: int = 8192


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the ``id`` and ``vector`` of the valid rows, deduplicated by id."""
    vector = col("vector")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    typed_df = df.select(
        col("vec_id").cast("bigint").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    valid_df = typed_df.filter(
        isnotnull("id") & is_finite & exists(vector, lambda x: x != 0)
    )
    return first_per_key(valid_df, ["id"], [vector])


def _infer_precision(df: DataFrame) -> str:
    """Return the narrowest element type that represents the stored vectors losslessly."""
    return (
        "float" if df.select("embedding").dtypes[0][1] == "array<float>" else "double"
    )


def _encode_vector(dimensions: int, precision: str) -> Column:
    padded = concat("vector", array_repeat(lit(0.0), dimensions - size("vector")))
    return F.slice(padded, 1, dimensions).cast(f"array<{precision}>").alias("code")


def _init_neighbour_lists(df: DataFrame, *extra_cols: Column) -> DataFrame:
    dtypes = {"neighbours": "bigint", "scores": "double", "fresh": "tinyint"}
    empty_cols = (
        array().cast(f"array<{dtype}>").alias(name) for name, dtype in dtypes.items()
    )
    return df.select("id", *extra_cols, *empty_cols)


def _min_candidate_score(max_neighbours: int) -> Column:
    """Return the minimum score a candidate needs to enter a neighbour list."""
    return coalesce(get("scores", max_neighbours - 1), lit(-math.inf)).alias("floor")


def _group_count(df: DataFrame, total_size: int, group_size: int) -> int:
    return max(
        math.ceil(total_size / group_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _update_neighbour_lists(
    neighbour_lists: DataFrame, candidates: DataFrame, n_lists: int, max_neighbours: int
) -> DataFrame:
    group = pmod(
        xxhash64("id"),
        lit(_group_count(neighbour_lists, n_lists * max_neighbours, _ENTRIES_PER_TASK)),
    )
    grouped_lists, grouped_candidates = (
        df.withColumn("group", group).groupBy("group")
        for df in (neighbour_lists, candidates)
    )
    return grouped_lists.cogroup(grouped_candidates).applyInArrow(
        lambda old, new: shortlists.merge_candidates(
            old.drop_columns("group"), new, max_neighbours
        ),
        neighbour_lists.schema.toNullable(),
    )


def _has_converged(neighbour_lists: DataFrame, threshold: float) -> bool:
    new_per_list = size(array_remove("fresh", lit(0).cast("tinyint")))
    n_new, n_entries = neighbour_lists.agg(
        F.sum(new_per_list), F.sum(size("fresh"))
    ).first()
    return not n_new or n_new <= threshold * n_entries


def _build_memberships(
    neighbour_lists: DataFrame, n_shards: int, degree: int, only_fresh: bool
) -> DataFrame:
    """Return ``centres`` per ``shard`` and member ``id``, shuffling edges as arrays, not rows."""
    max_members = 2 * degree + 1
    edges = neighbour_lists.mapInArrow(
        lambda batches: (
            shortlists.partition_edges(batch, n_shards, max_members)
            for batch in batches
        ),
        EDGES_SCHEMA,
    )
    return edges.groupBy("shard").applyInArrow(
        lambda shard_edges: shortlists.select_members(
            shard_edges, max_members, only_fresh
        ),
        MEMBERSHIPS_SCHEMA,
    )


def build_graph(
    vectors: DataFrame, degree: int = 32, max_results: int = 100, max_rounds: int = 30
) -> NeighbourGraph:
    """Index the valid ``vec_id`` and ``embedding`` rows, for up to ``max_results`` per query.

    A row is dropped if its id is null, or if its vector is null, all zeros, or contains a null or
    non-finite value. Duplicate ids keep their smallest vector. Shorter vectors are zero-padded.
    Other columns are ignored, and empty input produces a graph that returns no results.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = materialize(
        _filter_valid_vectors(vectors)
        # Ties are broken by smaller id, so later duplicates of a vector never reach the results.
        .withColumn("place", row_number)
        .filter(col("place") <= max_results + 1)
        .groupBy("vector")
        .agg(F.min("id").alias("id"), collect_list("id").alias("copies"))
    )
    precision = _infer_precision(vectors)
    stats = nodes.agg(count("*"), F.max(size("vector"))).first()
    n_nodes, dimensions = (value or 1 for value in stats)
    n_shards = _group_count(nodes, n_nodes * 2 * degree * 4 * dimensions, _SHARD_BYTES)

    # Initialize neighbourhoods as random buckets, several per node, so that the graph is connected.
    n_buckets = lit(math.ceil(n_nodes / degree)).cast("bigint")
    bucket_ids = [
        pmod(xxhash64("id", lit(n)), n_buckets) + n_buckets * n
        for n in range(degree // 2 + 1)
    ]
    memberships = (
        nodes.select(explode(array(*bucket_ids)).alias("centre"), "id")
        .groupBy(get_shard_id(col("centre"), n_shards).alias("shard"), "id")
        .agg(collect_set("centre").alias("centres"))
        .withColumn("fresh", array_repeat(lit(True), size("centres")))
    )
    neighbour_lists = _init_neighbour_lists(nodes)
    encoded_nodes = nodes.select("id", _encode_vector(dimensions, precision))
    checkpoint = CheckpointTable(vectors.sparkSession)
    for _ in range(max_rounds):
        members = memberships.join(encoded_nodes, "id").join(
            neighbour_lists.select("id", _min_candidate_score(degree)), "id"
        )
        candidates = members.groupBy("shard").applyInArrow(
            lambda shard: NeighbourhoodShard(shard).introduce(degree), CANDIDATES_SCHEMA
        )
        neighbour_lists = checkpoint.advance(
            _update_neighbour_lists(neighbour_lists, candidates, n_nodes, degree)
        )
        if _has_converged(neighbour_lists, _GRAPH_CONVERGENCE_THRESHOLD):
            break
        memberships = _build_memberships(
            neighbour_lists, n_shards, degree, only_fresh=True
        )
    memberships = _build_memberships(
        neighbour_lists, n_shards, degree, only_fresh=False
    ).drop("fresh")
    shards = checkpoint.advance(
        memberships.join(encoded_nodes, "id").withColumn("floor", lit(-math.inf))
    )
    return NeighbourGraph(
        nodes, shards, stats[0], n_shards, dimensions, precision, max_results
    )


class _BeamSearch:
    """Beam search for all queries, each starting at fixed entry points and its own node, if any."""

    def __init__(self, graph: NeighbourGraph, queries: DataFrame):
        entry_points = (
            graph.nodes.select("id").orderBy(xxhash64("id")).take(_ENTRY_POINTS)
        )
        start_ids = array_distinct(
            array_compact(array("home", *(lit(row.id) for row in entry_points)))
        )
        node_lookup = graph.nodes.select("vector", col("id").alias("home"))
        self._graph = graph
        self._state = CheckpointTable(queries.sparkSession)
        self._size = queries.count()
        self._starts = queries.join(node_lookup, "vector", "left").select(
            "id", start_ids.alias("centres")
        )
        self.beams = _init_neighbour_lists(queries, col("code"))

    def settle(self, beam: int) -> None:
        """Continue the search at the given beam width until it converges."""
        graph = self._graph
        visits_per_task = _SHARD_BYTES // (16 * max(graph.dimensions, 64))
        # Re-expand the nodes already in the beam to recover candidates that a narrower beam pruned.
        restart_ids = array_union("centres", "neighbours")
        frontier = self._state.advance(
            self.beams.join(self._starts, "id").withColumn("centres", restart_ids)
        )
        self.beams = frontier.drop("centres")
        while True:
            visits = frontier.select(
                "id",
                "code",
                _min_candidate_score(beam),
                explode("centres").alias("centre"),
            )
            visits = visits.withColumn(
                "shard", get_shard_id(col("centre"), graph.n_shards)
            )
            candidates = cogroup_with_shards(
                visits, graph.shards, "id", visits_per_task
            ).applyInArrow(
                lambda shard_visits, members: NeighbourhoodShard(members).expand(
                    shard_visits, beam
                ),
                CANDIDATES_SCHEMA,
            )
            self.beams = self._state.advance(
                _update_neighbour_lists(self.beams, candidates, self._size, beam)
            )
            if _has_converged(self.beams, _SEARCH_CONVERGENCE_THRESHOLD):
                return
            new_neighbours = F.filter("neighbours", lambda _, i: get("fresh", i) == 1)
            frontier = self.beams.withColumn("centres", new_neighbours)


def _find_top_candidates(
    graph: NeighbourGraph,
    queries: DataFrame,
    top_k: int,
    beam: int,
    target: RecallTarget,
) -> DataFrame:
    """Return the top candidate nodes for each query ``id``, one ``neighbour`` per row.

    Fetches ``2 * top_k`` candidates, because floating-point rounding makes a score depend on the
    summation order.
    """
    if queries.isEmpty() or not graph.n_nodes:
        return queries.select("id", col("id").alias("neighbour")).limit(0)
    search = _BeamSearch(graph, queries)
    search.settle(beam)
    if target.recall:
        encoded_nodes = graph.nodes.select(
            "id", _encode_vector(graph.dimensions, graph.precision)
        )
        probe = RecallProbe(encoded_nodes, queries, top_k, target.probes)
        max_beam = min(target.max_beam, graph.n_nodes)
        while (
            recall := probe.recall(search.beams)
        ) < target.recall and beam < max_beam:
            beam = min(2 * beam, max_beam)
            search.settle(beam)
        if recall < target.recall:
            _log.warning(
                "a beam of %d has a recall of %.3f; searching exactly", beam, recall
            )
            return find_exact_neighbours(encoded_nodes, queries, 2 * top_k)
        _log.info("a beam of %d has a recall of %.3f", beam, recall)
    top_neighbours = F.slice("neighbours", 1, 2 * top_k)
    return search.beams.select("id", explode(top_neighbours).alias("neighbour"))


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = 256,
    target: RecallTarget = RecallTarget(),
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries follow the same schema and validation rules as the indexed rows, and never match the row
    with their own id. The score is the inner product in double precision, with ties broken by
    smaller id. A query returns fewer than ``k`` rows only if no more exist. The ``beam`` width is
    doubled until ``target`` is met, and the achieved recall is logged. If the target is missed, a
    warning is logged and all queries fall back to exact search.
    """
    if not 0 < k <= min(graph.max_results, beam - 1):
        raise ValueError(
            "k must be positive, below the beam, and within the graph's max_results"
        )
    encoded_vector = _encode_vector(graph.dimensions, _infer_precision(queries))
    queries = materialize(_filter_valid_vectors(queries).select("*", encoded_vector))
    pairs = materialize(_find_top_candidates(graph, queries, k + 1, beam, target)).toDF(
        "query_id", "id"
    )
    node_bytes = 8 * (graph.dimensions + graph.max_results + 8)
    products = zip_with("query", "vector", lambda a, b: coalesce(a * b, lit(0.0)))
    score = aggregate(products, lit(0.0), lambda total, product: total + product)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        join_lookup(pairs, graph.nodes, ["id"], graph.n_nodes * node_bytes)
        .join(queries.select("id", "vector").toDF("query_id", "query"), "query_id")
        .select("query_id", score.alias("score"), "copies")
        .withColumn("vec_id", explode("copies"))
        .filter(col("vec_id") != col("query_id"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )
