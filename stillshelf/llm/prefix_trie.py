"""Build a trie of shared conversation prefixes and measure the savings from prefix caching."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
    zeroifnull,
)

from stillshelf.llm.contraction import compute_subtree_totals
from stillshelf.llm.rounds import CheckpointTable, eager_shuffle_cleanup
from stillshelf.llm.turns import number_turns, normalize_turns, turn_hash
from stillshelf.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    join_lookup,
    measure_bytes,
)
from stillshelf.sources.scratch import materialize, scratch_scope

# A prefix is keyed by a 128-bit hash: the XOR of its turn hashes, each salted with its position.
_PREFIX_HASH_COLUMNS = ("prefix_high", "prefix_low")
_PARENT_HASH_COLUMNS = ("parent_high", "parent_low")
_STEP_HASH_COLUMNS = ("step_high", "step_low")


@dataclass(frozen=True)
class PrefixTrie:
    """Trie whose nodes are the first ``depth`` turns of ``conv_id``, the smallest id sharing them.

    ``nodes`` also has ``parent_conv_id``, ``n_convs`` (conversations sharing the prefix),
    ``n_children``, ``n_bytes`` (size of the last turn's text), and the subtree totals ``n_leaves``
    and ``saved_bytes`` (text saved by processing each shared turn only once). ``ends`` maps each
    conversation (``member``) to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def _xor_columns(
    left_cols: tuple[str, ...], right_cols: tuple[str, ...]
) -> list[Column]:
    return [
        col(left).bitwiseXOR(zeroifnull(right))
        for left, right in zip(left_cols, right_cols)
    ]


def _compute_prefix_hashes(turns: DataFrame, block_turns: int) -> DataFrame:
    """Return, for each turn, the hashes of the prefix ending at that turn and of its parent.

    The cumulative hash is computed per block, then combined with the carry from the preceding full
    blocks.
    """
    numbered = number_turns(turns, turn_hash(), octet_length("text").alias("n_bytes"))
    step_hashes = numbered.select(
        "conv_id",
        col("place").alias("depth"),
        col("n_bytes").cast("bigint"),
        expr(f"(place - 1) div {block_turns}").alias("block"),
        *(
            xxhash64(lit(name), "place", "digest").alias(name)
            for name in _STEP_HASH_COLUMNS
        ),
    )
    blocks = step_hashes.groupBy("conv_id", "block").agg(
        count("*").alias("turns"),
        *(bit_xor(name).alias(name) for name in _STEP_HASH_COLUMNS),
    )
    conv_window = Window.partitionBy("conv_id").orderBy("block")
    carry_cols = ("carry_high", "carry_low")
    carries = blocks.filter(col("turns") == block_turns).select(
        "conv_id",
        (col("block") + 1).alias("next"),
        *(
            bit_xor(step).over(conv_window).alias(carry)
            for step, carry in zip(_STEP_HASH_COLUMNS, carry_cols)
        ),
    )
    carries = broadcast_if_small(
        materialize(carries.withColumnRenamed("next", "block"))
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy("depth")
    running_hashes = step_hashes.withColumns(
        {
            p: bit_xor(s).over(block_window)
            for p, s in zip(_PREFIX_HASH_COLUMNS, _STEP_HASH_COLUMNS)
        }
    )
    return (
        join_null_safe(running_hashes, carries, ["conv_id", "block"], "left")
        .withColumns(
            dict(
                zip(
                    _PREFIX_HASH_COLUMNS, _xor_columns(_PREFIX_HASH_COLUMNS, carry_cols)
                )
            )
        )
        .withColumns(
            dict(
                zip(
                    _PARENT_HASH_COLUMNS,
                    _xor_columns(_PREFIX_HASH_COLUMNS, _STEP_HASH_COLUMNS),
                )
            )
        )
        .select(
            "conv_id", "depth", "n_bytes", *_PREFIX_HASH_COLUMNS, *_PARENT_HASH_COLUMNS
        )
    )


def _build_trie_nodes(prefixes: DataFrame) -> DataFrame:
    """Deduplicate prefixes into trie nodes, each with a node id, parent and child count."""
    conv_aggs = [F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")]
    distinct_prefixes = prefixes.groupBy(
        *_PREFIX_HASH_COLUMNS, *_PARENT_HASH_COLUMNS, "depth", "n_bytes"
    ).agg(*conv_aggs)
    nodes = materialize(
        distinct_prefixes.withColumn("node", monotonically_increasing_id())
    )
    parents = nodes.select(*_PREFIX_HASH_COLUMNS, "node", "conv_id").toDF(
        *_PARENT_HASH_COLUMNS, "parent", "parent_conv_id"
    )
    child_counts = (
        nodes.groupBy(*_PARENT_HASH_COLUMNS)
        .count()
        .toDF(*_PREFIX_HASH_COLUMNS, "n_children")
    )
    return (
        join_lookup(nodes, parents, _PARENT_HASH_COLUMNS, measure_bytes(parents))
        .join(child_counts, list(_PREFIX_HASH_COLUMNS), "left")
        .withColumn("n_children", zeroifnull("n_children"))
        .drop(*_PARENT_HASH_COLUMNS)
    )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 4096
) -> PrefixTrie:
    """Build the trie of each ``conv_id``'s ``role`` and ``text`` sequence, ordered by ``turn``.

    The root has depth 0 and no text, and contains every conversation, including any ``conv_id`` in
    ``conversations`` that has no turns. A null role or text is treated as empty, a null turn sorts
    first, and ties are broken by role and text. Duplicate rows count as separate turns. Rows with a
    null id form one conversation, whose id is used only for nodes it does not share. Texts are
    never truncated, other columns are ignored, and empty input produces a trie with no root.

    Only digests are shuffled, and a task holds at most ``block_turns`` turns of a conversation.
    """
    spark = turns.sparkSession
    tree_checkpoint = CheckpointTable(spark)
    ends_checkpoint = CheckpointTable(spark)
    with scratch_scope(), eager_shuffle_cleanup(spark):
        turn_prefixes = materialize(
            _compute_prefix_hashes(normalize_turns(turns), block_turns)
        )
        conv_ids = turn_prefixes.filter(col("depth") == 1).select("conv_id")
        if conversations is not None:
            conv_ids = conv_ids.union(conversations.select("conv_id")).distinct()
        root_cols = dict.fromkeys(
            ("depth", "n_bytes", *_PREFIX_HASH_COLUMNS), lit(0).cast("bigint")
        )
        prefixes = turn_prefixes.unionByName(
            conv_ids.withColumns(root_cols), allowMissingColumns=True
        )
        tree = tree_checkpoint.advance(_build_trie_nodes(prefixes))
        terminal_hash = [
            max_by(name, "depth").alias(name) for name in _PREFIX_HASH_COLUMNS
        ]
        ends = ends_checkpoint.advance(
            prefixes.groupBy(col("conv_id").alias("member")).agg(*terminal_hash)
        )

    node_metrics = {
        "n_leaves": (col("n_children") == 0).cast("bigint"),
        "saved_bytes": (col("n_convs") - 1) * col("n_bytes"),
    }
    nodes = tree.join(
        compute_subtree_totals(tree.withColumns(node_metrics), list(node_metrics)),
        "node",
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_bytes",
        *node_metrics,
    )
    node_keys = tree.select(*_PREFIX_HASH_COLUMNS, "conv_id", "depth")
    return PrefixTrie(
        nodes,
        join_lookup(
            ends, node_keys, _PREFIX_HASH_COLUMNS, measure_bytes(node_keys)
        ).drop(*_PREFIX_HASH_COLUMNS),
    )
