"""Detect defects in conversations and repair their structure with minimum-cost edits."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    expr,
    get,
    isnull,
    lag,
    left,
    length,
    lit,
    lpad,
    posexplode,
    regexp_count,
    right,
    rpad,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stillshelf.llm.edits import (
    SEGMENT_ROUTES_SCHEMA,
    ROUTES_SCHEMA,
    UNUSABLE,
    find_min_cost_routes,
    join_segment_routes,
)
from stillshelf.llm.rounds import CheckpointTable, eager_shuffle_cleanup
from stillshelf.llm.turns import number_turns, normalize_turns, turn_hash
from stillshelf.operators.joins import join_null_safe
from stillshelf.sources.scratch import scratch_scope

_WHITESPACE = " \t\n\v\f\r"
_VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
_SEGMENT_KEY = ("conv_id", "stretch")
_SHAPE_CACHE_SIZE = 4096
_ROUTING_BATCH_SIZE = 256


@dataclass(frozen=True)
class RepairResult:
    """A per-conversation defect report and the repaired conversations.

    ``report`` has ``conv_id``, ``gaps`` (turn numbers missing between the first and last), counts
    of ``blank``, ``duplicate`` and ``truncated`` rows, ``illegal`` (invalid role transitions between
    adjacent rows), ``cost`` and ``audit`` (the first letter of each edit, in order). ``turns`` has
    ``conv_id``, a zero-based ``position``, ``edit``, ``role`` and ``text``.
    """

    report: DataFrame
    turns: DataFrame


def _row_digest() -> Column:
    return turn_hash(coalesce(col("conv_id").cast("string"), lit("")))


def _build_segments(turns: DataFrame, segment_size: int) -> DataFrame:
    """Return the shape, counts and usable-row digests of each ``segment_size``-row segment.

    Only the first occurrence of a row is usable, so duplicates are removed by a ``min`` aggregate
    and never reach a join.
    """
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1)).alias("ending")
    role_initial = left("role", lit(1))
    numbered_turns = number_turns(turns, _row_digest(), last_char).withColumn(
        "initial", when(role_initial.isin("s", "u", "a"), role_initial).otherwise("x")
    )
    is_blank = col("ending") == ""
    segment_id = expr(f"(place - 1) div {segment_size}").alias("stretch")
    initials = sort_array(collect_list(struct("place", "initial")))["initial"]
    segment_stats = numbered_turns.groupBy("conv_id", segment_id).agg(
        array_join(initials, "").alias("initials"),
        count_if(is_blank).alias("blank"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        size(collect_set("turn")).alias("numbers"),
    )

    shape_char = when(col("ending").isin(*".!?"), col("initial")).otherwise(
        upper("initial")
    )
    offset = ((col("place") - 1) % segment_size).cast("int").alias("offset")
    usable_turns = (
        numbered_turns.where(~is_blank)
        .groupBy("conv_id", "digest", shape_char.alias("letter"))
        .agg(F.min("place").alias("place"))
        .groupBy("conv_id", segment_id)
        .agg(
            sort_array(collect_list(struct(offset, "letter", "digest"))).alias("usable")
        )
    )

    def pad_shape_char(row: Column, index: Column) -> Column:
        prev_offset = coalesce(get("usable", index - 1)["offset"], lit(-1))
        return lpad(row["letter"], row["offset"] - prev_offset, UNUSABLE)

    shape_prefix = concat_ws("", transform("usable", pad_shape_char))
    return join_null_safe(segment_stats, usable_turns, _SEGMENT_KEY, "left").select(
        *segment_stats.columns,
        rpad(shape_prefix, length("initials"), UNUSABLE).alias("shape"),
        col("usable.digest").alias("digests"),
    )


def _with_routes(segments: DataFrame, segment_size: int) -> DataFrame:
    """Add each segment's min-cost routes, cached for short conversations as their shapes repeat."""
    routes_type = DataType.fromDDL(ROUTES_SCHEMA)
    arrow_type = to_arrow_type(routes_type)

    def append_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_routes_cached = lru_cache(_SHAPE_CACHE_SIZE)(find_min_cost_routes)
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
                routes = []
                for shape, segment_id in zip(
                    chunk["shape"].to_pylist(), chunk["stretch"].to_pylist()
                ):
                    is_full = len(shape) == segment_size
                    find_routes = (
                        find_min_cost_routes
                        if is_full or segment_id
                        else find_routes_cached
                    )
                    routes.append(find_routes(shape, segment_id == 0, is_full))
                yield chunk.append_column("routes", pa.array(routes, arrow_type))

    return segments.mapInArrow(
        append_routes, segments.schema.toNullable().add("routes", routes_type)
    )


def _summarize_conversations(segments: DataFrame) -> DataFrame:
    """Return each conversation's defect counts and the best route per segment (``legs``)."""
    arrow_type = to_arrow_type(DataType.fromDDL(SEGMENT_ROUTES_SCHEMA))

    @arrow_udf(SEGMENT_ROUTES_SCHEMA)
    def select_best_routes(candidate_routes: pa.Array) -> pa.Array:
        return pa.array(
            list(map(join_segment_routes, candidate_routes.to_pylist())), arrow_type
        )

    def count_matches(column: Column | str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def summarize_route(route: Column) -> Column:
        return struct(
            *(route[name].alias(name) for name in ("entry", "exit", "cost", "audit"))
        )

    segment_window = Window.partitionBy("conv_id").orderBy("stretch")
    roles = concat_ws(
        "", lag(right("initials", lit(1))).over(segment_window), "initials"
    )
    is_continued = lag("last_turn").over(segment_window) == col("first_turn")
    turn_span = F.max("last_turn").cast("decimal(21)") - F.min("first_turn") + 1
    gaps = turn_span - F.sum("numbers") + count_if("is_continued")
    candidate_routes = sort_array(collect_list(struct("stretch", "routes")))["routes"]
    return (
        segments.withColumn("routes", transform("routes", summarize_route))
        .withColumns({"roles": roles, "is_continued": is_continued})
        .groupBy("conv_id")
        .agg(
            zeroifnull(gaps).try_cast("bigint").alias("gaps"),
            F.sum("blank").alias("blank"),
            F.sum(count_matches("shape", UNUSABLE) - col("blank")).alias("duplicate"),
            F.sum(count_matches("shape", "[A-Z]")).alias("truncated"),
            F.sum(
                length("roles") - 1 - count_matches("roles", _VALID_TRANSITION_PATTERN)
            ).alias("illegal"),
            candidate_routes.alias("legs"),
        )
        .withColumn("legs", select_best_routes("legs"))
    )


def _apply_edits(
    turns: DataFrame, segments: DataFrame, conversations: DataFrame
) -> DataFrame:
    selected_routes = conversations.select(
        "conv_id", posexplode("legs").alias("stretch", "leg")
    )
    route_turns = get("routes", col("leg.route"))["turns"]
    edit_plan = (
        join_null_safe(segments, selected_routes, _SEGMENT_KEY, "inner")
        .select(
            "conv_id",
            "leg.start",
            "digests",
            posexplode(route_turns).alias("number", "turn"),
        )
        .select(
            "conv_id",
            (col("start") + col("number")).alias("position"),
            "turn.edit",
            col("turn.role").alias("new_role"),
            get("digests", col("turn.row")).alias("digest"),
        )
    )
    distinct_texts = turns.select(
        _row_digest().alias("digest"), "role", "text"
    ).dropDuplicates(["digest"])
    common_cols = ["conv_id", "position", "edit"]
    role = coalesce("new_role", "role").alias("role")
    retained_turns = edit_plan.join(distinct_texts, "digest").select(
        *common_cols, role, "text"
    )
    return retained_turns.union(
        edit_plan.where(isnull("digest")).select(*common_cols, "new_role", lit(""))
    )


def repair_conversations(turns: DataFrame, segment_size: int = 512) -> RepairResult:
    """Repair each conversation to be empty, or an optional system turn plus user-assistant pairs.

    Input rows have ``conv_id``, ``turn``, ``role`` and ``text``, and are ordered by turn (nulls
    first), role and text. Roles are identified by their first letter. Only the first matching
    defect counts for a row: blank, duplicate (same role and text as an earlier row) or truncated
    (not ending in ``.``, ``!`` or ``?``). Edit costs are 0 for Keep, 2 for Rerole (change the role),
    2 for Insert (add an empty turn) and 3 for Delete, which is mandatory for blanks and duplicates.
    Retaining a truncated row adds 1. Ties go to the lexicographically smallest audit string.

    A null role or text is treated as empty, a repeated row is a duplicate, and rows with a null id
    form one conversation. Texts are never truncated, other columns are ignored, and empty input
    gives empty output. Long conversations are split into segments of ``segment_size`` rows and
    searched in parallel without affecting the result; only the segments' audits are collected in a
    single task.
    """
    spark = turns.sparkSession
    turns = normalize_turns(turns)
    segments_checkpoint = CheckpointTable(spark)
    conversations_checkpoint = CheckpointTable(spark)
    with scratch_scope(), eager_shuffle_cleanup(spark):
        routed_segments = _with_routes(
            _build_segments(turns, segment_size), segment_size
        )
        segments = segments_checkpoint.advance(routed_segments)
    conversations = conversations_checkpoint.advance(_summarize_conversations(segments))
    totals = {
        "cost": aggregate(
            "legs.cost", lit(0).cast("bigint"), lambda acc, cost: acc + cost
        ),
        "audit": array_join("legs.audit", ""),
    }
    report = conversations.withColumns(totals).drop("legs")
    return RepairResult(report, _apply_edits(turns, segments, conversations))
