"""Mix sources to target weights, where a document may belong to multiple sources.

Word counts are aggregated by source set, and a min-cost flow determines how many words each source
takes from each set. A set's documents, ordered by a seeded hash and repeated for each epoch, form a
stream in which each source is assigned a contiguous range. Only the range boundaries are searched
for, so no source is fully sorted and no text is shuffled.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stillshelf.llm.columns import WORD_PATTERN, sanitize_text
from stillshelf.llm.flow import (
    SourceSet,
    Source,
    allocate_capped_quotas,
    solve_min_cost_flow,
)
from stillshelf.operators.joins import broadcast_if_small
from stillshelf.sources.scratch import materialize
from stillshelf.sources.tables import create_small_df

Weights = Mapping[Source, float]

# Limits the size of the flow network, and therefore of every table collected or broadcast here.
MAX_ARCS = 200_000
_HASH_BITS = 56
_BITS_PER_PASS = 8
_SOURCES_SCHEMA = "source string, source_size bigint, target double, routed bigint"
_SEARCHES_SCHEMA = "cut int, sources array<string>, prefix bigint, offset bigint"
_POSITION_SCHEMA = "struct<epoch: int, draw: bigint>"
_RANGES_SCHEMA = (
    "sources array<string>, "
    f"stretches array<struct<source: string, start: {_POSITION_SCHEMA}, stop: {_POSITION_SCHEMA}>>"
)


@dataclass(frozen=True)
class MixResult:
    """The result of mixing, at three levels of detail.

    ``sources`` lists each ``source`` with its ``source_size``, its ``target`` and the words
    ``routed`` to it, which fall short only if overlapping sources cannot all meet their targets.
    ``decisions`` lists each input row's ``doc_id``, ``sources``, ``size``, the words ``taken``, and
    in ``taken_for`` the source each copy is attributed to. ``documents`` contains the sampled input
    rows, once per copy.
    """

    sources: DataFrame
    decisions: DataFrame
    documents: DataFrame


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _collect_source_set_sizes(doc_stats: DataFrame) -> dict[SourceSet, int]:
    totals = (
        doc_stats.filter(F.size("sources") > 0).groupBy("sources").agg(F.sum("size"))
    )
    sizes = {
        tuple(source_set): size
        for source_set, size in totals.limit(MAX_ARCS + 1).collect()
    }
    if sum(map(len, sizes)) > MAX_ARCS:
        raise ValueError(
            f"the sources and their overlaps need over {MAX_ARCS} arcs; group them"
        )
    return dict(
        sorted(
            sizes.items(),
            key=lambda item: [_source_sort_key(source) for source in item[0]],
        )
    )


def _narrow_searches(
    searches: DataFrame, doc_stats: DataFrame, remaining_bits: int
) -> DataFrame:
    """Split each search's hash range into 256 buckets and return the one containing its offset."""
    n_words, offset = col("words"), col("offset")
    preceding_words = (
        F.sum(n_words).over(Window.partitionBy("cut").orderBy("part")) - n_words
    )
    return (
        doc_stats.join(broadcast(searches), "sources")
        .filter(shiftright("draw", remaining_bits) == col("prefix"))
        .groupBy(
            "cut",
            "offset",
            shiftright("draw", remaining_bits - _BITS_PER_PASS).alias("part"),
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        .withColumn("offset", offset - preceding_words)
        .filter(offset.between(0, n_words - 1))
    )


def _find_hash_boundaries(
    cut_points: list[tuple[SourceSet, int]], doc_stats: DataFrame
) -> list[int]:
    """Return the exclusive upper hash bound for each ``(source set, word offset)`` cut point.

    A document that spans a cut point is assigned to the side containing its middle word.
    """
    boundaries = [0] * len(cut_points)
    remaining_bits = _HASH_BITS
    searches = [
        (n, source_set, 0, offset)
        for n, (source_set, offset) in enumerate(cut_points)
        if offset
    ]
    while searches:
        searches_df = create_small_df(
            doc_stats.sparkSession, searches, _SEARCHES_SCHEMA
        )
        searches = []
        for bucket in _narrow_searches(
            searches_df, doc_stats, remaining_bits
        ).collect():
            if bucket.low == bucket.high:
                boundaries[bucket.cut] = bucket.low + (bucket.words < 2 * bucket.offset)
            else:
                searches.append(
                    (bucket.cut, cut_points[bucket.cut][0], bucket.part, bucket.offset)
                )
        remaining_bits -= _BITS_PER_PASS
    return boundaries


def _build_source_ranges(
    set_sizes: Mapping[SourceSet, int],
    flow: Mapping[Source, Counter],
    doc_stats: DataFrame,
) -> DataFrame:
    """Return the start and stop ``(epoch, hash)`` of each source's range, per source set."""
    range_ends = []
    for source_set, size in set_sizes.items():
        active_sources = [source for source in source_set if flow[source][source_set]]
        totals = accumulate(flow[source][source_set] for source in active_sources)
        range_ends += [
            (source_set, source, *divmod(total, size))
            for source, total in zip(active_sources, totals)
        ]
    boundaries = _find_hash_boundaries(
        [(source_set, offset) for source_set, _, _, offset in range_ends], doc_stats
    )

    ranges_by_set = {source_set: [] for source_set in set_sizes}
    for (source_set, source, epoch, _), boundary in zip(range_ends, boundaries):
        ranges = ranges_by_set[source_set]
        ranges.append((source, ranges[-1][-1] if ranges else (0, 0), (epoch, boundary)))
    return create_small_df(
        doc_stats.sparkSession, ranges_by_set.items(), _RANGES_SCHEMA
    )


def _sampled_sources() -> Column:
    """List each source once for every epoch in which the row's hash falls within its range."""

    def count_copies_before(position: Column) -> Column:
        return position["epoch"] + (col("draw") < position["draw"]).cast("int")

    def repeat_source(source_range: Column) -> Column:
        n_copies = count_copies_before(source_range["stop"]) - count_copies_before(
            source_range["start"]
        )
        return array_repeat(source_range["source"], n_copies)

    return coalesce(flatten(transform("stretches", repeat_source)), array())


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    memberships: Column | None = None,
    volume: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixResult:
    """Sample ``volume`` times the corpus's word count, split among the sources by ``weights``.

    ``memberships`` is an array of a row's sources and defaults to just its ``source``. ``weights``
    may be a callable, which receives the observed sources sorted by code point with null last. No
    target exceeds ``max_epochs`` times its source's size, and no document is sampled more than
    ``max_epochs`` times. Documents are never split, so each range boundary is off by at most half
    a document.

    Null is treated as a regular source. Rows with no words, no sources or only unweighted sources
    are not sampled. The sampling hash depends only on the seed, id and text, so reruns are
    deterministic, and duplicate rows are included or excluded together, as are rows whose hashes
    collide. A null text has no words, a null id is sampled like any other, and long texts are not
    truncated. The mixed documents keep all their columns, regardless of name, and empty input
    produces empty output.
    """
    spark, text = docs.sparkSession, sanitize_text()
    memberships = array("source") if memberships is None else memberships
    source_set = sort_array(array_distinct(memberships.cast("array<string>"))).alias(
        "sources"
    )
    row_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", text), 64 - _HASH_BITS)
    sample_hash = when(text.rlike(WORD_PATTERN), row_hash).alias("draw")
    word_count = regexp_count(text, lit(WORD_PATTERN)).cast("bigint").alias("size")
    doc_stats = materialize(docs.select("doc_id", source_set, word_count, sample_hash))

    set_sizes = _collect_source_set_sizes(doc_stats)
    source_sizes = Counter()
    for sources, n_words in set_sizes.items():
        source_sizes.update(dict.fromkeys(sources, n_words))
    all_sources = sorted(source_sizes, key=_source_sort_key)
    targets = allocate_capped_quotas(
        Fraction(volume) * sum(set_sizes.values()),
        weights(all_sources) if callable(weights) else weights,
        {source: max_epochs * source_sizes[source] for source in all_sources},
    )
    flow = solve_min_cost_flow(
        set_sizes,
        {source: round(targets[source]) for source in all_sources},
        max_epochs,
    )
    source_ranges = broadcast(_build_source_ranges(set_sizes, flow, doc_stats))

    summary = [
        (s, source_sizes[s], float(targets[s]), flow[s].total()) for s in all_sources
    ]
    decisions = (
        doc_stats.join(source_ranges, "sources", "left")
        .select("doc_id", "sources", "size", _sampled_sources().alias("taken_for"))
        .withColumn("taken", col("size") * F.size("taken_for"))
    )
    documents = (
        docs.select(struct("*").alias("row"), source_set, sample_hash)
        .join(source_ranges, "sources", "left")
        .select("row", explode(_sampled_sources()))
        .select("row.*")
    )
    return MixResult(
        broadcast_if_small(create_small_df(spark, summary, _SOURCES_SCHEMA)),
        decisions,
        documents,
    )
