"""Detect license text in documents by diagonal voting, using only DataFrame expressions.

Every word trigram is hashed and joined to its positions in the templates. Each hit votes for its
diagonal: its document position minus its template position. An exact copy of a template puts all
votes on one diagonal, and each inserted or deleted word shifts them by one, so adjacent diagonals
are merged into bands. A band with enough votes is verified by computing the word-level edit
distance from a hit on its top diagonal to both ends of the template.

Voting shuffles only the hits. Verification rereads the texts, which are shuffled only if the bands
are too large to broadcast.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    max_by,
    replace,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stillshelf.llm.columns import document_key, sanitize_text, extract_words
from stillshelf.llm.license_templates import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from stillshelf.llm.word_distance import prefix_edit_distance
from stillshelf.operators.joins import broadcast_if_small, join_lookup, measure_bytes
from stillshelf.sources.scratch import materialize
from stillshelf.sources.tables import create_small_df

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NGRAM_SIZE = 3
# Worst case: a one-letter word plus its trailing space (2 bytes) takes 16 bytes in an array.
_SIZE_EXPANSION_FACTOR = 8


def _words(text: Column) -> Column:
    # The Kelvin sign is the only character outside A-Z that lowercases to a plain ASCII letter.
    return extract_words(
        lower(replace(text, lit("\u212a"), lit("\ufffd"))), _WORD_PATTERN
    )


def _lookahead_words(count: int) -> list[Column]:
    """Return ``count`` words starting at ``position``, with null for out-of-bounds indices."""
    return [get("words", col("position") + n) for n in range(count)]


def _phrase_starts_at_position(phrase: Sequence[str]) -> Column:
    return reduce(
        operator.and_, map(operator.eq, _lookahead_words(len(phrase)), phrase)
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    return create_small_df(
        spark, rows, "template int, label string, marks string, text string"
    ).select(
        "template",
        "label",
        _words(col("marks")).alias("marks"),
        _words(col("text")).alias("words"),
    )


def _scan_for_hits(
    docs: DataFrame, templates: DataFrame, phrases: Mapping[str, str]
) -> DataFrame:
    """Return a row per template hit or phrase match, plus one per document at position -1."""
    n_words = size("words")
    position = col("position")
    ngram_hash = xxhash64(*_lookahead_words(_NGRAM_SIZE)).alias("gram")
    template_ngrams = (
        templates.filter(n_words >= _NGRAM_SIZE)
        .withColumn("position", explode(sequence(lit(0), n_words - _NGRAM_SIZE)))
        .select(
            ngram_hash,
            "template",
            position.alias("template_position"),
            n_words.alias("length"),
        )
    )
    conditions = {
        phrase: _phrase_starts_at_position(phrase.split()) for phrase in phrases
    }
    matches = [
        when(cond, lit([phrase, phrases[phrase]]))
        for phrase, cond in conditions.items()
    ]
    is_phrase_or_sentinel = reduce(operator.or_, conditions.values(), position < 0)
    doc_ngrams = (
        docs.select(document_key().alias("key"), _words(sanitize_text()).alias("words"))
        .withColumn("position", explode(sequence(lit(-1), n_words - 1)))
        .select(
            "key",
            n_words.cast("bigint").alias("n_words"),
            position.cast("bigint"),
            when(
                is_phrase_or_sentinel, array(*matches).cast("array<array<string>>")
            ).alias("phrases"),
            ngram_hash,
        )
    )
    return (
        join_lookup(
            doc_ngrams, template_ngrams, ["gram"], measure_bytes(template_ngrams)
        )
        .filter(isnotnull("phrases") | isnotnull("template"))
        .withColumn("diagonal", position - col("template_position"))
        .drop("gram", "template_position")
    )


def _aggregate_phrase_positions(hits: DataFrame) -> DataFrame:
    return (
        hits.select(
            "key", "position", explode(array_compact("phrases")).alias("phrase")
        )
        .distinct()
        .groupBy("key")
        .agg(
            F.count("*").alias("n_phrases"),
            F.min("position").alias("first_phrase"),
            F.max("position").alias("last_phrase"),
            collect_set(col("phrase")[1]).alias("phrase_labels"),
        )
    )


def _find_candidate_bands(hits: DataFrame, min_similarity: float) -> DataFrame:
    """Return each diagonal that has the most votes in its band, if the band has enough votes.

    A band covers the diagonals within the edit budget. ``anchor`` is the median hit's position.
    """
    length = col("length")
    diagonal = col("diagonal")
    votes = size("hits")
    budget = floor(F.round(length * (1 - min_similarity), 6)).cast("int")
    # Window frame bounds must be constant, so scale the diagonals by each template's edit budget.
    scaled_diagonal = diagonal / (budget + 0.5)
    band_window = (
        Window.partitionBy("key", "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    rank_key = struct(votes, -diagonal)
    return (
        hits.filter(isnotnull("template"))
        .groupBy("key", "template", length, diagonal)
        .agg(sort_array(collect_set("position")).alias("hits"))
        .withColumns(
            {
                "votes": F.sum(votes).over(band_window),
                "leader": F.max(rank_key).over(band_window),
            }
        )
        # Each edit removes at most three trigram votes.
        .filter(col("votes") >= length - (_NGRAM_SIZE - 1) - _NGRAM_SIZE * budget)
        .filter(rank_key == col("leader"))
        .select(
            "key",
            "template",
            length,
            budget.alias("budget"),
            diagonal.cast("int"),
            get("hits", shiftright(votes, 1)).cast("int").alias("anchor"),
        )
    )


def _with_context_words(docs: DataFrame, bands: DataFrame) -> DataFrame:
    """Add the words each band's span may cover, ``ahead`` of and ``behind`` its anchor."""
    anchor = col("anchor")
    diagonal = col("diagonal")
    budget = col("budget")
    start = greatest(diagonal - budget, lit(0))
    end = diagonal + col("length") + budget
    band_list = collect_list(struct(*bands.drop("key").columns)).alias("bands")
    bands_by_doc = broadcast_if_small(
        bands.groupBy("key").agg(band_list), 2 * measure_bytes(bands)
    )
    return (
        docs.select(document_key().alias("key"), sanitize_text().alias("text"))
        .join(bands_by_doc, "key")
        .select("key", _words(col("text")).alias("words"), "bands")
        .select("key", "words", inline("bands"))
        .select(
            *bands.columns,
            reverse(F.slice("words", start + 1, anchor - start)).alias("behind"),
            F.slice("words", anchor + 1, end - anchor).alias("ahead"),
        )
    )


def _verify_spans(bands: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the best-matching span around each anchor.

    The span must be within the edit budget and contain the template's required words (``marks``).
    """
    length = col("length")
    anchor = col("anchor")
    budget = col("budget")
    template_offset = anchor - col("diagonal")
    alignments = struct(
        prefix_edit_distance(col("head"), col("behind"), budget).alias("back"),
        prefix_edit_distance(col("tail"), col("ahead"), budget).alias("forth"),
    )
    n_backward = col("back.words")
    n_forward = col("forth.words")
    edits = col("back.edits") + col("forth.edits")
    span_words = concat(
        F.slice("behind", 1, n_backward), F.slice("ahead", 1, n_forward)
    )
    return (
        bands.join(templates, "template")
        .withColumn("head", reverse(F.slice("words", 1, template_offset)))
        .withColumn("tail", F.slice("words", template_offset + 1, length))
        .select("*", inline(array(alignments)))
        .filter((edits <= budget) & (size(array_except("marks", span_words)) == 0))
        .select(
            "key",
            "label",
            (anchor - n_backward).cast("bigint").alias("start"),
            (anchor + n_forward).cast("bigint").alias("end"),
            ((length - edits) / length).alias("similarity"),
            (length - _NGRAM_SIZE * edits).alias("strength"),
        )
        .distinct()
    )


def _select_best_spans(verified_spans: DataFrame) -> DataFrame:
    """Keep the highest-``strength`` span from each group of overlapping spans in a document."""
    doc_window = Window.partitionBy("key").orderBy(
        "start", "end", "label", "strength", "similarity"
    )
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("start", "end", "label", "similarity")
    return (
        verified_spans.withColumn("opens", col("start") >= prev_max_end)
        .withColumn("place", count_if("opens").over(doc_window))
        .groupBy("key", "place")
        .agg(max_by(span, struct("strength", "similarity", span)).alias("span"))
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the verified ``spans`` and summary columns for each row.

    Words are lowercased runs of letters, digits and non-ASCII characters, indexed from 0. Each span
    has a ``start``, an exclusive ``end``, a ``label`` and a ``similarity``; ``score`` is the highest
    similarity. When spans overlap, the strongest match is kept, with ties going to the last by
    position and label. Similarity is ``1 - word edits / template length``. There is no limit on
    template length or count, but a match requires three consecutive template words.

    ``phrases`` must be lowercase and are matched exactly. They produce ``n_phrases``, the start
    positions ``first_phrase`` and ``last_phrase``, and ``phrase_labels``; ``labels`` also includes
    the span labels. A text with no matches, including a null text, gets zeros, null positions and
    empty arrays. Duplicate rows and rows with a null id each get their own result. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    templates_df = _build_template_table(docs.sparkSession, templates)
    hits = materialize(_scan_for_hits(docs, templates_df, phrases))
    bands = _with_context_words(
        docs, materialize(_find_candidate_bands(hits, min_similarity))
    )
    estimated_bytes = _SIZE_EXPANSION_FACTOR * sum(
        len(" ".join(template).encode()) for template in templates
    )
    verified_spans = _verify_spans(
        bands, broadcast_if_small(templates_df, estimated_bytes)
    )
    spans = coalesce("spans", array())
    phrase_labels = coalesce("phrase_labels", array())
    return (
        hits.filter(col("position") < 0)
        .join(_aggregate_phrase_positions(hits), "key", "left")
        .join(_select_best_spans(verified_spans), "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            coalesce("n_phrases", lit(0)).alias("n_phrases"),
            "first_phrase",
            "last_phrase",
            sort_array(phrase_labels).alias("phrase_labels"),
            sort_array(array_union(phrase_labels, spans["label"])).alias("labels"),
            coalesce(array_max(spans["similarity"]), lit(0.0)).alias("score"),
            spans.alias("spans"),
        )
    )
