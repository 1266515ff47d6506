"""Substring matching between a table of phrases and a table of texts, using only equi-joins.

A text that contains a phrase contains all of its character n-grams. Each phrase is therefore joined
only to the texts that contain its rarest n-gram, and those few candidates are verified in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    contains,
    explode,
    isnotnull,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stillshelf.operators.joins import join_lookup, measure_bytes
from stillshelf.sources.scratch import materialize

# Each phrase uses the first of these n-gram lengths that does not exceed its own length.
_NGRAM_LENGTHS = (64, 16, 8, 4, 2, 1, 0)


def _ngram_length(phrase: Column) -> Column:
    return coalesce(
        *(when(F.length(phrase) >= length, length) for length in _NGRAM_LENGTHS)
    )


def _ngram_hashes(text: Column, length: int) -> Column:
    """Return the distinct hashes of all n-grams of ``length`` characters, extracted in one pass."""
    ngrams = (
        regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."))
        if length
        else lit([""])
    )
    return array_distinct(transform(ngrams, lambda ngram: xxhash64(ngram)))


def _rarest_ngrams(
    phrases: DataFrame, text_ngrams: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the ``gram`` with the lowest document frequency for each ``phrase``.

    Phrases with an n-gram that occurs in no text are dropped.
    """
    phrase = col("phrase")
    hashes = (
        when(_ngram_length(phrase) == length, _ngram_hashes(phrase, length))
        for length in lengths
    )
    phrase_ngrams = phrases.select(phrase, explode(coalesce(*hashes)).alias("gram"))
    doc_freqs = materialize(text_ngrams.groupBy("gram").count())
    ngram_freqs = join_lookup(
        phrase_ngrams, doc_freqs, ["gram"], measure_bytes(doc_freqs)
    )
    sort_key = struct(zeroifnull("count").alias("texts"), "gram")
    rarest = ngram_freqs.groupBy(phrase).agg(F.min(sort_key).alias("rarest"))
    return rarest.filter(col("rarest.texts") > 0).select("rarest.gram", phrase)


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one (``text_id``, ``phrase``) row for each phrase that a text contains.

    ``texts`` has a unique ``text_id`` and a ``text``; ``phrases`` has a unique ``phrase``. Both must
    be materialized and free of nulls, and may be of any size. Matching is literal and
    case-sensitive, and the empty phrase matches every text.
    """
    length_rows = phrases.select(_ngram_length(col("phrase"))).distinct().collect()
    lengths = sorted(row[0] for row in length_rows) or [0]
    all_ngrams = array_distinct(
        concat(*(_ngram_hashes(col("text"), n) for n in lengths))
    )
    text_ngrams = materialize(
        texts.select("text_id", explode(all_ngrams).alias("gram"))
    )
    signatures = materialize(_rarest_ngrams(phrases, text_ngrams, lengths))
    joined_df = join_lookup(
        text_ngrams, signatures, ["gram"], measure_bytes(signatures)
    )
    candidates = joined_df.filter(isnotnull("phrase"))
    texts = texts.select("text_id", "text")
    candidate_texts = join_lookup(
        materialize(candidates), texts, ["text_id"], measure_bytes(texts)
    )
    return candidate_texts.filter(contains("text", "phrase")).select(
        "text_id", "phrase"
    )
