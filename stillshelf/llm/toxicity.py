"""Score documents for toxicity with a weighted lexicon, and train one from labelled documents."""

import logging
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    col,
    concat,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from stillshelf.llm.batches import with_small_arrow_batches
from stillshelf.llm.columns import (
    evaluate_once,
    sanitize_text,
    with_struct_fields,
    extract_words,
)
from stillshelf.llm.lexicon import (
    DEFAULT_LEXICON,
    Lexicon,
    LexiconMatcher,
    normalize_words,
    length_factor,
    term_to_pattern,
)
from stillshelf.llm.ragged import Ragged
from stillshelf.operators.dedup import first_per_key
from stillshelf.operators.joins import broadcast_if_small
from stillshelf.sources.scratch import materialize, scratch_scope

_log = logging.getLogger(__name__)

_STEM_LENGTHS = (4, 5, 6)
# Candidate term thresholds: the number and fraction of the term's documents that are toxic.
_MIN_SUPPORT = 3
_MIN_PRECISION = 0.6
# L1 prunes uninformative terms; L2 keeps weights close to their initial values.
_L1_PENALTY = 0.05
_L2_PENALTY = 0.02
_NUM_ITERATIONS = 40


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def score_toxicity(docs: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the sorted, distinct ``terms`` that matched.

    The score depends only on the text. A text without hits, including a null or empty one, is
    scored from the bias alone. Rows are scored independently, so there is no shuffle and duplicates
    are preserved. Texts are never truncated, and empty input gives empty output. Existing ``score``
    and ``terms`` columns are overwritten; all other columns pass through.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    @arrow_udf("score double, terms array<string>")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(terms, lexicon.exceptions)
        for texts in batches:
            matches = [matcher.find(text.as_py()) for text in texts]
            raw_scores = [
                sum(weights[i] for i in hits) * length_factor(n) for hits, n in matches
            ]
            matched_terms = [sorted({terms[i] for i in hits}) for hits, _ in matches]
            scores = pa.array(_sigmoid(np.array(raw_scores) + lexicon.bias))
            fields = [scores, pa.array(matched_terms, pa.list_(pa.string()))]
            yield pa.StructArray.from_arrays(fields, ["score", "terms"])

    return with_struct_fields(
        with_small_arrow_batches(docs), toxicity_udf(sanitize_text())
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each normalized word, per batch and label."""
    schema = pa.schema(
        {"word": pa.string(), "toxic": pa.bool_(), "documents": pa.int64()}
    )
    for batch in batches:
        counts_by_label = {False: Counter(), True: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            counts_by_label[toxic].update(set(normalize_words(text.as_py())))
        for toxic, counts in counts_by_label.items():
            yield pa.record_batch(
                [list(counts), [toxic] * len(counts), list(counts.values())], schema
            )


def _min_shingle_hash(words: Column) -> Column:
    """Return the MinHash of the 5-word shingles, which near-duplicates usually share."""
    return array_min(
        transform(words, lambda _, i: xxhash64(*(get(words, i + n) for n in range(5))))
    )


def _select_candidate_terms(examples: DataFrame, max_terms: int | None) -> list[str]:
    """Return words and stems that occur mostly in toxic documents, ranked by support * precision.

    Toxic near-duplicates are counted once; otherwise every word of a heavily duplicated document
    would look toxic. A stem needs toxic words that diverge right after it, so that a single word
    cannot make its own prefix a candidate.
    """
    is_toxic = col("toxic")
    word = col("word")
    doc_count = col("documents")
    minhash = evaluate_once(extract_words(col("text")), _min_shingle_hash)
    toxic_df = examples.filter(is_toxic).withColumn("family", minhash)
    toxic_df = first_per_key(toxic_df, ["family"], [col("draw")]).drop("family")

    def stem_term(length: int) -> Column:
        term = when(F.length(word) >= length, concat(word.substr(1, length), lit("*")))
        # The longest stem also covers longer ones, so its words may diverge anywhere after it.
        prefix = word if length == max(_STEM_LENGTHS) else word.substr(1, length + 1)
        return struct(term.alias("term"), F.hash(prefix).alias("next"))

    word_term = struct(word.alias("term"), lit(0).alias("next"))
    toxic_next = when(is_toxic, col("next"))
    support = col("support")
    precision = col("support") / doc_count
    candidates = (
        examples.filter(~is_toxic)
        .unionByName(toxic_df)
        .mapInArrow(_count_words, "word string, toxic boolean, documents bigint")
        .select(
            is_toxic,
            doc_count,
            inline(array(word_term, *map(stem_term, _STEM_LENGTHS))),
        )
        .filter(isnotnull("term"))
        .groupBy("term")
        .agg(
            F.sum(doc_count * is_toxic.cast("int")).alias("support"),
            F.sum(doc_count).alias("documents"),
            (F.min(toxic_next) < F.max(toxic_next)).alias("branches"),
        )
        .filter(col("branches") | ~col("term").endswith("*"))
        .filter((support >= _MIN_SUPPORT) & (precision >= _MIN_PRECISION))
        .select((-support * precision).alias("standing"), "term")
    )
    if max_terms is None:
        return [term for _, term in sorted(candidates.collect())]
    top_rows = candidates.orderBy(*candidates.columns).take(max_terms + 1)
    if len(top_rows) > max_terms:
        _log.warning(
            "more than max_terms=%d terms qualify; the others are left out", max_terms
        )
    return [term for _, term in top_rows[:max_terms]]


def _build_hit_table(
    examples: DataFrame, matcher: LexiconMatcher, max_examples: int
) -> pa.Table:
    """Collect the lexicon hits of the first ``max_examples`` examples, ordered by ``draw``.

    Each row has the ``toxic`` label, the matched ``terms`` and their length-normalized ``counts``.
    """
    field_types = {"terms": pa.list_(pa.int32()), "counts": pa.list_(pa.float32())}

    @arrow_udf("terms array<int>, counts array<float>")
    def count_hits(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            hits, n_words = matcher.find(text.as_py())
            counts = Counter(hits)
            rows.append(
                (list(counts), [n * length_factor(n_words) for n in counts.values()])
            )
        return pa.array(rows, pa.struct(field_types))

    hits_df = with_struct_fields(examples, count_hits("text")).drop("text")
    return hits_df.orderBy("draw").limit(max_examples).toArrow()


def _fit_weights(hits: pa.Table, initial_weights: np.ndarray) -> np.ndarray:
    """Fit a regularized logistic regression by coordinate descent.

    The last element of ``initial_weights`` is the bias. Term weights are constrained to be
    non-negative, so that no word can be added to a text to mask its toxicity.
    """
    labels = hits["toxic"].to_numpy()
    bias_idx = len(initial_weights) - 1
    terms = Ragged.from_arrow(hits["terms"])
    col_idx = np.append(terms.values, np.full(len(labels), bias_idx))
    row_idx = np.append(terms.owners(), np.arange(len(labels)))
    data = np.append(Ragged.from_arrow(hits["counts"]).values, np.ones(len(labels)))
    term_entries = Ragged(
        np.argsort(col_idx, kind="stable"),
        np.bincount(col_idx, minlength=len(initial_weights)),
    )

    weights = initial_weights.copy()
    log_odds = np.bincount(row_idx, weights[col_idx] * data, len(labels))
    for _ in range(_NUM_ITERATIONS):
        for term in np.flatnonzero(term_entries.lengths):
            rows = row_idx[term_entries.row(term)]
            values = data[term_entries.row(term)]
            probs = _sigmoid(log_odds[rows])
            gradient = values @ (probs - labels[rows]) + _L2_PENALTY * (
                weights[term] - initial_weights[term]
            )
            gradient += _L1_PENALTY if initial_weights[term] == 0 else 0
            hessian = values**2 @ (probs * (1 - probs)) + _L2_PENALTY
            min_step = -1 if term == bias_idx else -min(weights[term], 1)
            step = min(max(-gradient / hessian, min_step), 1)
            weights[term] += step
            log_odds[rows] += step * values
    return weights


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = DEFAULT_LEXICON,
    max_terms: int | None = None,
    max_examples: int = 100_000,
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` using the ``toxic`` column (1 or 0) of ``labels``.

    Words and stems are counted over all labelled documents, and those that occur mostly in toxic
    ones become candidates. A warning is logged if ``max_terms`` truncates the candidates. Weights
    are fitted on a deterministic sample of up to ``max_examples`` documents, of which only the hits
    are collected to the driver. Null ids and labels are ignored, and an id with both labels counts
    as toxic. Returns ``base_lexicon`` if there are no labelled documents.
    """
    with scratch_scope():
        doc_labels = labels.select(
            "doc_id", (col("toxic") == 1).alias("toxic")
        ).dropna()
        doc_labels = materialize(
            doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        examples = (
            with_small_arrow_batches(docs)
            .select("doc_id", sanitize_text().alias("text"))
            .join(broadcast_if_small(doc_labels), "doc_id")
            .select("text", "toxic", xxhash64("doc_id", "text").alias("draw"))
        )
        known_patterns = set(map(term_to_pattern, base_lexicon.weights))
        new_terms = [
            t
            for t in _select_candidate_terms(examples, max_terms)
            if term_to_pattern(t) not in known_patterns
        ]
        terms = {**base_lexicon.weights, **dict.fromkeys(new_terms, 0.0)}
        sample = examples.filter(
            pmod("draw", lit(doc_labels.count() or 1)) < max_examples
        )
        hits = _build_hit_table(
            sample, LexiconMatcher(terms, base_lexicon.exceptions), max_examples
        )
    if not len(hits):
        return base_lexicon
    *weights, bias = _fit_weights(
        hits, np.array([*terms.values(), base_lexicon.bias], float)
    ).tolist()
    positive_weights = {
        term: weight for term, weight in zip(terms, weights) if weight > 0
    }
    return Lexicon(positive_weights, base_lexicon.exceptions, bias)
