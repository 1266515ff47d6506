"""Rule-based quality filtering, calibrated per stratum to bound the false rejection rate.

Each rule is a ratio with a conventional limit, and a document's severity is its maximum ratio
relative to the limit. The rules are fixed in advance, so the labelled documents are a true holdout
for testing each cutoff on a fixed grid. A cutoff is certified if an exact binomial test rules out
a false rejection rate above the risk level. The error budget is split evenly across strata
(Bonferroni correction). No correction is needed along the grid: rejections are monotonic in
strictness, so fixed-sequence testing applies. Everything here runs as DataFrame expressions.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stillshelf.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    sanitize_text,
    extract_words,
)
from stillshelf.operators.joins import broadcast_if_small, join_null_safe
from stillshelf.sources.scratch import materialize

QualityRules = Mapping[str, tuple[str, str, float]]

# Rule name -> (numerator column, denominator column, conventional limit for the ratio).
QUALITY_RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.3),
    "repeated_passages": ("n_repeat_words", "n_words", 0.3),
    "stutter": ("n_stutters", "n_words", 0.2),
    "capitals": ("n_capitals", "word_chars", 0.3),
    "non_letters": ("n_non_letters", "word_chars", 0.4),
    "long_words": ("word_chars", "n_words", 10.0),
}
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
_PASSAGE_WORDS = 8
# The cutoff grid runs in steps of 1/20 of the conventional limit, up to 10 times the limit.
_LEVELS_PER_LIMIT = 20
_TOP_LEVEL = 200


def _count_repeated_passage_words(hashes: Column) -> Column:
    """Count the words covered by n-grams whose hash occurs more than once."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            before = get(ngrams, i - 1)
            after = get(ngrams, i + 1)
            return (ngram["hash"] == before["hash"]) | (ngram["hash"] == after["hash"])

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def merge_span(acc: Column, start: Column) -> Column:
        end = start + _PASSAGE_WORDS
        n_words = acc["words"] + end - greatest(start, acc["end"])
        return struct(n_words.alias("words"), end.alias("end"))

    indexed_hashes = transform(
        hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
    )
    initial = struct(lit(0).alias("words"), lit(0).alias("end"))
    coverage = aggregate(
        evaluate_once(sort_array(indexed_hashes), find_duplicate_starts),
        initial,
        merge_span,
    )
    return when(_count_duplicates(hashes) == 0, 0).otherwise(coverage["words"])


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _counts(text: Column, words: Column, lines: Column) -> Column:
    ngram_hashes = transform(
        sequence(lit(0), size(words) - _PASSAGE_WORDS),
        lambda start: xxhash64(*(get(words, start + i) for i in range(_PASSAGE_WORDS))),
    )
    n_repeat_words = when(
        size(words) > _PASSAGE_WORDS,
        evaluate_once(ngram_hashes, _count_repeated_passage_words),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_lines": size(lines),
        "n_dup_lines": _count_duplicates(lines),
        "n_repeat_words": n_repeat_words.otherwise(0),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def measure_quality(
    docs: DataFrame, stratum: str, rules: QualityRules = QUALITY_RULES
) -> DataFrame:
    """Compute each row's rule counts, ``base_failed``, ``severity`` and ``worst_rule``.

    A document fails the base check if it has fewer than 20 words, or if over 30% of its words are
    in repeated 8-grams. A ratio of 0/0 is treated as 0. Ties for the worst rule go to the name that
    sorts last.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = struct(extract_words(text).alias("words"), lines.alias("lines"))
    counts = evaluate_once(
        parts, lambda part: _counts(text, part["words"], part["lines"])
    )
    severities = [
        struct(
            (col(numerator) / greatest(denominator, lit(1)) / limit).alias("severity"),
            lit(name).alias("rule"),
        )
        for name, (numerator, denominator, limit) in rules.items()
    ]
    worst = array_max(array(*severities))
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        docs.select(
            "doc_id", col(stratum).alias("stratum"), sanitize_text().alias("text")
        )
        .select(
            "doc_id", "stratum", xxhash64(text).alias("digest"), inline(array(counts))
        )
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumns({"severity": worst["severity"], "worst_rule": worst["rule"]})
    )


def max_allowed_rejections(trials: Column, risk: float, error: float) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= ``error``, or -1 if none exists.

    The terms are summed in log space because the first one underflows a double on a large holdout.
    ``error`` is below 0.5, so k is below the mean.
    """

    def make_state(log_pmf: Column, log_cdf: Column, allowed: Column) -> Column:
        return struct(
            log_pmf.alias("term"), log_cdf.alias("total"), allowed.alias("allowed")
        )

    def update_state(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + log((trials - k) / (k + 1) * (risk / (1 - risk)))
        log_cdf = greatest(log_pmf, acc["total"]) + log1p(
            exp(-F.abs(log_pmf - acc["total"]))
        )
        return make_state(
            log_pmf,
            log_cdf,
            acc["allowed"] + (acc["total"] <= math.log(error)).cast("int"),
        )

    log_pmf_zero = trials * math.log1p(-risk)
    k_values = sequence(lit(0).cast("bigint"), floor(trials * risk))
    return aggregate(
        k_values, make_state(log_pmf_zero, log_pmf_zero, lit(-1)), update_state
    )["allowed"]


def _severity_level() -> Column:
    """Return the lowest cutoff level on the grid at which a row is kept."""
    return least(ceil(col("severity") * _LEVELS_PER_LIMIT), lit(_TOP_LEVEL + 1))


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05
) -> DataFrame:
    """Return the severity ``cutoff`` and its holdout counts for each stratum with enough labels.

    With probability ``1 - error``, no stratum's cutoff rejects more than ``risk`` of the good
    documents that pass the base check. This holds for all certified cutoffs simultaneously, so the
    one with the fewest holdout misclassifications is selected, taking the median on a tie. Texts
    are deduplicated, null labels are ignored, and a text with conflicting labels counts as good.
    """
    if not (0 < risk < 1 and 0 < error < 0.5):
        raise ValueError(
            "the risk lies between 0 and 1, and the error between 0 and 0.5"
        )
    is_good = col("good")
    holdout = materialize(
        metrics.filter(~col("base_failed"))
        .join(
            labels.select("doc_id", (col("quality") == 1).alias("good")).dropna(),
            "doc_id",
        )
        .groupBy("stratum", "digest", _severity_level().alias("level"))
        .agg(F.max(is_good).alias("good"))
        .groupBy("stratum", "level")
        .agg(count_if(is_good).alias("n_good"), count_if(~is_good).alias("n_bad"))
    )
    n_strata = max(holdout.select("stratum").distinct().count(), 1)

    is_rejected = (col("level") > col("cutoff_level")).cast("int")
    loss = col("good_rejected") - col("bad_rejected")
    max_rejections = max_allowed_rejections(col("n_good"), risk, error / n_strata)
    stratum_window = Window.partitionBy("stratum")
    row_number = F.row_number().over(stratum_window.orderBy("cutoff_level"))
    return (
        holdout.withColumn("cutoff_level", explode(sequence(lit(1), lit(_TOP_LEVEL))))
        .groupBy("stratum", "cutoff_level")
        .agg(
            F.sum("n_good").alias("n_good"),
            F.sum("n_bad").alias("n_bad"),
            F.sum(col("n_good") * is_rejected).alias("good_rejected"),
            F.sum(col("n_bad") * is_rejected).alias("bad_rejected"),
        )
        # The rejection limit is constant within a stratum, so compute it only for the first cutoff.
        .withColumn(
            "allowed",
            F.max(when(col("cutoff_level") == 1, max_rejections)).over(stratum_window),
        )
        .filter(col("good_rejected") <= col("allowed"))
        .withColumn("is_best", loss == F.min(loss).over(stratum_window))
        .filter("is_best")
        .withColumn(
            "is_best", row_number == floor(F.count("*").over(stratum_window) / 2) + 1
        )
        .filter("is_best")
        .drop("is_best")
        .withColumn("cutoff", col("cutoff_level") / _LEVELS_PER_LIMIT)
    )


def apply_quality_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    error: float = 0.05,
    rules: QualityRules = QUALITY_RULES,
) -> DataFrame:
    """Return the ``measure_quality`` rows with their stratum's ``cutoff`` and a ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality``, where 1 means good. Null is treated as its own
    stratum. A stratum with too few good labels gets a null cutoff and keeps every document that
    passes the base check, which empty texts fail. The cutoff is inclusive. Duplicate rows and rows
    with a null id are each evaluated. Texts are read once and never truncated or shuffled. Other
    columns are ignored, and empty input produces empty output.
    """
    metrics = materialize(measure_quality(docs, stratum, rules))
    cutoffs = calibrate_cutoffs(metrics, labels, risk, error)
    cutoffs = materialize(cutoffs.select("stratum", "cutoff", "cutoff_level"))
    is_within_cutoff = coalesce(_severity_level() <= col("cutoff_level"), lit(True))
    return (
        join_null_safe(metrics, broadcast_if_small(cutoffs), ["stratum"], "left")
        .withColumn("kept", ~col("base_failed") & is_within_cutoff)
        .drop("digest", "cutoff_level")
    )
