import math
import random
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from stillshelf.llm.quality import (
    max_allowed_rejections,
    calibrate_cutoffs,
    apply_quality_cutoffs,
)
from stillshelf.llm.queries import quality_verdicts
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_texts,
    to_multiset,
    make_random_text,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + i
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_edge_case_counts_match_reference_and_no_cutoff_applies_without_labels(
    documents, table
):
    passage = make_random_text(1, 9)
    texts = make_edge_case_texts() + [
        (20, "a " * 8),
        (21, "a " * 9),
        (22, f"{passage} {make_random_text(2, 42)} {passage}"),
        (23, f"{passage} {make_random_text(2, 41)} {passage}"),
        (24, "x\n \nx\n \nx \n#<a>|"),
    ]
    result_df = apply_quality_cutoffs(
        documents(texts), table(LABELS_SCHEMA, [(None, 1), (5, None), (5, 1), (5, 0)])
    )
    expected = [(doc_id, *reference_quality_counts(text)) for doc_id, text in texts]
    assert to_multiset(result_df, "doc_id", *COUNT_COLUMNS) == Counter(expected)
    assert set(to_multiset(result_df, "base_failed", "kept", "cutoff")) == {
        (1, 0, None),
        (0, 1, None),
    }


def test_empty_input_returns_no_rows(documents, table):
    assert (
        apply_quality_cutoffs(documents([]), table(LABELS_SCHEMA, [])).collect() == []
    )


def test_max_allowed_rejections_matches_exact_binomial_test(table):
    def reference_max_rejections(n: int) -> int:
        total = 0
        for k in range(n + 1):
            total += math.comb(n, k) * 19 ** (n - k)
            if total * 100 > 20**n:
                return k - 1

    trials = [0, 1, 89, 90, 130, 500, 16_000]
    max_rejections = max_allowed_rejections(col("n"), risk=0.05, error=0.01)
    actual = (
        table("n bigint", [(n,) for n in trials]).select("n", max_rejections).collect()
    )
    assert dict(actual) == {n: reference_max_rejections(n) for n in trials}
    assert dict(actual)[89] == -1 and dict(actual)[90] == 0


def test_every_stratum_respects_risk_limit_even_if_stricter_cutoff_filters_better(
    table,
):
    # Good documents have severity uniform on [0, 5], so each cutoff's true risk is known.
    rng, rows, labels = random.Random(3), [], []
    for n in range(40 * 800):
        is_good = n // 40 % 2
        severity = rng.uniform(0, 5) if is_good else rng.uniform(3, 5)
        rows.append((n, f"stratum {n % 40}", n, severity, False))
        labels.append((n, is_good))
    schema = "doc_id bigint, stratum string, digest bigint, severity double, base_failed boolean"
    cutoffs = calibrate_cutoffs(
        table(schema, rows), table(LABELS_SCHEMA, labels), risk=0.1
    ).collect()
    risks = [1 - Fraction(row.cutoff_level, 100) for row in cutoffs]
    assert len(risks) == 40 and 0.01 < min(risks) and max(risks) <= 0.1


def test_cutoffs_are_calibrated_per_stratum(table):
    def make_text(seed: int, n_symbols: int) -> str:
        return f"{make_random_text(seed, 40)} {'#' * n_symbols}"

    rows, labels = [], []
    for lang, n_good, base_symbols in [
        ("prose", 150, 1),
        (None, 150, 14),
        ("rare", 20, 1),
    ]:
        for n in range(n_good + 10):
            rows.append(
                (
                    len(rows),
                    make_text(n, base_symbols if n < n_good else base_symbols + 12),
                    lang,
                    None,
                    None,
                )
            )
            labels.append((len(labels), int(n < n_good)))
        rows.append((-len(rows), make_text(999, 14), lang, None, None))
        labels.append((None, None))
    result_df = apply_quality_cutoffs(
        table(DOCUMENTS_SCHEMA, rows), table(LABELS_SCHEMA, labels)
    ).filter("doc_id < 0")
    actual = {
        row.stratum: (row.kept, row.cutoff is None) for row in result_df.collect()
    }
    assert actual == {
        "prose": (False, False),
        None: (True, False),
        "rare": (True, True),
    }


def test_duplicate_labelled_texts_count_as_one_trial(documents, table):
    docs_df = documents([(n, make_random_text(0, 40)) for n in range(300)])
    result_df = apply_quality_cutoffs(
        docs_df, table(LABELS_SCHEMA, [(n, 1) for n in range(300)])
    )
    assert set(to_multiset(result_df, "cutoff", "kept")) == {(None, True)}


def test_invalid_risk_raises_value_error(documents, table):
    with pytest.raises(ValueError, match="risk"):
        apply_quality_cutoffs(documents([]), table(LABELS_SCHEMA, []), risk=0)


def test_sample_corpus_drops_low_quality_and_keeps_good_documents(spark, small_data):
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, small_data).collect()
    }
    for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        assert tuple(
            rows_by_id[row["doc_id"]][name] for name in COUNT_COLUMNS
        ) == reference_quality_counts(row["text"])
    confusion_matrix = Counter(
        (row["quality"], rows_by_id[row["doc_id"]].kept)
        for row in pq.read_table(f"{small_data}/labels.parquet").to_pylist()
        if not rows_by_id[row["doc_id"]].base_failed
        and rows_by_id[row["doc_id"]].cutoff
    )
    assert (
        confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )
