import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stillshelf.llm.license_templates import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from stillshelf.llm.licenses import scan_licenses
from stillshelf.llm.queries import license_scan
from stillshelf.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import ascii_lower, make_edge_case_texts, make_random_text

PERMISSION_GRANT_TEXT = next(
    t.text for t in LICENSE_TEMPLATES if t.text.startswith("Permission is hereby")
)
# Synthetic license notices, some deliberately corrupted, mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
    "cc by-nc-sa": ["cc-by", "cc-by-nc-sa"],
    "Licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
    "under the GNU Lesser General Public License, version 3": ["gpl", "lgpl"],
    "SPDX-License-Identifier: Apache-2.0\nALL RIGHTS\nRESERVED": [
        "apache-2.0",
        "reserved",
    ],
    "Licensed under the Acme License, Version 2.0": [],
    "They sat under the tree at MIT, without a license.": [],
    PERMISSION_GRANT_TEXT.replace("any person", "any one natural person").replace(
        "associated ", ""
    ): ["mit"],
    " ".join(
        PERMISSION_GRANT_TEXT.split()[15:] + PERMISSION_GRANT_TEXT.split()[:15]
    ): [],
    PERMISSION_GRANT_TEXT[:90]: [],
}


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_similarity(template: list[str], words: list[str]) -> float:
    """Return the edit similarity of the best-matching span of ``words``, or 0 if below 0.8."""
    costs = [0] * (len(words) + 1)
    for i, template_word in enumerate(template, start=1):
        prev_costs, costs = costs, [i]
        for j, word in enumerate(words):
            costs.append(
                min(
                    prev_costs[j] + (word != template_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return 1 - min(costs) / len(template) if 5 * min(costs) <= len(template) else 0


def reference_phrase_stats(text: str | None) -> tuple:
    words = reference_tokenize(text)
    matches = [
        (n, label)
        for phrase, label in LICENSE_PHRASES.items()
        for n in range(len(words))
        if words[n : n + len(phrase.split())] == phrase.split()
    ]
    starts = [n for n, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_labels_notices_and_ignores_near_misses(documents):
    texts = [
        (n, f"{make_random_text(n, 30)} {notice} {make_random_text(n, 9)}")
        for n, notice in enumerate(NOTICES)
    ]
    rows = sorted(scan_licenses(documents(texts)).collect())
    assert {notice: row.labels for notice, row in zip(NOTICES, rows)} == NOTICES
    assert all((row.score >= 0.8) if row.labels else (row.score == 0) for row in rows)


def test_every_template_matches_its_own_text(documents):
    rows = sorted(
        scan_licenses(documents(enumerate(t.text for t in LICENSE_TEMPLATES))).collect()
    )
    for row, template in zip(rows, LICENSE_TEMPLATES):
        assert list(map(tuple, row.spans)) == [(0, row.n_words, template.label, 1.0)]


def test_edits_lower_span_similarity_and_copies_get_separate_spans(documents):
    words = make_random_text(1, 50).split()
    edited = [*words[:10], "one", "two", *words[10:20], "x", *words[21:35], *words[36:]]
    texts = [(1, " ".join(["start", *edited, *words, *words, "end"]))]
    (row,) = scan_licenses(
        documents(texts), [LicenseTemplate("own", "", " ".join(words))], {}
    ).collect()
    expected_spans = [
        (1, 52, "own", pytest.approx(46 / 50)),
        (52, 102, "own", 1),
        (102, 152, "own", 1),
    ]
    assert list(map(tuple, row.spans)) == expected_spans


def test_single_word_substitution_in_grant_counts_as_one_edit(documents):
    cases = [
        (template.label, 1 - 1 / len(words), [*words[:n], "zzz", *words[n + 1 :]])
        for template in LICENSE_TEMPLATES[:9]
        for words in [reference_tokenize(template.text)]
        for n, word in enumerate(words)
        if word not in template.marks.split()
    ]
    texts = [
        (n, " ".join(["some", "words", *case[2], "end"]))
        for n, case in enumerate(cases)
    ]
    for row, (label, score, _) in zip(
        sorted(scan_licenses(documents(texts)).collect()), cases
    ):
        assert label in row.labels and row.score == pytest.approx(score)


@pytest.mark.parametrize("broadcast_bytes", [2**26, -1])
def test_labels_and_scores_match_reference_edit_distance(
    documents, configure, broadcast_bytes
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_bytes})
    words_by_label = {
        str(size): make_random_text(size, size, vocabulary=150).split()
        for size in (12, 40, 200)
    }
    rng, texts = random.Random(2), []
    for n in range(90):
        words = list(rng.choice(list(words_by_label.values())))
        for _ in range(rng.randrange(len(words) // 4 + 1)):
            pos = rng.choice(
                [0, 1, len(words) - 2, *rng.choices(range(len(words)), k=9)]
            )
            words[pos : pos + rng.randrange(2)] = ["other"] * rng.choice([0, 1, 1, 2])
        texts.append(
            [
                *make_random_text(n + 900, n % 9).split(),
                *words,
                *make_random_text(n + 800, n % 4).split(),
            ]
        )
    texts += [
        words_by_label["200"][:90] + ["more"] * n + words_by_label["200"][90:]
        for n in (16, 17, 40, 41)
    ]

    templates = [
        LicenseTemplate(label, "", " ".join(words))
        for label, words in words_by_label.items()
    ]
    rows = scan_licenses(
        documents(enumerate(map(" ".join, texts))), templates, {}
    ).collect()
    for row, words in zip(sorted(rows), texts, strict=True):
        scores = {
            label: reference_similarity(template, words)
            for label, template in words_by_label.items()
        }
        assert row.labels == [label for label in sorted(scores) if scores[label]]
        assert row.score == pytest.approx(max(scores.values()))
    assert [row.score for row in sorted(rows)[-4:]] == pytest.approx(
        [0.92, 0.915, 0.8, 0]
    )


def test_matches_full_length_template_with_repeated_phrases(documents):
    words = " of this license ".join(
        make_random_text(n, 130) for n in range(53)
    ).split()
    edited = [
        *words[:1],
        "x",
        *words[2:3000],
        *["added"] * 30,
        *words[3000:-3],
        *words[-2:],
    ]
    template = LicenseTemplate("long", "license", " ".join(words))
    text = " ".join(["see", "the", "end", "of", "this", "license", *edited, *words])
    (row,) = scan_licenses(documents([(1, text)]), [template], {}).collect()
    assert len(template.text) > 35_000
    assert [span.similarity for span in row.spans] == pytest.approx(
        [1 - 32 / len(words), 1]
    )


def test_edge_case_phrase_stats_match_reference(documents):
    texts = (
        make_edge_case_texts()
        + [(20, "CC_BY, cc cc by by\u00a0cc by. Écc by; all rights")] * 2
    )
    texts += [(None, "General Public License"), (21, "All rights reserved. " * 5000)]
    actual = Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_phrases,
            r.first_phrase,
            r.last_phrase,
            ",".join(r.phrase_labels),
        )
        for r in scan_licenses(documents(texts)).collect()
    )
    assert actual == Counter(
        (doc_id, *reference_phrase_stats(text)) for doc_id, text in texts
    )


def test_empty_input_returns_no_rows(documents):
    assert scan_licenses(documents([])).collect() == []


def test_sample_corpus_scan_matches_reference(spark, small_data):
    rows_by_id = {row.doc_id: row for row in license_scan(spark, small_data).collect()}
    for doc in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        row = rows_by_id[doc["doc_id"]]
        assert row[1:6] == reference_phrase_stats(doc["text"])
        assert ("mit" in row.labels.split(",")) == (
            "under the mit license" in doc["text"].lower()
        )
