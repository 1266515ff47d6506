"""Test keyword-table screening against a brute-force reference. All descriptions are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from stillshelf.operators import substrings
from stillshelf.operators.joins import BROADCAST_LIMIT_SETTING
from stillshelf.plans import screening
from stillshelf.sources.scratch import materialize
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import write_tables

ROWS_SCHEMA = "phrase int, item_desc string, club_nbr bigint, text string"
LONG_KEYWORDS = ["ab" * 40, "ab" * 9000 + "c", "b" * 99]


def brute_force_screening(
    rows: list[tuple], keywords: list
) -> tuple[list[tuple], list[tuple]]:
    keywords, unmatched_rows, hits = set(keywords) - {None}, [], defaultdict(list)
    for row in rows:
        matches = (
            []
            if row[1] is None
            else [keyword for keyword in keywords if keyword in row[1]]
        )
        unmatched_rows += [row] * (not matches)
        for keyword in matches:
            hits[keyword].append((row[2], len(matches) == 1))
    return unmatched_rows, [
        (
            k,
            len(hits[k]),
            len({store for store, _ in hits[k]}),
            sum(is_only_match for _, is_only_match in hits[k]),
        )
        for k in keywords
    ]


def assert_screening_matches_reference(
    table, texts: list, keywords: list
) -> screening.ScreeningResult:
    rows = [(n % 2, text, n % 5, "other") for n, text in enumerate(texts)]
    result = screening.screen_rows(
        table(ROWS_SCHEMA, rows), table("keyword string", zip(keywords))
    )
    expected_rows, expected_report = brute_force_screening(rows, keywords)
    assert Counter(collect_rows(result.kept)) == Counter(expected_rows)
    assert Counter(collect_rows(result.report)) == Counter(expected_report)
    return result


def test_screening_100k_keywords_uses_only_equi_joins(
    table, configure, monkeypatch, capsys
):
    def explain_and_materialize(df: DataFrame) -> DataFrame:
        df.explain()
        return materialize(df)

    def generate_text(min_length: int, max_length: int) -> str:
        return "".join(
            rng.choices("ABCDEFGHab %_.\n🧅", k=rng.randint(min_length, max_length))
        )

    configure(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    for module in (substrings, screening):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    rng = random.Random(4)
    texts = [generate_text(0, 90) for _ in range(300)]
    keywords = [generate_text(5, 20) for _ in range(100_000)]
    keywords += [text[3:] for text in texts if text[9:]][::3]
    result = assert_screening_matches_reference(
        table, texts + texts[:1] * 150, keywords
    )
    assert 50 < result.kept.count() < 400
    for df in (result.kept, result.report):
        df.explain()
    plans = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plans
        and "NestedLoop" not in plans
        and "Cartesian" not in plans
    )


@pytest.mark.parametrize(
    "keywords",
    [
        [],
        [None, ""],
        ["RED", "RED", "red ", "%", "a.c", "\\", "🧅", "\r\n", *LONG_KEYWORDS],
    ],
    ids=len,
)
def test_keywords_of_any_length_match_literally(table, keywords):
    texts = [None, "", "SHREDDED RED", "red", "abc", "5% \\", "🧅🧅\r\n", "ab" * 40]
    assert_screening_matches_reference(
        table, [*texts, "ab" * 50_000 + "c"] * 2, keywords
    )


def test_retained_rows_are_written_unchanged(spark, tmp_path, out):
    rows = [
        {"item_desc": text, "gap_days": math.nan} for text in (" a~ ", " a~ ", "RED")
    ]
    data_dir = write_tables(tmp_path, training_rows=rows)
    pq.write_table(pa.table({"keyword": ["ED"]}), f"{data_dir}/blocked.parquet")
    assert_rows_equal(
        screening.screen_with_table(spark, data_dir, out, "blocked"), [("ED", 1, 0, 1)]
    )
    screened_df = spark.read.parquet(f"{out}/screened_rows")
    input_df = spark.read.parquet(f"{data_dir}/training_rows.parquet")
    assert screened_df.dtypes == input_df.dtypes and repr(
        collect_rows(screened_df)
    ) == repr(collect_rows(input_df)[:2])
