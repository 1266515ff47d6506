"""Example-based tests for the column expressions."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stillshelf.functions import dates, draws, notes, numeric, scores, text
from stillshelf.outcomes import (
    NO_ACTION,
    NO_ACTION_ABBREVIATED,
    NOTES,
    PROBABILITY_COLUMNS,
    SCRUBBER_NOTE,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import PICKLIST


@pytest.fixture
def apply(table):
    """Return a helper that evaluates a column expression on a list of values of one type."""

    def evaluate(expression, data_type, values):
        df = table(f"x {data_type}", [(value,) for value in values]).select(
            expression(col("x"))
        )
        return [row[0] for row in collect_rows(df)]

    return evaluate


def test_round_half_even_matches_numpy_on_midpoints(apply):
    midpoints = [(2 * step + 1) / 20_000 for step in range(-50, 3000)]
    rounded = apply(lambda x: numeric.round_half_even(x, 4), "double", midpoints)
    assert rounded == np.round(midpoints, 4).tolist()


def test_integer_division_rounds_half_to_even(apply):
    dividends = [*range(-13, 14), 2**60 + 2]
    quotients = apply(
        lambda x: numeric.divide_half_even(x, lit(4)), "bigint", dividends
    )
    assert quotients == [round(Fraction(dividend, 4)) for dividend in dividends]


def test_log_scale_treats_negative_and_missing_values_as_zero(apply):
    scaled = apply(numeric.log_scale, "double", [-3.0, None, math.nan, 1.0])
    assert scaled == [0, 0, 0, pytest.approx(math.log(2))]


def test_clip_returns_null_for_missing_values(apply):
    values = [-math.inf, 0.7, 9.0, None, math.nan]
    assert apply(lambda x: numeric.clip(x, 0.5, 5), "double", values) == [
        0.5,
        0.7,
        5,
        None,
        None,
    ]
    assert apply(numeric.clip, "double", values) == [-math.inf, 0.7, 9, None, None]


def test_truncate_to_bigint_rounds_toward_zero_and_returns_null_on_overflow(apply):
    values = [2.9, -2.9, -(2.0**63), 2.0**63, math.inf, math.nan]
    assert apply(numeric.truncate_to_bigint, "double", values) == [
        2,
        -2,
        -(2**63),
        None,
        None,
        None,
    ]


def test_clean_description_removes_hyphens_and_keeps_slashes(apply):
    cleaned = apply(
        text.clean_description, "string", ["A-B/C=Dé~", " a\\`|\t\n🧅b ", None]
    )
    assert cleaned == ["AB/C=D", " ab ", None]


def test_extract_aisle_returns_first_word_before_a_hyphen(apply):
    locations = [
        "A12-3-4",
        "END CAP-2",
        "Ü4-1",
        "FRONT",
        "-7",
        "B7 - 2",
        "E5–1",
        "",
        None,
    ]
    actual = apply(
        lambda x: text.extract_aisle(x, "none"),
        "string",
        [*locations, "w" * 200_000 + " B-1"],
    )
    assert actual == ["A12", "CAP", "Ü4", *["none"] * 6, "B"]


def test_staff_names_start_with_two_dot_separated_words(apply):
    # Fictional account names.
    staff = ["ann.lee", "žofia.ø", "a_1.b-c"]
    non_staff = [" ann.lee", "a-b.c", "batch.", ".x", "bot"]
    assert (
        apply(text.is_staff_name, "string", staff + non_staff)
        == [True] * 3 + [False] * 5
    )


def test_contains_any_matches_literally(apply):
    texts = ["5%", "50", "abc", None]
    actual = apply(lambda x: text.contains_any(x, ["5%", "a.c"]), "string", texts)
    assert actual == [True, False, False, False]
    assert apply(lambda x: text.contains_any(x, []), "string", ["a"]) == [False]


def test_local_time_uses_retail_chain_dst_rules_not_session_time_zone(apply):
    # The last two instants have the same wall-clock time in the session time zone.
    instants = [(3, 10, 5, 30), (3, 10, 8, 30), (4, 6, 16, 0), (4, 6, 17, 0)]
    expected = [(3, 9, 23, 30), (3, 10, 3, 30), (4, 6, 11, 0), (4, 6, 12, 0)]
    actual = apply(
        dates.local_time,
        "timestamp",
        [datetime(2024, *t, tzinfo=UTC) for t in instants],
    )
    assert actual == [datetime(2024, *t) for t in expected]


def test_week_starts_on_monday(apply):
    weeks = apply(dates.week_start, "date", [date(2024, 4, 7), date(2024, 4, 8)])
    assert weeks == [date(2024, 4, 1), date(2024, 4, 8)]


def test_cutoffs_and_training_classify_scrubber_note_differently(apply):
    texts = [
        NO_ACTION,
        NO_ACTION_ABBREVIATED,
        SCRUBBER_NOTE,
        PICKLIST,
        PICKLIST + " ",
        None,
    ]
    assert apply(notes.is_action, "string", texts) == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert apply(notes.is_stock_action, "string", texts) == [False] * 3 + [
        True,
        False,
        False,
    ]
    assert (
        apply(notes.normalize_legacy_note, "string", texts)
        == [NO_ACTION] * 3 + texts[3:]
    )
    assert apply(notes.class_index, "string", texts) == [3, None, None, 0, None, None]


def test_scores_treat_missing_probabilities_as_zero_and_break_ties_by_class_order(
    table,
):
    schema = ", ".join(f"{name} double" for name in PROBABILITY_COLUMNS)
    df = table(schema, [(math.nan, 0.375, None, 0.25, 0.375)])
    actual = df.select(
        scores.rank_score(), scores.action_score(), scores.predicted_note()
    )
    assert_rows_equal(actual, [(0.375, 0.75, NOTES["update_loc"])])


def test_seeded_hash_distinguishes_null_positions(table):
    df = table("a int, b int", [(None, 1), (1, None)])
    assert df.select(draws.seeded_hash(["a", "b"], 1, "test")).distinct().count() == 2
