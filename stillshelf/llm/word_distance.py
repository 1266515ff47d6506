"""Prefix edit distance between word arrays, as a Spark expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    decode,
    get,
    least,
    levenshtein,
    lit,
    lpad,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    unhex,
    when,
)

from stillshelf.llm.columns import evaluate_once

_INFINITE_DISTANCE = 2**30
# Each word is hashed to a single code point outside the Basic Multilingual Plane.
_FIRST_SIGN, _SIGNS = 0x10000, 0x100000


def _encode_words_as_chars(words: Column) -> Column:
    def to_hex_code_point(word: Column) -> Column:
        return lpad(F.hex(pmod(F.hash(word), lit(_SIGNS)) + _FIRST_SIGN), 8, "0")

    return decode(unhex(array_join(transform(words, to_hex_code_point), "")), "UTF-32")


def prefix_edit_distance(target: Column, source: Column, max_edits: Column) -> Column:
    """Return the minimum edit distance between ``target`` and any prefix of ``source``.

    The result is a struct of the distance (``edits``) and the prefix length (``words``). Ties go to
    the shortest prefix. Distances above ``max_edits`` may be overestimated. The DP table is filled
    by antidiagonals, whose cells are independent, and only within a band whose radius is set by the
    distance to the prefix of equal length.
    """
    target_len = size(target)
    source_len = size(source)
    estimate = levenshtein(
        _encode_words_as_chars(target),
        _encode_words_as_chars(F.slice(source, 1, target_len)),
    )

    def banded_distance(radius: Column) -> Column:
        def fill_antidiagonal(costs: Column, antidiagonal: Column) -> Column:
            def update_cell(cost: Column, band_idx: Column) -> Column:
                i, j = (
                    shiftright(antidiagonal + sign * (band_idx - radius), 1)
                    for sign in (-1, 1)
                )
                is_mismatch = ~get(target, i - 1).eqNullSafe(get(source, j - 1))
                indel_costs = (get(costs, band_idx + step) + 1 for step in (-1, 1))
                on_antidiagonal = (antidiagonal + band_idx + radius) % 2 == 0
                in_bounds = i.between(0, target_len) & j.between(0, source_len)
                min_cost = least(cost + is_mismatch.cast("int"), *indel_costs)
                return when(on_antidiagonal & in_bounds, min_cost).otherwise(cost)

            return transform(costs, update_cell)

        def to_candidate(cost: Column, band_idx: Column) -> Column:
            prefix_len = target_len + band_idx - radius
            return when(
                prefix_len <= source_len,
                struct(cost.alias("edits"), prefix_len.alias("words")),
            )

        initial_costs = transform(
            sequence(-radius, radius),
            lambda n: when(n == 0, 0).otherwise(_INFINITE_DISTANCE),
        )
        antidiagonals = sequence(lit(1), 2 * target_len + radius + 1)
        return array_min(
            transform(
                aggregate(antidiagonals, initial_costs, fill_antidiagonal), to_candidate
            )
        )

    return evaluate_once(least(estimate + 1, max_edits), banded_distance)
