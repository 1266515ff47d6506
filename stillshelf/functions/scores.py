"""Scores and predictions from the five ``p_<slug>`` columns. Missing probabilities default to 0."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    lit,
)

from stillshelf import outcomes
from stillshelf.functions.numeric import nan_to_null, ratio_or_zero


def _probability_columns(slugs: Iterable[str]) -> list[Column]:
    return [coalesce(nan_to_null(col(f"p_{slug}")), lit(0.0)) for slug in slugs]


def rank_score() -> Column:
    """Return the probability of a stock correction. The model quality gate uses this score's AUC."""
    return reduce(operator.add, _probability_columns(outcomes.STOCK_CLASSES))


def action_score() -> Column:
    """Return the probability of any action. Store cutoffs are applied to this score."""
    return reduce(operator.add, _probability_columns(outcomes.ACTION_CLASSES))


def predicted_index() -> Column:
    """Return the model-order index of the most probable class, choosing the lowest on ties."""
    probabilities = array(*_probability_columns(outcomes.CLASSES))
    return (array_position(probabilities, array_max(probabilities)) - 1).cast("int")


def note_from_index(index: Column) -> Column:
    """Return the note text for a class index in model order."""
    return get(lit(list(outcomes.NOTES.values())), index)


def predicted_note() -> Column:
    """Return the note text of the most probable class."""
    return note_from_index(predicted_index())


def precision_recall_f1(
    true_pos_col: str, pred_pos_col: str, actual_pos_col: str
) -> dict[str, Column]:
    """Return precision, recall and F1 by name from the given count columns, treating 0/0 as 0.

    F1 is computed as a single division of integer counts, so equal fractions produce identical
    doubles and tie exactly.
    """
    return {
        "precision": ratio_or_zero(col(true_pos_col), col(pred_pos_col)),
        "recall": ratio_or_zero(col(true_pos_col), col(actual_pos_col)),
        "f1": ratio_or_zero(
            col(true_pos_col) * 2, col(pred_pos_col) + col(actual_pos_col)
        ),
    }
