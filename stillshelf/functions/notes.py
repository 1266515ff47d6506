"""Column expressions that normalize staff notes and derive classes and labels from them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count_if, when

from stillshelf import outcomes


def normalize_legacy_note(
    note: Column, legacy_notes: Sequence[str] = outcomes.LEGACY_NOTES
) -> Column:
    """Replace legacy notes with the current no-action text."""
    return when(note.isin(*legacy_notes), outcomes.NO_ACTION).otherwise(note)


def class_index(note: Column) -> Column:
    """Return the note's zero-based class index in model order, or null if it has no exact match."""
    return coalesce(
        *(when(note == text, i) for i, text in enumerate(outcomes.NOTES.values()))
    )


def class_slug(note: Column) -> Column:
    """Return the note's class slug, or null if it has no exact match."""
    return coalesce(
        *(when(note == text, slug) for slug, text in outcomes.NOTES.items())
    )


def is_action(
    note: Column, idle_notes: Sequence[str] = outcomes.NO_ACTION_NOTES
) -> Column:
    """Return the cutoff tuning label: true unless the note is a no-action note."""
    return note.isNull() | ~note.isin(*idle_notes)


def is_stock_action(note: Column) -> Column:
    """Return the model evaluation label: true only for a picklist or on-hand correction."""
    return note.isNotNull() & note.isin(
        *(outcomes.NOTES[slug] for slug in outcomes.STOCK_CLASSES)
    )


def class_counts(note: Column) -> list[Column]:
    """Return an ``n_<slug>`` count aggregate for each of the five note classes."""
    return [
        count_if(note == outcomes.NOTES[slug]).alias(f"n_{slug}")
        for slug in outcomes.RATE_CLASSES
    ]
