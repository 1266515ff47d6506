"""DuckDB SQL expressions for notes, user names and scores, shared by the other SQL modules."""

from stillshelf.outcomes import (
    LEGACY_NOTES,
    NO_ACTION,
    NO_ACTION_ABBREVIATED,
    NOTES,
    RATE_CLASSES,
)

IS_STAFF_ANSWER = (
    r"event_txt = 'root_cause' AND regexp_matches(event_user, '^[\pL\pN_]+\.[\pL\pN_]')"
)
IS_ACTION = (
    f"coalesce(event_note NOT IN ('{NO_ACTION}', '{NO_ACTION_ABBREVIATED}'), true)"
)
IS_STOCK_ACTION = f"coalesce(event_note IN ('{NOTES['add_to_picklist']}', '{NOTES['update_ohq']}'), false)"
IS_CLASS = f"coalesce(event_note IN {tuple(NOTES.values())}, false)"
NORMALIZED_NOTE = (
    f"CASE WHEN event_note IN {LEGACY_NOTES} THEN '{NO_ACTION}' ELSE event_note END"
)
CLASS_COUNTS = ", ".join(
    f"count(*) FILTER (event_note = '{NOTES[slug]}') AS n_{slug}"
    for slug in RATE_CLASSES
)
LOCAL_TIME = "timezone('America/Chicago', event_ts)"


def nan_to_null_sql(column: str) -> str:
    """Return SQL that replaces NaN with null. DuckDB's ``isnan`` can miss NaNs in Parquet files."""
    return f"CASE WHEN {column}::VARCHAR NOT LIKE '%nan' THEN {column} END"


def round_half_even_sql(value: str, decimals: int) -> str:
    """Return SQL that rounds half to even by scaling, casting to BIGINT and scaling back."""
    return f"((({value}) * 1e{decimals})::BIGINT / 1e{decimals})"


def ratio_or_zero_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"
