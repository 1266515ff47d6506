"""DuckDB SQL for the results of CSV ingestion and the CSV round trip."""

from stillshelf.plans.features_sql import TRAINING_ROWS
from stillshelf.sources.schemas import EXPORT_RECORD

_FIELDS = EXPORT_RECORD.fieldNames()
_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"][^,]*|)'] * len(_FIELDS))
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(CASE WHEN raw.{name} LIKE '"%' THEN replace(raw.{name}[2:-2], '""', '"')
               ELSE raw.{name} END, '') AS {name}_text""" for name in _FIELDS
)
_ALL_CASTS_VALID = " AND ".join(
    f"({name}_text IS NULL) = ({name} IS NULL)" for name in _FIELDS
)


def _cast_field_sql(name: str, pattern: str, sql_type: str) -> str:
    return f"try_cast(nullif(regexp_extract({name}_text, '^{pattern}$'), '') AS {sql_type}) AS {name}"


_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?[+-]\d\d:\d\d"
_TYPED_FIELDS = ", ".join(
    [
        _cast_field_sql("log_id", r"-?\d+", "BIGINT"),
        _cast_field_sql("run_date", r"\d{4}-\d\d-\d\d", "DATE"),
        _cast_field_sql("club_nbr", r"-?\d+", "BIGINT"),
        "item_desc_text AS item_desc",
        "event_note_text AS event_note",
        _cast_field_sql("oh_qty", r"-?\d+(\.0)?", "INT"),
        _cast_field_sql("unit_retail", r"-?(\d+\.?\d*|\.\d+)", "DOUBLE"),
        _cast_field_sql("event_ts", _TIMESTAMP_PATTERN, "TIMESTAMPTZ"),
    ]
)

TYPED_LINES = f"""
WITH lines AS (
    SELECT line_id, regexp_full_match(line_text, '{_LINE_PATTERN}') AS well_formed,
           regexp_extract(line_text, '^{_LINE_PATTERN}$', {_FIELDS}) AS raw
    FROM export_lines WHERE line_text <> '{",".join(_FIELDS)}'),
typed AS (SELECT *, {_TYPED_FIELDS} FROM (SELECT line_id, well_formed, {_UNQUOTED_FIELDS} FROM lines))
SELECT line_id, ok, {", ".join(f"CASE WHEN ok THEN {name} END AS {name}" for name in _FIELDS)}
FROM (SELECT *, well_formed AND {_ALL_CASTS_VALID} AS ok FROM typed)
"""

_TEXT_COLUMNS = (
    "state",
    "report_type",
    "display_ind",
    "item_desc",
    "sales_floor_location",
    "event_note",
)

EXPORTED_ROWS = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)})
FROM ({TRAINING_ROWS})
"""
