"""DuckDB SQL equivalents of the feature transformers."""

from stillshelf.ml.inputs import STAGE1_FEATURES
from stillshelf.plans.features_sql import (
    CLEAN_TRAINING_ROWS,
    FEATURES,
    MEASURES_NAN_AS_NULL,
)
from stillshelf.plans.splits_sql import SPLIT
from stillshelf.sources.schemas import MEASURES

_CANDIDATES = f"SELECT * REPLACE ({MEASURES_NAN_AS_NULL}) FROM candidate_items"
_LOG_EXPRESSIONS = {
    f"{name}_log": f"ln(1 + greatest({name}::DOUBLE, 0))" for name in STAGE1_FEATURES
}


def _one_hot_layout_query(
    source_sql: str, columns: tuple[str, ...], first_position: int
) -> str:
    categories_sql = " UNION ALL ".join(
        f"""SELECT {index} AS place, row_number() OVER (ORDER BY {name}) AS step,
                   '{name}_' || {name} AS feature
            FROM (SELECT DISTINCT {name} FROM ({source_sql}) WHERE {name} IS NOT NULL)"""
        for index, name in enumerate(columns)
    )
    return f"""
    SELECT feature, (row_number() OVER (ORDER BY place, step) + {first_position} - 1)::INT AS "position"
    FROM ({categories_sql})
    """


def _unnest_feature_names(columns: tuple[str, ...]) -> str:
    return (
        "unnest(["
        + ", ".join(f"'{name}_' || {name}" for name in columns)
        + "]) AS feature"
    )


MODEL_FEATURES = f"""
SELECT club_nbr, old_nbr, run_date, {SPLIT} AS split, event_note,
       {", ".join(f"{expr} AS {name}" for name, expr in _LOG_EXPRESSIONS.items())}
FROM ({FEATURES})
"""

CLIPPED_MEASURES = f"""
SELECT candidate_id,
       CASE WHEN oh_qty < 0 THEN 0 WHEN oh_qty > 500 THEN 500 ELSE oh_qty END AS oh_qty,
       CASE WHEN gap_days < 0 THEN 0 ELSE gap_days END AS gap_days,
       CASE WHEN unit_retail > 100 THEN 100 ELSE unit_retail END AS unit_retail,
       CASE WHEN avg_sales_interval < 0.5 THEN 0.5 WHEN avg_sales_interval > 5 THEN 5
            ELSE avg_sales_interval END AS avg_sales_interval
FROM ({_CANDIDATES})
"""

LOCATION_PREFIX = r"""
SELECT club_nbr, old_nbr, run_date, sales_floor_location,
       coalesce(nullif(regexp_extract(sales_floor_location, '([\pL\pN_]+)-', 1), ''),
                'na_sales_floor_location') AS sales_floor_location_proc
FROM training_rows
"""

WEEKDAYS = """
SELECT club_nbr, old_nbr, run_date, central_dt, (isodow(run_date) - 1)::INT AS run_date_proc,
       (isodow(central_dt) - 1)::INT AS central_dt_proc
FROM training_rows
"""

_CATEGORIES = ("sales_floor_location", "club_nbr", "cat", "state")

ONE_HOT_FEATURES = f"""
WITH fitted AS ({CLEAN_TRAINING_ROWS}), layout AS ({_one_hot_layout_query("FROM fitted", _CATEGORIES, 0)})
SELECT candidate_id, "position", feature, (SELECT count(*) FROM layout)::INT AS width
FROM (SELECT candidate_id, {_unnest_feature_names(_CATEGORIES)} FROM candidate_items)
JOIN layout USING (feature)
"""

_SCALED_COLUMNS = ", ".join(
    f"""({name}::DOUBLE - (SELECT min({name}) FROM fitted))
        / (SELECT coalesce(nullif(max({name}) - min({name}), 0), 1) FROM fitted) AS {name}"""
    for name in MEASURES
)

SCALED_MEASURES = f"""
WITH fitted AS ({CLEAN_TRAINING_ROWS}) SELECT candidate_id, {_SCALED_COLUMNS} FROM ({_CANDIDATES})
"""

_ALL_CATEGORIES = ("sales_floor_location", "day_of_week", "club_nbr", "cat", "state")

DESIGN_MATRIX = f"""
WITH features AS (
    SELECT *, {SPLIT} AS split, isodow(run_date) - 1 AS day_of_week FROM ({FEATURES})),
layout AS ({_one_hot_layout_query("FROM features WHERE split = 'train'", _ALL_CATEGORIES, 40)}),
ones AS (
    SELECT club_nbr, old_nbr, run_date, list("position" ORDER BY "position") AS hot
    FROM (SELECT club_nbr, old_nbr, run_date, {_unnest_feature_names(_ALL_CATEGORIES)} FROM features)
    JOIN layout USING (feature) GROUP BY ALL)
SELECT club_nbr, old_nbr, run_date, split, [{", ".join(_LOG_EXPRESSIONS.values())}] AS numeric_values,
       coalesce(hot, []) AS hot_positions, (SELECT 40 + count(*) FROM layout)::INT AS width
FROM features LEFT JOIN ones USING (club_nbr, old_nbr, run_date)
"""
