"""DuckDB SQL for the clean training rows, outcome rates and snapshots."""

from stillshelf.functions.notes_sql import (
    CLASS_COUNTS,
    NORMALIZED_NOTE,
    nan_to_null_sql,
    round_half_even_sql,
)
from stillshelf.operators.rates import LEVELS, RATE_FEATURES, RATES
from stillshelf.outcomes import RATE_CLASSES
from stillshelf.sources.schemas import MEASURES

MEASURES_NAN_AS_NULL = ", ".join(
    f"{nan_to_null_sql(name)} AS {name}" for name in MEASURES if name != "oh_qty"
)
TRAINING_ROWS = f"SELECT * REPLACE ({MEASURES_NAN_AS_NULL}) FROM training_rows"


def _level_key_sql(level: str, table_alias: str) -> str:
    return " || '|' || ".join(
        f"{table_alias}.{name}::VARCHAR" for name in LEVELS[level]
    )


def zero_fill_sql(columns: tuple[str, ...]) -> str:
    """Build a select list of all columns that replaces nulls with 0 in ``columns``."""
    return (
        f"* REPLACE ({', '.join(f'coalesce({name}, 0) AS {name}' for name in columns)})"
    )


def daily_counts_sql(rows_sql: str) -> str:
    """Build a query for the outcome counts per level, key and day."""
    per_level = " UNION ALL ".join(
        f"""SELECT '{level}' AS level, {_level_key_sql(level, "r")} AS level_key, run_date,
                   count(log_id) AS n_logged, {CLASS_COUNTS}
            FROM answered r WHERE level_key IS NOT NULL GROUP BY ALL"""
        for level in LEVELS
    )
    return f"WITH answered AS ({rows_sql}) {per_level}"


def prior_rates_sql(rows_sql: str) -> str:
    """Build a query for the rates per level, key and day, self-joining each day to earlier days."""
    rate_columns = ", ".join(
        f"{round_half_even_sql(f'sum(earlier.n_{slug}) / nullif(prior_count, 0)', 3)} AS {slug}_tpr"
        for slug in RATE_CLASSES
    )
    return f"""
    WITH daily AS ({daily_counts_sql(rows_sql)})
    SELECT level, level_key, today.run_date, sum(earlier.n_logged)::BIGINT AS prior_count, {rate_columns}
    FROM daily today JOIN daily earlier USING (level, level_key)
    WHERE earlier.run_date < today.run_date
    GROUP BY level, level_key, today.run_date
    """


def join_rates_sql(rows_sql: str, rates_sql: str, same_day: bool = True) -> str:
    """Build a query that left-joins the 45 rate features to the rows."""
    columns = ", ".join(
        f"by_{level}.{rate} AS {level}_{rate}" for level in LEVELS for rate in RATES
    )
    joins = " ".join(
        f"LEFT JOIN (FROM rates WHERE level = '{level}') by_{level} "
        f"ON by_{level}.level_key = {_level_key_sql(level, 'r')}"
        + (f" AND by_{level}.run_date = r.run_date" if same_day else "")
        for level in LEVELS
    )
    return (
        f"WITH rates AS ({rates_sql}) SELECT r.*, {columns} FROM ({rows_sql}) r {joins}"
    )


CLEAN_TRAINING_ROWS = rf"""
WITH usable AS (
    SELECT * FROM ({TRAINING_ROWS})
    WHERE report_type IS DISTINCT FROM 'C' AND display_ind = 'Display' AND oh_qty >= 0),
kept AS (
    SELECT * FROM usable WHERE run_date > (SELECT max(run_date) - 182 FROM usable)
    QUALIFY row_number() OVER (
        PARTITION BY club_nbr, old_nbr, run_date
        ORDER BY item_nbr, event_ts, log_id, central_dt, mkt, reg, cat, state, report_type, oh_qty,
                 gap_days, exp_scn_in_nosale_period, unit_retail, avg_sales_interval, item_desc,
                 sales_floor_location, event_note) = 1)
SELECT * REPLACE (
    {NORMALIZED_NOTE} AS event_note,
    translate(regexp_replace(item_desc, '[^\x20-\x7e]', '', 'g'), '-\`|~', '') AS item_desc)
FROM kept
"""

DAILY_OUTCOME_COUNTS = daily_counts_sql(CLEAN_TRAINING_ROWS)

PRIOR_OUTCOME_RATES = prior_rates_sql(CLEAN_TRAINING_ROWS)

RATE_SNAPSHOTS = f"""
SELECT * EXCLUDE (prior_count) FROM ({PRIOR_OUTCOME_RATES})
QUALIFY run_date = max(run_date) OVER (PARTITION BY level)
"""

SNAPSHOT_LOOKUP = f"""
SELECT candidate_id, {", ".join(RATE_FEATURES)}
FROM ({join_rates_sql("FROM candidate_items", RATE_SNAPSHOTS, same_day=False)})
"""

FEATURES = f"""
SELECT {zero_fill_sql(("log_id", "item_nbr", "mkt", "reg", "cat", *MEASURES, *RATE_FEATURES))}
FROM ({join_rates_sql(CLEAN_TRAINING_ROWS, PRIOR_OUTCOME_RATES)})
"""
