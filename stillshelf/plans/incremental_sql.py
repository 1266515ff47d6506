"""DuckDB SQL for the rates and their last change, fully recomputed after each delivery."""

from stillshelf.operators.running_rates import VALUES
from stillshelf.plans.features_sql import PRIOR_OUTCOME_RATES

_DEADLINES = [
    "2024-04-21 16:00:00Z",
    "2024-04-28 16:00:00Z",
    "2024-05-05 16:00:00Z",
    "infinity",
]


def _rates_as_of_sql(deadline: str) -> str:
    from_clause = f"FROM (FROM dated WHERE known_ts <= TIMESTAMPTZ '{deadline}')"
    return PRIOR_OUTCOME_RATES.replace("FROM training_rows", from_clause)


_RATES_PER_DELIVERY = " UNION ALL ".join(
    f"SELECT *, {number} AS delivery FROM ({_rates_as_of_sql(deadline)})"
    for number, deadline in enumerate(_DEADLINES, start=1)
)
_IS_UNCHANGED = " AND ".join(
    f"{name} IS NOT DISTINCT FROM lag({name}) OVER past" for name in VALUES
)

RATES_WITH_LAST_CHANGE = f"""
WITH dated AS (
    SELECT r.*, coalesce(first_ts, event_ts, timezone('UTC', (run_date + 2)::TIMESTAMP)) AS known_ts
    FROM training_rows r
    LEFT JOIN (SELECT log_id, min(arrived_ts) AS first_ts FROM training_arrivals GROUP BY ALL)
        USING (log_id)),
compared AS (
    SELECT *, lag(delivery) OVER past = delivery - 1 AND {_IS_UNCHANGED} AS unchanged
    FROM ({_RATES_PER_DELIVERY})
    WINDOW past AS (PARTITION BY level, level_key, run_date ORDER BY delivery))
SELECT level, level_key, run_date, {", ".join(VALUES)},
       max(delivery) FILTER (unchanged IS NOT TRUE)
           OVER (PARTITION BY level, level_key, run_date) AS changed_in
FROM compared QUALIFY delivery = {len(_DEADLINES)}
"""
