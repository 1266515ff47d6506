"""DuckDB SQL for the features of the pre-split tables."""

from stillshelf.functions.notes_sql import NORMALIZED_NOTE
from stillshelf.operators.rates import RATE_FEATURES
from stillshelf.plans.features_sql import prior_rates_sql, join_rates_sql, zero_fill_sql

COMBINED_ROWS = f"""
SELECT * REPLACE (
    try_cast(trunc(oh_qty) AS BIGINT) AS oh_qty, try_cast(trunc(ts_diff) AS BIGINT) AS ts_diff,
    spurious::INT AS spurious, action::INT AS action, {NORMALIZED_NOTE} AS event_note)
FROM (SELECT 'train' AS split, * FROM presplit_train
      UNION ALL BY NAME SELECT 'test' AS split, * FROM presplit_test)
"""

PRESPLIT_FEATURES = f"""
SELECT {zero_fill_sql(("log_id", "oh_qty", "ts_diff", "spurious", "action", *RATE_FEATURES))}
FROM (SELECT split, log_id, club_nbr, old_nbr, run_date, event_note, oh_qty, ts_diff, spurious,
             action, {", ".join(RATE_FEATURES)}
      FROM ({join_rates_sql(COMBINED_ROWS, prior_rates_sql(COMBINED_ROWS))}))
"""
