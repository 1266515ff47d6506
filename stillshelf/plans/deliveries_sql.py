"""DuckDB SQL for the daily outcome counts per store and category, as a full recompute."""

from stillshelf.functions.notes_sql import CLASS_COUNTS
from stillshelf.plans.features_sql import CLEAN_TRAINING_ROWS

OUTCOME_COUNTS = f"""
SELECT club_nbr, cat, run_date, count(log_id) AS n_logged, {CLASS_COUNTS}
FROM ({CLEAN_TRAINING_ROWS}) WHERE cat IS NOT NULL GROUP BY ALL
"""
