"""DuckDB SQL for the time-based train/test split and the class weights."""

from stillshelf.functions.notes_sql import IS_CLASS
from stillshelf.outcomes import NO_ACTION
from stillshelf.plans.features_sql import CLEAN_TRAINING_ROWS

SPLIT = "CASE WHEN run_date >= max(run_date) OVER () - 50 THEN 'test' ELSE 'train' END"

SPLIT_SUMMARY = f"""
SELECT max(run_date) - 50 AS split_date,
       count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'test') AS test_rows,
       100 * train_rows / nullif(count(*), 0) AS train_percent
FROM (SELECT run_date, {SPLIT} AS split FROM ({CLEAN_TRAINING_ROWS}))
"""

CLASS_WEIGHTS = f"""
WITH train AS (SELECT * FROM ({CLEAN_TRAINING_ROWS}) QUALIFY {SPLIT} = 'train'),
drawn AS (
    SELECT * FROM train WHERE {IS_CLASS}
    QUALIFY event_note <> '{NO_ACTION}'
         OR row_number() OVER (PARTITION BY club_nbr, event_note) % 11 = 0)
SELECT event_note, count(*) AS n_rows, max(count(*)) OVER () / count(*) AS weight
FROM drawn GROUP BY event_note
"""
