"""DuckDB SQL for recent cutoffs, the refreshed published cutoffs and the daily worklists."""

from stillshelf.functions.notes_sql import IS_ACTION, nan_to_null_sql
from stillshelf.plans.cutoffs_sql import sweep_query
from stillshelf.plans.evaluation_sql import SCORED_HOLDOUT
from stillshelf.plans.matching_sql import IS_FIRST_LISTING, LISTS

CUTOFFS_IN_USE = f"""
SELECT club_nbr, {nan_to_null_sql("nosales_club_thresh")} AS nosales_club_thresh,
       {nan_to_null_sql("cancelled_club_thresh")} AS cancelled_club_thresh
FROM published_cutoffs
"""

RECENT_THRESHOLDS = f"""
WITH recent AS (
    SELECT run_id, club_nbr, raw_score, {IS_ACTION} AS action FROM ({SCORED_HOLDOUT})
    QUALIFY central_dt >= max(run_date) OVER (PARTITION BY run_id) - 7)
SELECT run_id, club_nbr, n_rows, threshold AS nosales_club_thresh
FROM ({sweep_query("FROM recent", "run_id, club_nbr")})
JOIN (SELECT run_id, club_nbr, count(*) AS n_rows FROM recent GROUP BY ALL) USING (run_id, club_nbr)
QUALIFY row_number() OVER (PARTITION BY run_id, club_nbr ORDER BY f1 DESC, threshold) = 1
"""

REFRESHED_CUTOFFS = f"""
WITH newest AS (
    SELECT run_id FROM model_versions WHERE run_id IN (SELECT run_id FROM holdout_scores)
    ORDER BY version DESC, name LIMIT 1)
SELECT club_nbr, cancelled_club_thresh, fresh.nosales_club_thresh
FROM ({CUTOFFS_IN_USE})
LEFT JOIN (FROM ({RECENT_THRESHOLDS}) JOIN newest USING (run_id)) fresh USING (club_nbr)
"""

DAILY_WORKLIST = f"""
WITH listed AS (
    SELECT *, CASE WHEN report_type = 'C' THEN cancelled_club_thresh
                   ELSE nosales_club_thresh END AS cutoff
    FROM (FROM ({LISTS}) QUALIFY {IS_FIRST_LISTING}) LEFT JOIN ({CUTOFFS_IN_USE}) USING (club_nbr))
SELECT run_date, club_nbr,
       row_number() OVER (PARTITION BY run_date, club_nbr ORDER BY raw_score DESC, old_nbr)::INT
           AS "position",
       old_nbr, raw_score, cutoff
FROM listed WHERE special_item = 1 OR raw_score >= cutoff
"""
