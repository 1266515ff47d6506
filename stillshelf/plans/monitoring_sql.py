"""DuckDB SQL for the monitoring reports on deployed scores and cutoffs."""

from stillshelf.functions.notes_sql import nan_to_null_sql
from stillshelf.plans.cutoffs_sql import METRIC_COLUMNS, shrink_to_mean, pivot_segments
from stillshelf.plans.evaluation_sql import auc
from stillshelf.plans.matching_sql import MATCHED_ACTIONS
from stillshelf.plans.publishing_sql import CUTOFFS_IN_USE

STORE_AUC = f"""
SELECT * EXCLUDE (mean_score)
FROM ({auc(MATCHED_ACTIONS, "segment, club_nbr", "raw_score", "action")})
"""

_WEEKLY_MATCHES = f"""
SELECT *, date_trunc('week', run_date)::DATE AS week_start
FROM ({MATCHED_ACTIONS}) WHERE raw_score IS NOT NULL
"""

WEEKLY_SCORE_DRIFT = f"""
SELECT segment, week_start, positives + negatives AS n_rows, positives / n_rows AS action_rate,
       mean_score, auc
FROM ({auc(_WEEKLY_MATCHES, "segment, week_start", "raw_score", "action")})
"""

CUTOFF_BACKTEST = f"""
WITH matches AS ({MATCHED_ACTIONS}),
early AS ({pivot_segments("FROM matches WHERE run_date < DATE '2024-04-18'")}),
cutoffs (club_nbr, segment, variant, cutoff) AS (
    SELECT club_nbr, 'nosales', 'raw', nosales_club_thresh FROM early
    UNION ALL SELECT club_nbr, 'cancelled', 'raw', cancelled_club_thresh FROM early
    UNION ALL
    SELECT club_nbr, 'nosales', 'shrunk', {shrink_to_mean("nosales_club_thresh")} FROM early
    UNION ALL
    SELECT club_nbr, 'cancelled', 'shrunk', {shrink_to_mean("cancelled_club_thresh")} FROM early)
SELECT *, {METRIC_COLUMNS} FROM (
    SELECT segment, variant, count(*) AS n_rows, count(*) FILTER (raw_score >= cutoff) AS flagged,
           count(*) FILTER (action) AS positives,
           count(*) FILTER (raw_score >= cutoff AND action) AS true_positives
    FROM matches JOIN cutoffs USING (club_nbr, segment)
    WHERE run_date >= DATE '2024-04-18' AND cutoff IS NOT NULL
    GROUP BY ALL)
"""

CUTOFFS_OUTSIDE_BAND = f"""
SELECT club_nbr, nosales_club_thresh,
       nosales_club_thresh < 0.15 OR nosales_club_thresh > 0.85 AS extreme,
       count(*) OVER () AS outside_count
FROM ({CUTOFFS_IN_USE}) WHERE nosales_club_thresh < 0.2 OR nosales_club_thresh > 0.8
"""

RECONCILED_CUTOFFS = f"""
SELECT *, count(*) FILTER (differs) OVER () AS differs_count FROM (
    SELECT club_nbr, update_ts, nosales_club_thresh, nosales,
           abs(nosales_club_thresh - nosales) AS delta_nosales,
           coalesce(delta_nosales > 0.3, false) AS differs
    FROM (SELECT club_nbr, update_ts, {nan_to_null_sql("nosales")} AS nosales FROM threshold_history)
    JOIN ({CUTOFFS_IN_USE}) USING (club_nbr)
    WHERE contains(update_ts, '2024-04-26'))
"""
