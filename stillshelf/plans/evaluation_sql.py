"""DuckDB SQL for holdout scores, pairwise AUC and classification reports."""

from stillshelf.functions.notes_sql import (
    IS_STOCK_ACTION,
    nan_to_null_sql,
    ratio_or_zero_sql,
)
from stillshelf.outcomes import NOTES, PROBABILITY_COLUMNS

_COALESCED_PROBABILITIES = ", ".join(
    f"coalesce({nan_to_null_sql(name)}, 0) AS {name}" for name in PROBABILITY_COLUMNS
)
_PREDICTED_CLASS_CASES = " ".join(
    f"WHEN p_{slug} THEN '{text}'" for slug, text in NOTES.items()
)

SCORED_HOLDOUT = f"""
SELECT *, p_add_to_picklist + p_update_ohq AS rank,
       p_add_to_picklist + p_update_loc + p_new_price_sign + p_update_ohq AS raw_score,
       CASE greatest({", ".join(PROBABILITY_COLUMNS)}) {_PREDICTED_CLASS_CASES} END AS predicted,
       {IS_STOCK_ACTION}::INT AS act_bool
FROM (SELECT * REPLACE ({_COALESCED_PROBABILITIES}) FROM holdout_scores)
"""


def auc(source_sql: str, group_by: str, score: str, is_positive: str) -> str:
    """Build a query for each group's counts, mean score and AUC (the fraction of concordant pairs)."""
    return f"""
    WITH ranked AS (SELECT {group_by}, {score} AS score, {is_positive} AS hit FROM ({source_sql})),
    counts AS (
        SELECT {group_by}, count(score) FILTER (hit) AS positives,
               count(score) FILTER (NOT hit) AS negatives,
               count(*) - count(score) AS unscored, avg(score) AS mean_score
        FROM ranked GROUP BY ALL),
    pairs AS (
        SELECT {group_by}, avg((1 + sign(p.score - n.score)) / 2) AS auc
        FROM ranked p JOIN ranked n USING ({group_by}) WHERE p.hit AND NOT n.hit GROUP BY ALL)
    SELECT * FROM counts LEFT JOIN pairs USING ({group_by})
    """


ACTION_SCORES = f"""
SELECT run_id, club_nbr, old_nbr, run_date, rank, raw_score, predicted, act_bool
FROM ({SCORED_HOLDOUT})
"""

ROC_AUC = f"""
SELECT run_id, positives, negatives, auc
FROM ({auc(SCORED_HOLDOUT, "run_id", "rank", "act_bool = 1")})
"""

CONFUSION_MATRIX = f"""
SELECT run_id, event_note AS actual, predicted, count(*) AS n_rows
FROM ({SCORED_HOLDOUT}) WHERE event_note IS NOT NULL GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH labelled AS (SELECT * FROM ({SCORED_HOLDOUT}) WHERE event_note IS NOT NULL),
seen AS (
    SELECT run_id, event_note AS label FROM labelled UNION SELECT run_id, predicted FROM labelled),
counts AS (
    SELECT run_id, label, count(*) FILTER (event_note = label) AS n,
           count(*) FILTER (predicted = label) AS claimed,
           count(*) FILTER (event_note = label AND predicted = label) AS correct
    FROM seen JOIN labelled USING (run_id) GROUP BY ALL),
lines AS (
    SELECT *, {ratio_or_zero_sql("correct", "claimed")} AS p, {ratio_or_zero_sql("correct", "n")} AS r,
           {ratio_or_zero_sql("2 * correct", "claimed + n")} AS f
    FROM counts)
SELECT run_id, label AS "index", p AS "precision", r AS recall, f AS f1_score, n::DOUBLE AS support
FROM lines
UNION ALL
SELECT run_id, 'accuracy', share, share, share, share
FROM (SELECT run_id, avg((event_note = predicted)::INT) AS share FROM labelled GROUP BY run_id)
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM lines GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)
FROM lines GROUP BY run_id
"""

_FORECASTS = " UNION ALL ".join(
    f"""SELECT run_id, '{slug}' AS class_slug, p_{slug} AS p,
               (event_note = '{text}')::INT AS outcome
        FROM scored""" for slug, text in NOTES.items()
)

CALIBRATION = f"""
WITH scored AS (FROM ({SCORED_HOLDOUT}) WHERE event_note IS NOT NULL),
forecasts AS (
    SELECT *, least(greatest(floor(p * 10), 0), 9)::INT AS bin,
           avg((p - outcome) ^ 2) OVER (PARTITION BY run_id, class_slug) AS brier
    FROM ({_FORECASTS})),
bins AS (
    SELECT run_id, class_slug, bin, count(*) AS n_rows, avg(p) AS mean_probability,
           avg(outcome) AS observed_rate, any_value(brier) AS brier
    FROM forecasts GROUP BY ALL)
SELECT * EXCLUDE (brier),
       sum(n_rows * abs(mean_probability - observed_rate)) OVER of_class
           / sum(n_rows) OVER of_class AS calibration_error,
       brier
FROM bins WINDOW of_class AS (PARTITION BY run_id, class_slug)
"""
