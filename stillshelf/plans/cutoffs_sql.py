"""Brute-force DuckDB SQL reference for store cutoffs, testing every candidate against every row."""

from stillshelf.functions.notes_sql import ratio_or_zero_sql, round_half_even_sql
from stillshelf.plans.matching_sql import JOB_DATE, MATCHED_ACTIONS

METRIC_COLUMNS = f"""{ratio_or_zero_sql("true_positives", "flagged")} AS "precision",
    {ratio_or_zero_sql("true_positives", "positives")} AS recall,
    {ratio_or_zero_sql("2 * true_positives", "flagged + positives")} AS f1"""


def sweep_query(source_query: str, group_cols: str) -> str:
    """Build a query for the metrics per group and threshold; null scores yield a null threshold."""
    return f"""
    WITH labelled AS ({source_query})
    SELECT *, {METRIC_COLUMNS} FROM (
        SELECT {group_cols}, threshold,
               count(*) FILTER (raw_score >= threshold) AS flagged,
               count(*) FILTER (raw_score >= threshold AND action) AS true_positives,
               count(*) FILTER (action) AS positives
        FROM (SELECT DISTINCT {group_cols}, {round_half_even_sql("raw_score", 4)} AS threshold FROM labelled)
        JOIN labelled USING ({group_cols})
        GROUP BY ALL)
    """


def best(matches_query: str) -> str:
    """Build a query for the best-F1 cutoff per segment and store."""
    return f"""
    SELECT segment, club_nbr, threshold AS club_thresh,
           {round_half_even_sql('"precision"', 4)} AS "precision", {round_half_even_sql("recall", 4)} AS recall
    FROM ({sweep_query(matches_query, "segment, club_nbr")})
    QUALIFY row_number() OVER (PARTITION BY segment, club_nbr ORDER BY f1 DESC, threshold) = 1
    """


def pivot_segments(matches_query: str) -> str:
    """Build a query that pivots both segments' best cutoffs into one row per store."""
    return f"""
    WITH best AS ({best(matches_query)})
    SELECT n.club_nbr,
           n.club_thresh AS nosales_club_thresh, n."precision" AS nosales_precision,
           n.recall AS nosales_recall,
           c.club_thresh AS cancelled_club_thresh, c."precision" AS cancelled_precision,
           c.recall AS cancelled_recall
    FROM best n LEFT JOIN best c ON c.club_nbr = n.club_nbr AND c.segment = 'cancelled'
    WHERE n.segment = 'nosales'
    """


def shrink_to_mean(column: str) -> str:
    """Build an expression that shrinks ``column`` halfway toward its mean.

    It uses a single division of integers, so rounding ties are represented exactly.
    """
    scaled = f"({column} * 1e4)::BIGINT"
    count = f"count({column}) OVER ()"
    return (
        f"(({scaled} * {count} + sum({scaled}) OVER ()) / (2 * {count}))::BIGINT / 1e4"
    )


THRESHOLD_SWEEP = f"""
SELECT * FROM ({sweep_query(MATCHED_ACTIONS, "segment, club_nbr")}) WHERE threshold IS NOT NULL
"""

BEST_F1_THRESHOLD = best(MATCHED_ACTIONS)

PUBLISHED_CUTOFFS = f"""
SELECT club_nbr, nosales_club_thresh, cancelled_club_thresh FROM ({pivot_segments(MATCHED_ACTIONS)})
"""

SHRUNK_CUTOFFS = f"""
SELECT * REPLACE ({shrink_to_mean("nosales_club_thresh")} AS nosales_club_thresh,
                  {shrink_to_mean("cancelled_club_thresh")} AS cancelled_club_thresh),
       TIMESTAMPTZ '2024-05-03 19:00:00+00' AS update_ts
FROM ({pivot_segments(MATCHED_ACTIONS)})
"""

CUTOFF_HISTORY = " UNION ALL ".join(
    f"SELECT {as_of} AS as_of_date, * FROM ({PUBLISHED_CUTOFFS.replace(JOB_DATE, as_of)})"
    for as_of in (f"({JOB_DATE} - {7 * weeks})" for weeks in range(5))
)
