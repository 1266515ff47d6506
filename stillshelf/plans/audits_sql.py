"""DuckDB SQL reference implementation of the data-quality reports."""

from stillshelf.functions.notes_sql import (
    NORMALIZED_NOTE,
    IS_ACTION,
    IS_STAFF_ANSWER,
    IS_STOCK_ACTION,
)
from stillshelf.outcomes import NOTES
from stillshelf.plans import matching_sql
from stillshelf.plans.audits import PROFILED_TABLES
from stillshelf.plans.matching_sql import (
    CLEAN_ACTION_LOG,
    CLEAN_SCORED_ITEMS,
    MATCHED_ACTIONS,
)

_PROFILES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
           (SELECT count(*) FROM {table}) AS row_count, non_null_count
    FROM (DESCRIBE {table}) JOIN (
        UNPIVOT (
            SELECT count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR <> 'nan'
                              THEN COLUMNS(*) END)
            FROM {table})
        ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) USING (column_name)
    """ for table in PROFILED_TABLES)

TABLE_PROFILE = f"""
SELECT *, count(DISTINCT data_type) OVER (PARTITION BY column_name) > 1 AS type_differs
FROM ({_PROFILES})
"""

_NOTE_TO_SLUG_CASES = " ".join(
    f"WHEN '{text}' THEN '{slug}'" for slug, text in NOTES.items()
)

NOTE_AUDIT = f"""
SELECT table_name, event_note, count(*) AS n_rows,
       CASE {NORMALIZED_NOTE} {_NOTE_TO_SLUG_CASES} END AS training_class,
       {IS_ACTION} AS cutoff_action, {IS_STOCK_ACTION}::INT AS act_bool
FROM (SELECT 'training_rows' AS table_name, event_note FROM training_rows
      UNION ALL SELECT 'action_log', event_note FROM action_log WHERE event_txt = 'root_cause')
GROUP BY table_name, event_note
"""

MATCH_KEY_VIOLATIONS = """
SELECT side, uuid, club_nbr, old_nbr, count(*) AS n_rows,
       (sum(count(*)) OVER (PARTITION BY uuid, club_nbr, old_nbr) - count(*))::BIGINT
           AS other_side_rows
FROM (SELECT 'list' AS side, uuid, club_nbr, old_nbr FROM scored_items WHERE display_ind = 'Display'
      UNION ALL
      SELECT 'log', ds_uuid, club_nbr, item_nbr FROM action_log WHERE event_txt = 'root_cause')
GROUP BY side, uuid, club_nbr, old_nbr
QUALIFY n_rows > 1
"""

MATCH_COVERAGE = f"""
SELECT club_nbr, count(*) FILTER (source = 'list') AS listed,
       count(*) FILTER (source = 'log') AS answers, count(*) FILTER (source = 'both') AS matched,
       listed - matched AS unanswered, answers - matched AS orphan_answers,
       matched / nullif(listed, 0) AS answer_rate
FROM (SELECT club_nbr, 'list' AS source FROM ({CLEAN_SCORED_ITEMS})
      UNION ALL SELECT club_nbr, 'log' FROM ({CLEAN_ACTION_LOG})
      UNION ALL SELECT club_nbr, 'both' FROM ({MATCHED_ACTIONS}))
WHERE club_nbr IS NOT NULL GROUP BY club_nbr
"""

RAPID_CLICK_AUDIT = f"""
SELECT club_nbr, event_user, count(*) AS n_events, count(*) FILTER (gap <= 5) AS n_rapid,
       count(*) FILTER (gap % 86400 <= 5) AS n_spurious, n_spurious / n_events AS spurious_share
FROM (
    SELECT *, (epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (
                  PARTITION BY club_nbr, event_user ORDER BY event_ts, log_id)) // 1000000 AS gap
    FROM (SELECT DISTINCT * FROM action_log WHERE club_nbr IS NOT NULL AND {IS_STAFF_ANSWER}))
GROUP BY club_nbr, event_user
"""

_STAGES = {
    "log_raw": "FROM action_log",
    "log_window": matching_sql.LOG_IN_WINDOW,
    "log_staff": f"{matching_sql.LOG_IN_WINDOW} AND {IS_STAFF_ANSWER}",
    "log_latest": matching_sql.LATEST_ANSWERS,
    "log_clean": CLEAN_ACTION_LOG,
    "list_raw": "FROM scored_items",
    "list_window": matching_sql.LISTS_IN_WINDOW,
    "list_first": f"{matching_sql.LISTS_IN_WINDOW} QUALIFY {matching_sql.IS_FIRST_LISTING}",
    "list_clean": CLEAN_SCORED_ITEMS,
    "matched": MATCHED_ACTIONS,
}

CUTOFF_FUNNEL = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT club_nbr) AS n_stores "
    f"FROM ({query})"
    for stage, query in _STAGES.items()
)
