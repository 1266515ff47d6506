"""DuckDB SQL for the clean log, the clean lists and their matches."""

from stillshelf.functions.notes_sql import (
    IS_ACTION,
    IS_STAFF_ANSWER,
    LOCAL_TIME,
    nan_to_null_sql,
)

JOB_DATE = "DATE '2024-05-03'"

LISTS = (
    f"SELECT * REPLACE ({nan_to_null_sql('raw_score')} AS raw_score) FROM scored_items"
)

IS_FIRST_LISTING = """row_number() OVER (
    PARTITION BY run_date, club_nbr, old_nbr
    ORDER BY uuid, item_nbr, raw_score, special_item, report_type) = 1"""

IS_LATEST_ANSWER = """row_number() OVER (
    PARTITION BY ds_uuid, club_nbr, item_nbr ORDER BY event_ts DESC, log_id) = 1"""

LOG_IN_WINDOW = f"""
SELECT * FROM action_log
WHERE timezone('UTC', event_ts) BETWEEN {JOB_DATE} - 56 AND {JOB_DATE} - 1
"""

LATEST_ANSWERS = f"""
SELECT * FROM ({LOG_IN_WINDOW}) WHERE {IS_STAFF_ANSWER} QUALIFY {IS_LATEST_ANSWER}
"""

CLEAN_ACTION_LOG = f"""
SELECT log_id, event_ts, {LOCAL_TIME} AS central_ts, {LOCAL_TIME}::DATE AS central_dt,
       event_user, ds_uuid, club_nbr, item_nbr, event_note,
       CASE WHEN club_nbr IS NOT NULL THEN epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (
           PARTITION BY club_nbr, event_user ORDER BY event_ts, log_id) END AS gap_us
FROM ({LATEST_ANSWERS})
QUALIFY gap_us IS NULL OR gap_us // 1000000 % 86400 > 5
"""

LISTS_IN_WINDOW = f"""
SELECT * FROM ({LISTS})
WHERE display_ind = 'Display' AND run_date BETWEEN {JOB_DATE} - 57 AND {JOB_DATE} - 2
"""

CLEAN_SCORED_ITEMS = f"""
SELECT run_date, club_nbr, old_nbr, item_nbr, uuid, raw_score, special_item, report_type,
       run_date + 1 AS actual_date
FROM ({LISTS_IN_WINDOW} QUALIFY {IS_FIRST_LISTING})
WHERE special_item IS DISTINCT FROM 1
"""

MATCHED_ACTIONS = f"""
SELECT log_id, uuid, l.club_nbr, old_nbr, run_date, central_dt, event_note, raw_score,
       CASE WHEN report_type = 'C' THEN 'cancelled' ELSE 'nosales' END AS segment,
       {IS_ACTION} AS action
FROM ({CLEAN_ACTION_LOG}) a JOIN ({CLEAN_SCORED_ITEMS}) l
  ON a.ds_uuid = l.uuid AND a.club_nbr = l.club_nbr AND a.item_nbr IS NOT DISTINCT FROM l.old_nbr
"""
