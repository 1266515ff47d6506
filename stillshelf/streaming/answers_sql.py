"""DuckDB SQL for the expected answer tables after the full log has been processed."""

from stillshelf.functions.notes_sql import (
    CLASS_COUNTS,
    NORMALIZED_NOTE,
    IS_CLASS,
    IS_STAFF_ANSWER,
    LOCAL_TIME,
)
from stillshelf.plans.matching_sql import IS_LATEST_ANSWER

LANDED_ANSWERS = f"""
SELECT DISTINCT log_id, event_ts, {LOCAL_TIME}::DATE AS central_dt, event_user, ds_uuid, club_nbr,
       item_nbr, event_note
FROM action_log WHERE {IS_STAFF_ANSWER}
"""

LATEST_ANSWERS = f"""
SELECT log_id, ds_uuid, club_nbr, item_nbr, event_ts, event_user, event_note
FROM ({LANDED_ANSWERS}) QUALIFY {IS_LATEST_ANSWER}
"""

DAILY_ANSWER_COUNTS = f"""
SELECT club_nbr, central_dt, count(*) AS n_events, {CLASS_COUNTS},
       count(*) FILTER (NOT {IS_CLASS}) AS n_other
FROM (SELECT club_nbr, central_dt, {NORMALIZED_NOTE} AS event_note FROM ({LANDED_ANSWERS}))
WHERE club_nbr IS NOT NULL GROUP BY ALL
"""
