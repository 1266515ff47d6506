"""DuckDB SQL for the expected click gaps after the full log has been processed."""

from stillshelf.streaming.answers_sql import LANDED_ANSWERS

CLICK_GAPS = f"""
SELECT *, epoch_us(event_ts) - epoch_us(previous_ts) AS gap_us,
       coalesce(gap_us // 1000000 % 86400 <= 5, false) AS spurious
FROM (
    SELECT log_id, club_nbr, event_user, event_ts,
           CASE WHEN club_nbr IS NOT NULL THEN lag(event_ts) OVER (
               PARTITION BY club_nbr, event_user ORDER BY event_ts, log_id) END AS previous_ts
    FROM ({LANDED_ANSWERS}))
"""
