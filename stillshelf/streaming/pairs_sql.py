"""DuckDB reference SQL for the labelled scores after both streams are fully processed."""

from stillshelf.functions.notes_sql import IS_ACTION
from stillshelf.plans.matching_sql import LISTS
from stillshelf.streaming.answers_sql import LANDED_ANSWERS

LABELLED_SCORES = f"""
SELECT log_id, uuid, l.club_nbr, old_nbr, run_date, raw_score, {IS_ACTION} AS action
FROM ({LANDED_ANSWERS}) a
JOIN (SELECT DISTINCT uuid, club_nbr, old_nbr, run_date, raw_score FROM ({LISTS})
      WHERE display_ind = 'Display' AND special_item IS DISTINCT FROM 1) l
  ON a.ds_uuid = l.uuid AND a.club_nbr = l.club_nbr AND a.item_nbr IS NOT DISTINCT FROM l.old_nbr
"""
