"""DuckDB SQL for the text search and top-N queries."""

from stillshelf.plans.matching_sql import LISTS

_ITEM_DESCRIPTIONS = "SELECT log_id, club_nbr, old_nbr, run_date, item_desc, event_note FROM training_rows"

DESCRIPTION_SEARCH = f"{_ITEM_DESCRIPTIONS} WHERE contains(item_desc, 'ONION')"

KEYWORD_EXCLUSION = f"{_ITEM_DESCRIPTIONS} WHERE NOT regexp_matches(coalesce(item_desc, ''), 'RED|ONION')"

TOP_SCORED_ITEMS = f"""
SELECT row_number() OVER (ORDER BY raw_score DESC, run_date DESC, club_nbr, old_nbr, uuid)::INT
           AS "position",
       raw_score, run_date, club_nbr, old_nbr, uuid
FROM ({LISTS}) QUALIFY "position" <= 100
"""
