"""DuckDB SQL for the keyword report, using a brute-force match of every phrase on every row."""

_KEYWORDS = """
SELECT DISTINCT array_to_string(words[first_word:first_word + 3], ' ') AS keyword
FROM (
    SELECT words, unnest(range(1, len(words) - 2)) AS first_word
    FROM (
        SELECT regexp_extract_all(item_desc, '[^ ]+') AS words
        FROM candidate_items WHERE report_type = 'C'))
"""

KEYWORD_HITS = f"""
WITH keywords AS ({_KEYWORDS}),
numbered AS (SELECT row_number() OVER () AS row_id, club_nbr, item_desc FROM training_rows),
hits AS (
    SELECT keyword, club_nbr, count(*) OVER (PARTITION BY row_id) AS hit_by
    FROM numbered JOIN keywords ON contains(item_desc, keyword))
SELECT keyword, count(hit_by) AS n_rows, count(DISTINCT club_nbr) AS n_stores,
       count(*) FILTER (hit_by = 1) AS n_only
FROM keywords LEFT JOIN hits USING (keyword) GROUP BY keyword
"""
