"""DuckDB SQL for Gaussian naive Bayes. The other models have no closed-form solution."""

from stillshelf.functions.notes_sql import IS_CLASS
from stillshelf.outcomes import NOTES
from stillshelf.plans.encoding_sql import MODEL_FEATURES

_CLASS_PROBABILITIES = ", ".join(
    f"""sum(CASE WHEN class = '{text}' AND share >= 1e-300 THEN share ELSE 0 END) AS p_{slug}"""
    for slug, text in NOTES.items()
)

NAIVE_BAYES_PROBABILITIES = f"""
WITH features AS ({MODEL_FEATURES}),
cells AS (UNPIVOT features ON COLUMNS('_log$') INTO NAME feature VALUE x),
fitted AS (FROM cells WHERE split = 'train' AND {IS_CLASS}),
overall AS (SELECT var_pop(x) AS spread FROM fitted GROUP BY feature),
normals AS (
    SELECT event_note AS class, feature, avg(x) AS centre,
           var_pop(x) + 1e-9 * (SELECT max(overall.spread) FROM overall) AS spread,
           count(*) / sum(count(*)) OVER (PARTITION BY feature) AS prior
    FROM fitted GROUP BY event_note, feature),
scores AS (
    SELECT club_nbr, old_nbr, run_date, class,
           ln(min(prior)) - sum(ln(2 * pi() * spread) + (x - centre) ^ 2 / spread) / 2 AS score
    FROM cells JOIN normals USING (feature) WHERE split = 'test' AND spread > 0 GROUP BY ALL),
weights AS (
    SELECT *, exp(score - max(score) OVER (PARTITION BY club_nbr, old_nbr, run_date)) AS weight
    FROM scores WHERE score > -10000),
shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY club_nbr, old_nbr, run_date) AS share
    FROM weights)
SELECT * FROM (SELECT club_nbr, old_nbr, run_date, event_note FROM features WHERE split = 'test')
LEFT JOIN (SELECT club_nbr, old_nbr, run_date, {_CLASS_PROBABILITIES} FROM shares GROUP BY ALL)
    USING (club_nbr, old_nbr, run_date)
"""
