"""DuckDB SQL for feature drift, using explicit lists of decile bin edges."""

from stillshelf.functions.notes_sql import nan_to_null_sql
from stillshelf.ml.inputs import STAGE1_FEATURES
from stillshelf.plans.encoding_sql import MODEL_FEATURES
from stillshelf.plans.features_sql import RATE_SNAPSHOTS, join_rates_sql

_LOG_COLUMNS = ", ".join(
    f"ln(1 + greatest(coalesce({nan_to_null_sql(name)}, 0), 0)::DOUBLE) AS {name}_log"
    for name in STAGE1_FEATURES
)

INPUT_DRIFT = f"""
WITH sides AS MATERIALIZED (
    SELECT true AS is_train, COLUMNS('_log$') FROM ({MODEL_FEATURES}) WHERE split = 'train'
    UNION ALL
    SELECT false, {_LOG_COLUMNS}
    FROM ({join_rates_sql("FROM candidate_items", RATE_SNAPSHOTS, same_day=False)})),
cells AS (FROM sides UNPIVOT (x FOR feature IN (COLUMNS('_log$')))),
ordered AS (SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE is_train GROUP BY ALL),
edges AS (
    SELECT feature, list_distinct([0] || [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)]) AS es
    FROM ordered),
bins AS (
    SELECT feature, len([e FOR e IN es IF e < x]) AS bin,
           count(*) FILTER (is_train) AS t, count(*) FILTER (NOT is_train) AS c
    FROM cells JOIN edges USING (feature) GROUP BY feature, bin),
shares AS (
    SELECT feature, greatest(t / sum(t) OVER (PARTITION BY feature), 1e-4) AS t,
           greatest(c / sum(c) OVER (PARTITION BY feature), 1e-4) AS c
    FROM bins),
stability AS (SELECT feature, sum((c - t) * ln(c / t)) AS psi FROM shares GROUP BY ALL)
SELECT feature,
       count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS candidate_rows,
       avg(x) FILTER (is_train) AS train_mean, avg(x) FILTER (NOT is_train) AS candidate_mean,
       avg((x = 0)::INT) FILTER (is_train) AS train_zero_share,
       avg((x = 0)::INT) FILTER (NOT is_train) AS candidate_zero_share, psi
FROM cells JOIN stability USING (feature) GROUP BY ALL
"""
