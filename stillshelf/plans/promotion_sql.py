"""DuckDB SQL for promotion decisions, the updated registry and the run comparison."""

from stillshelf.plans.evaluation_sql import ACTION_SCORES, ROC_AUC


def _latest_version_sql(stage: str) -> str:
    return f"""
    SELECT * FROM model_versions WHERE stage = '{stage}'
    QUALIFY version = max(version) OVER (PARTITION BY name)
    """


DECISIONS = f"""
WITH aucs AS ({ROC_AUC})
SELECT fresh.name, fresh.version AS challenger_version, a.auc AS challenger_auc,
       held.version AS champion_version, b.auc AS champion_auc,
       CASE WHEN a.auc IS NULL OR a.auc < 0.7 THEN 'rejected'
            WHEN b.auc IS NULL OR b.auc <= a.auc THEN 'promoted'
            ELSE 'accepted' END AS decision
FROM ({_latest_version_sql("None")}) fresh LEFT JOIN ({_latest_version_sql("Production")}) held USING (name)
LEFT JOIN aucs a ON a.run_id = fresh.run_id
LEFT JOIN aucs b ON b.run_id = held.run_id
"""

PROMOTED_REGISTRY = f"""
WITH merged AS (
    SELECT run_id, v.name, version,
           CASE WHEN decision = 'promoted' THEN 'Production' ELSE stage END AS stage,
           CASE WHEN decision <> 'rejected' THEN challenger_auc ELSE stack_auc END AS stack_auc
    FROM model_versions v
    LEFT JOIN ({DECISIONS}) d ON d.name = v.name AND d.challenger_version = v.version)
SELECT *, version IS NOT DISTINCT FROM
          max(version) FILTER (stage = 'Production') OVER (PARTITION BY name) AS serving
FROM merged
"""

RUN_COMPARISON = f"""
WITH scores AS ({ACTION_SCORES}),
rivals AS (
    SELECT name, held.run_id AS champion, fresh.run_id AS challenger
    FROM ({_latest_version_sql("Production")}) held JOIN ({_latest_version_sql("None")}) fresh USING (name))
SELECT name, coalesce(a.predicted, 'missing') AS champion_class,
       coalesce(b.predicted, 'missing') AS challenger_class,
       count(*) AS n_rows, avg(abs(a.rank - b.rank)) AS mean_rank_change
FROM (FROM rivals JOIN scores ON run_id = champion) a
FULL JOIN (FROM rivals JOIN scores ON run_id = challenger) b
    USING (name, club_nbr, old_nbr, run_date)
GROUP BY ALL
"""
