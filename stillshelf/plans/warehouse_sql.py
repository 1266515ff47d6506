"""DuckDB SQL for the reports of production model versions, before and after promotion."""

from stillshelf.plans.evaluation_sql import CLASSIFICATION_REPORT
from stillshelf.plans.promotion_sql import PROMOTED_REGISTRY


def _production_reports_sql(registry_sql: str) -> str:
    return f"""
    SELECT name, reports.* EXCLUDE (run_id)
    FROM reports JOIN (
        SELECT name, run_id FROM ({registry_sql}) WHERE stage = 'Production'
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY version DESC, run_id DESC) = 1)
        USING (run_id)
    """


SERVING_REPORTS = f"""
WITH reports AS ({CLASSIFICATION_REPORT}),
earlier AS ({_production_reports_sql("FROM model_versions")}),
later AS ({_production_reports_sql(PROMOTED_REGISTRY)})
SELECT 'before' AS phase, * FROM earlier
UNION ALL SELECT 'after', * FROM later
UNION ALL SELECT 'after', * FROM earlier WHERE name NOT IN (SELECT name FROM later)
"""
