"""Model registry rules for registering, accepting and promoting model versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, struct, when

MIN_AUC = 0.7
UNSTAGED, PRODUCTION = "None", "Production"
REJECTED = "rejected"
ACCEPTED = "accepted"
PROMOTED = "promoted"


def latest_version_in_stage(stage: str) -> Column:
    """Aggregate to the ``version``, ``run_id`` and ``stack_auc`` of a stage's highest version."""
    return F.max(when(col("stage") == stage, struct("version", "run_id", "stack_auc")))


def get_challengers_and_champions(registry_df: DataFrame) -> DataFrame:
    """Return the challenger and any production champion for each model with an unstaged version."""
    latest_df = registry_df.groupBy("name").agg(
        latest_version_in_stage(UNSTAGED).alias("challenger"),
        latest_version_in_stage(PRODUCTION).alias("champion"),
    )
    return latest_df.filter(isnotnull("challenger")).select(
        "name",
        *(
            col(f"{role}.{field}").alias(f"{role}_{field}")
            for role in ("challenger", "champion")
            for field in ("version", "run_id")
        ),
    )


def decision(
    challenger_auc: Column, champion_auc: Column, min_auc: float = MIN_AUC
) -> Column:
    """Reject a challenger that misses ``min_auc``; else promote it unless the champion is better."""
    return (
        when(challenger_auc.isNull() | (challenger_auc < min_auc), REJECTED)
        .when(champion_auc > challenger_auc, ACCEPTED)
        .otherwise(PROMOTED)
    )


def apply_decisions(registry_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Record each passing challenger's AUC and move promoted ones to production. Idempotent."""
    passed_df = decisions_df.filter(col("decision") != REJECTED).select(
        col("challenger_run_id").alias("run_id"), "challenger_auc", "decision"
    )
    updates = {
        "stage": when(col("decision") == PROMOTED, PRODUCTION).otherwise(col("stage")),
        "stack_auc": coalesce("challenger_auc", "stack_auc"),
    }
    return (
        registry_df.join(passed_df, "run_id", "left")
        .withColumns(updates)
        .select(*registry_df.columns)
    )


def register_version(
    registry_df: DataFrame,
    model_name: str,
    run_id: str,
    auc: float | None,
    min_auc: float = MIN_AUC,
) -> DataFrame:
    """Register a run as the next version of ``model_name`` if it is new and meets ``min_auc``.

    The version is promoted directly to production unless the serving version's logged AUC is higher.
    """
    stack_auc = lit(auc).cast("double")
    model_status_df = registry_df.filter(col("name") == model_name).agg(
        coalesce(F.max("version"), lit(0)).alias("last_version"),
        count_if(col("run_id") == run_id).alias("registered"),
        decision(
            stack_auc, latest_version_in_stage(PRODUCTION)["stack_auc"], min_auc
        ).alias("decision"),
    )
    new_version_df = model_status_df.filter(
        (col("registered") == 0) & (col("decision") != REJECTED)
    ).select(
        lit(run_id).alias("run_id"),
        lit(model_name).alias("name"),
        (col("last_version") + 1).alias("version"),
        when(col("decision") == PROMOTED, PRODUCTION)
        .otherwise(UNSTAGED)
        .alias("stage"),
        stack_auc.alias("stack_auc"),
    )
    return registry_df.unionByName(new_version_df)


def with_serving(registry_df: DataFrame) -> DataFrame:
    """Add ``serving``, which is true for each model's highest production version."""
    serving_versions_df = registry_df.groupBy("name").agg(
        latest_version_in_stage(PRODUCTION)["version"].alias("_in_use")
    )
    is_serving = (col("stage") == PRODUCTION) & (col("version") == col("_in_use"))
    return registry_df.join(serving_versions_df, "name").select(
        *registry_df.columns, is_serving.alias("serving")
    )
