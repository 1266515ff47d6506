"""Compare each model's challenger version with its production champion and promote the better."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from stillshelf.functions.scores import note_from_index, predicted_index, rank_score
from stillshelf.operators import registry as rules
from stillshelf.operators.joins import broadcast_if_small, measure_bytes
from stillshelf.plans.evaluation import auc_per_run
from stillshelf.plans.features import ROW_KEY
from stillshelf.plans.matching import DEFAULT_JOB_DATE
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs

_ROLES = ("champion", "challenger")


def read_current_registry(outputs: Outputs, data_dir: str) -> DataFrame:
    """Read the stored model registry, falling back to the input table if there is none."""
    if outputs.registry.exists():
        return outputs.registry.read()
    return read_input(outputs.spark, data_dir, "model_versions")


def _get_champion_challenger_scores(
    holdout: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the holdout scores of champions and challengers, with model ``name`` and ``role``."""
    role_structs = [
        struct(col(f"{role}_run_id").alias("run_id"), lit(role).alias("role"))
        for role in _ROLES
    ]
    runs = rules.get_challengers_and_champions(registry).select(
        "name",
        isnotnull("champion_run_id").alias("has_champion"),
        inline(array(*role_structs)),
    )
    # The runs are a subset of the registry, so its size is an upper bound for the broadcast check.
    return holdout.join(broadcast_if_small(runs, measure_bytes(registry)), "run_id")


def decide_promotions(
    holdout: DataFrame, registry: DataFrame, gate: float = rules.MIN_AUC
) -> DataFrame:
    """Return each model's champion and challenger, their holdout AUCs and the ``decision``."""
    aucs = (
        auc_per_run(
            _get_champion_challenger_scores(holdout, registry), ["name", "role"]
        )
        .groupBy("name")
        .agg(
            *(
                F.max(when(col("role") == r, col("auc"))).alias(f"{r}_auc")
                for r in _ROLES
            )
        )
    )
    decision = rules.decision(col("challenger_auc"), col("champion_auc"), gate)
    return (
        rules.get_challengers_and_champions(registry)
        .join(aucs, "name", "left")
        .withColumn("decision", decision)
    )


def champion_challenger(
    spark: SparkSession,
    data_dir: str,
    gate: float = rules.MIN_AUC,
    results_dir: str | None = None,
) -> DataFrame:
    """Report whether each model's latest unstaged version is rejected, accepted or promoted."""
    holdout = read_input(spark, data_dir, "holdout_scores")
    registry = read_current_registry(Outputs(spark, results_dir), data_dir)
    return decide_promotions(holdout, registry, gate).select(
        "name",
        "challenger_version",
        "challenger_auc",
        "champion_version",
        "champion_auc",
        "decision",
    )


def promotion_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_JOB_DATE,
) -> DataFrame:
    """Record the decisions for ``as_of``, merge them into the stored registry, and read it back.

    Decisions are computed once per date. A rerun applies the recorded ones, because recomputing
    them after a promotion would make an older version the challenger.
    """
    outputs = Outputs(spark, output_dir)
    registry = read_current_registry(outputs, data_dir)
    decisions_table = outputs.table(f"promotion_decisions/{as_of}")
    if not decisions_table.exists():
        decisions_table.replace(
            decide_promotions(read_input(spark, data_dir, "holdout_scores"), registry)
        )
    merged = rules.apply_decisions(registry, decisions_table.read())
    return rules.with_serving(outputs.registry.replace(merged))


def run_comparison(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Return the row count and mean rank change per pair of champion and challenger predictions."""
    registry = read_current_registry(Outputs(spark, results_dir), data_dir)
    scores = _get_champion_challenger_scores(
        read_input(spark, data_dir, "holdout_scores"), registry
    )
    pivot_aggs = [
        F.max(when(col("role") == role, col(col_name))).alias(f"{role}_{col_name}")
        for role in _ROLES
        for col_name in ("index", "rank")
    ]
    paired = (
        scores.filter("has_champion")
        .withColumns({"index": predicted_index(), "rank": rank_score()})
        .groupBy("name", *ROW_KEY)
        .agg(*pivot_aggs)
    )
    class_cols = [
        coalesce(note_from_index(col(f"{role}_index")), lit("missing")).alias(
            f"{role}_class"
        )
        for role in _ROLES
    ]
    return paired.groupBy("name", *class_cols).agg(
        count("*").alias("n_rows"),
        avg(F.abs(col("champion_rank") - col("challenger_rank"))).alias(
            "mean_rank_change"
        ),
    )
