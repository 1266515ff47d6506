"""Publish one warehouse table per registered model, holding its production version's report."""

import uuid
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from stillshelf.concurrency import run_concurrently
from stillshelf.functions.scores import predicted_note
from stillshelf.operators.classification import classification_report, confusion_counts
from stillshelf.operators.joins import broadcast_if_small, measure_bytes
from stillshelf.operators.registry import PRODUCTION, latest_version_in_stage
from stillshelf.plans.matching import DEFAULT_JOB_DATE
from stillshelf.plans.promotion import read_current_registry, promotion_job
from stillshelf.sources.catalog import Namespace, table_name_for
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import MODEL_REPORT
from stillshelf.sources.scratch import materialize, scratch_scope
from stillshelf.sources.tables import create_small_df


def report_table_name(model_name: str) -> str:
    """Return the name of a model's report table, such as ``report_shelf_prod``."""
    return table_name_for("report", model_name)


def publish_reports(
    holdout_df: DataFrame, registry_df: DataFrame, warehouse: Namespace
) -> None:
    """Overwrite each model's table with the report for its highest production version.

    All reports are computed in one pass over the holdout set. If a model has no production version,
    or that version has no labelled rows, any existing table is left unchanged.
    """
    latest_df = registry_df.groupBy("name").agg(
        latest_version_in_stage(PRODUCTION).alias("serving")
    )
    serving_df = latest_df.select("name", "serving.*")
    version_cols = ["name", "version", "run_id"]
    scores_df = holdout_df.join(
        broadcast_if_small(serving_df, measure_bytes(registry_df)), "run_id"
    )
    confusion_df = confusion_counts(
        scores_df, version_cols, col("event_note"), predicted_note()
    )

    def publish_report(reports_df: DataFrame, model: Row) -> None:
        report_df = reports_df.filter(col("name") == model.name).hint("rebalance")
        properties = {
            "model": model.name,
            "model_version": model.version,
            "run_id": model.run_id,
        }
        warehouse.replace(
            report_table_name(model.name), report_df, MODEL_REPORT, **properties
        )

    with scratch_scope():
        reports_df = materialize(classification_report(confusion_df, version_cols))
        models = reports_df.select(*version_cols).distinct().collect()
        run_concurrently(
            warehouse.spark,
            *(partial(publish_report, reports_df, model) for model in models),
        )


def read_reports(registry_df: DataFrame, warehouse: Namespace) -> DataFrame:
    """Union the registered models' existing report tables, adding each model's ``name``."""
    names = sorted(row.name for row in registry_df.select("name").distinct().collect())
    tables = [
        (n, warehouse.read(report_table_name(n)))
        for n in names
        if warehouse.has(report_table_name(n))
    ]
    tables = tables or [("", create_small_df(warehouse.spark, [], MODEL_REPORT))]
    return reduce(
        DataFrame.union, (df.select(lit(n).alias("name"), "*") for n, df in tables)
    )


def publish_serving_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None, namespace: str
) -> DataFrame:
    """Sync the report tables in a warehouse namespace with the model registry."""
    registry_df = read_current_registry(Outputs(spark, output_dir), data_dir)
    warehouse = Namespace(spark, namespace)
    publish_reports(
        read_input(spark, data_dir, "holdout_scores"), registry_df, warehouse
    )
    return read_reports(registry_df, warehouse)


def warehouse_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    as_of: date = DEFAULT_JOB_DATE,
) -> DataFrame:
    """Publish the reports, run promotion and republish; return the ``before`` and ``after`` reports.

    If no ``namespace`` is given, a new one is created in the output directory.
    """
    outputs = Outputs(spark, output_dir)
    if namespace:
        warehouse = Namespace(spark, namespace)
    else:
        new_namespace = f"model_reports_{uuid.uuid4().hex}"
        warehouse = Namespace(spark, new_namespace, outputs.path(new_namespace))
    holdout_df = read_input(spark, data_dir, "holdout_scores")

    def publish_phase(phase: str, registry_df: DataFrame) -> DataFrame:
        publish_reports(holdout_df, registry_df, warehouse)
        return read_reports(registry_df, warehouse).select(
            lit(phase).alias("phase"), "*"
        )

    before_df = materialize(
        publish_phase("before", read_input(spark, data_dir, "model_versions"))
    )
    return before_df.union(
        publish_phase("after", promotion_job(spark, data_dir, outputs.root, as_of))
    )
