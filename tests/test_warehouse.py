"""Tests for publishing tables to the Spark session catalog."""

import re
import uuid

import pytest
from pyspark.sql.functions import col, when

from stillshelf.plans import evaluation_sql, warehouse
from stillshelf.sources.catalog import Namespace, table_name_for
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import MODEL_REPORT
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture
def database(spark, tmp_path) -> str:
    name = f"test_{uuid.uuid4().hex}"
    Namespace(spark, name, str(tmp_path / "it's a warehouse"))
    return name


def build_report_sql(run_id: str) -> str:
    reports_sql = evaluation_sql.CLASSIFICATION_REPORT
    return f"SELECT * EXCLUDE (run_id) FROM ({reports_sql}) WHERE run_id = '{run_id}'"


def test_similar_labels_map_to_unique_sanitized_table_names():
    labels = [
        "a_b",
        "A_b",
        "a-b",
        "a b",
        "a__b",
        "a.b",
        "a`b",
        "",
        "_",
        "é",
        "x" * 300,
        "x" * 301,
    ]
    names = [table_name_for("report", label) for label in labels]
    assert names[0] == "report_a_b" and len(set(names)) == len(labels)
    assert all(re.fullmatch("[a-z0-9_]{1,128}", name) for name in names)


def test_report_table_tracks_production_version_and_retains_last_report(
    spark, awkward_data, out, database
):
    registry_df = read_input(spark, awkward_data, "model_versions")
    table_name = f"{database}.report_better"

    def promote_and_publish(run_id: str) -> None:
        stage = when(col("run_id") == run_id, "Production").otherwise("Archived")
        Outputs(spark, out).registry.replace(registry_df.withColumn("stage", stage))
        warehouse.publish_serving_reports(spark, awkward_data, out, database)

    # Version 2 has no holdout rows.
    for production_version, reported_version in [
        (1, 1),
        (1, 1),
        (4, 4),
        (2, 4),
        (0, 4),
    ]:
        promote_and_publish(f"better-{production_version}")
        report_df = spark.sql(f"SELECT * FROM {table_name}")
        assert_matches_sql(
            report_df, build_report_sql(f"better-{reported_version}"), awkward_data
        )
    assert spark.table(table_name).schema == MODEL_REPORT
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())["run_id"]
        == "better-4"
    )
    assert [t.name for t in spark.catalog.listTables(database)] == ["report_better"]


def test_replace_backs_up_table_created_by_another_tool(spark, table, database):
    table("other int", [(7,)]).write.saveAsTable(f"{database}.taken")
    report_df = table("support int, index string", [(3, "x")])
    Namespace(spark, database).replace(
        "taken", report_df, MODEL_REPORT, model="it's \\ odd"
    )
    assert_rows_equal(spark.table(f"{database}.taken"), [("x", None, None, None, 3.0)])
    (backup_name,) = {t.name for t in spark.catalog.listTables(database)} - {"taken"}
    assert_rows_equal(spark.table(f"{database}.{backup_name}"), [(7,)])


def test_empty_registry_publishes_no_reports(spark, awkward_data, database):
    registry_df = read_input(spark, awkward_data, "model_versions").limit(0)
    holdout_df = read_input(spark, awkward_data, "holdout_scores")
    namespace = Namespace(spark, database)
    warehouse.publish_reports(holdout_df, registry_df, namespace)
    reports_df = warehouse.read_reports(registry_df, namespace)
    assert (reports_df.columns, reports_df.count()) == (
        ["name", *MODEL_REPORT.names],
        0,
    )
