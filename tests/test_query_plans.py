"""Test that physical plans retain the optimizations needed for large inputs."""

import re

import pytest

from stillshelf.operators.rates import prior_rates
from stillshelf.plans import cutoffs, evaluation, matching, splits
from stillshelf.sources.csv_files import parse_lines
from stillshelf.sources.inputs import read_input
from stillshelf.sources.schemas import EXPORT_RECORD


@pytest.fixture
def final_plan(capsys, configure):
    """Provide a function that executes a DataFrame and returns its final physical plan as text."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return get_final_plan


def test_threshold_sweep_pushes_down_filters_and_avoids_single_partition(
    spark, tiny_data, final_plan
):
    plan = final_plan(cutoffs.threshold_sweep(spark, tiny_data))
    for pushed_filter in (
        "GreaterThanOrEqual(event_ts",
        "EqualTo(event_txt",
        "LessThanOrEqual(run_date",
    ):
        assert pushed_filter in plan
    assert plan.count("FileScan") == 2
    assert "SinglePartition" not in plan and "Join" not in plan


def test_clean_log_deduplicates_before_shuffle_and_scans_once(
    spark, tiny_data, final_plan
):
    log_df = read_input(spark, tiny_data, "action_log")
    plan = final_plan(matching.clean_log(log_df, matching.DEFAULT_JOB_DATE))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_all_nine_rate_levels_share_one_column_pruned_scan(
    spark, tiny_data, final_plan
):
    plan = final_plan(prior_rates(read_input(spark, tiny_data, "training_rows")))
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 2
    assert "item_desc" not in plan


def test_roc_auc_avoids_joins_and_single_partition(spark, tiny_data, final_plan):
    plan = final_plan(evaluation.roc_auc(spark, tiny_data))
    assert "SinglePartition" not in plan and "Join" not in plan
    assert "p_update_loc" not in plan
    # Three shuffles: by score, by score bucket, and a final one with one row per bucket.
    assert plan.count("Exchange hashpartitioning") == 3


def test_split_sizing_reads_only_six_columns(spark, tiny_data, final_plan):
    plan = final_plan(
        splits.count_clean_rows_per_day(read_input(spark, tiny_data, "training_rows"))
    )
    (columns,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert len(columns.split(",")) == 6 and "Window" not in plan


def test_filter_on_parsed_lines_does_not_repeat_parsing(spark, tiny_data, final_plan):
    parsed_df = parse_lines(
        read_input(spark, tiny_data, "export_lines"), "line_text", EXPORT_RECORD
    )
    assert final_plan(parsed_df.filter("ok")).count("regexp_extract_all") == 1
