"""Tests for outcome rate features: values, target leakage, storage and incremental merges."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from stillshelf.operators.joins import BROADCAST_LIMIT_SETTING
from stillshelf.operators.rates import RATES, attach_rates, prior_rates, stored_rates
from stillshelf.outcomes import NO_ACTION
from stillshelf.plans import deliveries, deliveries_sql, features, features_sql
from stillshelf.session import CODEGEN_MAX_FIELDS_SETTING
from stillshelf.sources.csv_files import read_csv
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.tables import Table
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.faults import Stopped, fail_before_commit
from tests.tables import ON_HANDS, PICKLIST, write_tables


@pytest.fixture
def two_stores(tmp_path) -> str:
    answers = [(1, 1, NO_ACTION), (1, 1, NO_ACTION), (1, 1, PICKLIST), (1, 2, ON_HANDS)]
    answers += [(1, 4, NO_ACTION), (2, 1, PICKLIST), (2, 2, PICKLIST)]
    rows = [
        dict(
            log_id=i,
            old_nbr=i,
            club_nbr=store,
            run_date=date(2024, 1, day),
            event_note=note,
        )
        | dict(display_ind="Display", oh_qty=1)
        for i, (store, day, note) in enumerate(answers)
    ]
    return write_tables(tmp_path / "in", training_rows=rows)


def test_prior_rates_use_only_strictly_earlier_dates(spark, two_stores):
    assert_rows_equal(
        features.prior_outcome_rates(spark, two_stores).drop("level"),
        [
            ("1", date(2024, 1, 2), 3, 0.667, 0.333, 0.0, 0.0, 0.0),
            ("1", date(2024, 1, 4), 4, 0.5, 0.25, 0.25, 0.0, 0.0),
            ("2", date(2024, 1, 2), 1, 0.0, 1.0, 0.0, 0.0, 0.0),
        ],
    )


def test_rates_support_custom_aggregation_levels(spark, two_stores):
    levels = {"stock": ("oh_qty", "display_ind")}
    df = read_input(spark, two_stores, "training_rows")
    enriched_df = attach_rates(
        df, prior_rates(df, levels), same_day=True, levels=levels
    )
    rates_df = enriched_df.select(
        F.day("run_date"), "stock_add_to_picklist_tpr"
    ).distinct()
    assert_rows_equal(rates_df, [(1, None), (2, 0.5), (4, 0.5)])


def test_rates_do_not_leak_same_day_or_future_outcomes(spark, awkward_data):
    change_date = date(2024, 3, 12)
    run_date = col("run_date")
    df = read_input(spark, awkward_data, "training_rows")
    new_note = when(run_date >= change_date, PICKLIST).otherwise(col("event_note"))
    changed_df = prior_rates(df.withColumn("event_note", new_note)).exceptAll(
        prior_rates(df)
    )
    assert changed_df.agg(F.min(run_date)).first()[0] > change_date


def test_cleaning_is_idempotent(spark, awkward_data):
    cleaned_df = features.clean_training_rows(spark, awkward_data)
    assert_rows_equal(features.clean_rows(cleaned_df), collect_rows(cleaned_df))


def test_features_match_sql_with_broadcast_joins_disabled(
    spark, awkward_data, configure
):
    configure(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    features_df = features.feature_job(spark, awkward_data)
    assert_matches_sql(features_df, features_sql.FEATURES, awkward_data)


def test_rate_snapshots_overwrite_previous_output(spark, awkward_data, two_stores, out):
    assert (
        features.rate_snapshots(spark, awkward_data, out)
        .select("level")
        .distinct()
        .count()
        == 9
    )
    expected = [("club_nbr", "1", date(2024, 1, 4), 0.5, 0.25, 0.25, 0.0, 0.0)]
    assert_rows_equal(features.rate_snapshots(spark, two_stores, out), expected)

    parquet_df = spark.read.parquet(f"{out}/rate_snapshots")
    for df in (
        parquet_df,
        read_csv(spark, f"{out}/rate_snapshots_csv", parquet_df.schema),
    ):
        assert_rows_equal(df.select("level", "level_key", "run_date", *RATES), expected)


def test_merge_handles_out_of_order_interrupted_and_duplicate_deliveries(
    spark, awkward_data, out
):
    outputs = Outputs(spark, out)
    df = read_input(spark, awkward_data, "training_rows")
    # The first delivery omits the latest dates, so the window advances on a later merge.
    # The other two deliveries supersede rows from the first.
    bucket = pmod(xxhash64("unit_retail", "oh_qty"), lit(3))
    batch = when((bucket == 0) & (col("run_date") > date(2024, 4, 30)), 2).otherwise(
        bucket
    )

    def merge_batch(batch_id: int, delivery_id: str) -> None:
        deliveries.merge_delivery(df.filter(batch == batch_id), delivery_id, outputs)

    merge_batch(9, "empty")
    merge_batch(0, "first")
    with fail_before_commit("outcome_counts"), pytest.raises(Stopped):
        merge_batch(2, "third")
    for batch_id, delivery_id in [
        (2, "third"),
        (1, "second"),
        (1, "second"),
        (0, "first again"),
    ]:
        merge_batch(batch_id, delivery_id)

    counts_table = deliveries.outcome_counts_table(outputs)
    assert_matches_sql(counts_table.read(), deliveries_sql.OUTCOME_COUNTS, awkward_data)
    recorded_deliveries = counts_table.stored.notes()["deliveries"]
    assert recorded_deliveries == ["empty", "first", "third", "second", "first again"]


@pytest.mark.parametrize("own_limit, fused", [(None, False), ("100", True)])
def test_wide_features_use_whole_stage_codegen_only_when_configured(
    spark, two_stores, capsys, own_limit, fused
):
    session = spark.newSession()
    if own_limit:
        session.conf.set(CODEGEN_MAX_FIELDS_SETTING, own_limit)
    features.feature_job(session, two_stores).filter("oh_qty > 0").explain()
    assert ("*(1)" in capsys.readouterr().out) == fused


def test_snapshot_writes_do_not_rescan_rate_history(spark, two_stores, out):
    rates_df = stored_rates(read_input(spark, two_stores, "training_rows"))
    original_stage, input_file_sets = Table.stage, []

    def spy_stage(table: Table, df, **metadata):
        if table.path.startswith(out):
            input_file_sets.append(set(df.inputFiles()))
        return original_stage(table, df, **metadata)

    with patch.object(Table, "stage", spy_stage):
        snapshots_df = features.write_snapshots(rates_df, f"{out}/snapshots")
    assert len(input_file_sets) == 2 and all(
        files.isdisjoint(rates_df.inputFiles()) for files in input_file_sets
    )
    assert_rows_equal(
        snapshots_df.select("level_key", "run_date"), [("1", date(2024, 1, 4))]
    )
