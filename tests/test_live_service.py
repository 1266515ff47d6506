"""Integration tests for training on deliveries, streaming with the latest release, and rollback."""

import shutil
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from stillshelf.ml.learners import Settings
from stillshelf.ml.store import SavedModel
from stillshelf.operators.joins import BROADCAST_LIMIT_SETTING
from stillshelf.operators.merge import DatedTable
from stillshelf.plans import features_sql, splits
from stillshelf.plans.features import SNAPSHOTS_TABLE, stage_snapshots
from stillshelf.plans.incremental import train_on_deliveries, update_rates
from stillshelf.plans.rollback import archive_release, roll_back
from stillshelf.plans.serving import score_with_release
from stillshelf.plans.training import LATEST_MODEL, STAGE1_MODELS, TrainingOptions
from stillshelf.sources.outputs import Outputs
from stillshelf.streaming.follow import run_stream
from stillshelf.streaming.live_listing import (
    listings_table,
    start_listing,
    stream_listings,
)
from stillshelf.streaming.runtime import read_input_stream
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.faults import Stopped, fail_at_rename, fail_before_commit
from tests.tables import write_table_file, write_tables

FAST_SETTINGS = Settings(trees=2, logistic_iterations=2, stage1_steps=2)


@pytest.fixture(scope="module")
def trained(spark, tiny_data, tmp_path_factory) -> str:
    """An output directory containing two deliveries and a release trained on them."""
    base_dir = tmp_path_factory.mktemp("deliveries")
    rows = pq.read_table(f"{tiny_data}/training_rows.parquet").to_pylist()
    out = f"{base_dir}/out"
    for delivery_id in (0, 1):
        delivery_dir = write_tables(
            base_dir / str(delivery_id), training_rows=rows[delivery_id::2]
        )
        update_rates(spark, delivery_dir, out, delivery_id)
    for name in ("published_cutoffs", "model_versions"):
        shutil.copy(f"{tiny_data}/{name}.parquet", base_dir)
    with patch.object(
        splits, "stored_rates", side_effect=AssertionError("rates were computed")
    ):
        train_on_deliveries(
            spark, str(base_dir), out, TrainingOptions(settings=FAST_SETTINGS)
        )
    return out


@pytest.fixture
def outputs(spark, trained, out) -> Outputs:
    return Outputs(spark, shutil.copytree(trained, out))


@pytest.fixture
def candidates(tiny_data) -> list[dict]:
    return pq.read_table(f"{tiny_data}/candidate_items.parquet").to_pylist()


def get_batch_scored_rows(outputs: Outputs, data_dir: str) -> list[tuple]:
    return collect_rows(score_with_release(outputs.spark, data_dir, outputs.root))


def test_incremental_features_and_snapshots_match_full_recomputation(
    tiny_data, outputs
):
    queries = {
        "split_rows": features_sql.FEATURES,
        SNAPSHOTS_TABLE: features_sql.RATE_SNAPSHOTS,
    }
    for name, sql in queries.items():
        columns, _ = run_sql(sql, tiny_data)
        assert_matches_sql(outputs.table(name).read().select(*columns), sql, tiny_data)
    assert outputs.releases.latest()["number"] == 1


def test_training_requires_a_delivery_and_listing_requires_a_release(
    spark, candidates, tmp_path, out
):
    write_table_file(
        tmp_path / "candidate_items.parquet/0.parquet", "candidate_items", candidates
    )
    with pytest.raises(FileNotFoundError, match="state/rates"):
        train_on_deliveries(spark, str(tmp_path), out)
    with pytest.raises(StreamingQueryException, match="no model has been released"):
        run_stream(spark, str(tmp_path), out, "listings")


def test_stream_without_broadcasts_writes_exactly_once_after_restart(
    spark, tiny_data, outputs, configure
):
    expected = get_batch_scored_rows(outputs, tiny_data)
    original_add_new = DatedTable.add_new

    def add_then_fail(*args) -> None:
        original_add_new(*args)
        raise Stopped

    configure({BROADCAST_LIMIT_SETTING: "0"})
    with patch.object(DatedTable, "add_new", add_then_fail):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            stream_listings(spark, tiny_data, outputs.root)
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
    assert_rows_equal(
        stream_listings(spark, tiny_data, outputs.root).drop("run_date"), expected
    )


def test_running_stream_picks_up_new_release_and_preserves_earlier_decisions(
    spark, tiny_data, outputs, candidates, tmp_path
):
    def write_input_file(file_index: int, rows: list[dict]) -> None:
        write_table_file(
            temp_file := tmp_path / "candidate_items.parquet/_draft",
            "candidate_items",
            rows,
        )
        temp_file.rename(temp_file.with_name(f"{file_index}.parquet"))

    early_ids = {row["candidate_id"] for row in candidates[:20]}
    old_release_rows = get_batch_scored_rows(outputs, tiny_data)
    write_input_file(0, candidates[:10])
    stream = read_input_stream(spark, str(tmp_path), "candidate_items")
    query = start_listing(stream, tiny_data, outputs, "100 milliseconds")
    try:
        query.processAllAvailable()
        with patch.object(
            SavedModel, "load", side_effect=AssertionError("loaded again")
        ):
            write_input_file(1, candidates[5:20])
            query.processAllAvailable()
        options = TrainingOptions(stage1="load", settings=Settings(stage2_rounds=1))
        train_on_deliveries(spark, tiny_data, outputs.root, options)
        write_input_file(2, candidates[15:])
        query.processAllAvailable()
    finally:
        query.stop()

    new_release_rows = get_batch_scored_rows(outputs, tiny_data)
    assert {row[-3] for row in old_release_rows}.isdisjoint(
        row[-3] for row in new_release_rows
    )
    expected = [row for row in old_release_rows if row[0] in early_ids]
    expected += [row for row in new_release_rows if row[0] not in early_ids]
    assert_rows_equal(listings_table(outputs).read().drop("run_date"), expected)


def test_interrupted_rollback_restores_archived_release_exactly_once(
    spark, tiny_data, outputs
):
    job_args = (spark, tiny_data, outputs.root)
    cutoffs_table = outputs.published_cutoffs
    original_rows = get_batch_scored_rows(outputs, tiny_data)
    original_cutoffs = collect_rows(cutoffs_table.read())
    with fail_at_rename(5), pytest.raises(Stopped):
        archive_release(*job_args)
    with pytest.raises(LookupError, match="release 1 has not been kept"):
        roll_back(*job_args, 1)
    for _ in range(2):
        assert_rows_equal(archive_release(*job_args), original_cutoffs)

    stage1_model = SavedModel(spark, outputs.path(f"{STAGE1_MODELS}/gaussian_nb"))
    region_rates = outputs.table(SNAPSHOTS_TABLE).read().filter("level = 'reg'")
    changed_cutoffs = cutoffs_table.read().withColumn("nosales_club_thresh", lit(0.99))
    cutoffs_with_new_store = changed_cutoffs.union(
        spark.sql("VALUES (-1L, 0.99D, 0.25D)")
    )
    outputs.releases.publish(
        [
            SavedModel(spark, outputs.path(LATEST_MODEL)).stage_copy(stage1_model),
            *stage_snapshots(region_rates, outputs.path(SNAPSHOTS_TABLE)),
            cutoffs_table.stage(cutoffs_with_new_store),
        ]
    )

    with fail_before_commit(SNAPSHOTS_TABLE), pytest.raises(Stopped):
        roll_back(*job_args, 1)
    assert_rows_equal(
        score_with_release(*job_args),
        [(*row[:2], 3, *row[3:]) for row in original_rows],
    )
    assert_rows_equal(
        roll_back(*job_args, 1).filter("current AND release > 1").select("release"),
        [(3,)] * 4,
    )
    assert_rows_equal(cutoffs_table.read(), [*original_cutoffs, (-1, None, 0.25)])
