"""Tests that rates updated incrementally per delivery match a full recomputation."""

from contextlib import suppress
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit, when

from stillshelf.operators import running_rates as running
from stillshelf.operators.rates import prior_rates
from stillshelf.plans import features_sql
from stillshelf.plans.features import SNAPSHOTS_TABLE
from stillshelf.plans.incremental import RateStore, update_rates
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.scratch import materialize
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.faults import Stopped, track_rows_read, fail_at_rename, fail_before_commit
from tests.tables import ON_HANDS, PICKLIST, generate_edge_case_tables, write_tables

FIRST_MONDAY = date(2024, 1, 1)


class IncrementalLoadHarness:
    """Loads deliveries into a rate store and checks it against reference SQL over all rows."""

    def __init__(self, outputs: Outputs, data_dir: Path):
        self.outputs = outputs
        self.store = RateStore(outputs)
        self._folder = data_dir
        self._rows = []
        self._rates = {}

    def send(self, delivery_id: int, rows: list[dict]) -> None:
        data_dir = write_tables(self._folder / str(delivery_id), training_rows=rows)
        update_rates(self.outputs.spark, data_dir, self.outputs.root, delivery_id)

    def send_and_check(self, delivery_id: int, rows: list[dict]) -> None:
        self.send(delivery_id, rows)
        self._rows += rows
        data_dir = write_tables(self._folder / "all", training_rows=self._rows)
        previous_rates, self._rates = self._rates, {}
        for row in run_sql(features_sql.PRIOR_OUTCOME_RATES, data_dir)[1]:
            previous_row = previous_rates.get(row[:3], ())
            self._rates[row[:3]] = (
                previous_row if previous_row[:-1] == row else (*row, delivery_id)
            )
        assert_rows_equal(self.store.read(), self._rates.values(), tolerance=0)
        columns, _ = run_sql(features_sql.RATE_SNAPSHOTS, data_dir)
        snapshots = self.outputs.table(SNAPSHOTS_TABLE).read().select(*columns)
        assert_matches_sql(snapshots, features_sql.RATE_SNAPSHOTS, data_dir)


@pytest.fixture
def deliveries(spark, tmp_path, out) -> IncrementalLoadHarness:
    return IncrementalLoadHarness(Outputs(spark, out), tmp_path)


def make_answered_item(day: int, item: int, **overrides) -> dict:
    keys = dict(
        run_date=FIRST_MONDAY + timedelta(day), club_nbr=1, old_nbr=item, item_nbr=5
    )
    attributes = dict(display_ind="Display", oh_qty=1, mkt=1, reg=1, cat=1, state="QA")
    return keys | attributes | dict(log_id=item, event_note=PICKLIST) | overrides


def test_edge_case_rows_with_sliding_window_failures_and_redelivery(deliveries):
    rows = generate_edge_case_tables()["training_rows"]
    early_rows = [row for row in rows[:700] if row["run_date"] < date(2024, 4, 1)]
    deliveries.send_and_check(1, [])
    deliveries.send_and_check(2, early_rows)
    with fail_at_rename(3), pytest.raises(Stopped):
        deliveries.send(3, rows[400:1000])
    assert deliveries.store.finished() == [1, 2]
    with fail_before_commit("outcome_rates"), pytest.raises(Stopped):
        deliveries.send(3, rows[400:1000])
    deliveries.send_and_check(3, rows[400:1000])
    deliveries.send_and_check(4, rows)
    files = deliveries.store.rates.stored.files()
    deliveries.send_and_check(5, rows)
    assert deliveries.store.rates.stored.files() == files
    assert deliveries.store.finished() == [1, 2, 3, 4, 5]


def test_late_row_does_not_read_or_rewrite_earlier_week_partitions(deliveries):
    history = [make_answered_item(day, item) for day in range(70) for item in range(3)]
    deliveries.send_and_check(
        1, [*history, make_answered_item(3, 9, cat=2), make_answered_item(60, 9, cat=2)]
    )
    files = set(deliveries.store.rates.stored.files())
    # The lower item_nbr supersedes category 2's only row on a second day, which removes its rate.
    late_rows = [make_answered_item(60, 9, item_nbr=4, event_note=ON_HANDS)]
    with track_rows_read() as rows_read, fail_before_commit(SNAPSHOTS_TABLE), suppress(
        Stopped
    ):
        deliveries.send(2, late_rows)
    affected_partitions = {"week_start=2024-02-26", "week_start=2024-03-04"}
    assert {file.parent.name for file in rows_read} == affected_partitions
    assert sum(count for file, count in rows_read.items() if "rows" in file.parts) == 22

    deliveries.send_and_check(2, late_rows)
    rewritten = files - set(deliveries.store.rates.stored.files())
    assert {Path(file).parent.name for file in rewritten} == affected_partitions
    assert deliveries.store.read().filter("level = 'cat' AND level_key = '2'").isEmpty()


def test_far_future_date_evicts_all_history_from_window(deliveries):
    deliveries.send_and_check(
        1, [make_answered_item(day, 1, log_id=None) for day in range(9)]
    )
    deliveries.send_and_check(2, [make_answered_item(500, 1), make_answered_item(5, 2)])
    assert (
        deliveries.store.read().isEmpty() and len(deliveries.store.rates.dates()) == 1
    )


def test_incremental_rates_match_full_recomputation_for_high_cardinality_keys(
    spark, capsys
):
    row_id = col("id")
    df = spark.range(9000).select(
        when(row_id % 7 > 0, row_id).alias("log_id"),
        date_from_unix_date((row_id % 11 - 5).cast("int")).alias("run_date"),
        when(row_id % 3 == 0, PICKLIST)
        .when(row_id % 5 == 0, ON_HANDS)
        .alias("event_note"),
        when(row_id % 4 > 0, "QA").alias("state"),
        (row_id % 2500).alias("item_nbr"),
        *((row_id % 6).alias(name) for name in ("mkt", "reg", "club_nbr", "cat")),
        lit(1).alias("sign"),
    )
    deltas = materialize(running.daily_count_deltas(df))
    rates = running.compute_incremental_rates(
        materialize(running.sum_counts([deltas])), [deltas], None, 3
    )
    rates.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "Aggregate" not in plan
    assert_rows_equal(
        rates, [(*row, 3) for row in collect_rows(prior_rates(df))], tolerance=0
    )
