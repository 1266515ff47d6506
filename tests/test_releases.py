"""Test that multi-table releases are atomic for readers, wherever the writer fails."""

import shutil
from contextlib import suppress
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stillshelf.sources import tables
from stillshelf.sources.outputs import Outputs
from tests.faults import Stopped, fail_at_rename

DAYS = [date(2024, 4, day) for day in (1, 2, 3)]


@pytest.fixture
def release(table):
    """Provide a function that releases a version of plain, CSV and day-partitioned tables."""

    def publish(outputs: Outputs, version: int) -> int:
        df = table("version int, day date", [(version, DAYS[0])])
        changes = [
            outputs.table("whole").stage(df),
            outputs.csv("text", df.schema).stage(df),
            outputs.sliced("days", "day").stage(df, covers=DAYS[:1]),
        ]
        return outputs.releases.publish(changes, version=version)

    return publish


def read_output_versions(outputs: Outputs) -> set[int]:
    unpartitioned_df = outputs.table("whole").read()
    df = unpartitioned_df.union(outputs.csv("text", unpartitioned_df.schema).read())
    return {
        row.version for row in df.union(outputs.sliced("days", "day").read()).collect()
    }


def read_versions_on_disk(outputs: Outputs) -> set[int]:
    version_columns = [
        pq.read_table(outputs.path(name))["version"] for name in ("whole", "days")
    ]
    (csv_file,) = Path(outputs.path("text")).glob("*.csv")
    return {
        int(csv_file.read_text().split()[1][0]),
        *(v for column in version_columns for v in column.to_pylist()),
    }


def test_failure_at_any_rename_exposes_one_version_and_restart_rolls_forward(
    spark, out, release, monkeypatch
):
    outcomes, finished = [], False
    release(Outputs(spark, out), 1)
    while not finished:
        monkeypatch.setattr(tables, "_made_here", set())
        outputs = Outputs(spark, shutil.copytree(out, f"{out}-{len(outcomes)}"))
        with fail_at_rename(len(outcomes)), suppress(Stopped):
            finished = release(outputs, 2)
        (visible_version,) = read_output_versions(outputs)
        outputs.releases.roll_forward()
        assert (
            read_versions_on_disk(outputs)
            == {visible_version}
            == {len(outputs.releases.history())}
        )
        outcomes.append(visible_version)
    assert (
        outcomes == sorted(outcomes)
        and outcomes.count(1) >= 3
        and outcomes.count(2) >= 8
    )

    last_uncommitted = Outputs(spark, f"{out}-{outcomes.count(1) - 1}")
    assert release(last_uncommitted, 3) == 2 and read_versions_on_disk(
        last_uncommitted
    ) == {3}


def test_roll_forward_preserves_table_write_made_after_interrupted_release(
    spark, table, out, release
):
    outputs = Outputs(spark, out)
    release(outputs, 1)
    with fail_at_rename(7), pytest.raises(Stopped):
        release(outputs, 2)
    assert read_output_versions(outputs) == {2}
    outputs.table("whole").replace(table("version int, day date", [(3, DAYS[0])]))
    outputs.releases.roll_forward()
    assert outputs.table("whole").read().first().version == 3
    assert read_versions_on_disk(outputs) == {2, 3}


@pytest.mark.parametrize("lazily", [False, True])
def test_reader_retries_after_concurrent_release(spark, out, release, lazily):
    outputs = Outputs(spark, out)
    pending_versions = [2]
    release(outputs, 1)

    def read_during_release() -> set[int]:
        df = outputs.table("whole").read()
        eager_row = None if lazily else df.first()
        if pending_versions:
            release(outputs, pending_versions.pop())
        return {(eager_row or df.first()).version, *read_output_versions(outputs)}

    assert outputs.releases.within_one(read_during_release) == {2}
    with pytest.raises(FileNotFoundError):
        outputs.releases.within_one(outputs.table("unknown").read)


def test_reader_retries_after_concurrent_rate_delivery(spark, table, out):
    outputs = Outputs(spark, out)
    pending_versions = [2]
    snapshots = outputs.table("snapshots")
    snapshots.replace(table("version int", [(1,)]))

    def read_during_delivery() -> int:
        df = snapshots.read()
        if pending_versions:
            staged_change = snapshots.stage(
                table("version int", [(pending_versions.pop(),)])
            )
            outputs.rate_deliveries.publish([staged_change])
        return df.first().version

    assert outputs.read_consistently(read_during_delivery) == 2


def test_direct_read_after_interrupted_swap_misses_at_most_one_partition(
    spark, table, out, monkeypatch
):
    daily_table = Outputs(spark, out).sliced("days", "day")
    df = table("x int, day date", [(1, day) for day in DAYS])
    daily_table.replace_slices(df)
    for rename_count in range(1, 9):
        monkeypatch.setattr(tables, "_made_here", set())
        with fail_at_rename(rename_count), pytest.raises(Stopped):
            daily_table.replace_slices(df)
        days_on_disk = pq.read_table(daily_table.path)["day"].to_pylist()
        assert len(set(days_on_disk)) == len(days_on_disk) >= len(DAYS) - 1
        daily_table.settle()
