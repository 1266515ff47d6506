"""Test input tables, atomic writes, scratch storage and CSV handling."""

import math
import random
from contextlib import suppress
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stillshelf.concurrency import run_concurrently
from stillshelf.operators.merge import DatedTable, build_daily_range_filter
from stillshelf.sources import tables
from stillshelf.sources.csv_files import parse_lines, read_csv, write_csv
from stillshelf.sources.inputs import read_raw_input, read_input
from stillshelf.sources.schemas import EXPORT_RECORD, PUBLISHED_CUTOFFS
from stillshelf.sources.scratch import materialize, scratch_scope, get_scratch_root
from stillshelf.sources.tables import CsvTable, PartitionedTable, Table
from tests.compare import assert_rows_equal, collect_rows
from tests.faults import Stopped, fail_at_rename, fail_before_commit

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2024, 4, day) for day in (1, 2, 3, 4))


def test_catalog_input_matches_file_input(spark, tiny_data):
    read_raw_input(spark, tiny_data, "presplit_test").createOrReplaceGlobalTempView(
        "presplit_test"
    )
    file_df = read_input(spark, tiny_data, "presplit_test")
    catalog_df = read_input(spark, "catalog:global_temp", "presplit_test")
    assert catalog_df.dtypes == file_df.dtypes
    assert_rows_equal(catalog_df, collect_rows(file_df))


def test_table_can_be_overwritten_in_place_from_its_own_data(
    spark, table, tmp_path, out
):
    target_table = Table(spark, out)
    original_df = target_table.replace(table("x int", [(1,)]))
    target_table.replace(original_df.withColumn("x", col("x") + 1), reason="test")
    assert collect_rows(spark.read.parquet(out)) == [(2,)]
    assert target_table.notes() == {"reason": "test"}
    assert {file.parent for file in tmp_path.rglob("*.parquet")} == {Path(out)}


def test_overwrite_archives_data_from_previous_run(spark, table, out, monkeypatch):
    unpartitioned_table = Table(spark, f"{out}/whole")
    daily_table = PartitionedTable(spark, f"{out}/days", "day")
    for x in (1, 2):
        monkeypatch.setattr(tables, "_made_here", set())
        unpartitioned_table.replace(table("day date, x int", [(MONDAY, x)]))
        daily_table.replace_slices(table("day date, x int", [(MONDAY, x)]))
    for target_table in (unpartitioned_table, daily_table):
        assert collect_rows(spark.read.parquet(target_table.path).select("x")) == [(2,)]
        assert collect_rows(
            spark.read.parquet(*target_table.superseded()).select("x")
        ) == [(1,)]


@pytest.mark.parametrize("moves", range(1, 5))
def test_failure_between_renames_loses_no_data(spark, table, out, moves):
    unpartitioned_table = Table(spark, f"{out}/whole")
    daily_table = PartitionedTable(spark, f"{out}/days", "day")
    for target_table, write in [
        (unpartitioned_table, unpartitioned_table.replace),
        (daily_table, daily_table.replace_slices),
    ]:
        versions = [
            table("x int, day date", [(x, MONDAY), (x, TUESDAY)]) for x in range(3)
        ]
        write(versions[0])
        with fail_at_rename(moves), suppress(Stopped):
            write(versions[1])
        assert sorted(collect_rows(target_table.read())) in map(
            collect_rows, versions[:2]
        )
        write(versions[2])
        assert_rows_equal(
            spark.read.parquet(target_table.path), collect_rows(versions[2])
        )


def test_external_csv_file_is_read_by_header_and_replaced(spark, out):
    Path(out).write_bytes(
        b"club_nbr,cancelled_club_thresh,nosales_club_thresh\r\n7,,0.25\r\n"
    )
    published_table = CsvTable(spark, out, PUBLISHED_CUTOFFS)
    assert_rows_equal(
        published_table.replace(published_table.read()), [(7, 0.25, None)]
    )
    assert_rows_equal(spark.read.csv(out, header=True), [("7", "0.25", None)])
    assert (
        Path(*published_table.superseded()).read_text().startswith("club_nbr,cancelled")
    )


def test_failed_write_leaves_existing_table_intact(spark, table, out):
    target_table = Table(spark, out)
    with pytest.raises(FileNotFoundError):
        target_table.read()
    target_table.replace(table("x int", [(1,)]))
    with fail_before_commit("out"), pytest.raises(Stopped):
        target_table.replace(table("x int", [(2,)]))
    assert collect_rows(target_table.read()) == [(1,)]


def test_empty_partitioned_write_preserves_columns(spark, table, out):
    empty_df = Table(spark, out, per="kind").replace(table("kind string, x int", []))
    assert (empty_df.columns, empty_df.count()) == (["kind", "x"], 0)


def test_only_written_covered_or_expired_partitions_change(spark, table, out):
    daily_table = PartitionedTable(spark, out, "day")
    daily_table.replace_slices(
        table("day date, x int", [(MONDAY, 1), (TUESDAY, 1), (WEDNESDAY, 1)])
    )
    daily_table.replace_slices(table("day date, x int", [(THURSDAY, 1)]))
    daily_table.replace_slices(
        table("day date, x int", [(TUESDAY, 2)]), [WEDNESDAY], expires=[MONDAY]
    )
    assert_rows_equal(daily_table.read(), [(TUESDAY, 2), (THURSDAY, 1)])
    assert_rows_equal(daily_table.read([MONDAY, WEDNESDAY]), [])
    assert daily_table.slices() == {str(TUESDAY), str(WEDNESDAY), str(THURSDAY)}
    assert_rows_equal(spark.read.parquet(out), [(2, TUESDAY), (1, THURSDAY)])


def test_many_appends_are_compacted_without_loss(spark, table, out, monkeypatch):
    monkeypatch.setattr(PartitionedTable, "_MAX_PARTS", 3)
    daily_table = DatedTable(spark, out, "day")
    for x in range(5):
        daily_table.add_new(table("day date, x int", [(MONDAY, x)]), ["x"])
    assert_rows_equal(daily_table.read(), [(MONDAY, x) for x in range(5)])
    assert len(daily_table.stored.files()) == 2


def test_late_row_extends_range_filter_only_for_its_own_day(spark, table):
    batch_df = table(
        "day date, id bigint", [(MONDAY, 3), (THURSDAY, 90), (THURSDAY, 92)]
    )
    range_filter = build_daily_range_filter(batch_df, "id", col("day"))
    assert_rows_equal(
        spark.range(100).filter(range_filter), [(3,), (90,), (91,), (92,)]
    )


def test_scratch_tables_are_written_to_shared_directory(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
    assert not any(
        Path(urlparse(file).path).exists() for file in scoped_df.inputFiles()
    )
    assert unscoped_df.count() == materialize(spark.range(3)).count() == 3


def test_cluster_requires_shared_checkpoint_directory():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_scratch_root(mock_spark) == "hdfs:///shared"
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_csv_round_trips_strings_numbers_and_timestamps(spark, table, out):
    # Generate text from characters that CSV dialects handle differently.
    rng = random.Random(11)
    characters = [
        '"',
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "﻿",
        "é",
        "🧅",
        "a",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(characters, k=rng.randrange(1, 6)))

    def generate_number() -> float:
        finite_value = rng.random() * 10 ** rng.randrange(-300, 300)
        return rng.choice([finite_value, math.inf, -math.inf, 5e-324])

    rows = [
        (
            generate_text(),
            i,
            generate_number(),
            datetime.fromtimestamp(rng.uniform(-3e9, 4e9), UTC),
            generate_text(),
        )
        for i in range(3000)
    ]
    input_df = table(
        "a string, id int, x double, at timestamp, z string", [*rows, (None,) * 5]
    )
    write_csv(input_df, out)
    assert_rows_equal(
        read_csv(spark, out, input_df.schema), collect_rows(input_df), tolerance=0
    )


def test_csv_files_have_header_doubled_quotes_and_empty_fields(table, out):
    write_csv(
        table("a string, b string, x double", [('5", flat', "", math.nan)]).coalesce(1),
        out,
    )
    (csv_file,) = Path(out).glob("*.csv")
    assert csv_file.read_text() == 'a,b,x\n"5"", flat",,\n'


def test_read_csv_rejects_mismatched_header(spark, table, out):
    write_csv(table("b int, a int", [(1, 2)]), out)
    with pytest.raises(Exception, match="FAILED_READ_FILE|does not conform"):
        read_csv(spark, out, StructType.fromDDL("a int, b int")).collect()


def test_accepts_quote_in_unquoted_field_and_decimal_without_leading_zero(table):
    lines_df = table(
        "line string", [('1,,,SAY "HI" MUG,,,.5,',), ('1,,,"SAY "HI" MUG",,,.5,',)]
    )
    parsed_df = parse_lines(lines_df, "line", EXPORT_RECORD).select(
        "ok", "item_desc", "unit_retail"
    )
    assert_rows_equal(parsed_df, [(True, 'SAY "HI" MUG', 0.5), (False, None, None)])


def test_only_well_formed_lines_are_parsed_into_typed_columns(spark, awkward_data):
    lines_df = read_input(spark, awkward_data, "export_lines")
    parsed_df = parse_lines(
        lines_df, "line_text", EXPORT_RECORD, zero_fraction=["oh_qty"]
    )
    assert_rows_equal(
        parsed_df.filter("ok").select("line_id"), [(1,), (2,), (3,), (14,)]
    )
    assert_rows_equal(
        parsed_df.filter("line_id <= 2").select(
            "item_desc", "event_note", "oh_qty", "event_ts"
        ),
        [
            (' a, "b" \\', None, 12, datetime(2024, 3, 1, 10, 0, 0, 123456, UTC)),
            (" é \\", None, -3, datetime(2024, 3, 1, 16, tzinfo=UTC)),
        ],
    )
