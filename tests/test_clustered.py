"""Tests that clustered lookups return all matching rows at a cost independent of other stores."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit

from stillshelf.operators import clustered
from stillshelf.operators.clustered import ClusteredTable
from stillshelf.sources.tables import PartitionedTable
from tests.compare import assert_rows_equal

DAY = date(2024, 5, 3)
ORDER = ["club_nbr", "id"]
ROWS = "club_nbr bigint, id bigint"


def count_scanned_rows(executed_df: DataFrame) -> int:
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(n) for n in range(leaves.size())]
    parquet_scans = [scan for scan in scans if "parquet" in scan.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def test_scan_size_for_noncontiguous_stores_is_stable_when_other_stores_grow_tenfold(
    spark, table, configure, tmp_path
):
    configure({"spark.sql.adaptive.enabled": "false"})
    stores_df = table("club_nbr bigint", [(2 * n,) for n in range(1100)])

    def measure_scan_size(rows_per_other_store: int) -> int:
        history = ClusteredTable(
            spark, f"{tmp_path}/{rows_per_other_store}", DAY, ORDER
        )
        even_store = col("id") % 1100 * 2
        requested_df = spark.range(1100 * 100).withColumn("club_nbr", even_store)
        other_df = spark.range(1100 * rows_per_other_store).withColumn(
            "club_nbr", even_store + 1
        )
        history.append(requested_df.union(other_df))
        matched_df = history.read_matching(stores_df)
        assert matched_df.toArrow().num_rows == 1100 * 100
        return count_scanned_rows(matched_df)

    baseline_count = measure_scan_size(301)
    scaled_count = measure_scan_size(3010)
    assert 1100 * 100 <= scaled_count <= 1.05 * baseline_count


@pytest.mark.parametrize("stores", [[], [None], [7, 99], [1, 3, 5, 9, 10, None]])
def test_read_matching_returns_exact_rows_when_key_ranges_are_limited(
    spark, table, out, monkeypatch, stores
):
    monkeypatch.setattr(clustered, "_RANGES_PER_SCAN", 1)
    monkeypatch.setattr(clustered, "_MOST_SCANS", 2)
    history = ClusteredTable(spark, out, DAY, ORDER)
    rows = [(n % 12 or None, n % 24) for n in range(60)]
    history.replace(table(ROWS, [(7, -1)]))
    history.replace(table(ROWS, []))
    history.append(table(ROWS, rows))
    matched_df = history.read_matching(
        table("club_nbr bigint", [(store,) for store in stores])
    )
    assert_rows_equal(matched_df, [row for row in rows if row[0] in stores])


def test_small_file_compaction_preserves_rows(spark, table, out, monkeypatch):
    monkeypatch.setattr(PartitionedTable, "_MAX_PARTS", 3)
    history = ClusteredTable(spark, out, DAY, ORDER)
    for n in range(8):
        history.append(table(ROWS, [(n % 2, n)]))
    assert len(history.stored.files()) <= 3
    assert_rows_equal(history.read(), [(n % 2, n) for n in range(8)])


def test_skewed_store_is_written_by_multiple_tasks(spark, configure, out):
    configure({"spark.sql.adaptive.enabled": "false"})
    history = ClusteredTable(spark, out, DAY, ORDER)
    history.append(spark.range(9000).withColumn("club_nbr", least("id", lit(1000))))
    assert (
        max(
            pq.read_metadata(f"{out}/{file}").num_rows
            for file in history.stored.files()
        )
        < 2000
    )
