"""Merge new rows into a stored table, touching only the affected files or date partitions."""

import heapq
from collections.abc import Collection, Sequence
from datetime import date
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode_outer,
    floor,
    isnull,
    lit,
    size,
)

from stillshelf.functions.dates import week_start
from stillshelf.operators.joins import join_null_safe
from stillshelf.sources.tables import PartitionedTable, StagedWrite

_MAX_FILTER_VALUES = 10_000


class DatedTable:
    """A table partitioned by a date taken from each row. Only dates and paths are collected."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_col: str,
        date_expr: Column | None = None,
        sorted_by: Sequence[str] = (),
    ):
        """``partition_col`` is an existing column, or the name for the derived ``date_expr``.

        Each file is sorted by the ``sorted_by`` columns, so filters on them skip most of its pages.
        """
        self.stored = PartitionedTable(spark, path, partition_col)
        self._column = partition_col
        self._sorted_by = sorted_by
        self._hidden = [] if date_expr is None else [partition_col]
        self._date = col(partition_col) if date_expr is None else date_expr

    @classmethod
    def weekly(
        cls,
        spark: SparkSession,
        path: str,
        date_expr: Column,
        sorted_by: Sequence[str] = (),
    ) -> "DatedTable":
        """Create a table partitioned by the week of ``date_expr``."""
        return cls(spark, path, "week_start", week_start(date_expr), sorted_by)

    def dates(self) -> set[date]:
        """Return the table's partition dates."""
        return set(map(date.fromisoformat, self.stored.slices()))

    def dates_of(self, rows: DataFrame) -> set[date]:
        """Return the partition dates that ``rows`` belong to."""
        return {row[0] for row in rows.select(self._date).distinct().collect()}

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        return self.stored.read(dates).drop(*self._hidden)

    def together_with(self, rows: DataFrame, dates: Collection[date]) -> DataFrame:
        """Union ``rows`` with the same columns of the existing data in the given partitions."""
        if not self.stored.exists():
            return rows
        return self.read(dates).select(*rows.columns).unionByName(rows)

    def rewrite(
        self,
        rows: DataFrame,
        dates: Collection[date],
        expires: Collection[date] = (),
        **notes: Any,
    ) -> None:
        """Overwrite the given partitions with ``rows`` in a single commit."""
        self.stored.replace_slices(self._arranged(rows), dates, expires, **notes)

    def stage(
        self, rows: DataFrame, dates: Collection[date], expires: Collection[date]
    ) -> StagedWrite:
        """Stage an uncommitted write that overwrites the given partitions and appends to others."""
        return self.stored.stage(self._arranged(rows), dates, expires)

    def append(self, rows: DataFrame) -> None:
        """Append materialized ``rows`` that are known not to be in the table yet."""
        self._replace_in(self.stored.crowded_files(self.dates_of(rows)), rows, None, ())

    def add_new(self, rows: DataFrame, key: Sequence[str]) -> set[date]:
        """Insert the deduplicated ``rows`` not yet stored; return the partitions of all ``rows``.

        Rows with the same ``key`` are duplicates, so an existing one can only be in the same
        partition. The operation is idempotent, however much later the rows are replayed.
        """
        dates = self.dates_of(rows)
        if self.stored.exists():
            rows = join_null_safe(rows, self.read(dates).select(*key), key, "left_anti")
        self._replace_in(self.stored.crowded_files(dates), rows, None, key)
        return dates

    def upsert(
        self, rows: DataFrame, key: Sequence[str], dates: Collection[date]
    ) -> None:
        """Upsert materialized ``rows`` by ``key``. Existing matches must be in the given partitions.

        Only files that contain a matching row or are due for compaction are rewritten.
        """
        files = self._files_holding(rows, key, dates).union(
            self.stored.crowded_files(dates)
        )
        self._replace_in(files, rows, rows, key)

    def correct(
        self, rows: DataFrame, key: Sequence[str], match_dates_col: str, **notes: Any
    ) -> None:
        """Upsert materialized ``rows``, matching keys in the partitions in ``match_dates_col``.

        That array column is empty for a new key, so a batch of new keys needs no table scan.
        """
        dates_df = rows.select(
            self._date.alias("own"), explode_outer(match_dates_col).alias("rival")
        )
        target_dates, match_dates = dates_df.agg(
            *map(collect_set, dates_df.columns)
        ).first()
        corrections_df = rows.filter(size(match_dates_col) > 0)
        files = self._files_holding(corrections_df, key, match_dates)
        files.update(self.stored.crowded_files(target_dates))
        self._replace_in(
            files, rows.drop(match_dates_col), corrections_df, key, **notes
        )

    def _files_holding(
        self, rows: DataFrame, key: Sequence[str], dates: Collection[date]
    ) -> set[str]:
        if self.dates().isdisjoint(dates):
            return set()
        existing_df = self.stored.read(dates, with_file=True)
        if self._sorted_by:
            existing_df = existing_df.filter(
                build_value_filter(rows, self._sorted_by[0])
            )
        matched_df = join_null_safe(
            existing_df.select(*key, "file"), rows.select(*key), key, "left_semi"
        )
        return {row.file for row in matched_df.select("file").distinct().collect()}

    def _replace_in(
        self,
        files: Collection[str],
        rows: DataFrame,
        outdated_df: DataFrame | None,
        key: Sequence[str],
        **notes: Any,
    ) -> None:
        """Rewrite ``files``, dropping the keys in ``outdated_df`` and adding ``rows``."""
        if files:
            existing_df = self.stored.read_paths(files).select(*rows.columns)
            if outdated_df is not None:
                existing_df = join_null_safe(
                    existing_df, outdated_df.select(*key), key, "left_anti"
                )
            rows = existing_df.union(rows)
        self.stored.append(self._arranged(rows), instead_of=files, **notes)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance into few files per partition. Unlike a repartition, this splits large ones."""
        rebalanced_df = rows.withColumn(self._column, self._date).hint(
            "rebalance", self._column
        )
        return rebalanced_df.sortWithinPartitions(self._column, *self._sorted_by)


def build_value_filter(rows: DataFrame, col_name: str, most: int = 64) -> Column:
    """Build a pushdown filter covering the values in an integer column of ``rows``, null included.

    The filter never drops a join match: all values, however many, are covered by at most ``most``
    ranges, chosen to exclude the widest gaps.
    """
    return any_of(value_range_predicates(rows, col_name, most))


def value_range_predicates(rows: DataFrame, col_name: str, most: int) -> list[Column]:
    """Return the sorted, non-overlapping predicates that make up ``build_value_filter``."""
    column = col(col_name)
    distinct_rows = (
        rows.select(col_name).distinct().limit(_MAX_FILTER_VALUES + 1).collect()
    )
    raw_ranges = [(row[0], row[0]) for row in distinct_rows]
    if len(distinct_rows) > _MAX_FILTER_VALUES:
        min_value, max_value = rows.agg(F.min(col_name), F.max(col_name)).first()
        bucket = floor(
            column / float((max_value - min_value) // _MAX_FILTER_VALUES + 1)
        )
        raw_ranges = [
            row[1:]
            for row in rows.groupBy(bucket)
            .agg(F.min(col_name), F.max(col_name))
            .collect()
        ]
    ranges = sorted(bounds for bounds in raw_ranges if bounds[0] is not None)
    gaps = {i: ranges[i][0] - ranges[i - 1][1] for i in range(1, len(ranges))}
    split_points = sorted(
        heapq.nlargest(most - 1, (i for i in gaps if gaps[i] > 1), key=gaps.get)
    )
    segments = pairwise([0, *split_points, len(ranges)]) if ranges else []
    predicates = [
        column.between(ranges[start][0], ranges[end - 1][1]) for start, end in segments
    ]
    return predicates + [column.isNull()] * (len(ranges) < len(raw_ranges))


def any_of(predicates: Sequence[Column]) -> Column:
    """Combine ``predicates`` with OR as a balanced tree, which keeps the expression shallow."""
    if len(predicates) < 2:
        return predicates[0] if predicates else lit(False)
    return any_of(predicates[::2]) | any_of(predicates[1::2])


def build_daily_range_filter(
    rows: DataFrame, col_name: str, date_expr: Column
) -> Column:
    """Build a filter covering each day's min/max range in a column of ``rows``, nulls included.

    The filter never drops a join match. If the column increases over time, as scoring run IDs do,
    it prunes nearly all of a table's history before the join and enables statistics-based data
    skipping. A late-arriving row adds only its own day's range, not everything in between.
    """
    daily_stats = (
        rows.groupBy(date_expr)
        .agg(F.min(col_name), F.max(col_name), bool_or(isnull(col_name)))
        .collect()
    )
    ranges = []
    for min_value, max_value in sorted(
        row[1:3] for row in daily_stats if row[1] is not None
    ):
        if ranges and min_value <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], max_value)
        else:
            ranges.append([min_value, max_value])
    null_predicates = [isnull(col_name)] if any(row[3] for row in daily_stats) else []
    return any_of(
        [*(col(col_name).between(*bounds) for bounds in ranges), *null_predicates]
    )
