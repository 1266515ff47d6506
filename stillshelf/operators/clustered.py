"""An appendable table, clustered so that reads for specific stores skip the other stores' data."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stillshelf.operators.joins import join_null_safe
from stillshelf.operators.merge import any_of, value_range_predicates
from stillshelf.sources.tables import PartitionedTable

# Parquet skips data by page, and a default page of 20,000 rows spans the history of many stores.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 256}
# A longer filter would not be compiled, so large sets of ranges are split across several scans.
_RANGES_PER_SCAN = 64
_MOST_SCANS = 32


class ClusteredTable:
    """The rows for one job ``day``, clustered by ``order``, whose first column is an integer.

    The remaining clustering columns split a hot value across several tasks and files.
    """

    def __init__(self, spark: SparkSession, path: str, day: date, order: Sequence[str]):
        self.stored = PartitionedTable(spark, path, "job_date", _SMALL_PAGE_OPTIONS)
        self._day = day
        self._order = order

    def read(self) -> DataFrame:
        return self.stored.read().drop(self.stored.column)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose leading column matches the materialized ``keys_df``, null included.

        For up to 2,048 contiguous value ranges, only pages with a matching row are read. Beyond
        that, the narrowest gaps between ranges are scanned too, which does not change the result.
        """
        df, cluster_col = self.read(), self._order[0]
        predicates = value_range_predicates(
            keys_df, cluster_col, _RANGES_PER_SCAN * _MOST_SCANS
        )
        offsets = range(0, len(predicates) or 1, _RANGES_PER_SCAN)
        scans = (
            df.filter(any_of(predicates[i : i + _RANGES_PER_SCAN])) for i in offsets
        )
        return join_null_safe(
            reduce(DataFrame.union, scans), keys_df, [cluster_col], "left_semi"
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's contents with ``rows`` in a single commit."""
        self.stored.replace_slices(self._arranged(rows), [self._day])

    def append(self, rows: DataFrame) -> None:
        """Append materialized ``rows``. Existing data is read only to compact small files."""
        if files_to_compact := self.stored.crowded_files():
            rows = (
                self.stored.read_paths(files_to_compact)
                .select(*rows.columns)
                .union(rows)
            )
        self.stored.append(self._arranged(rows), instead_of=files_to_compact)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        dated_df = rows.withColumn(self.stored.column, lit(str(self._day)).cast("date"))
        partitioned_df = dated_df.repartitionByRange(*self._order)
        return partitioned_df.sortWithinPartitions(self.stored.column, *self._order)
