"""Column-level profiling for comparing tables that should have similar schemas and data."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
)


def _is_present(col_name: str, dtype: str) -> Column:
    column = col("`" + col_name.replace("`", "``") + "`")
    return (
        column.isNotNull() & ~isnan(column)
        if dtype in ("float", "double")
        else column.isNotNull()
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column, with its type and count of non-null, non-NaN values.

    ``type_differs`` flags columns that have a different type in another of the tables. Each table
    is scanned once.
    """
    dtypes_by_col = defaultdict(set)
    for df in tables.values():
        for col_name, dtype in df.dtypes:
            dtypes_by_col[col_name].add(dtype)

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(table_name).alias("table_name"),
                lit(col_name).alias("column_name"),
                lit(dtype).alias("data_type"),
                count("*").alias("row_count"),
                count_if(_is_present(col_name, dtype)).alias("non_null_count"),
                lit(len(dtypes_by_col[col_name]) > 1).alias("type_differs"),
            )
            for col_name, dtype in df.dtypes
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return reduce(
        DataFrame.unionByName, (profile_table(*entry) for entry in tables.items())
    )
