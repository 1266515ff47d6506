"""Load the input tables from a directory of Parquet data or from a catalog database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stillshelf.functions.numeric import nan_to_null
from stillshelf.sources.files import SharedPath
from stillshelf.sources.schemas import INPUT_TABLES

CATALOG_PREFIX = "catalog:"


def nans_as_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since upstream systems use both for missing values."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_to_null(col(name)) for name in double_cols})


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an optional input table exists."""
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.catalog.tableExists(
            f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"
        )
    return SharedPath(spark, input_path(data_dir, name)).exists()


def read_raw_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as stored, without applying its declared schema."""
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.read.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(input_path(data_dir, name))


def read_input(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table with its declared schema, filling missing columns with null.

    ``data_dir`` is a directory containing ``<name>.parquet``, or ``catalog:<database>``. ``schema``
    is required only if ``name`` is not in ``INPUT_TABLES``.
    """
    schema = schema or INPUT_TABLES[name]
    if data_dir.startswith(CATALOG_PREFIX):
        return nans_as_nulls(read_raw_input(spark, data_dir, name).to(schema))
    return nans_as_nulls(spark.read.schema(schema).parquet(input_path(data_dir, name)))
