"""CSV for data exchange between systems: lossless file I/O and strict line parsing."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from stillshelf.sources.inputs import nans_as_nulls

# Spark's defaults trim whitespace, escape with backslashes, drop NUL characters and truncate
# timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxxxx",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable, so keep each one small enough for a single task.
_ROWS_PER_FILE = 1_000_000

# Matches one field: quoted with inner quotes doubled, or unquoted, where a quote after the first
# character is literal. Possessive quantifiers prevent backtracking, however long the field is.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'

# Accepted format for each type. A cast alone would also accept values such as " 12" or "1e3".
_TYPE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"-?(\d+\.?\d*|\.\d+)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?[+-]\d\d:\d\d",
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with headers to a new directory. Null, NaN and "" become empty fields."""
    writer = nans_as_nulls(df).write.options(**_CSV_OPTIONS).partitionBy(*partition_by)
    writer.options(lineSep="\n", emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with headers, failing if a header or value does not match ``schema``."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return nans_as_nulls(
        reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    )


def schema_from_header(
    spark: SparkSession, path: str, schema: StructType
) -> StructType:
    """Build a schema from the CSV header, taking types from ``schema`` and defaulting to string."""
    header_schema = spark.read.options(**_CSV_OPTIONS).csv(path, multiLine=True).schema
    return StructType(
        [schema[f.name] if f.name in schema.names else f for f in header_schema]
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))


def _cast_field(raw_value: Column, field: StructField, zero_fraction: bool) -> Column:
    dtype = field.dataType.simpleString()
    if dtype == "string":
        return raw_value
    if zero_fraction:
        raw_value = regexp_replace(raw_value, r"\.0\z", "")
    return when(
        raw_value.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z"), raw_value.try_cast(dtype)
    )


def parse_lines(
    lines_df: DataFrame,
    column: str,
    schema: StructType,
    zero_fraction: Collection[str] = (),
) -> DataFrame:
    """Parse the CSV line in ``column`` into typed columns and an ``ok`` flag, dropping header lines.

    A line with an unclosed quote, the wrong field count or a type mismatch gets ``ok`` false and
    null in every field; Spark's own parser would parse such lines leniently. Integer fields listed
    in ``zero_fraction`` may end in ``.0``.
    """
    names = schema.fieldNames()
    terminated_line = concat(column, lit(","))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:(?:{_FIELD_PATTERN}),){{{len(names)}}}\z"
    )
    fields = when(
        is_well_formed, regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"))
    )
    raw_cols = {
        f"_text_{name}": _unquote(get("_fields", i)) for i, name in enumerate(names)
    }

    typed_cols = {}
    is_valid = col("_fields").isNotNull()
    for field, raw_col in zip(schema, raw_cols):
        typed_cols[field.name] = _cast_field(
            col(raw_col), field, field.name in zero_fraction
        )
        is_valid &= isnull(raw_col) | isnotnull(field.name)
    record = struct("ok", *(when(col("ok"), col(name)).alias(name) for name in names))

    return (
        lines_df.filter(col(column) != ",".join(names))
        .withColumn("_fields", fields)
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("ok", is_valid)
        # The generator blocks predicate pushdown, which would re-split each line once per field.
        .select(*lines_df.columns, inline(array(record)))
    )
