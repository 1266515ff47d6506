"""Build a Spark session with the configuration these jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The jobs rerun many small plans, and the codegen cache holds only 100 entries by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression slows query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CODEGEN_MAX_FIELDS_SETTING = "spark.sql.codegen.maxFields"
_CODEGEN_MAX_FIELDS = "50"


def build_session(
    app_name: str = "stillshelf",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. These settings affect only performance, not results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_codegen_fields(spark: SparkSession) -> None:
    """Disable whole-stage codegen for very wide rows, unless the session already sets a limit.

    Whole-stage codegen fuses operators into one method, which for the feature table's nearly 70
    columns is too large to JIT-compile. Unfused operators are split into short methods and run faster.
    """
    if spark.conf.get(CODEGEN_MAX_FIELDS_SETTING, None) is None:
        spark.conf.set(CODEGEN_MAX_FIELDS_SETTING, _CODEGEN_MAX_FIELDS)
