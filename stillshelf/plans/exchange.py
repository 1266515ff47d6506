"""Import and export tables as CSV for exchange with other systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stillshelf.sources.csv_files import parse_lines
from stillshelf.sources.inputs import read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.schemas import EXPORT_RECORD, TRAINING_ROWS


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the exported lines once and write them to ``ingested_lines`` as typed or quarantined.

    Quarantined lines keep their file name and raw text. Returns both sets of rows as read back from
    storage; malformed lines have ``ok`` set to false and null values.
    """
    lines_df = read_input(spark, data_dir, "export_lines")
    parsed_df = parse_lines(
        lines_df, "line_text", EXPORT_RECORD, zero_fraction=["oh_qty"]
    ).withColumns(
        {
            "status": when(col("ok"), "typed").otherwise("quarantined"),
            "line_text": when(~col("ok"), col("line_text")),
        }
    )
    ingested_df = (
        Outputs(spark, output_dir)
        .table("ingested_lines", per="status")
        .replace(parsed_df)
    )
    return ingested_df.select("line_id", "ok", *EXPORT_RECORD.names)


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the CSV export of the training table and return the rows read back from it."""
    export = Outputs(spark, output_dir).csv("training_rows_csv", TRAINING_ROWS)
    return export.replace(read_input(spark, data_dir, "training_rows"))
