"""Text search and top-N queries over the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from stillshelf.functions.text import contains_any
from stillshelf.operators.dedup import asc_nulls_last
from stillshelf.operators.ordering import top_rows
from stillshelf.plans.features import ROW_KEY
from stillshelf.sources.inputs import read_input


def _read_item_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_input(spark, data_dir, "training_rows")
    return rows.select("log_id", *ROW_KEY, "item_desc", "event_note")


def description_search(
    spark: SparkSession, data_dir: str, text: str = "ONION"
) -> DataFrame:
    """Return training rows whose description contains ``text`` (literal, case-sensitive match)."""
    return _read_item_descriptions(spark, data_dir).filter(
        col("item_desc").contains(text)
    )


def keyword_exclusion(
    spark: SparkSession, data_dir: str, words: str = "RED,ONION"
) -> DataFrame:
    """Return training rows whose description contains none of the comma-separated ``words``."""
    has_keyword = contains_any(col("item_desc"), filter(None, words.split(",")))
    return _read_item_descriptions(spark, data_dir).filter(~has_keyword)


def top_scored_items(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the ``count`` highest-scoring items across all dates, breaking ties by latest date."""
    desc_cols = ("raw_score", "run_date")
    asc_cols = ("club_nbr", "old_nbr", "uuid")
    order = [*map(desc_nulls_last, desc_cols), *asc_nulls_last(*asc_cols)]
    rows = read_input(spark, data_dir, "scored_items").select(*desc_cols, *asc_cols)
    return top_rows(rows, order, count, "position")
