"""Filter rows against a blocklist of phrases and report how many rows each phrase removes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from stillshelf.concurrency import run_concurrently
from stillshelf.operators.joins import broadcast_if_small, join_lookup, measure_bytes
from stillshelf.operators.substrings import find_phrases
from stillshelf.plans.matching import is_cancelled
from stillshelf.sources.inputs import read_raw_input, read_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.scratch import materialize, scratch_scope

PHRASE_WORDS = 4


@dataclass(frozen=True)
class ScreeningResult:
    """The rows that passed screening (``kept``) and a ``report`` with one row per ``keyword``.

    The report counts matching rows, their distinct stores, and rows matched by that keyword only.
    """

    kept: DataFrame
    report: DataFrame


def screen_rows(rows: DataFrame, keywords: DataFrame) -> ScreeningResult:
    """Filter out rows whose ``item_desc`` contains any ``keyword``, leaving the rest unchanged.

    Matching is by literal, case-sensitive substring. Null descriptions never match and null
    keywords are ignored. Descriptions are deduplicated first, so each is searched only once.
    """
    with_description = rows.filter(isnotnull("item_desc"))
    counts_per_store = with_description.groupBy(
        col("item_desc").alias("text"), "club_nbr"
    ).count()
    phrases, text_counts = run_concurrently(
        rows.sparkSession,
        lambda: materialize(
            keywords.select(col("keyword").alias("phrase")).dropna().distinct()
        ),
        lambda: materialize(counts_per_store),
    )
    distinct_texts = text_counts.select("text").distinct()
    texts = materialize(
        distinct_texts.withColumn("text_id", monotonically_increasing_id())
    )
    matches = materialize(find_phrases(texts, phrases))
    match_counts = matches.groupBy("text_id").agg(count("*").alias("_keywords"))
    blocked = materialize(texts.join(match_counts, "text_id"))
    blocked_bytes = measure_bytes(blocked)

    lookup = blocked.select(col("text").alias("item_desc"), "_keywords")
    passed = join_lookup(rows, lookup, ["item_desc"], blocked_bytes).filter(
        lookup["_keywords"].isNull()
    )
    metrics = {
        "n_rows": F.sum("count"),
        "n_stores": count_distinct("club_nbr"),
        "n_only": F.sum(when(col("_keywords") == 1, col("count"))),
    }
    phrase_stats = (
        join_lookup(text_counts, blocked, ["text"], blocked_bytes)
        .join(broadcast_if_small(matches), "text_id")
        .groupBy("phrase")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    report = phrases.join(phrase_stats, "phrase", "left").select(
        col("phrase").alias("keyword"),
        *(zeroifnull(name).alias(name) for name in metrics)
    )
    return ScreeningResult(passed.select(*rows.columns), report)


def extract_cancelled_phrases(
    candidates: DataFrame, words: int = PHRASE_WORDS
) -> DataFrame:
    """Return each n-gram of ``words`` words in cancelled items' descriptions as a ``keyword``."""
    tokens = array_remove(split("item_desc", " "), "").alias("words")
    tokenized = (
        candidates.filter(is_cancelled()).select(tokens).filter(size("words") >= words)
    )
    starts = sequence(lit(1), size("words") - words + 1)
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, words), " ")
    )
    return tokenized.select(explode(ngrams).alias("keyword"))


def _screen_and_write(
    data_dir: str, keywords: DataFrame, outputs: Outputs
) -> DataFrame:
    with scratch_scope():
        result = screen_rows(
            read_raw_input(outputs.spark, data_dir, "training_rows"), keywords
        )
        _, report = run_concurrently(
            outputs.spark,
            lambda: outputs.table("screened_rows").replace(result.kept),
            lambda: outputs.table("keyword_report").replace(result.report),
        )
    return report


def screen_with_table(
    spark: SparkSession, data_dir: str, output_dir: str, keywords: str
) -> DataFrame:
    """Write the training rows that match nothing in the ``keywords`` table to ``screened_rows``."""
    blocklist = read_raw_input(spark, data_dir, keywords)
    return _screen_and_write(data_dir, blocklist, Outputs(spark, output_dir))


def keyword_screen_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter out training rows that share four consecutive words with a cancelled candidate.

    Writes the remaining rows to ``screened_rows`` and returns the per-phrase report.
    """
    keywords = extract_cancelled_phrases(read_input(spark, data_dir, "candidate_items"))
    return _screen_and_write(data_dir, keywords, Outputs(spark, output_dir))
