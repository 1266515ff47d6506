"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. Its result
is written to Parquet and read back, so no stage is recomputed.

Every stage processes texts without truncation, returns an empty result for empty input, and drops
any input columns outside the ``documents`` schema, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from stillshelf.llm import queries
from stillshelf.llm.line_dedup import drop_repeated_lines
from stillshelf.llm.simhash import drop_near_duplicates
from stillshelf.sources.inputs import read_raw_input
from stillshelf.sources.outputs import Outputs
from stillshelf.sources.scratch import scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score below the toxicity threshold, including null and empty texts.

    Duplicate rows are kept or dropped together. Rows with a null ID are scored normally.
    """
    scored_df = queries.with_toxicity(docs, read_raw_input(spark, sf_dir, "labels"))
    return scored_df.filter(col("score") < queries.TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it.

    No rows are dropped, and null texts become empty strings. Null IDs sort last. Rows that share
    an ID all keep the lines that first appear under that ID.
    """
    deduped_df = drop_repeated_lines(docs)
    return deduped_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. Texts with no words form one cluster.

    Null IDs sort last, ID ties are broken by hash, and duplicate rows are reduced to one.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def resample_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero, one or two times to match the source mix, preserving its ID.

    Null and empty texts are never sampled. A null source is treated as its own source, and
    duplicate rows share the same random draw.
    """
    return queries.build_source_mix(docs.select(*DOCUMENT_COLUMNS)).documents


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row into training sequence chunks, with ``copy`` distinguishing duplicate rows.

    A null or empty text yields only the separator token. Rows with a null ID are also packed, and
    ties are broken by hash.
    """
    return queries.build_packed_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", resample_by_source_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each result to ``output_dir`` and return the last."""
    outputs = Outputs(spark, output_dir)
    docs = read_raw_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = outputs.table(name).replace(stage(spark, docs, sf_dir))
    return docs
