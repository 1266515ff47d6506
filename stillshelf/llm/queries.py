"""Queries that run the corpus operators over full input tables with production settings."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
)

from stillshelf.llm.best_fit import SequenceCapacity, pack_best_fit
from stillshelf.llm.columns import sanitize_text
from stillshelf.llm.extraction import extract_main_text
from stillshelf.llm.licenses import scan_licenses
from stillshelf.llm.line_dedup import drop_repeated_lines
from stillshelf.llm.mixing import MixResult, mix_sources
from stillshelf.llm.neighbours import build_graph, search_graph
from stillshelf.llm.packing import pack_documents
from stillshelf.llm.quality import apply_quality_cutoffs
from stillshelf.llm.simhash import find_near_duplicate_groups
from stillshelf.llm.token_counts import count_tokens
from stillshelf.llm.toxicity import train_lexicon, score_toxicity
from stillshelf.operators.joins import join_null_safe
from stillshelf.sources.inputs import read_raw_input

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
SEQUENCE_LENGTH = 4096
SEPARATOR_ID = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
BEST_FIT_VOCABULARY = "byte_bpe_50k.json"
BEST_FIT_CAPACITY = SequenceCapacity(tokens=1024, documents=128, attention=1024**2)
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20


def _resolve_vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split excluded from toxicity training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def build_source_mix(docs: DataFrame) -> MixResult:
    """Build a mix of 1.5 times the corpus word count, cycling source weights through 5, 2 and 1."""
    return mix_sources(
        docs,
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        volume=MIX_VOLUME,
        max_epochs=MAX_EPOCHS,
    )


def build_packed_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    vocabulary_path = _resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    chunks = pack_documents(docs, vocabulary_path, SEPARATOR_ID, SEQUENCE_LENGTH)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the toxicity ``score``, using a lexicon trained on the labels that are not held out."""
    return score_toxicity(docs, train_lexicon(docs, labels.filter(~_is_held_out())))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mix = build_source_mix(read_raw_input(spark, data_dir, "documents"))
    decisions = mix.decisions.withColumn("source", col("sources")[0])
    return join_null_safe(decisions, mix.sources, ["source"], "inner").select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    articles = extract_main_text(read_raw_input(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, returning one row per chunk."""
    return build_packed_sequences(
        read_raw_input(spark, data_dir, "documents"), tokenizer_dir
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is kept, with a 5% false rejection risk per language."""
    docs, labels = (
        read_raw_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_cutoffs(docs, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", "severity", "cutoff", "worst_rule"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    docs = read_raw_input(spark, data_dir, "documents")
    return count_tokens(
        docs, _resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs, labels = (
        read_raw_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    held_out = _is_held_out().alias("held_out")
    return with_toxicity(docs, labels).select("doc_id", held_out, "score", predicted)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return scan_licenses(read_raw_input(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        col("n_phrases").alias("n_base"),
        col("first_phrase").alias("first_word"),
        col("last_phrase").alias("last_word"),
        array_join("phrase_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for every 20th embedding."""
    vectors = read_raw_input(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search_graph(
        build_graph(vectors, max_results=NUM_NEIGHBOURS), queries, NUM_NEIGHBOURS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and its near-duplicate group."""
    docs = read_raw_input(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    deduplicated = drop_repeated_lines(read_raw_input(spark, data_dir, "documents"))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def best_fit_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences by best fit, splitting only longer documents."""
    docs = read_raw_input(spark, data_dir, "documents")
    vocabulary_path = _resolve_vocabulary_path(BEST_FIT_VOCABULARY, tokenizer_dir)
    chunks = pack_best_fit(docs, vocabulary_path, SEPARATOR_ID, BEST_FIT_CAPACITY)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )
