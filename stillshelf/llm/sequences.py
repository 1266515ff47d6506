"""Assemble packed document pieces into training sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    concat,
    element_at,
    lit,
    octet_length,
    repeat,
    sort_array,
    struct,
    unhex,
)


def _cumulative_offsets(lengths: Column) -> Column:
    def append_offset(offsets: Column, length: Column) -> Column:
        return array_append(offsets, element_at(offsets, -1) + length)

    return aggregate(lengths, lit([0]).cast("array<bigint>"), append_offset)


def assemble_sequences(
    pieces: DataFrame, pad_to: int = 0, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces packed by ``pack_best_fit`` into one row per ``sequence_id``.

    ``ids`` holds the little-endian 32-bit token ids in ``offset`` order, padded with ``pad_id`` to
    ``pad_to`` tokens; longer sequences are not truncated. Piece n spans ``boundaries[n]`` to
    ``boundaries[n + 1]``, as needed for intra-document attention, and comes from document
    ``doc_ids[n]`` starting at ``starts[n]``. ``n_tokens`` and ``attention`` (the sum of squared
    piece lengths) exclude padding.

    Null document ids are preserved, and a null sequence id is treated like any other. Pieces without
    tokens are skipped, and neither they nor pieces filtered out upstream leave gaps. Duplicate
    pieces are kept, and ties on offset are ordered by document and start, nulls first. Other columns
    are ignored, and empty input gives empty output. Each group is a single sequence, so packing
    bounds its size.
    """
    length = (octet_length("ids") / 4).cast("bigint")
    piece = struct("offset", "doc_id", "start", length.alias("length"), "ids")
    grouped_pieces = (
        pieces.filter(length > 0)
        .groupBy("sequence_id")
        .agg(
            sort_array(collect_list(piece)).alias("pieces"),
            F.sum(length).alias("n_tokens"),
            F.sum(length * length).alias("attention"),
        )
    )
    pad_length = (pad_to - col("n_tokens")).cast("int")
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return grouped_pieces.select(
        "sequence_id",
        concat(token_ids, padding).alias("ids"),
        _cumulative_offsets(col("pieces.length")).alias("boundaries"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.start").alias("starts"),
        "n_tokens",
        "attention",
    )
