"""Count SentencePiece BPE tokens without materializing each text's token list.

A batch of texts is split into pre-tokens, whose boundaries no piece can cross. BPE merges are applied
to all distinct pre-tokens at once, as ragged arrays, and the resulting counts are summed per text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from sentencepiece import SentencePieceProcessor

from stillshelf.llm.batches import with_small_arrow_batches
from stillshelf.llm.columns import sanitize_text, with_struct_fields
from stillshelf.llm.merging import MergeTable
from stillshelf.llm.ragged import Ragged

# The character that SentencePiece substitutes for a space.
_SPACE_MARKER = "▁"
# The first code points that take two, three and four bytes in UTF-8, and the total code point count.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
_NUM_CODE_POINTS = 0x110000
_PROBE_TEXTS = [
    "  Unbelievably  quixotic\tzyzzyvas, 1234 times!\n",
    "größer <s> \U0001fae0\U0001fae0",
]


class SentencePieceCounter:
    """Vectorized token counter for a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_path: str):
        self._model = model = SentencePieceProcessor(model_file=model_path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in range(model.get_piece_size())
            if not any(is_reserved(i) for is_reserved in reserved_checks)
        }
        symbol_ids = {piece: symbol_id for symbol_id, piece in enumerate(scores)}
        ranks = {
            score: rank for rank, score in enumerate(sorted(set(scores.values()))[::-1])
        }
        self._table = MergeTable(
            (
                symbol_ids[piece[:split]],
                symbol_ids[piece[split:]],
                symbol_ids[piece],
                ranks[score],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        )
        # Four extra symbols represent characters that fall back to one to four byte tokens.
        self._tokens = np.array([1] * len(symbol_ids) + [1, 2, 3, 4], np.uint8)
        fallback_ids = len(symbol_ids) + np.digitize(
            np.arange(_NUM_CODE_POINTS), _UTF8_LENGTH_BOUNDARIES
        )
        self._symbols = fallback_ids.astype(np.min_scalar_type(len(self._tokens)))
        for piece, symbol_id in symbol_ids.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = symbol_id

        has_multiword_pieces = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in symbol_ids
        )
        if has_multiword_pieces or list(self.count(_PROBE_TEXTS)) != [
            len(model.encode(t)) for t in _PROBE_TEXTS
        ]:
            raise ValueError(
                f"{model_path} is not a word-wise byte-pair model with byte fallback"
            )

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, text_offsets = self._pre_tokens(texts)
        dict_encoded = (
            pre_tokens.to_binary().cast(pa.large_string()).dictionary_encode()
        )
        concatenated = (
            Ragged.from_utf8(dict_encoded.dictionary).values.tobytes().decode()
        )
        char_symbols = self._symbols[
            np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
        ]
        merged = self._table.merge(
            Ragged(char_symbols, pc.utf8_length(dict_encoded.dictionary).to_numpy())
        )
        counts = Ragged(self._tokens[merged.values], merged.lengths).sums()
        return Ragged(
            counts[dict_encoded.indices.to_numpy()], np.diff(text_offsets)
        ).sums()

    def _pre_tokens(self, texts: list[str]) -> tuple[Ragged, np.ndarray]:
        """Normalize the texts and split them before each run of spaces."""
        normalized = pa.array(
            [self._model.normalize(text) for text in texts], pa.large_string()
        )
        utf8_bytes = Ragged.from_utf8(normalized)
        first_byte, second_byte, third_byte = _SPACE_MARKER.encode()
        space_offsets = np.flatnonzero(utf8_bytes.values == first_byte)
        space_offsets = space_offsets[
            (utf8_bytes.values[space_offsets + 1] == second_byte)
            & (utf8_bytes.values[space_offsets + 2] == third_byte)
        ]
        is_pre_token_start = np.zeros(len(utf8_bytes.values), bool)
        is_pre_token_start[space_offsets[np.diff(space_offsets, prepend=-4) > 3]] = True
        return utf8_bytes.split(is_pre_token_start)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count excluding BOS and EOS tokens.

    Null and empty texts have 0 tokens, and strings such as ``<s>`` are treated as ordinary text. Rows
    are counted independently, so there is no shuffle and duplicates are kept. Long texts are counted
    in full, and empty input gives empty output. An existing ``n_tokens`` column is replaced; all
    others are preserved. Only the driver reads ``model_path``.
    """
    counter = SentencePieceCounter(model_path)

    @arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(counter.count(texts.to_pylist()))

    return with_struct_fields(
        with_small_arrow_batches(docs),
        struct(token_count(sanitize_text()).alias("n_tokens")),
    )
