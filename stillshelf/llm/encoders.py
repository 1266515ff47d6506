"""Encode batches of texts as token ids using a ``tokenizers`` JSON file."""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stillshelf.llm.merging import MergeTable
from stillshelf.llm.ragged import Ragged

# Printable ASCII except the apostrophe, plus Latin-1 letters. Words made of these need no Unicode
# normalization and pre-tokenize into runs of letters, single digits and runs of punctuation.
_PLAIN_CHAR_PATTERN = "[!-&(-~À-ÖØ-öø-ÿ]"
_IS_LETTER = np.array([byte > 0x7F or chr(byte).isalpha() for byte in range(256)])
_IS_DIGIT = np.array([byte < 0x80 and chr(byte).isdigit() for byte in range(256)])
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)
_PROBE_TEXT = (
    "It's  ÉTÉ in\tKöln,\n2024... (really?!) x_y-3.14 straße 東京 <|endoftext|>"
)


class WordBatch:
    """Whitespace-split texts, dictionary-encoded as distinct words and per-text word indices."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        self.texts = texts
        self.vocabulary = dict_encoded.dictionary
        self.numbers = Ragged(
            dict_encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
        )


class TextEncoder:
    """Generic encoder that passes each full text to the tokenizer. Works with any vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, words: WordBatch) -> Ragged:
        """Return the token ids of each text, without adding special tokens."""
        return self._encode_each(words.texts)

    def encode_texts(self, texts: pa.Array) -> Ragged:
        """Like ``encode``, but for texts that have not been split into words."""
        return self.encode(WordBatch(texts))

    def _encode_distinct(
        self,
        words: pa.Array,
        plain_pattern: str,
        encode_plain: Callable[[pa.Array], Ragged],
    ) -> Ragged:
        """Encode words matching ``plain_pattern`` on the fast path, the rest with the tokenizer."""
        is_plain = pc.match_substring_regex(words, plain_pattern)
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain = pc.and_not(
                is_plain, pc.match_substring(words, added_token.content)
            )
        return Ragged.interleave(
            is_plain.to_numpy(zero_copy_only=False),
            encode_plain(words.filter(is_plain)),
            self._encode_each(words.filter(pc.invert(is_plain))),
        )

    def _encode_each(self, strings: pa.Array) -> Ragged:
        encode = self._tokenizer.encode
        ids = [
            encode(string, add_special_tokens=False).ids
            for string in strings.to_pylist()
        ]
        return Ragged.from_lists(ids)


class WordEncoder(TextEncoder):
    """Encoder for lowercasing BPE vocabularies that use an end-of-word suffix and drop whitespace.

    A word's ids do not depend on its context, so each distinct word is encoded once. Plain words
    use vectorized merges, which are many times faster than the tokenizer that handles the rest.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        model = json.loads(tokenizer.to_str())["model"]
        vocab = model["vocab"]
        alphabet = _byte_level_alphabet()
        self._inner = np.array([vocab[char] for char in alphabet], np.int32)
        self._final = np.array(
            [vocab[c + model["end_of_word_suffix"]] for c in alphabet], np.int32
        )
        self._table = _build_merge_table(model)

    def encode(self, words: WordBatch) -> Ragged:
        ids_per_word = self._encode_distinct(
            words.vocabulary, f"^{_PLAIN_CHAR_PATTERN}*$", self._encode_plain
        )
        return ids_per_word.take(words.numbers.values).regroup(words.numbers.offsets)

    def _encode_plain(self, words: pa.Array) -> Ragged:
        utf8 = Ragged.from_utf8(pc.utf8_lower(words))
        is_letter = _IS_LETTER[utf8.values]
        is_digit = _IS_DIGIT[utf8.values]
        pre_tokens, bounds = utf8.split(
            (is_letter != np.roll(is_letter, 1)) | is_digit | np.roll(is_digit, 1)
        )
        symbols = self._inner[utf8.values]
        end_indices = pre_tokens.offsets[1:] - 1
        symbols[end_indices] = self._final[utf8.values[end_indices]]
        return self._table.merge(Ragged(symbols, pre_tokens.lengths)).regroup(bounds)


class ByteLevelWordEncoder(TextEncoder):
    """Encoder for byte-level BPE vocabularies in which a word includes its leading space.

    No token spans the boundary from a visible character to whitespace, so texts can be split there
    and each distinct word encoded once. No split is made after a byte that might be the last byte
    of a Unicode whitespace character.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        model = json.loads(tokenizer.to_str())["model"]
        self._symbols = np.array(
            [model["vocab"][char] for char in _byte_level_alphabet()], np.int32
        )
        self._table = _build_merge_table(model)

    def encode(self, words: WordBatch) -> Ragged:
        return self.encode_texts(words.texts)

    def encode_texts(self, texts: pa.Array) -> Ragged:
        utf8 = Ragged.from_utf8(texts)
        words, bounds = utf8.split(
            _IS_SPACE[utf8.values] & ~np.roll(_MAY_END_SPACE[utf8.values], 1)
        )
        dict_encoded = words.to_binary().dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.large_string())
        ids_per_word = self._encode_distinct(
            distinct_words, f"^ ?{_PLAIN_CHAR_PATTERN}+$", self._encode_plain
        )
        return ids_per_word.take(dict_encoded.indices.to_numpy()).regroup(bounds)

    def _encode_plain(self, words: pa.Array) -> Ragged:
        utf8 = Ragged.from_utf8(words)
        char_class = _IS_LETTER[utf8.values] + 2 * _IS_DIGIT[utf8.values].astype(
            np.int8
        )
        after_space = np.roll(_IS_SPACE[utf8.values], 1)
        pre_tokens, bounds = utf8.split(
            (char_class != np.roll(char_class, 1)) & ~after_space
        )
        symbols = Ragged(self._symbols[utf8.values], pre_tokens.lengths)
        return self._table.merge(symbols).regroup(bounds)


def _build_merge_table(model: dict) -> MergeTable:
    vocab = model["vocab"]
    return MergeTable(
        (vocab[left], vocab[right], vocab[left + right], rank)
        for rank, (left, right) in enumerate(model["merges"])
    )


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, otherwise one from U+0100 up."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(substitutes)) for byte in range(256)]


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether a byte-level tokenizer applies only regex pre-tokenization and BPE merges."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and tokenizer.pre_tokenizer.use_regex
        and not getattr(tokenizer.model, "ignore_merges", True)
        and not any(
            t.lstrip or t.rstrip or t.content.split() != [t.content]
            for t in added_tokens
        )
    )


def load_encoder(path: str) -> TextEncoder:
    """Return the fastest encoder that produces the same ids as the tokenizer at ``path``."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    generic_encoder = TextEncoder(tokenizer)
    pre_tokenizer_repr = repr(tokenizer.pre_tokenizer)
    if (
        getattr(tokenizer.model, "end_of_word_suffix", None)
        and "ByteLevel" in pre_tokenizer_repr
    ):
        fast_encoder = WordEncoder(tokenizer)
    elif pre_tokenizer_repr.startswith("ByteLevel") and _preserves_word_boundaries(
        tokenizer
    ):
        fast_encoder = ByteLevelWordEncoder(tokenizer)
    else:
        return generic_encoder
    probe = WordBatch(pa.array([_PROBE_TEXT]))
    ids_match = np.array_equal(
        fast_encoder.encode(probe).values, generic_encoder.encode(probe).values
    )
    return fast_encoder if ids_match else generic_encoder
