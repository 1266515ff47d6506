"""A BM25 inverted index over the documents of one shard."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stillshelf.llm.encoders import WordBatch
from stillshelf.llm.ragged import Ragged

_BM25_K1 = 1.2
_BM25_B = 0.75
# A term is a stop word if its document frequency in the shard exceeds both of these thresholds.
_STOP_WORD_DOC_FRACTION = 0.1
_STOP_WORD_MIN_DOCS = 32


def normalize_terms(words: WordBatch) -> pa.Array:
    """Lowercase each vocabulary word and strip its leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words.vocabulary), string.punctuation)


class Bm25Index:
    """Inverted index of the terms that occur in multiple documents, excluding stop words."""

    def __init__(self, words: WordBatch):
        normalized = normalize_terms(words)
        word_to_term = (
            normalized.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_term = (pc.binary_length(normalized).to_numpy() > 0)[words.numbers.values]
        term_doc_keys = np.sort(
            (word_to_term[words.numbers.values] << 32 | words.numbers.owners())[is_term]
        )
        run_starts = np.flatnonzero(np.diff(term_doc_keys, prepend=-1))
        term_ids, doc_idx = (
            term_doc_keys[run_starts] >> 32,
            term_doc_keys[run_starts] & 0xFFFFFFFF,
        )
        term_freq = np.diff(run_starts, append=len(term_doc_keys))

        self._size = num_docs = len(words.numbers)
        doc_lengths = np.bincount(doc_idx, term_freq, num_docs)
        doc_freq = np.bincount(term_ids)[term_ids]
        is_indexed = (doc_freq > 1) & (
            doc_freq <= max(_STOP_WORD_DOC_FRACTION * num_docs, _STOP_WORD_MIN_DOCS)
        )
        term_ids, doc_idx, term_freq, doc_freq = (
            arr[is_indexed] for arr in (term_ids, doc_idx, term_freq, doc_freq)
        )

        idf = np.log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = 1 - _BM25_B + _BM25_B * doc_lengths[doc_idx] / doc_lengths.mean()
        self._weights = (
            idf * term_freq * (_BM25_K1 + 1) / (term_freq + _BM25_K1 * length_norm)
        )
        self._postings = Ragged(doc_idx, np.bincount(term_ids))
        self._terms = Ragged(
            term_ids[np.argsort(doc_idx, kind="stable")],
            np.bincount(doc_idx, minlength=num_docs),
        )

    def scores(self, query_doc_idx: int) -> np.ndarray:
        """Score every document, using all the terms of document ``query_doc_idx`` as the query."""
        positions = self._postings.positions(self._terms.row(query_doc_idx))
        return np.bincount(
            self._postings.values[positions], self._weights[positions], self._size
        )
