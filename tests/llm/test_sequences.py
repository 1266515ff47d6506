"""Test that assembled sequences preserve every document and respect capacity limits."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

from stillshelf.llm.best_fit import SequenceCapacity, pack_best_fit
from stillshelf.llm.queries import BEST_FIT_VOCABULARY
from stillshelf.llm.sequences import assemble_sequences
from tests.llm.corpus import make_edge_case_texts, make_random_text

PIECES_SCHEMA = "sequence_id bigint, offset bigint, doc_id bigint, start bigint, ids binary, pieces string"
PAD_ID = 70_000


def encode_token_ids(*ids: int) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_documents_round_trip_through_padded_sequences(documents, vocabulary):
    path = vocabulary(BEST_FIT_VOCABULARY)
    capacity = SequenceCapacity(64, 3, 1700)
    texts = [text for _, text in make_edge_case_texts()] + [
        make_random_text(n, n % 23) for n in range(100)
    ]
    pieces_df = pack_best_fit(documents(list(enumerate(texts))), path, 2, capacity)
    tokens_by_doc = defaultdict(dict)
    for row in assemble_sequences(pieces_df, capacity.tokens, PAD_ID).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids[row.n_tokens :] == [PAD_ID] * (capacity.tokens - row.boundaries[-1])
        assert row.attention == (np.diff(row.boundaries) ** 2).sum()
        assert (
            [row.n_tokens, len(row.doc_ids), row.attention] <= capacity.limits
        ).all()
        for doc_id, doc_offset, (start, end) in zip(
            row.doc_ids, row.starts, pairwise(row.boundaries)
        ):
            tokens_by_doc[doc_id].update(enumerate(ids[start:end], doc_offset))

    tokenizer = Tokenizer.from_file(path)
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    assert tokens_by_doc == {
        doc_id: dict(enumerate([*ids, 2])) for doc_id, ids in enumerate(encoded)
    }


def test_handles_nulls_gaps_ties_and_duplicates_in_pieces(table):
    pieces = [
        (1, 9, 4, 0, encode_token_ids(7), "clash"),
        (1, 9, None, 5, encode_token_ids(5, 6), None),
        (1, 9, 4, 0, encode_token_ids(7), None),
        (None, None, 2, None, encode_token_ids(8), None),
        (None, 1, 3, 0, None, None),
        (2, 0, 3, 0, b"", None),
    ]
    rows = (
        assemble_sequences(table(PIECES_SCHEMA, pieces), 3, PAD_ID)
        .orderBy("sequence_id")
        .collect()
    )
    assert list(map(tuple, rows)) == [
        (None, encode_token_ids(8, PAD_ID, PAD_ID), [0, 1], [2], [None], 1, 1),
        (1, encode_token_ids(5, 6, 7, 7), [0, 2, 3, 4], [None, 4, 4], [5, 0, 0], 4, 6),
    ]
    assert assemble_sequences(table(PIECES_SCHEMA, [])).isEmpty()
