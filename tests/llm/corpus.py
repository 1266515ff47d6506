"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus two that need quoting.
COLLIDING_COLUMNS = (
    "key row draw size sources score terms shard digest words position gram stratum fingerprint "
    "n_tokens N_Lines n_dropped holder toxic quality family host cohort id vector _place a.b c`d"
).split()


def make_random_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate random text from a synthetic vocabulary of ``vocabulary`` words."""
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfgkmnprstvz" for b in "aeou"]
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        syllables[n % 52] + syllables[n // 52 % 52] + "x" * (n // 2704)
        for n in word_ids
    )


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (id, text) pairs with nulls, blanks, duplicates, special characters and long texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "word"),
        (5, make_random_text(5, 60)),
        (5, make_random_text(5, 60)),
        (5, make_random_text(55, 60)),
        (6, make_random_text(5, 60)),
        (None, make_random_text(7, 40)),
        (None, make_random_text(5, 60)),
        (None, None),
        (
            -8,
            "ÉCOLE École İstanbul K ǅ ß\u00a0x\u2003y\x1cz\x00 東京タワー e\u0301 🙂🙂 it's <s>\r\n",
        ),
        (2**62, "\n".join(make_random_text(line % 900, 40) for line in range(1000))),
        (10, "ab" * 4000 + " " * 2000 + "z" * 3000),
    ]


def make_document_rows(texts: Iterable[tuple]) -> list[tuple]:
    """Expand (id, text) pairs into document rows, some with a null language, source or length."""
    return [
        (
            doc_id,
            text,
            ("en", None)[n_chars % 2],
            ("web", "books", None)[n_chars % 3],
            n_chars or None,
        )
        for doc_id, text in texts
        for n_chars in [len(text or "")]
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a ``Counter`` of tuples."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))
