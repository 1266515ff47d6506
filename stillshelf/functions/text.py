"""String matching and cleaning for user names, item descriptions and sales-floor locations."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, regexp_replace

# A word character: any Unicode letter or digit, or the underscore.
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"

# Characters removed from descriptions: anything outside printable ASCII, and five punctuation marks.
_INVALID_CHARS_PATTERN = r"[[^ -~][-\\`|~]]"


def is_staff_name(user: Column) -> Column:
    """Return whether a user name has a ``first.last`` prefix, which excludes service accounts."""
    return user.rlike(rf"^{_WORD_CHAR_PATTERN}++\.{_WORD_CHAR_PATTERN}")


def clean_description(
    description: Column, stray: str = _INVALID_CHARS_PATTERN
) -> Column:
    """Remove all matches of the ``stray`` regex without trimming whitespace."""
    return regexp_replace(description, stray, "")


def extract_aisle(location: Column, fallback: str) -> Column:
    """Extract the first whole word directly followed by a hyphen, e.g. ``A12`` in ``A12-3-4``."""
    aisle = regexp_extract(
        location, rf"(?<!{_WORD_CHAR_PATTERN})({_WORD_CHAR_PATTERN}++)-", 1
    )
    return coalesce(nullif(aisle, lit("")), lit(fallback))


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """Return whether the text contains any word as a case-sensitive substring; false for null."""
    has_match = reduce(
        operator.or_, (text.contains(word) for word in sorted(set(words))), lit(False)
    )
    return text.isNotNull() & has_match
