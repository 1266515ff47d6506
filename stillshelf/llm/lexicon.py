"""Match the terms of a weighted lexicon in texts, handling common obfuscations."""

import math
import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

# Cyrillic and Greek homoglyphs of Latin letters, with upper and lower case mapped separately.
_HOMOGLYPHS = {
    **dict(
        zip("АВСЕНІЈКМОРЅТХУасԁеһіјорѕхуӏ", "abcehijkmopstxyacdehijopsxyl", strict=True)
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ", "abezhikmnoptyxaikvopu", strict=True)),
}
# Leetspeak substitutions. "1" can mean "i" or "l", so "l" is also normalized to "i".
_LEET_TRANSLATION = str.maketrans("0134578@$!", "oieastbasi")
_LEET_PATTERN = re.compile("[0-9@$!]+")
# Unicode character name prefixes of scripts that have no spaces between words.
_UNSPACED_SCRIPTS = (
    "CJK ",
    "HIRAGANA",
    "KATAKANA",
    "THAI ",
    "LAO ",
    "KHMER ",
    "MYANMAR ",
)

# Common English abusive terms, weighted by how rarely they are benign. "*" matches any suffix.
DEFAULT_TERMS = {
    **dict.fromkeys(
        ["asshole*", "bastard", "bitch*", "cretin*", "dumbass*", "idiot*"], 6.0
    ),
    **dict.fromkeys(["imbecile*", "moron*", "scum*", "fuck you", "kill yourself"], 6.0),
    **dict.fromkeys(
        ["dumb", "jerk", "loser*", "stupid", "trash", "shut up", "go to hell"], 3.0
    ),
}
# Phrases in which those terms are harmless.
DEFAULT_EXCEPTIONS = (
    "bastard file",
    "dumb terminal*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can*",
    "trash collect*",
)


class _NormalizationTable(dict):
    """A translation table that lazily computes and caches each character's normalized form."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        category = unicodedata.category(character)
        if category[0] not in "LMN":
            self[code] = "" if category == "Cf" else " "
        elif unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS):
            self[code] = f" {character} "
        else:
            self[code] = (
                _HOMOGLYPHS.get(character, character).casefold().replace("l", "i")
            )
        return self[code]


_NORMALIZATION_TABLE = _NormalizationTable()


def _decode_leetspeak(signs: re.Match) -> str:
    """Decode leetspeak characters if they precede a letter, or if one or two of them end a word."""
    text, (start, end) = signs.string, signs.span()
    if text[end : end + 1].isalpha():
        return signs[0].translate(_LEET_TRANSLATION)
    suffix = signs[0].rstrip("!")
    if text[start - 1 : start].isalpha() and len(suffix) <= 2:
        return suffix.translate(_LEET_TRANSLATION) + " "
    return signs[0]


def normalize_words(text: str) -> list[str]:
    """Split text into words, normalizing case, homoglyphs, leetspeak and invisible characters.

    Accents are preserved because they distinguish words in most languages. Plain numbers are also
    preserved. In scripts without spaces each character is a word, so terms match as phrases.
    """
    return (
        _LEET_PATTERN.sub(_decode_leetspeak, unicodedata.normalize("NFKC", text))
        .translate(_NORMALIZATION_TABLE)
        .split()
    )


def length_factor(n_words: int) -> float:
    """Return the multiplier for match weights: about 1 for very short texts, 0.5 at 300 words."""
    return 1 / math.sqrt(1 + n_words / 100)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms that score a text's log-odds as ``bias`` + match weights * length factor."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


DEFAULT_LEXICON = Lexicon(DEFAULT_TERMS, DEFAULT_EXCEPTIONS)


def term_to_pattern(term: str) -> str:
    """Return a term's search pattern for normalized text, where spaces surround every word."""
    return " " + " ".join(normalize_words(term)) + ("" if term.endswith("*") else " ")


class LexiconMatcher:
    """Match all terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term_index, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if (pattern := term_to_pattern(term)).strip():
                self._automaton.add_word(pattern, (term_index, len(pattern)))
        self._automaton.make_automaton()

    def find(self, text: str) -> tuple[list[int], int]:
        """Return the term index of each match starting outside an exception, and the word count."""
        words = normalize_words(text)
        if not len(self._automaton):
            return [], len(words)
        matches, excluded_offsets = [], set()
        for end, (term_index, length) in self._automaton.iter(f" {' '.join(words)} "):
            start = end + 1 - length
            if term_index is None:
                excluded_offsets.update(range(start, end))
            else:
                matches.append((start, term_index))
        return [
            term_index for start, term_index in matches if start not in excluded_offsets
        ], len(words)
