"""Match a weighted lexicon against potentially obfuscated text."""

import re
import unicodedata
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import ahocorasick
import regex

# Map Cyrillic, Greek and rare Latin homoglyphs to their ASCII lookalikes.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјԁԛԝ" + "αβεζηικμνορτυχω" + "ıɑɡ",
    "abekmhopctyxsijdqw" + "abeznikmvoptuxw" + "iag",
)
# Map leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = bytes.maketrans(b"01345789!$@", b"oieastbgisa")
# Also map "l" to "i", since "1" and a capital "I" can represent either.
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).replace(b"l", b"i")

_NON_LATIN1_RUN = re.compile(r"[^\x00-\x7f\xc0-\xff]+")
_INVISIBLE = regex.compile(r"[\p{Cf}\u0300-\u036f]")
_SEPARATOR = regex.compile(r"[\p{P}\p{S}\p{Z}\p{Cc}]")
_LEETSPEAK_RUN = re.compile(rb"[0-9!$@][0-9!$@]*")


def _normalize_unicode(run: re.Match) -> str:
    return _SEPARATOR.sub(" ", _INVISIBLE.sub("", run[0])).translate(_HOMOGLYPHS)


def _decode_leetspeak(run: re.Match) -> bytes:
    """Decode digits and symbols before a letter; at the end of a word, decode only digits."""
    text, (start, end) = run.string, run.span()
    if text[end : end + 1].isalpha() or text[end : end + 1] > b"\x7f":
        return run[0].translate(_LEETSPEAK_TABLE)
    if start and (text[start - 1 : start].isalpha() or text[start - 1] > 0x7F):
        return run[0].translate(_LETTERS_ONLY).translate(_LEETSPEAK_TABLE)
    return run[0]


def fold(text: str) -> str:
    """Case-fold and deobfuscate text, leaving a single space on both sides of each word."""
    normalized = _NON_LATIN1_RUN.sub(
        _normalize_unicode, unicodedata.normalize("NFKC", text).casefold()
    )
    words = (
        _LEETSPEAK_RUN.sub(_decode_leetspeak, normalized.encode())
        .translate(_LETTERS_ONLY)
        .split()
    )
    return b" ".join([b"", *words, b""]).decode()


class Match(NamedTuple):
    """A ``term`` matched in folded text; ``start`` and ``end`` index the surrounding spaces."""

    term: str
    weight: float
    start: int
    end: int


class Lexicon:
    """Terms with positive weights, plus ``exceptions``: allowlisted phrases that suppress matches.

    A term is a word or a phrase and matches whole words. A trailing ``*`` makes it a prefix
    match. An Aho-Corasick automaton finds all terms in a single pass.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        self.weights = dict(weights)
        self.exceptions = tuple(exceptions)
        self._automaton = ahocorasick.Automaton()
        for term, weight in (
            self.weights | dict.fromkeys(self.exceptions, 0.0)
        ).items():
            key = fold(term).rstrip() if term.endswith("*") else fold(term)
            if key.strip():
                self._automaton.add_word(key, (term, weight, len(key)))
        self._automaton.make_automaton()

    def matches(self, folded_text: str) -> list[Match]:
        """Return the matches that are not contained in an exception or a longer match."""
        candidates = [
            (last_index + 1 - length, -last_index, term, weight)
            for last_index, (term, weight, length) in self._automaton
            and self._automaton.iter(folded_text)
        ]
        matches, max_end = [], 0
        for start, neg_last_index, term, weight in sorted(candidates):
            end = folded_text.index(" ", -neg_last_index)
            if end > max_end and weight:
                matches.append(Match(term, weight, start, end))
            max_end = max(max_end, end)
        return matches
