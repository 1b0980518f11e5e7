"""Detect credentials in text using known patterns and a compression-based entropy check."""

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    make_valid_utf8,
    sort_array,
    substr,
    transform,
    when,
    zip_with,
)

from rehearsal.llm.batches import (
    unique_column_name,
    map_text_batches,
    repartition_if_small,
)

# Known secret formats: (pattern, capture group holding the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
NOVEL = "novel"

# Common words in code and configuration identifiers.
IDENTIFIER_WORDS = tuple("""
    access account address admin api application args auth authentication authorization backup base
    bearer bucket buffer build bytes cache callback certificate change check client cluster code
    config configuration connection content context cookie count create credential credentials
    current customer data database decode decrypt default delete development digest directory dummy
    email encode encrypt encryption endpoint environment error example expires factory fetch field
    file format from generate get handler hash header here host http identifier index input insert
    instance internal item json key keys length list load local login manager master message method
    name number oauth object options output param parse password path payload placeholder port
    prefix primary private process production profile project property provider public query random
    read redacted refresh region replace request required reset resource response result sample
    secret security server service session settings sha256 signature signing source staging storage
    store string system temporary test timeout token type update user username valid validate value
    variable vault verify version with write your
    """.split())

# Markers that make the rest of a line sensitive: credential keywords, a username in a URL, and
# provider-specific token prefixes.
_SECRET_KEYWORD = re.compile(
    r"pass(?:word|wd|phrase)|pwd|secret|token|key|credential|authoriz|auth\b|bearer|cookie"
    r"|://[^\s/:@]{1,64}:|\b(?:gh[opsu]_|glpat-|[rs]k[-_]|xox[abps]-)",
    re.IGNORECASE | re.ASCII,
)
_KEYWORD_CONTEXT = re.compile(f"(?:{_SECRET_KEYWORD.pattern}).*", _SECRET_KEYWORD.flags)
# A candidate must not start at the letter of an escaped line break or tab.
_CANDIDATE_STRING = re.compile(r"(?!(?<=\\)[nrt])[A-Za-z0-9+/_.~!#$%^&*?|-]{12,}={0,2}")
_CHAR_CLASS_TRANSITION = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]")
_PRIVATE_KEY_BLOCK = re.compile(
    r"PRIVATE KEY-----(?:\s|\\[rn])++"
    r"([A-Za-z0-9+/=]++(?:(?:\r?\n|(?:\\r)?\\n)[A-Za-z0-9+/=]++)*+)"
)
_PREFILTER_REGEX = "|".join(
    [
        f"(?i:{_SECRET_KEYWORD.pattern})",
        SECRET_PATTERNS["access"][0].pattern,
        SECRET_PATTERNS["hex"][0].pattern,
    ]
)

_HEXADECIMAL = re.compile(r"[0-9a-f-]+|[0-9A-F-]+")
# Character classes used in generated strings, mapped to their alphabet sizes.
_ALPHABETS = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 2}

_PREFIX_CHARS, _CONTEXT_CHARS = 6, 400
_MASK_CHAR = "\0"


class NoveltyScorer:
    """Measure a string's marginal compressed size given known identifiers and its context."""

    def __init__(self, identifiers: Sequence[str]):
        styles = (str.lower, "_"), (str.upper, "_"), (str.capitalize, ""), (str, " ")
        vocabulary = "\n".join(
            sep.join(map(style, identifiers)) for style, sep in styles
        ).encode()
        dictionary = zstandard.ZstdCompressionDict(
            vocabulary, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=19)
        self._compress = zstandard.ZstdCompressor(
            level=19, dict_data=dictionary
        ).compress
        # A raw dictionary has no letter frequencies, and a short frame is too small to learn them.
        # Reversed words supply the frequencies without creating substring matches.
        self._letters = " ".join(identifiers[::3])[:_CONTEXT_CHARS][::-1]

    def marginal_bytes(self, candidate: str, context: str) -> int:
        """Return the compressed bytes ``candidate`` adds, given the dictionary and ``context``."""
        # Remove other occurrences so a repeated secret cannot compress against itself.
        baseline = self._letters + context.replace(candidate, "")
        with_candidate, without_candidate = (
            self._compress(text.encode()) for text in (baseline + candidate, baseline)
        )
        return len(with_candidate) - len(without_candidate)


def _min_entropy_bytes(candidate: str) -> float:
    """Return the minimum bytes needed to encode a random string of this length and alphabet."""
    alphabet_size = sum(
        size for pattern, size in _ALPHABETS.items() if re.search(pattern, candidate)
    )
    return (
        len(candidate)
        * math.log2(16 if _HEXADECIMAL.fullmatch(candidate) else alphabet_size or 1)
        / 8
    )


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of strings in a sensitive context that do not look like plain words."""
    for block in _PRIVATE_KEY_BLOCK.finditer(text):
        yield block.span(1)
    for context_match in _KEYWORD_CONTEXT.finditer(text):
        line_start = text.rfind("\n", 0, context_match.start()) + 1
        for candidate in _CANDIDATE_STRING.finditer(
            text, line_start, context_match.end()
        ):
            start = candidate.start()
            keyword_match = _SECRET_KEYWORD.search(
                text, context_match.start(), start + _PREFIX_CHARS
            )
            if keyword_match and _CHAR_CLASS_TRANSITION.search(candidate[0]):
                yield start, start + len(candidate[0].rstrip("."))


def _mask_spans(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """Replace each character in the sorted, possibly overlapping ``spans`` with ``_MASK_CHAR``."""
    parts, cursor = [], 0
    for start, end in spans:
        parts += text[cursor:start], _MASK_CHAR * (end - max(start, cursor))
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _find_secret_spans(
    texts: pa.Array, identifiers: Sequence[str], spare_bytes: int, whole_matches: bool
) -> list[list[tuple[str, int, int]]]:
    scorer = NoveltyScorer(identifiers)

    def scan_text(text: str) -> list[tuple[str, int, int]]:
        matches = [
            (kind, match.span(), match.span(group))
            for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        ]
        findings = [
            (kind, *(full_span if whole_matches else value_span))
            for kind, full_span, value_span in matches
        ]
        pattern_spans = {value_span for *_, value_span in matches}
        candidate_spans = set(_candidates(text))
        # Mask first, or adjacent secrets would share letter frequencies and all look compressible.
        masked_text = _mask_spans(text, sorted(pattern_spans | candidate_spans))
        for start, end in sorted(candidate_spans - pattern_spans):
            candidate = text[start:end]
            context = masked_text[max(0, start - _CONTEXT_CHARS) : end + _CONTEXT_CHARS]
            threshold = _min_entropy_bytes(candidate) + spare_bytes
            if (
                scorer.marginal_bytes(candidate, context.replace(_MASK_CHAR, ""))
                >= threshold
            ):
                findings.append((NOVEL, start, end))
        return sorted(findings, key=lambda span: span[1])

    prefilter_hits = pc.match_substring_regex(texts, _PREFILTER_REGEX).to_pylist()
    return [
        scan_text(texts[row].as_py()) if hit else []
        for row, hit in enumerate(prefilter_hits)
    ]


def secret_spans(
    identifiers: Sequence[str] = IDENTIFIER_WORDS,
    spare_bytes: int = 1,
    whole_matches: bool = False,
) -> Column:
    """Return the secrets in ``text`` as ``kind``, ``start`` and exclusive ``end`` in code points.

    Matches of ``SECRET_PATTERNS`` are always reported. Any other string in a sensitive context is
    reported as ``novel`` if it is incompressible: zstandard, primed with ``identifiers`` and the
    surrounding text, needs at least ``spare_bytes`` more for it than the entropy of a random string
    over the same alphabet. Identifiers made of known or nearby words compress better.

    A marker such as a credential keyword makes the rest of its line a sensitive context, regardless
    of length. A string also qualifies if a marker appears within its first six characters. A
    private key body is scored as one more candidate, whether its line breaks are literal or
    escaped. All candidates are removed from the surrounding text, so one key cannot hide another.

    An ``assign`` span covers only the value, which is the part to redact. With ``whole_matches``
    it starts at the name being assigned to.

    Spans may overlap. They are sorted by start, then by kind in ``SECRET_PATTERNS`` order, with
    ``novel`` last.
    """
    scan_batch = partial(
        _find_secret_spans,
        identifiers=tuple(identifiers),
        spare_bytes=spare_bytes,
        whole_matches=whole_matches,
    )
    return map_text_batches(
        scan_batch, "array<struct<kind: string, start: int, end: int>>"
    )


def scan_secrets(docs: DataFrame, spans: Column | None = None) -> DataFrame:
    """Add or overwrite the ``secrets`` column; see ``secret_spans``.

    Each row is scanned independently and in full, so ids, duplicates and other columns do not
    matter. Null or empty text has no secrets.
    """
    return repartition_if_small(docs).withColumn(
        "secrets", secret_spans() if spans is None else spans
    )


def redact_secrets(
    docs: DataFrame,
    spans: Column | None = None,
    mask: str = "<redacted>",
    length: str | None = None,
) -> DataFrame:
    """Return all rows, replacing each contiguous run of secrets in ``text`` with one ``mask``.

    If ``length`` names an existing column, it is updated to the new character count. Rows without
    secrets, including those with null text, are unchanged.
    """
    temp_col = unique_column_name(docs, "secrets")
    findings = col(temp_col)
    text = make_valid_utf8("text")
    # With starts and ends sorted independently, text is kept only from an end to the next start.
    ends = array_prepend(sort_array(findings["end"]), 0)
    starts = array_append(findings["start"], F.length(text))
    gaps = zip_with(ends, starts, lambda end, start: array(end, start - end))
    unmasked_gaps = F.filter(
        gaps, lambda gap, i: (gap[1] > 0) | (i == 0) | (i == F.size(findings))
    )
    redacted_text = array_join(
        transform(unmasked_gaps, lambda gap: substr(text, gap[0] + 1, gap[1])), mask
    )
    result_df = repartition_if_small(docs).withColumn(
        temp_col, secret_spans() if spans is None else spans
    )
    for column, new_value in ("text", redacted_text), (length, F.length("text")):
        if column in docs.columns:
            result_df = result_df.withColumn(
                column, when(F.size(findings) > 0, new_value).otherwise(col(column))
            )
    return result_df.drop(temp_col)
