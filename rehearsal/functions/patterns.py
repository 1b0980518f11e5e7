"""Translate SQL ``SIMILAR TO`` patterns to regexes, since Spark has no such operator."""

import re
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf, regexp_replace

# Expansions of escape sequences and POSIX classes for use inside brackets. All are ASCII-only.
_CLASSES = {
    r"\d": "0-9",
    r"\w": "0-9A-Za-z_",
    r"\s": r" \t-\r",
    r"\n": r"\n",
    r"\r": r"\r",
    r"\t": r"\t",
    "[:alnum:]": "0-9A-Za-z",
    "[:alpha:]": "A-Za-z",
    "[:blank:]": r" \t",
    "[:digit:]": "0-9",
    "[:lower:]": "a-z",
    "[:punct:]": r"!-/:-@\[-`{-~",
    "[:space:]": r" \t-\r",
    "[:upper:]": "A-Z",
    "[:xdigit:]": "0-9A-Fa-f",
}
_OPERATORS = {"%": "(?:.*)", "_": ".", "(": "(?:", ")": ")", "|": "|"}
_PATTERN_TOKEN = re.compile(
    r"(?P<repeat>(?:[*+?]|\{[0-9]+(?:,[0-9]*)?\})\??)"
    r"|\[(?P<brackets>\^?+\]?+(?:\[:[a-z]+:\]|\\.|[^\]\\])*+)\]"
    r"|\\?.",
    re.DOTALL,
)
_MAX_REPEAT_COUNT = 2**31 - 1
_BRACKET_MEMBER = re.compile(r"(\[:[a-z]+:\]|\\[a-z])|(\\?.)(?:-(\\?.))?", re.DOTALL)


class TranslatedPattern(NamedTuple):
    """A valid pattern translated to a regex, for matching against lowercased text."""

    regex: str
    lead: str  # Literal prefix of every match.
    use_re2: bool  # May backtrack heavily on long text in the JVM, and fits RE2's size limits.


def _escape_literal(token: str) -> str:
    character = token[-1]
    is_alphanumeric = character.isascii() and character.isalnum()
    if token == "\\" or (len(token) > 1 and is_alphanumeric):
        raise ValueError(f"unknown escape {token}")
    return character if is_alphanumeric else rf"\x{{{ord(character):x}}}"


def _translate_bracket_expression(body: str) -> str:
    members = [
        (
            _CLASSES[named]
            if named
            else "-".join(_escape_literal(end) for end in (low, high) if end)
        )
        for named, low, high in _BRACKET_MEMBER.findall(body.removeprefix("^"))
    ]
    return f"[{'^' if body.startswith('^') else ''}{''.join(members)}]"


def _clamp_quantifier(quantifier: str) -> str:
    """Clamp quantifier bounds to the JVM limit. No input is long enough to be affected."""
    bounds = [int(bound) for bound in re.findall("[0-9]+", quantifier)]
    if bounds != sorted(bounds):
        raise ValueError(f"bad repeat {quantifier}")
    return re.sub(
        "[0-9]+", lambda match: str(min(int(match[0]), _MAX_REPEAT_COUNT)), quantifier
    )


def _compiles_in_re2(regex: str) -> bool:
    try:
        pc.match_substring_regex(pa.scalar(""), regex)
    except pa.ArrowInvalid:
        return False
    return True


def _is_well_formed(kinds: str) -> bool:
    """Check that parentheses are balanced and every quantifier follows a repeatable token."""
    depths = [0, *accumulate((kind == "(") - (kind == ")") for kind in kinds)]
    return min(depths) == depths[-1] == 0 and not re.search(r"(?:\A|[(|OR])[OR]", kinds)


def _translate_token(match: re.Match) -> tuple[str, str]:
    """Return a token's kind and regex.

    The kind is the operator itself, or L (literal), C (class), O (optional) or R (repeat).
    """
    text = match[0]
    if match["repeat"]:
        return "O" if text[0] == "?" else "R", _clamp_quantifier(text)
    if match["brackets"]:
        return "C", _translate_bracket_expression(match["brackets"])
    if text in _CLASSES:
        return "C", f"[{_CLASSES[text]}]"
    if text in _OPERATORS:
        return text, _OPERATORS[text]
    if text == "[":
        raise ValueError("unclosed bracket")
    return "L", _escape_literal(text)


def translate(pattern: str) -> TranslatedPattern | None:
    """Lowercase a pattern and translate it to a regex valid in both the JVM and RE2.

    ``%`` matches any sequence of characters and ``_`` any single character. Alternation, groups,
    quantifiers and bracket expressions follow regex rules, while ``.``, ``^`` and ``$`` are
    literal. Returns None if the pattern is malformed.
    """
    matches = list(_PATTERN_TOKEN.finditer(pattern.lower()))
    try:
        tokens = [_translate_token(match) for match in matches]
    except (KeyError, ValueError):
        return None
    kinds = "".join(kind for kind, _ in tokens)
    classes = (regex for kind, regex in tokens if kind == "C")
    if not _is_well_formed(kinds) or not all(map(_compiles_in_re2, classes)):
        return None
    regex = "".join(regex for _, regex in tokens)
    prefix_length = 0 if "|" in kinds else re.match("(?:L(?![OR]))*", kinds).end()
    has_repeated_group = ")R" in re.sub(r"\([LC_]\)", "C", kinds)
    may_backtrack = has_repeated_group or "%R" in kinds or kinds.count("%") > 2
    return TranslatedPattern(
        regex,
        lead="".join(match[0][-1] for match in matches[:prefix_length]),
        use_re2=may_backtrack and _compiles_in_re2(anchor_regex(regex)),
    )


def escape_pattern(text: Column) -> Column:
    """Escape ``SIMILAR TO`` metacharacters so the text matches literally."""
    return regexp_replace(text, r"[\\%_|*+?{}()\[\]]", r"\\$0")


def anchor_regex(regex: str) -> str:
    """Anchor the regex at both ends and enable DOTALL so wildcards match line breaks."""
    return rf"(?s)\A(?:{regex})\z"


def _match_with_re2(texts: pd.Series, regexes: pd.Series) -> pd.Series:
    matched = pd.Series(False, index=texts.index)
    for regex, group in texts.dropna().groupby(regexes):
        match_mask = pc.match_substring_regex(pa.array(group, pa.large_string()), regex)
        matched[group.index] = match_mask.to_numpy(zero_copy_only=False)
    return matched


def matches_in_linear_time(text: Column, regex: Column) -> Column:
    """Match Arrow batches with RE2, which never backtracks."""
    return pandas_udf(_match_with_re2, "boolean")(text, regex)


def matches_any(
    lowercase_text: Column, patterns: Sequence[TranslatedPattern]
) -> Column:
    """Check whether any pattern matches the full text. Only backtracking-prone ones use a UDF."""
    jvm_regexes = [pattern.regex for pattern in patterns if not pattern.use_re2]
    re2_regexes = [pattern.regex for pattern in patterns if pattern.use_re2]
    matched = (
        lowercase_text.rlike(anchor_regex("|".join(jvm_regexes)))
        if jvm_regexes
        else lit(False)
    )
    if re2_regexes:
        matched |= matches_in_linear_time(
            lowercase_text, lit(anchor_regex("|".join(re2_regexes)))
        )
    return matched
