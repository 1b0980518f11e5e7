"""Tokenize SQL and build query templates using regular expressions instead of a parser.

The contents of string literals, quoted identifiers and comments are not tokenized. Unclosed
delimiters are treated as plain text, comments do not nest, and backslashes and dollar quotes have
no special meaning. All repeated groups are possessive, which prevents the JVM regex engine from
recursing on very long values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from rehearsal.functions.expressions import all_matches, let, replace_all

STRING = r"'[^']*+(?:''[^']*+)*+'"
QUOTED_NAME = r'"[^"]*+"'
COMMENT = r"(?>/\*(?s:.*?)\*/|--[^\n]*+)"
TOKEN_SEPARATOR = rf"\s*+(?:(?=[/-]){COMMENT}\s*+)*+"
WORD = r"[A-Za-z_][\w.]*+"

_WORD_END = r"(?![\w.])"
_VALUE = rf"(?>{STRING}|\$[0-9]++|[0-9]++(?:\.[0-9]++)?+|\?)"
_STATEMENT_START = rf"\A{TOKEN_SEPARATOR}(?:(?i:explain){_WORD_END}{TOKEN_SEPARATOR})?+"
_COMMON_TOKEN = rf"(?:{WORD}|[,=*+<>()])"
# Match single-space-separated tokens together to avoid splitting and rejoining them.
_COMMON_TOKENS = rf"{_COMMON_TOKEN}(?: {_COMMON_TOKEN})*+"

# SQL keywords that can precede a parenthesis but are not function names.
_NON_FUNCTION_KEYWORDS = """
    all and any as between by distinct else except exists from having in intersect join not on or
    over select then union using values when where
""".split()


def escape_unclosed_comments(sql: Column) -> Column:
    """Escape each unclosed ``/*``, which would otherwise trigger a scan to the end of the text.

    A vertical tab is inserted between ``/`` and ``*``. Pairs already separated by vertical tabs
    get an extra one, so ``restore_openers`` can restore any part of the text exactly.
    """

    def escape(text: Column) -> Column:
        padded = regexp_replace(text, r"/(?=\x0b++\*)", "/\v")
        tail = substring_index(padded, "*/", -1)
        head = substr(padded, lit(1), length(padded) - length(tail))
        escaped = concat(head, replace_all(tail, "/*", "/\v*"))
        return when(text.contains("/"), escaped).otherwise(text)

    return let(sql, escape)


def restore_openers(text: Column) -> Column:
    """Undo ``escape_unclosed_comments``."""
    return regexp_replace(text, r"/\x0b(?=\x0b*+\*)", "/")


def _scan_tokens(sql: Column, common_regex: str, empty_names: bool = False) -> Column:
    # A list of values is consumed as a single match with an empty capture group.
    token_regex = (
        rf"(?s)\G(?>{_STATEMENT_START}|{TOKEN_SEPARATOR})"
        rf"(?:({common_regex}|{QUOTED_NAME}|(?!{_VALUE}).)|{_VALUE}(?:{TOKEN_SEPARATOR},{TOKEN_SEPARATOR}{_VALUE})*+)"
    )

    def normalize_token(text: Column) -> Column:
        return (
            when(text == "", "?")
            .when(text.startswith('"'), '"' if empty_names else restore_openers(text))
            .when(text >= "\x80", text)
            .otherwise(lower(text))
        )

    return transform(
        all_matches(escape_unclosed_comments(sql), token_regex, 1), normalize_token
    )


def tokens(sql: Column) -> Column:
    """Tokenize a statement, lowercasing words and replacing each value or value list with ``?``.

    Whitespace, comments and a leading ``explain`` are skipped.
    """
    return _scan_tokens(sql, _COMMON_TOKEN)


def template(sql: Column) -> Column:
    """Join the tokens with spaces. Queries that differ only in their values share a template."""
    return array_join(_scan_tokens(sql, _COMMON_TOKENS), " ")


def skeleton(sql: Column) -> Column:
    """Return the template with quoted identifiers masked and every token surrounded by spaces.

    Skeleton tokens never contain spaces, so a regex can match token sequences.
    """
    masked_tokens = _scan_tokens(sql, _COMMON_TOKENS, empty_names=True)
    return concat(lit(" "), array_join(masked_tokens, " "), lit(" "))


def leading_word(sql: Column, *keywords: str) -> Column:
    """Return the word after the leading ``keywords``, or null if the statement does not match.

    Each keyword is a regex for a single word, such as ``temp|temporary``. The result is
    consistent with ``tokens`` but does not require scanning the whole statement.
    """
    prefix_regex = "".join(
        f"(?i:{word}){_WORD_END}{TOKEN_SEPARATOR}" for word in keywords
    )
    return extract_lowercase(sql, f"{_STATEMENT_START}{prefix_regex}({WORD})")


def created_table(sql: Column) -> Column:
    """Return the name of the permanent or temporary table the statement creates, or null."""
    return coalesce(
        leading_word(sql, "create", "table"),
        leading_word(sql, "create", "temp|temporary", "table"),
    )


def statement_kind(sql: Column) -> Column:
    """Return the first token other than ``(`` if it is a word, otherwise null."""
    return extract_lowercase(
        sql, rf"{_STATEMENT_START}(?:\({TOKEN_SEPARATOR})*+({WORD})"
    )


def extract_lowercase(text: Column, regex: str) -> Column:
    """Return capture group 1 of the first match in lowercase, or null if there is no match."""
    return lower(get(all_matches(text, regex, 1), 0))


def named_tables(sql: Column) -> Column:
    """Extract the statement's table references as a struct of ``reads`` and ``writes`` arrays.

    Tables after ``into``, ``update``, ``table`` and ``delete from`` are writes; those after
    ``join`` or any other ``from`` are reads. CTE names and the grantee in ``revoke ... from``
    are excluded.
    """

    def extract_tables(text: Column) -> Column:
        cte_text = when(text.contains(" as ( "), text).otherwise("")
        excluded = array_append(
            all_matches(cte_text, rf" (?:with|,) ({WORD}) as \(", 1), "if"
        )

        def find_tables_after(keywords: str) -> Column:
            candidates = all_matches(text, f" (?:{keywords})(?= ({WORD}))", 1)
            tables = array_except(candidates, excluded)
            return when(text.startswith(" revoke "), array()).otherwise(tables)

        return struct(
            find_tables_after("join|(?<! delete )from").alias("reads"),
            find_tables_after("into|update|table|delete from").alias("writes"),
        )

    return let(skeleton(sql), extract_tables)


def called_functions(sql: Column) -> Column:
    """Extract distinct function names before ``(``, skipping keywords and column-list targets."""
    call_regex = rf"(?<! into| table| with| as) ({WORD})(?= \()"
    return array_except(
        all_matches(skeleton(sql), call_regex, 1), lit(_NON_FUNCTION_KEYWORDS)
    )
