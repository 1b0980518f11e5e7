"""DuckDB SQL equivalents of the jobs in ``statements``."""

from rehearsal.plans.common_sql import (
    COMMENT_PATTERN,
    STAGED_ENTRIES,
    STRING_LITERAL_PATTERN,
    with_simple_rewrite,
    with_tokens,
)

_PARAMETER_PATTERN = rf"\$(\d{{1,9}}) = (NULL|{STRING_LITERAL_PATTERN})"
_PARAMETER_NUMBERS = (
    f"regexp_extract_all(event_detail, '{_PARAMETER_PATTERN}', 1)::INTEGER[]"
)
_PARAMETER_LITERALS = f"regexp_extract_all(event_detail, '{_PARAMETER_PATTERN}', 2)"
_IS_COMMENT = f"regexp_full_match(piece, '{COMMENT_PATTERN}')"
_IS_PLACEHOLDER = r"regexp_full_match(piece, '\$\d+')"


def _split_tokens(text: str) -> str:
    return rf"""regexp_extract_all({text}, '(?s){STRING_LITERAL_PATTERN}|"[^"]*"|{COMMENT_PATTERN}|\$\d+|\w+|.')"""


def _concat_tokens(tokens: str) -> str:
    return f"coalesce(array_to_string({tokens}, ''), '')"


def _strip_comments(text: str) -> str:
    return _concat_tokens(
        f"[if({_IS_COMMENT}, ' ', piece) FOR piece IN {_split_tokens(text)}]"
    )


def bound(relation: str) -> str:
    """Build a parameter-binding subquery that adds ``statement``, ``bound`` and ``unbound``."""
    bound_tokens = (
        "list_transform(pieces, lambda piece, i: coalesce(fillings[i], piece))"
    )
    return f"""(
        WITH split AS (
            SELECT *, {_split_tokens("sql")} AS pieces, {_PARAMETER_NUMBERS} AS numbers, {_PARAMETER_LITERALS} AS literals
            FROM {relation}),
        looked_up AS (
            SELECT *, [CASE WHEN {_IS_PLACEHOLDER}
                            THEN literals[list_position(numbers, try_cast(piece[2:] AS INTEGER))]
                       END FOR piece IN pieces] AS fillings
            FROM split)
        SELECT *, {_concat_tokens(bound_tokens)} AS statement, list_count(fillings)::INTEGER AS bound,
               (len([piece FOR piece IN pieces IF {_IS_PLACEHOLDER}]) - bound)::INTEGER AS unbound
        FROM looked_up)"""


def with_strict_rewrite(relation: str) -> str:
    """Build a strict-rewrite subquery that adds ``statement_type``, ``statement`` and ``wrapped``."""
    return rf"""(
        WITH stripped AS (
            SELECT * EXCLUDE (statement), {_strip_comments("statement")} AS body
            FROM {bound(relation)})
        SELECT *,
               nullif(lower(regexp_extract(body, '^[ \t-\r(]*([A-Za-z]+)', 1)), '')
                   AS statement_type,
               concat(statement_type) IN ('select', 'insert', 'update', 'delete', 'with', 'values')
                   AS wrapped,
               if(wrapped, 'EXPLAIN ' || body, body) AS statement
        FROM stripped)"""


REWRITE_STATEMENTS = f"SELECT entry_id, statement_type, statement FROM {with_simple_rewrite(STAGED_ENTRIES)}"

EXPLAIN_WRAP = f"""
SELECT entry_id, statement_type, statement, wrapped FROM {with_strict_rewrite(STAGED_ENTRIES)}
"""

STATEMENT_TYPES = f"""
SELECT entry_id, careful.statement_type, plain.statement_type AS simple_type
FROM ({EXPLAIN_WRAP}) careful JOIN ({REWRITE_STATEMENTS}) plain USING (entry_id)
"""

EXTRACT_PARAMETERS = f"""
WITH lists AS (SELECT entry_id, {_PARAMETER_NUMBERS} AS numbers, {_PARAMETER_LITERALS} AS literals FROM {STAGED_ENTRIES}),
listed AS (
    SELECT entry_id, unnest(numbers) AS number, unnest(literals) AS literal,
           generate_subscripts(numbers, 1) AS place
    FROM lists)
SELECT entry_id, number, replace(nullif(literal, 'NULL')[2:-2], '''''', '''') AS value
FROM listed QUALIFY place = min(place) OVER (PARTITION BY entry_id, number)
"""

BIND_PARAMETERS = (
    f"SELECT entry_id, statement, bound, unbound FROM {bound(STAGED_ENTRIES)}"
)

STRIP_COMMENTS = f"""
SELECT entry_id, {_strip_comments("sql")} AS statement,
       len([piece FOR piece IN {_split_tokens("sql")} IF {_IS_COMMENT}])::INTEGER AS comments
FROM {STAGED_ENTRIES}
"""

EXPLAIN_ESCAPE_AUDIT = f"""
SELECT entry_id, statement_type, statement,
       if(statement_type IN ('select', 'update', 'insert'), 'trailing_statement', 'not_wrapped')
           AS reason
FROM {with_tokens(with_simple_rewrite(STAGED_ENTRIES), "statement")}
WHERE len(list_filter(if(reason = 'not_wrapped', tokens, tokens[list_position(tokens, ';'):]),
                      lambda token: token <> ';')) > 0
"""

STRING_MODE_SENSITIVITY = rf"""
SELECT entry_id, count(*)::INTEGER AS strings,
       sum(length(piece) - length(replace(piece, '\', '')))::INTEGER AS backslashes,
       bool_or(regexp_matches(piece, '[^\\](\\\\)*\\\x27')) AS breaks_quoting
FROM (SELECT entry_id, unnest({_split_tokens("statement")}) AS piece FROM {bound(STAGED_ENTRIES)})
WHERE starts_with(piece, '''') AND contains(piece, '\')
GROUP BY entry_id
"""
