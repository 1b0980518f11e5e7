"""Statically resolve column references against the target's catalog, without a replay.

Identifiers are extracted from the SQL tokens. Each ``SELECT`` is a query block whose scope includes
its own tables and those of its enclosing blocks. A column is reported only if all of its candidate
tables are in the catalog and none contains it. Columns of temporary tables, or of tables missing
from the target, are therefore not reported. Quoted identifiers are resolved only if they are a
single word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    array_size,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    exists,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    zip_with,
)

from rehearsal.functions.expressions import all_matches, optimization_barrier, let
from rehearsal.functions.sql_tokens import tokens
from rehearsal.operators.relational import null_safe_join, spread
from rehearsal.sources.folders import materialize

# SQL reserved words, which cannot be column names or aliases.
KEYWORDS = """
    all and any array as asc between both by case cast collate create cross current_date
    current_time current_timestamp current_user default delete desc distinct distributed do else
    end except exists false fetch for from full group having ilike in inner insert intersect into
    is isnull join lateral leading left like limit localtime localtimestamp natural not notnull
    null offset on only or order outer returning right select session_user set similar some table
    then to trailing true union update user using values when where window with
""".split()
# Adjacent token pairs in which non-reserved words act as keywords rather than identifiers.
PHRASES = """
    ) filter, ) over, ) within, ? escape, ? following, ? preceding, ? row, ? rows, as materialized,
    character varying, create temp, create temporary, create view, current row,
    distributed randomly, do nothing, double precision, fetch first, fetch next, for share,
    if exists, if not, interval ?, is unknown, key share, materialized view, not unknown,
    nulls first, nulls last, on conflict, partition by, range between, range unbounded,
    replace view, rows between, rows unbounded, time zone, unbounded following,
    unbounded preceding, with recursive, without time
""".replace("\n    ", " ").strip().split(", ")

# These patterns match a skeleton with uppercase keywords, so any other word is an identifier.
_NAME = r"[a-z_][\w.]*+"
_USES_COLUMNS = (
    r"\A[ (]*+(?:CREATE .*? AS [ (]*+)?(?:SELECT|WITH|INSERT|UPDATE|DELETE) "
)
# Text after an unterminated string or comment is not SQL.
_UNCLOSED_QUOTE_OR_COMMENT = r" ' | / \* "
# Here ``from`` and the adjacent words are expression syntax, not table or column references.
_NON_TABLE_SYNTAX = rf" (?:extract( \() {_NAME} FROM|DISTINCT FROM|at TIME ZONE)(?= )"
_INSERT_LIST = rf" INTO ({_NAME}) \( ({_NAME}(?: , {_NAME})*+) \)"
_RELATION = rf"{_NAME}(?: (?:AS )?{_NAME})?+"
_RELATIONS = (
    rf" (?:FROM|USING|JOIN|UPDATE|INTO)(?: ONLY)? ({_RELATION}(?: , {_RELATION})*+)"
)
_NAMED_QUERY = (
    rf" (?:WITH|RECURSIVE|WINDOW|,) ({_NAME}) (?:\( [^()]*+\) )?AS (?:MATERIALIZED )?\("
)
# A subquery or function with a column alias list could provide any column.
_OPAQUE_SOURCE = rf" \) (?:AS \(|(?:AS )?{_NAME} \()"
# An identifier directly after ``as``, a value or another identifier is a definition, not a
# reference.
_DEFINED_NAME = rf' (?:AS|TABLE|VIEW|EXISTS|END|[?)"]|{_NAME})(?= ({_NAME}))'
# The exception is an alias that its own expression references, as in ``max(tax) as tax``.
_SELF_ALIAS = rf"[,A-Z](?=[^,A-Z]*+AS ({_NAME}))[^,A-Z]*? \1 "
_SUBQUERY_SOURCE = r" (?:FROM|JOIN|USING|LATERAL|FROM .* ,) \( "
# Clauses after an INSERT's source query refer to the target table again.
_BLOCK_BOUNDARY = r"(?= (?:[()]|SELECT|RETURNING|ON CONFLICT) )"
_MAIN = "main/"
_COLUMN = rf" (?<! : : | \. | OVER | COLLATE )({_NAME})(?<!\.)(?! [(?])"


def _build_skeleton(words: Column) -> Column:
    """Join tokens into a space-padded string with uppercase keywords and unquoted identifiers."""

    def normalize_token(word: Column, index: Column) -> Column:
        prev_word = get(words, index - 1)
        next_word = get(words, index + 1)
        prev_pair = concat_ws(" ", prev_word, word)
        next_pair = concat_ws(" ", word, next_word)
        return (
            when(
                word.isin(KEYWORDS) | prev_pair.isin(PHRASES) | next_pair.isin(PHRASES),
                upper(word),
            )
            .when(word.rlike(r'\A"[A-Za-z_]\w*+"'), lower(btrim(word, lit('"'))))
            .when(word.startswith('"'), '"')
            .otherwise(word)
        )

    joined = concat(
        lit(" "), array_join(transform(words, normalize_token), " "), lit(" ")
    )
    return regexp_replace(joined, r"(?<=[a-z0-9_]) ?\. (?=[a-z_])", ".")


def _parse_query_blocks(parts: Column) -> Column:
    """Parse text split on ``_BLOCK_BOUNDARY`` into query blocks.

    Each block has a ``path``, its own ``text`` and its ``relations``. The path of every enclosing
    block is a prefix of the block's path.
    """

    def track_scope(acc: Column, part: Column) -> Column:
        # The stack holds one path per open parenthesis, innermost first.
        stack, paths = acc[0], acc[1]
        outer_stack = F.slice(stack, 2, size(stack))
        parent_path = get(stack, 1)
        new_path = concat_ws("", parent_path, size(paths), lit("/"))
        stack = (
            when(part.startswith(" ("), array_prepend(stack, stack[0]))
            .when(
                part.startswith(" )"),
                when(parent_path.isNull(), stack).otherwise(outer_stack),
            )
            .when(part.startswith(" SELECT"), array_prepend(outer_stack, new_path))
            .otherwise(array_prepend(outer_stack, coalesce(parent_path, lit(_MAIN))))
        )
        return array(stack, array_append(paths, stack[0]))

    def group_by_path(paths: Column) -> Column:
        def build_block(path: Column) -> Column:
            block_text = array_join(
                F.filter(parts, lambda _, index: paths[index] == path), ""
            )
            text = concat(rtrim(block_text), lit(" "))
            return struct(
                path.alias("path"),
                text.alias("text"),
                _extract_relations(text).alias("relations"),
            )

        return transform(array_distinct(paths), build_block)

    initial_state = array(array(lit(_MAIN)), array()).cast("array<array<string>>")
    return let(aggregate(parts, initial_state, track_scope)[1], group_by_path)


def _extract_relations(text: Column) -> Column:
    """Return each table reference as a token array, with the name first and any alias last."""
    entries = split(array_join(all_matches(text, _RELATIONS, 1), " , "), " , ")
    return transform(array_remove(entries, ""), lambda entry: split(entry, " "))


def _table_names(relations: Column) -> Column:
    return sort_array(array_distinct(transform(relations, lambda words: words[0])))


def _column_reference(column: Column, tables: Column) -> Column:
    return struct(column.alias("column_name"), tables.alias("tables"))


def _resolve_column(word: Column) -> Column:
    qualifier = regexp_replace(word, r"\.[^.]*+\z", "")
    matching = F.filter("relations", lambda words: element_at(words, -1) == qualifier)
    tables = when(word.contains("."), _table_names(matching)).otherwise(col("in_scope"))
    return _column_reference(substring_index(word, ".", -1), tables)


def _insert_column_references(table: Column, listed: Column) -> Column:
    return transform(
        split(listed, " , "), lambda column: _column_reference(column, array(table))
    )


def _extract_column_references(skeletons: DataFrame) -> DataFrame:
    """Return one row per ``skeleton`` and ``column_name``, with its candidate ``tables``."""
    skeleton, text = col("skeleton"), col("text")
    block_text = col("block.text")
    path = col("block.path")

    def find_all(regex: str) -> Column:
        return all_matches(text, regex, 1)

    defined_names = array_except(find_all(_DEFINED_NAME), find_all(_SELF_ALIAS))
    all_relations = flatten("blocks.relations")
    # An INSERT's target table is not in scope for its nested blocks.
    visible_blocks = F.filter(
        "blocks",
        lambda block: (block["path"] == path)
        | (path.startswith(block["path"]) & ~block["text"].contains(" INSERT INTO ")),
    )
    # A subquery or CTE may expose columns from any table in the statement.
    visible_tables = _table_names(col("relations"))
    is_indirect = arrays_overlap(visible_tables, "queries") | exists(
        visible_blocks, lambda block: block["text"].rlike(_SUBQUERY_SOURCE)
    )
    tables = when(
        is_indirect, array_except(_table_names(all_relations), "queries")
    ).otherwise(visible_tables)
    # The ORDER BY of a set operation refers to the columns of its first block.
    has_set_op = text.rlike(" (?:UNION|INTERSECT|EXCEPT) ")
    search_text = when(
        has_set_op, substring_index(block_text, "ORDER BY ", 1)
    ).otherwise(block_text)
    column_names = array_except(all_matches(search_text, _COLUMN, 1), "not_columns")
    insert_lists = [all_matches(skeleton, _INSERT_LIST, group) for group in (1, 2)]
    references = concat(
        transform(column_names, _resolve_column),
        flatten(zip_with(*insert_lists, _insert_column_references)),
    )
    return (
        skeletons.filter(
            skeleton.rlike(_USES_COLUMNS) & ~skeleton.rlike(_UNCLOSED_QUOTE_OR_COMMENT)
        )
        .withColumn("text", regexp_replace(skeleton, _INSERT_LIST, " INTO $1"))
        .withColumn(
            "text",
            optimization_barrier(regexp_replace(text, _NON_TABLE_SYNTAX, "$1 =")),
        )
        .withColumn(
            "blocks",
            optimization_barrier(
                let(split(text, _BLOCK_BOUNDARY), _parse_query_blocks)
            ),
        )
        .withColumn("queries", find_all(_NAMED_QUERY))
        .withColumn(
            "not_columns", concat(flatten(all_relations), defined_names, "queries")
        )
        .withColumn("block", explode("blocks"))
        .withColumn(
            "relations", optimization_barrier(flatten(visible_blocks["relations"]))
        )
        .withColumn(
            "in_scope", optimization_barrier(when(~text.rlike(_OPAQUE_SOURCE), tables))
        )
        .select(*skeletons.columns, inline(references))
    )


def find_missing_columns(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each row once per ``column_name`` that its ``sql`` references but its database lacks.

    ``table_name`` is null if the column is unqualified and ``tables`` lists several candidates.
    Names are resolved once per template, not once per statement.
    """
    input_columns = statements.columns
    skeleton = let(tokens(col("sql")), _build_skeleton)
    statements = materialize(statements.withColumn("skeleton", skeleton))
    skeleton_keys = ["database_name", "skeleton"]
    table_keys = ["database_name", "table_name"]
    columns_by_table = (
        catalog.withColumn("table_name", lower("table_name"))
        .groupBy(*table_keys)
        .agg(collect_set(lower("column_name")).alias("columns"))
    )
    is_missing = coalesce(~array_contains("columns", col("column_name")), lit(False))
    references = _extract_column_references(
        spread(statements.select(*skeleton_keys).distinct())
    )
    candidates = references.withColumn("table_name", explode("tables"))
    missing = (
        null_safe_join(candidates, columns_by_table, table_keys, "left")
        .groupBy(*skeleton_keys, "column_name", "tables")
        .agg(F.min(is_missing).alias("missing"))
        .filter("missing")
    )
    return statements.join(missing, skeleton_keys).select(
        *input_columns,
        when(array_size("tables") == 1, col("tables")[0]).alias("table_name"),
        "column_name",
        array_join("tables", ", ").alias("tables"),
    )


def column_impact(commands: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per statement and missing column, with source command and failure counts.

    A statement whose ``source_failed`` equals its ``commands`` was already failing at the source.
    """
    statements = (
        commands.filter(isnotnull("database_name"))
        .groupBy("database_name", "sql")
        .agg(count("*").alias("commands"), count_if("failed").alias("source_failed"))
    )
    return find_missing_columns(statements, catalog).select(
        "database_name",
        "sql",
        "table_name",
        "column_name",
        "tables",
        "commands",
        "source_failed",
    )
