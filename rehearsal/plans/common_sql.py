"""DuckDB SQL expressions, subqueries and CTEs shared by the ``*_sql`` modules.

These reference queries define each job's expected output as directly as possible. They deliberately
use windows and joins that would not scale, to stay independent of the implementation they validate.
"""

SESSION_KEYS = "session_start_time, gp_session_id, process_id"
COMMAND_KEYS = f"{SESSION_KEYS}, gp_command_count"
PARAMETER_DETAIL = (
    "CASE WHEN starts_with(event_detail, 'parameters: $1 = ') THEN event_detail END"
)
IS_ERROR = "coalesce(event_severity IN ('ERROR', 'FATAL', 'PANIC'), false)"
IS_PREPARED_INSERT = "(lower(event_message) LIKE 'execute %: insert%values%(%)%')"
EVENT_TIMESTAMP = r"""
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{6} UTC')
         THEN try_cast(event_time[:26] AS TIMESTAMP) END"""
DURATION_US = r"""
    try_cast(replace(regexp_extract(event_message, '^duration: (\d{1,9}\.\d{3}) ms', 1), '.', '')
             AS BIGINT)"""
FILE_DAY = r"nullif(regexp_extract(log_file, '\d{4}-\d\d-\d\d'), '')"

# Regular expressions. \x27 is the single quote.
WHITESPACE_PATTERN = r"[ \t-\r]"
STRING_LITERAL_PATTERN = r"\x27(?:[^\x27]|\x27\x27)*\x27"
COMMENT_PATTERN = r"/\*(?:[^*]|\*+[^*/])*\*+/|--[^\n]*"
LEADING_TRIVIA_PATTERN = (
    rf"^(?:{WHITESPACE_PATTERN}|/\*(?:[^*]|\*+[^*/])*\*+/|--[^\n]*(?:\n|$))*"
)


def try_cast_int(expr: str) -> str:
    """Return SQL that casts a string expression to a 32-bit integer, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '-?\d+') THEN try_cast({expr} AS INTEGER) END"


def mentions_transaction(sql: str) -> str:
    """Return the simple transaction control predicate: the text contains BEGIN or COMMIT."""
    return f"({sql} ILIKE '%begin%' OR {sql} ILIKE '%commit%')"


def is_transaction_control(sql: str) -> str:
    """Return the strict transaction control predicate, which checks the leading keyword."""
    keywords = f"begin|commit|end|rollback|abort|savepoint|release|start{WHITESPACE_PATTERN}+transaction"
    return rf"regexp_matches(lower({sql}), '{LEADING_TRIVIA_PATTERN}({keywords})\b')"


def signature(message: str) -> str:
    """Return SQL that extracts the error signature from a message."""
    first_line = f"nullif(split_part({message}, chr(10), 1), '')"
    return f"""
        CASE WHEN {first_line} IS NOT NULL
             THEN split_part({first_line}, '"', 1) || split_part({first_line}, '"', 3) END"""


def is_word(token: str) -> str:
    """Return a predicate that checks whether a token is a keyword or unquoted identifier."""
    return f"regexp_matches({token}, '^[a-z_]')"


def with_tokens(relation: str, sql_column: str = "sql") -> str:
    """Return a subquery that adds the ``tokens`` and ``template`` of ``sql_column``."""
    token_pattern = rf'(?s){WHITESPACE_PATTERN}+|{COMMENT_PATTERN}|{STRING_LITERAL_PATTERN}|"[^"]*"|\$\d+|\d+(?:\.\d+)?|[A-Za-z_][\w.]*|.'
    return rf"""(
        WITH split AS (
            SELECT *, [CASE WHEN regexp_full_match(piece, '{STRING_LITERAL_PATTERN}|\$?\d.*') THEN '?'
                            WHEN regexp_matches(piece, '^[A-Za-z_]') THEN lower(piece)
                            ELSE piece END
                       FOR piece IN regexp_extract_all({sql_column}, '{token_pattern}')
                       IF NOT regexp_full_match(piece, '{WHITESPACE_PATTERN}+|{COMMENT_PATTERN}')] AS raw
            FROM {relation}),
        shortened AS (
            SELECT * EXCLUDE (raw), list_filter(raw, lambda token, i: NOT coalesce(
                       (i = 1 AND token = 'explain')
                       OR (i > 1 AND raw[i - 1:i + 1] = ['?', ',', '?'])
                       OR (i > 2 AND raw[i - 2:i] = ['?', ',', '?']), false)) AS tokens
            FROM split)
        SELECT *, coalesce(array_to_string(tokens, ' '), '') AS template FROM shortened)"""


def select_replayable(strict: bool = False) -> str:
    """Return a subquery that selects the replayable records of all databases."""
    transaction_predicate = is_transaction_control if strict else mentions_transaction
    return f"""(
        SELECT *, debug_query_string AS sql FROM server_log
        WHERE database_name IS NOT NULL
          AND NOT starts_with(event_message, 'duration:')
          AND NOT {IS_PREPARED_INSERT}
          AND NOT {transaction_predicate("debug_query_string")})"""


def session_rows(strict: bool = False) -> str:
    """Return a subquery for the unordered session workload of all databases, in ten lanes."""
    command_partition = f"PARTITION BY database_name, {COMMAND_KEYS}"
    if strict:
        is_first = f"row_number() OVER ({command_partition} ORDER BY event_time, sql, user_name) = 1"
    else:
        is_first = f"event_time IS NOT DISTINCT FROM min(event_time) OVER ({command_partition})"
    return f"""(
        SELECT user_name, database_name, sql, detail AS event_detail, session_start_time,
               process_id, {try_cast_int("gp_session_id[4:]")} AS session_no,
               {try_cast_int("gp_command_count[4:]")} AS command_no,
               length(sql)::INTEGER AS query_length,
               coalesce((session_no % 10 + 10) % 10, 0) AS lane
        FROM (SELECT *, max({PARAMETER_DETAIL}) OVER ({command_partition}) AS detail
              FROM {select_replayable(strict)} QUALIFY {is_first})
        WHERE sql NOT IN (SELECT sql FROM matches))"""


def with_simple_rewrite(relation: str) -> str:
    """Return a subquery that adds ``statement_type``, ``statement`` and its unprefixed ``body``."""
    return rf"""(
        WITH bound AS (
            SELECT *, list_reduce(
                [sql] || regexp_extract_all(concat(event_detail), '= (\x27[^\x27\n]*\x27)', 1),
                lambda text, value, i: replace(text, '$' || (i - 1), value)) AS filled
            FROM {relation}),
        cut AS (
            SELECT *, CASE WHEN contains(filled, '/*') AND contains(filled, '*/')
                           THEN split_part(filled, '/*', 1)[:-2] || filled[instr(filled, '*/') + 2:]
                           ELSE filled END AS body
            FROM bound),
        typed AS (
            SELECT *, nullif(lower(regexp_extract(body, '[^ \t-\r]+')), '') AS statement_type
            FROM cut)
        SELECT *, CASE WHEN statement_type IN ('select', 'update', 'insert') THEN 'EXPLAIN ' || body
                       ELSE body END AS statement
        FROM typed)"""


STAGED_ENTRIES = "(SELECT *, debug_query_string AS sql FROM staged_workload)"

# CTEs: distinct SQL ``texts``, valid exclusion ``patterns`` as regexes, and their ``matches``.
EXCLUSION_MATCH_CTES = r"""
texts AS (
    SELECT debug_query_string AS sql, count(*) AS records
    FROM server_log WHERE debug_query_string IS NOT NULL GROUP BY ALL),
translated AS (
    SELECT DISTINCT query_pattern, '(?s)' || coalesce(array_to_string(
        [CASE WHEN piece = '%' THEN '.*' WHEN piece = '_' THEN '.'
              WHEN piece IN ('.', '^', '$') THEN '\' || piece
              WHEN piece = '\s' THEN '[ \t-\r]' ELSE piece END
         FOR piece IN regexp_extract_all(lower(query_pattern), '(?s)\\.|\[[^\]]*\]|.')], ''), '')
        AS regex
    FROM exclusion_patterns WHERE query_pattern IS NOT NULL),
patterns AS MATERIALIZED (
    SELECT *, CASE WHEN contains(regex, '|') THEN ''
                   ELSE regexp_extract(lower(query_pattern), '^[a-z ]*')[:-2] END AS lead
    FROM translated WHERE try(regexp_full_match('', regex)) IS NOT NULL),
matches AS MATERIALIZED (
    SELECT sql, records, query_pattern
    FROM texts JOIN patterns
      ON CASE WHEN starts_with(lower(sql), lead) THEN regexp_full_match(lower(sql), regex) END)"""

# The distinct workload of all databases. Requires ``EXCLUSION_MATCH_CTES``.
DISTINCT_ROWS = f"""(
    SELECT user_name, database_name, sql, max({PARAMETER_DETAIL}) AS event_detail,
           length(sql)::INTEGER AS query_length, count(*) AS records
    FROM {select_replayable()} WHERE sql NOT IN (SELECT sql FROM matches) GROUP BY ALL)"""
RETAIL_DISTINCT_ROWS = f"(SELECT * FROM {DISTINCT_ROWS} WHERE database_name = 'retail')"

COMMANDS = f"""(
    SELECT {COMMAND_KEYS}, {try_cast_int("gp_command_count[4:]")} AS command_no,
           user_name, database_name, debug_query_string AS sql,
           min({EVENT_TIMESTAMP}) OVER command AS started_at,
           max({DURATION_US}) OVER command AS duration_us,
           bool_or({IS_ERROR}) OVER command AS failed
    FROM server_log
    WHERE gp_command_count IS NOT NULL AND debug_query_string IS NOT NULL
    WINDOW command AS (PARTITION BY {COMMAND_KEYS})
    QUALIFY row_number() OVER (
        PARTITION BY {COMMAND_KEYS} ORDER BY event_time, sql, user_name, database_name) = 1)"""
TOKENIZED_COMMANDS = with_tokens(COMMANDS)

FAILURES = f"""(
    SELECT *, {signature("output")} AS signature FROM replay_results WHERE success = 'False')"""
