"""DuckDB reference queries for the statements that the jobs in ``replays`` execute.

Responses are not covered because they depend on the target.
"""

from rehearsal.plans.common_sql import STAGED_ENTRIES, with_simple_rewrite
from rehearsal.plans.statements_sql import with_strict_rewrite
from rehearsal.plans.stored_tables_sql import LATEST_OUTCOME_UPSERT
from rehearsal.plans.workloads_sql import (
    WORKLOAD_DISTINCT,
    WORKLOAD_SESSION,
    WORKLOAD_SESSION_STRICT,
)

SESSION_RUN_STATEMENTS = f"""
SELECT lane, position, user_name, statement, query_length
FROM {with_simple_rewrite(f"({WORKLOAD_SESSION})")}
"""

DISTINCT_RUN_STATEMENTS = f"""
SELECT user_name, sql, statement, query_length, lane
FROM {with_simple_rewrite(f"({WORKLOAD_DISTINCT})")}
"""

ISOLATED_RUN_STATEMENTS = f"""
SELECT lane, position, session_no, command_no, statement
FROM {with_strict_rewrite(f"({WORKLOAD_SESSION_STRICT})")}
"""

EXECUTED_ENTRIES = (
    f"SELECT entry_id, body AS statement FROM {with_simple_rewrite(STAGED_ENTRIES)}"
)

EXPLAINED_ENTRIES = (
    f"SELECT entry_id, statement FROM {with_simple_rewrite(STAGED_ENTRIES)}"
)

LATEST_FAILURES = f"""
SELECT database_name, user_name, statement, sequence AS previous_sequence
FROM ({LATEST_OUTCOME_UPSERT}) WHERE success = 'False'
"""
