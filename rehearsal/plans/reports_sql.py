"""DuckDB SQL equivalents of the jobs in ``reports``."""

from rehearsal.plans.common_sql import FAILURES, TOKENIZED_COMMANDS, with_tokens
from rehearsal.plans.logs_sql import parse_boolean

_STATEMENT_OUTCOMES = """(
    SELECT database_name, run_timestamp, regexp_replace(statement, '^EXPLAIN ', '') AS text,
           bool_or(success = 'True') AS passed, bool_or(success = 'False') AS failed
    FROM replay_results
    WHERE run_timestamp IS NOT NULL AND statement IS NOT NULL AND success IN ('True', 'False')
    GROUP BY ALL)"""

_OBJECT_PATTERN = '(?:relation "([^"]+)"|column "([^"]+)"(?: of relation "([^"]+)")?)'
_STEP_COST_PATTERN = r"  \(cost=\d+(?:\.\d+)?\.\.(\d+(?:\.\d+)?) rows=\d+ width=\d+\)$"
_PLANS = f"""(
    SELECT *, string_split(output, chr(10))[-1][10:] AS planner,
           [{{'step': regexp_replace(regexp_replace(line, '{_STEP_COST_PATTERN}', ''), '^ *(-> *)?', ''),
              'cost': try_cast(regexp_extract(line, '{_STEP_COST_PATTERN}', 1) AS DOUBLE)}}
            FOR line IN string_split(output, chr(10))
            IF regexp_matches(line, '{_STEP_COST_PATTERN}')] AS steps
    FROM replay_results
    WHERE success = 'True'
      AND string_split(output, chr(10))[-1] IN ('Planner: advanced', 'Planner: classic'))"""


def _select_run_pairs(relation: str) -> str:
    return f"""(
        SELECT *, lag(run_timestamp) OVER (PARTITION BY database_name ORDER BY run_timestamp)
                      AS previous_run
        FROM (SELECT DISTINCT database_name, run_timestamp FROM {relation}
              WHERE database_name IS NOT NULL AND run_timestamp IS NOT NULL))"""


RUN_STATISTICS = """
SELECT run_timestamp, count(*) AS executed, count(*) FILTER (success = 'True') AS succeeded,
       executed - succeeded AS failed
FROM replay_results GROUP BY run_timestamp
"""

ERROR_SIGNATURES = f"SELECT sequence, signature FROM {FAILURES}"

ERRORS_BY_DATABASE = f"""
SELECT database_name, run_timestamp, signature, count(*) AS failures FROM {FAILURES} GROUP BY ALL
"""

ERROR_RANKING = f"""
SELECT signature, count(*) AS failures,
       row_number() OVER (ORDER BY count(*) DESC, signature) AS position
FROM {FAILURES} GROUP BY signature
"""

ERROR_SUMMARY_EXPORT = f"""
SELECT run_timestamp, signature, count(*) AS failures,
       row_number() OVER (PARTITION BY run_timestamp ORDER BY count(*) DESC, signature) AS position
FROM {FAILURES} GROUP BY run_timestamp, signature
"""

LANE_PROGRESS = """
SELECT run_timestamp, lane, planned, coalesce(n, 0) AS done, done / planned AS fraction
FROM (SELECT run_timestamp, lane, count(*) AS planned FROM staged_workload GROUP BY ALL)
LEFT JOIN (SELECT run_timestamp, lane, count(*) AS n FROM result_spool GROUP BY ALL)
    USING (run_timestamp, lane)
"""

RUN_COMPARISON = f"""
WITH verdicts AS {_STATEMENT_OUTCOMES},
pairs AS (SELECT * FROM {_select_run_pairs("verdicts")} WHERE previous_run IS NOT NULL),
later AS (SELECT * FROM pairs JOIN verdicts USING (database_name, run_timestamp)),
earlier AS (
    SELECT p.*, text, failed
    FROM pairs p JOIN verdicts v
      ON v.database_name = p.database_name AND v.run_timestamp = p.previous_run)
SELECT database_name, run_timestamp, previous_run,
       CASE WHEN earlier.failed IS NULL THEN 'added'
            WHEN later.failed IS NULL THEN 'removed'
            WHEN later.failed THEN if(earlier.failed, 'still_failing', 'broken')
            ELSE if(earlier.failed, 'fixed', 'still_passing') END AS transition,
       count(*) AS statements, min(text) AS example
FROM later FULL JOIN earlier USING (database_name, run_timestamp, previous_run, text)
GROUP BY ALL
"""

ERROR_TREND = f"""
WITH counted AS (
    SELECT p.database_name, p.run_timestamp, signature,
           count(*) FILTER (f.run_timestamp = p.run_timestamp) AS failures,
           count(*) FILTER (f.run_timestamp = p.previous_run) AS previous_failures
    FROM {_select_run_pairs("replay_results")} p JOIN {FAILURES} f
      ON f.database_name = p.database_name AND f.run_timestamp IN (p.run_timestamp, p.previous_run)
    GROUP BY ALL)
SELECT *, CASE WHEN previous_failures = 0 THEN 'new' WHEN failures = 0 THEN 'gone'
               WHEN failures > previous_failures THEN 'up'
               WHEN failures < previous_failures THEN 'down' ELSE 'same' END AS trend
FROM counted
"""

UNSTABLE_STATEMENTS = f"""
WITH states AS (
    SELECT *, CASE WHEN passed AND failed THEN 'mixed' WHEN passed THEN 'pass' ELSE 'fail' END
                  AS state,
           lag(state) OVER (PARTITION BY database_name, text ORDER BY run_timestamp) AS state_before
    FROM {_STATEMENT_OUTCOMES})
SELECT database_name, text AS statement, count(*) AS runs,
       count(*) FILTER (state = 'mixed') AS mixed_runs,
       count(*) FILTER (state <> state_before) AS flips, arg_max(state, run_timestamp) AS last_state
FROM states GROUP BY ALL HAVING bool_or(passed) AND bool_or(failed)
"""

REPLAY_REGRESSIONS = f"""
WITH latest AS (
    SELECT * FROM {FAILURES} f
    WHERE statement IS NOT NULL AND run_timestamp = (
        SELECT max(run_timestamp) FROM replay_results r WHERE r.database_name = f.database_name)),
failing AS (
    SELECT database_name, template, count(*) AS failures, min(signature) AS signature
    FROM {with_tokens("latest", "statement")} GROUP BY ALL)
SELECT database_name, template, failures, signature, count(sql) AS source_commands,
       count(*) FILTER (failed) AS source_failed, count(DISTINCT user_name) AS source_users,
       CASE WHEN source_commands = 0 THEN 'not_logged'
            WHEN source_failed = source_commands THEN 'failed_at_source'
            ELSE 'regression' END AS verdict
FROM failing LEFT JOIN {TOKENIZED_COMMANDS} USING (database_name, template)
GROUP BY database_name, template, failures, signature
"""

MISSING_OBJECTS = f"""
WITH named AS (
    SELECT *, regexp_extract(split_part(output, chr(10), 1), '^ERROR:  {_OBJECT_PATTERN} does not exist$',
                             ['alone', 'member', 'owner']) AS names
    FROM {FAILURES}),
objects AS (
    SELECT database_name, nullif(names.alone || names.owner, '') AS table_name,
           nullif(names.member, '') AS column_name, count(*) AS failures,
           count(DISTINCT statement) AS statements, max(run_timestamp) AS last_run
    FROM named WHERE names.alone || names.member <> '' GROUP BY ALL)
SELECT *, CASE WHEN table_name IS NOT NULL THEN EXISTS (
              SELECT 1 FROM target_catalog c
              WHERE c.database_name = o.database_name AND c.table_name = o.table_name
                AND c.column_name = coalesce(o.column_name, c.column_name)) END AS in_target
FROM objects o
"""

FAILURE_IMPACT_BY_USER = """
SELECT CASE grouping(database_name, user_name) WHEN 0 THEN 'user' WHEN 1 THEN 'database'
            ELSE 'run' END AS level,
       run_timestamp, database_name, user_name, count(*) AS executed,
       count(*) FILTER (success IS DISTINCT FROM 'True') AS failed,
       failed / executed AS failure_rate,
       count(DISTINCT statement) FILTER (success IS DISTINCT FROM 'True') AS broken_statements
FROM replay_results GROUP BY run_timestamp, ROLLUP (database_name, user_name)
"""

REPLAY_LATENCY = """
SELECT run_timestamp, count(*) AS statements, sum(seconds)::BIGINT AS total_seconds,
       list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(seconds) AS max_seconds, count(*) FILTER (seconds >= 15) AS at_timeout,
       count(*) / nullif(epoch(max(timestamp_end) - min(timestamp_start)), 0) AS per_second
FROM (SELECT *, (epoch_us(timestamp_end) - epoch_us(timestamp_start)) // 1000000 AS seconds
      FROM replay_results WHERE timestamp_start <= timestamp_end)
GROUP BY run_timestamp
"""

ERROR_FAMILIES = f"""
WITH RECURSIVE signatures AS (
    SELECT signature, count(*) AS failures,
           list_distinct([lower(w) FOR w IN regexp_extract_all(signature, '[A-Za-z_]+')]) AS words
    FROM {FAILURES} WHERE signature IS NOT NULL GROUP BY signature),
words AS (SELECT signature, len(words) AS size, unnest(words) AS word FROM signatures),
links AS (
    SELECT a.signature, b.signature AS other FROM words a JOIN words b USING (word)
    GROUP BY a.signature, b.signature, a.size, b.size
    HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))),
reached AS (
    SELECT signature, signature AS other FROM signatures
    UNION SELECT r.signature, l.other FROM reached r JOIN links l ON l.signature = r.other)
SELECT signature, failures, family,
       (sum(failures) OVER (PARTITION BY family))::BIGINT AS family_failures
FROM signatures JOIN (SELECT signature, min(other) AS family FROM reached GROUP BY ALL)
    USING (signature)
"""

PLAN_CHANGES = f"""
WITH latest AS (
    SELECT * FROM {_PLANS} WHERE statement IS NOT NULL AND len(steps) > 0
    QUALIFY sequence = max(sequence) OVER (PARTITION BY database_name, statement, planner))
SELECT a.database_name, a.statement, a.steps[1].cost AS advanced_cost,
       c.steps[1].cost AS classic_cost, advanced_cost / nullif(classic_cost, 0) AS cost_ratio,
       [s.step FOR s IN a.steps] = [s.step FOR s IN c.steps] AS same_steps
FROM latest a JOIN latest c
  ON a.database_name IS NOT DISTINCT FROM c.database_name AND a.statement = c.statement
WHERE a.planner = 'advanced' AND c.planner = 'classic'
"""

PLAN_STEP_USAGE = f"""
SELECT run_timestamp, planner, split_part(s.step, ' on ', 1) AS step_kind, count(*) AS occurrences,
       count(DISTINCT sequence) AS plans, max(s.cost) AS max_cost
FROM (SELECT run_timestamp, planner, sequence, unnest(steps) AS s FROM {_PLANS}) GROUP BY ALL
"""

OPTIMIZER_FALLBACKS = f"""
SELECT database_name, template, count(*) AS plans,
       count(*) FILTER (planner = 'classic') AS fallbacks, fallbacks / plans AS fallback_share
FROM {with_tokens(_PLANS, "statement")}
WHERE statement IS NOT NULL
  AND run_timestamp IN (SELECT run_timestamp FROM run_configs WHERE {parse_boolean("optimizer")})
GROUP BY database_name, template HAVING fallbacks > 0
"""
