"""Replay previously stored statements: queued entries and earlier failures."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    least,
    length,
    lit,
    min_by,
    pmod,
)

from rehearsal.functions.expressions import integer_divide
from rehearsal.functions.times import run_label
from rehearsal.operators.configs import validate_configs
from rehearsal.operators.ordering import with_row_number
from rehearsal.operators.outcomes import is_failure
from rehearsal.operators.registries import get_latest_outcomes
from rehearsal.operators.relational import broadcast_if_small, null_safe_join
from rehearsal.operators.rewriting import rewrite
from rehearsal.replay.execution import Lanes
from rehearsal.replay.runs import (
    Replayer,
    configured_settings,
    new_run_columns,
    settings_column,
)
from rehearsal.replay.targets import Settings
from rehearsal.sources.folders import materialize

_LANE_KEYS = ("run_timestamp", "database_name", "lane")


def count_lanes(entries: DataFrame) -> int:
    """Count the connections the entries need: one per distinct run, database and lane."""
    return entries.select(*_LANE_KEYS).distinct().count()


def with_run_settings(entries: DataFrame, configs: DataFrame) -> DataFrame:
    """Add ``settings`` from the valid configuration of each entry's run, or use the defaults."""
    valid_configs = validate_configs(configs, ["config_name", "run_timestamp"]).filter(
        "size(faults) = 0"
    )
    settings_by_run = valid_configs.groupBy("run_timestamp").agg(
        min_by(configured_settings(), "config_name").alias("settings")
    )
    settings = coalesce("settings", settings_column(Settings()))
    return entries.join(settings_by_run, "run_timestamp", "left").withColumn(
        "settings", settings
    )


def _execute_entries(
    replayer: Replayer, entries: DataFrame, lanes: int, explain: bool
) -> DataFrame:
    if "settings" not in entries.columns:
        entries = entries.withColumn("settings", settings_column(Settings()))
    statements = rewrite(entries, explain).withColumns(
        {"query_length": length("sql"), "run_id": run_label(col("run_timestamp"))}
    )
    layout = Lanes(lanes, order="entry_id", by=["run_timestamp"], commit_each=True)
    return replayer.replay(statements.drop("sql", "event_detail"), layout)


def replay_entries(
    replayer: Replayer, entries: DataFrame, explain: bool = False
) -> DataFrame:
    """Replay queued entries in their assigned runs and lanes, committing each one separately.

    Entries without a ``settings`` column use the default settings.
    """
    return _execute_entries(replayer, entries, count_lanes(entries), explain)


def read_entry_outcomes(replayer: Replayer) -> DataFrame:
    """Read the stored outcomes of queued entries, including each one's ``attempt`` number."""
    return replayer.results.read("entry_id bigint, attempt int").filter(
        isnotnull("entry_id")
    )


def resume_entries(
    replayer: Replayer,
    entries: DataFrame,
    lanes_per_wave: int,
    explain: bool = True,
    pause_once: bool = False,
) -> Iterator[DataFrame]:
    """Replay the entries that have no stored outcome, yielding each wave once it is stored.

    A wave is a batch of whole lanes, and each lane is stored atomically. An interruption at any
    point loses at most one wave. Lanes are never split across attempts, because a session's
    temporary tables do not survive a restart.

    Each pause between waves is a barrier: all cores wait for the longest lane. With ``pause_once``,
    only the first wave of the first attempt is limited to ``lanes_per_wave`` lanes. The remaining
    lanes are submitted together, in that attempt or a later one, and stored as they finish.
    """
    stored_outcomes = read_entry_outcomes(replayer)
    attempt = (stored_outcomes.agg(F.max("attempt")).first()[0] or 0) + 1
    pending_df = entries.join(stored_outcomes, "entry_id", "left_anti").withColumn(
        "attempt", lit(attempt)
    )
    lanes = with_row_number(pending_df.select(*_LANE_KEYS).distinct(), _LANE_KEYS)
    wave = integer_divide(col("position") - 1, lanes_per_wave)
    if pause_once:
        wave = least(wave, lit(1 if attempt == 1 else 0))
    schedule = materialize(lanes.select(*_LANE_KEYS, wave.alias("wave")))
    wave_sizes = dict(schedule.groupBy("wave").count().collect())
    queue = null_safe_join(
        pending_df, broadcast_if_small(schedule, sum(wave_sizes.values())), _LANE_KEYS
    )
    queue = materialize(queue, partition_by="wave")
    for wave_index, wave_size in sorted(wave_sizes.items()):
        yield _execute_entries(
            replayer, queue.filter(col("wave") == wave_index), wave_size, explain
        )


def replay_failures(
    replayer: Replayer, results: DataFrame, lanes: int, settings: Settings = Settings()
) -> DataFrame:
    """Start a new run that retries the statements whose latest outcome in ``results`` failed."""
    failures = get_latest_outcomes(results).filter(is_failure())
    statements = failures.select(
        "database_name",
        "user_name",
        "statement",
        "query_length",
        col("sequence").alias("previous_sequence"),
        pmod(F.hash("sequence"), lit(lanes)).alias("lane"),
    )
    layout = Lanes(lanes, order="previous_sequence", commit_each=True)
    run_cols = new_run_columns(settings_column(settings))
    return replayer.replay(statements.withColumns(run_cols), layout)
