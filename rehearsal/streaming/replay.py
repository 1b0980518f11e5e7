"""Continuously replay newly logged statements against the target."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rehearsal.operators.exclusion import ExclusionList
from rehearsal.operators.extraction import (
    STATEMENT_KEY,
    distinct_statements,
    assign_lanes_by_hash,
)
from rehearsal.operators.filters import filter_replayable
from rehearsal.operators.relational import prefilter_by_keys, null_safe_join
from rehearsal.operators.rewriting import rewrite
from rehearsal.replay.execution import Lanes
from rehearsal.replay.runs import Replayer, new_run_columns, settings_column
from rehearsal.replay.targets import Settings
from rehearsal.sources.folders import materialize
from rehearsal.streaming.batches import foreach_batch_idempotent


def read_stored_outcomes(replayer: Replayer) -> DataFrame:
    """Read the result table, including each outcome's logged statement text as ``sql``."""
    return replayer.results.read("sql string")


def replay_new_statements(
    log_df: DataFrame,
    replayer: Replayer,
    exclusions: ExclusionList,
    database: str,
    lanes: int,
    settings: Settings = Settings(),
) -> DataStreamWriter:
    """Return a stream writer that replays each batch's distinct statements with no stored outcome.

    Each micro-batch is recorded as a separate run in the result table. An interrupted batch is
    retried and replays only the statements whose outcomes were not stored.
    """

    def replay_batch(batch_df: DataFrame, label: str) -> None:
        distinct_df = materialize(distinct_statements(batch_df, exclusions))
        replayed_df = prefilter_by_keys(
            read_stored_outcomes(replayer).select(*STATEMENT_KEY),
            distinct_df,
            STATEMENT_KEY,
        )
        new_df = assign_lanes_by_hash(
            null_safe_join(distinct_df, replayed_df, STATEMENT_KEY, "left_anti"), lanes
        )
        run_columns = new_run_columns(settings_column(settings))
        statements_df = rewrite(new_df).withColumns(run_columns)
        lane_config = Lanes(lanes, order="sql", commit_each=True)
        replayer.replay(statements_df.drop("event_detail"), lane_config)
        with replayer.results.store.commit(label):
            pass

    return foreach_batch_idempotent(
        filter_replayable(log_df, database), replayer.results.store, replay_batch
    )
