"""Ingest delivered log files, replay one session run per database, and report per-file status."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnotnull, isnull, lit, when

from rehearsal.operators import extraction
from rehearsal.operators.exclusion import ExclusionList
from rehearsal.operators.filters import filter_replayable
from rehearsal.operators.outcomes import COUNT_COLUMNS, compute_run_statistics
from rehearsal.operators.rewriting import rewrite
from rehearsal.replay.execution import Lanes
from rehearsal.replay.runs import Replayer, new_run_columns_by, settings_column
from rehearsal.replay.targets import Settings
from rehearsal.sources.folders import materialize
from rehearsal.sources.log_files import LogTable
from rehearsal.sources.table_store import TableStore


def replay_deliveries(
    replayer: Replayer,
    deliveries: DataFrame,
    exclusions: ExclusionList,
    lanes: int,
    settings: Settings = Settings(),
    configured: Collection[str] | None = None,
) -> DataFrame:
    """Load and replay the deliveries, then store and return one summary row per file name.

    The first readable delivery of each file is used, and its malformed records are quarantined in
    the log table under the replayer's folder. ``status`` is ``unreadable``, ``empty``,
    ``malformed``, ``nothing_to_replay`` or ``replayed``. If ``configured`` lists the expected file
    names, it may also be ``missing`` or ``not_configured``. A rejected file has its reason in
    ``refusal`` and does not block other files.

    If a later call loads a new file, the whole log is replayed as new runs, since commands span
    files. Otherwise, the call only resumes the lanes that are not yet stored.
    """
    spark = deliveries.sparkSession
    is_included = (
        lit(True) if configured is None else col("file_name").isin(list(configured))
    )
    log = LogTable(spark, f"{replayer.folder}/log")
    log.load(deliveries.filter(is_included))

    notes = {
        "mode": "session",
        "log_files": log.files().filter("status = 'loaded'").count(),
    }
    if replayer.queued_notes() == notes:
        replayer.resume()
    else:
        _replay_databases(replayer, log.read(), exclusions, lanes, settings, notes)

    files = deliveries.select("file_name", is_included.alias("wanted"))
    if configured:
        expected_files = [(name, True) for name in configured]
        files = files.union(spark.createDataFrame(expected_files, files.schema))
    summary = _summarize_deliveries(
        files.distinct(), log, replayer.stored("log_file string")
    )
    with TableStore(spark, f"{replayer.folder}/reports/files").commit() as commit:
        return commit.replace("files", summary)


def _replay_databases(
    replayer: Replayer,
    log: DataFrame,
    exclusions: ExclusionList,
    lanes: int,
    settings: Settings,
    notes: dict,
) -> None:
    database_key = ["database_name"]
    databases = log.select(database_key).dropna().distinct()
    runs = materialize(
        databases.withColumns(
            new_run_columns_by("database_name", settings_column(settings))
        )
    )
    total_lanes = lanes * runs.count()

    commands = extraction.session_statements(
        filter_replayable(log), exclusions, by=database_key, carry=["log_file"]
    )
    assigned_df = extraction.assign_lanes_by_session(commands, lanes)
    workload = replayer.stage(
        extraction.order_lanes(assigned_df, by=database_key, max_lanes=total_lanes)
    )
    statements = rewrite(workload.join(runs, database_key)).drop("event_detail")
    results = replayer.replay(statements, Lanes(total_lanes), notes)

    statistics = runs.join(
        compute_run_statistics(results, ["run_id"]), "run_id", "left"
    ).fillna(0, COUNT_COLUMNS)
    replayer.report(results, statistics, notes)


def _summarize_deliveries(
    files: DataFrame, log: LogTable, results: DataFrame
) -> DataFrame:
    loaded_delivery_id = when(col("status") == "loaded", col("delivery_id"))
    source_file = col("source_file").alias("file_name")
    for aggregate_df in (
        log.files()
        .groupBy("file_name")
        .agg(
            F.min(loaded_delivery_id).alias("delivery_id"),
            F.min("error").alias("error"),
        ),
        log.records().groupBy(source_file).agg(count("*").alias("good")),
        log.quarantine().groupBy(source_file).agg(count("*").alias("bad")),
        compute_run_statistics(
            results.withColumnRenamed("log_file", "file_name"), ["file_name"]
        ),
    ):
        files = files.join(aggregate_df, "file_name", "left")

    is_readable = isnotnull("delivery_id")
    valid_count = col("good")
    status = (
        when(~col("wanted"), "not_configured")
        .when(~is_readable & isnull("error"), "missing")
        .when(~is_readable, "unreadable")
        .when(valid_count + col("bad") == 0, "empty")
        .when(valid_count == 0, "malformed")
        .when(col("executed") == 0, "nothing_to_replay")
        .otherwise("replayed")
    )
    reason = (
        when(status == "not_configured", "not a configured file")
        .when(status.isin("missing", "empty"), status)
        .when(status == "unreadable", concat(lit("corrupt: "), "error"))
        .when(status == "malformed", "corrupt: none of its records is well formed")
    )
    return files.fillna(0, ["good", "bad", *COUNT_COLUMNS]).select(
        "file_name",
        "delivery_id",
        status.alias("status"),
        when(is_readable, valid_count).alias("records"),
        *COUNT_COLUMNS,
        concat("file_name", lit(" is "), reason).alias("refusal"),
    )
