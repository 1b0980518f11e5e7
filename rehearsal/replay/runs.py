"""Orchestrate a run end to end: extract, stage, rewrite, replay, store and report."""

import json
import time
import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import asdict, fields
from datetime import UTC, datetime
from functools import reduce
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, pmod, struct, when

from rehearsal.functions.times import SECOND_US, run_label
from rehearsal.operators import extraction, outcomes
from rehearsal.operators.exclusion import ExclusionList
from rehearsal.operators.filters import filter_replayable
from rehearsal.operators.relational import null_safe_join
from rehearsal.operators.rewriting import rewrite
from rehearsal.replay.execution import (
    OUTCOME_FILE_OPTIONS,
    Lanes,
    applied_settings,
    deal_waves,
    execute,
    last_serial,
)
from rehearsal.replay.monitor import Guard, ProgressLog
from rehearsal.replay.targets import DuckDBTarget, Settings, Target, TargetPerConfig
from rehearsal.sources.folders import materialize, scratch_scope
from rehearsal.sources.reports import export_error_summaries, export_run_records
from rehearsal.sources.results import ResultTable
from rehearsal.sources.workloads import read_workload, stage_workload

MODES = ("session", "distinct")

# Default maximum number of waves. Each lane gets its own wave unless that would exceed this limit.
_WAVES = 32


class LanesFailedError(RuntimeError):
    """Raised when an attempt stored all lanes except ``lanes``. Retry with ``Replayer.resume``."""

    def __init__(self, lanes: list[str], cause: BaseException):
        super().__init__(
            f"the replay is incomplete, it lost {'; '.join(lanes)}\n{cause}"
        )
        self.lanes = lanes


def now() -> Column:
    """Return the current UTC timestamp as a literal, so it stays fixed across evaluations."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def settings_column(settings: Settings) -> Column:
    """Build the ``settings`` struct applied to replay connections and stored with outcomes."""
    return _build_settings_struct(
        {name: lit(value) for name, value in asdict(settings).items()}
    )


def configured_settings() -> Column:
    """Build the ``settings`` struct from the typed columns of a validated configuration."""
    values = {field.name: col(field.name) for field in fields(Settings)}
    return _build_settings_struct(
        values | {"application_name": lit(Settings.application_name)}
    )


def _build_settings_struct(values: dict[str, Column]) -> Column:
    values["timeout_ms"] = values["timeout_ms"].cast("bigint")
    return struct(*[value.alias(name) for name, value in values.items()])


def new_run_columns(
    settings: Column, started_at: Column | None = None
) -> dict[str, Column]:
    """Build a new run's metadata columns. Its ID is unique even if two runs share a start time."""
    started_at = now() if started_at is None else started_at
    run_id = concat(run_label(started_at), lit(f"-{uuid.uuid4().hex[:8]}"))
    return {"run_id": run_id, "run_timestamp": started_at, "settings": settings}


def new_run_columns_by(key_col: str, settings: Column) -> dict[str, Column]:
    """Build ``new_run_columns`` with a separate run for each value of ``key_col``."""
    # Reports identify runs by start time, so add a hash-based sub-second offset to each.
    offset = pmod(F.hash(key_col), lit(SECOND_US)) * expr("INTERVAL '0.000001' SECOND")
    run_cols = new_run_columns(settings, now() + offset)
    return run_cols | {"run_id": concat_ws("-", run_cols["run_id"], key_col)}


def _get_queued_runs(queue: DataFrame) -> DataFrame:
    """Return one row per run with its database and configuration, each null if it has several."""
    col_names = [
        name for name in ("database_name", "config_name") if name in queue.columns
    ]
    agg_exprs = [
        when(F.min(name) == F.max(name), F.min(name)).alias(name) for name in col_names
    ]
    return queue.groupBy("run_id", "run_timestamp", "settings").agg(*agg_exprs)


def _is_significantly_longer(row_count: int, other_row_count: int) -> bool:
    """Return whether a lane is long enough relative to another to justify waiting for its start."""
    return row_count > 1.25 * other_row_count + 1000


def _wait_until_queued(
    spark: SparkSession, job_group: str, wave_future: Future
) -> None:
    """Block until the wave in ``job_group`` has finished or submitted its lane tasks."""
    tracker = spark.sparkContext.statusTracker()
    while not wave_future.done():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        # Lane tasks run after a shuffle, which may first run as a separate single-stage job.
        if any(job and len(job.stageIds) > 1 for job in jobs):
            return
        time.sleep(0.02)


class Replayer:
    """Replay workloads against a target, storing workloads, results and reports in ``folder``.

    ``catalog`` lists the tables to create in an embedded target; a restored server needs none.
    Outcomes are stored in waves, which are batches of ``lanes_per_wave`` lanes of similar length.
    By default, each lane is its own wave when there are at most 32 lanes. Waves run concurrently,
    and each is stored as soon as it finishes, even if others fail. If there are more lanes than
    cores, the longest start first to avoid stragglers. Lanes report progress while running and
    check the optional ``guard`` before each statement.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target: Target | TargetPerConfig = DuckDBTarget(),
        catalog: DataFrame | None = None,
        lanes_per_wave: int | None = None,
        guard: Guard | None = None,
    ):
        self.folder = folder
        self.results = ResultTable(spark, f"{folder}/outcomes")
        self.target = target
        self._spark = spark
        self._catalog = catalog
        self._lanes_per_wave = lanes_per_wave
        self._guard = guard

    def stage(self, workload: DataFrame) -> DataFrame:
        """Write a snapshot of the workload under this replayer's folder and return it."""
        return stage_workload(workload, f"{self.folder}/staged")

    def replay(
        self, statements: DataFrame, lanes: Lanes, notes: dict | None = None
    ) -> DataFrame:
        """Queue and execute rewritten statements, and store the outcomes.

        ``statements`` must include the columns from ``new_run_columns``. The returned DataFrame
        reads from the result table, so actions on it do not re-execute any statements. ``notes``
        are saved with the queue for the report that ``resume`` writes.
        """
        plan = {"id": uuid.uuid4().hex, "lanes": asdict(lanes), "notes": notes or {}}
        queue = statements.withColumn("_plan", lit(json.dumps(plan)))
        return self._send(stage_workload(queue, f"{self.folder}/queue"), plan)

    def resume(self) -> DataFrame:
        """Finish the last queued replay, skipping lanes already stored, and write its reports."""
        queue = self._queue()
        if plan := self._plan():
            lane_keys = ["run_id", "database_name", "lane"]
            completed_lanes = self.stored().select(*lane_keys).distinct()
            self._send(
                null_safe_join(queue, completed_lanes, lane_keys, "left_anti"), plan
            )
        results = self.stored()
        statistics = outcomes.compute_run_statistics(results, ["run_id"])
        self.report(
            results,
            _get_queued_runs(queue).join(statistics, "run_id"),
            plan.get("notes"),
        )
        return results

    def progress(self) -> DataFrame:
        """Return per-lane progress of the last queued replay, based on its stored outcomes."""
        return outcomes.compute_lane_progress(self._queue(), self.stored())

    def lane_reports(self) -> DataFrame:
        """Read the last queued replay's lane reports for each ``attempt``, even while it runs."""
        return self._progress_log(self._plan()).read()

    def stored(self, extra_columns: str = "lane int") -> DataFrame:
        """Read the stored outcomes of the last queued replay."""
        run_ids = [
            run_id for (run_id,) in self._queue().select("run_id").distinct().collect()
        ]
        return self.results.read(extra_columns).filter(col("run_id").isin(run_ids))

    def queued_notes(self) -> dict | None:
        """Return the notes of the last queued replay, or None if no statements are queued."""
        return self._plan().get("notes")

    def _queue(self) -> DataFrame:
        return read_workload(self._spark, f"{self.folder}/queue")

    def _plan(self) -> dict:
        try:
            first_row = self._queue().select("_plan").first()
        except FileNotFoundError:
            return {}
        return json.loads(first_row[0]) if first_row else {}

    def _progress_log(self, plan: dict) -> ProgressLog:
        return ProgressLog(
            self._spark, f"{self.folder}/progress/{plan.get('id', 'none')}"
        )

    def _send(self, queue: DataFrame, plan: dict) -> DataFrame:
        def execute_wave(wave: tuple[str, ...], wave_df: DataFrame) -> DataFrame:
            self._spark.sparkContext.setJobGroup(
                job_groups[wave], "replay a wave of lanes"
            )
            results = execute(wave_df, max(1, len(wave)), self.target, lanes, monitor)
            success_str = when(col("success"), "True").otherwise("False")
            results = results.withColumn("success", success_str)
            materialized_df = materialize(results, options=OUTCOME_FILE_OPTIONS)
            max_serial = last_serial([lane_sizes[name] for name in wave])
            return self.results.add(materialized_df, max_serial, **OUTCOME_FILE_OPTIONS)

        lanes = Lanes(**plan["lanes"])
        lane_sizes = lanes.sizes(queue)
        monitor = self._progress_log(plan).begin_attempt(lane_sizes, self._guard)
        wave_size = self._lanes_per_wave or max(1, ceil(len(lane_sizes) / _WAVES))
        waves = list(batched(lane_sizes, wave_size)) or [()]
        job_groups = {wave: f"replay-{uuid.uuid4().hex}" for wave in waves}
        with scratch_scope(), ThreadPoolExecutor(len(waves)) as pool:
            wave_dfs = deal_waves(
                queue.drop("_plan"), self.target, lanes, waves, self._catalog
            )
            futures, starting_waves = {}, []
            for wave, wave_df in zip(waves, wave_dfs):
                while starting_waves and _is_significantly_longer(
                    lane_sizes[starting_waves[0][0]], lane_sizes[wave[0]]
                ):
                    longer_wave = starting_waves.pop(0)
                    _wait_until_queued(
                        self._spark, job_groups[longer_wave], futures[longer_wave]
                    )
                futures[wave] = pool.submit(
                    copy_context().run, execute_wave, wave, wave_df
                )
                if len(lane_sizes) > self._spark.sparkContext.defaultParallelism:
                    starting_waves.append(wave)
        lane_errors = {
            name: future.exception()
            for wave, future in futures.items()
            for name in wave
        }
        if lane_errors := {
            lanes.describe(name): error for name, error in lane_errors.items() if error
        }:
            cause = next(iter(lane_errors.values()))
            raise LanesFailedError(sorted(lane_errors), cause) from cause
        return reduce(DataFrame.union, [future.result() for future in futures.values()])

    def report(
        self, results: DataFrame, statistics: DataFrame, notes: dict | None = None
    ) -> None:
        """Write each run's record and its ranked error summary.

        ``statistics`` has one row per ``run_id``, with its counts and any other run metadata.
        The record also includes ``notes`` and the observed peak number of concurrent lanes.
        """
        note_cols = {name: lit(value) for name, value in (notes or {}).items()}
        records = statistics.join(
            outcomes.peak_lanes(results), "run_id", "left"
        ).withColumns(
            note_cols
            | {"settings": applied_settings(self.target), "finished_at": now()}
        )
        export_run_records(records, f"{self.folder}/reports/runs")
        error_summary = outcomes.summarize_errors(results, ["run_id"])
        export_error_summaries(
            error_summary, f"{self.folder}/reports/errors", statistics
        )

    def run(
        self,
        log: DataFrame,
        exclusions: ExclusionList,
        database: str,
        mode: str,
        lanes: int,
        settings: Settings = Settings(),
        explain: bool = True,
        strict: bool = False,
    ) -> DataFrame:
        """Replay one database's statements from ``log`` as a new run and return the stored results.

        ``strict`` enables quote-aware extraction and rewriting, and gives every session a new
        connection so that temporary tables and settings do not leak between sessions.
        """
        if mode not in MODES or lanes < 1:
            raise ValueError(
                f"need a mode out of {MODES} and some lanes, not {mode!r} and {lanes}"
            )
        records = filter_replayable(log, database, strict)
        if mode == "session":
            workload = extraction.build_session_workload(
                records, exclusions, lanes, strict
            )
        else:
            workload = extraction.build_distinct_workload(records, exclusions, lanes)
        session_keys = (
            extraction.WORKLOAD_SESSION if strict and mode == "session" else ()
        )
        layout = Lanes(lanes, session=session_keys)
        notes = {"database_name": database, "mode": mode}
        return self.run_workload(
            self.stage(workload), layout, settings, explain, strict, **notes
        )

    def run_workload(
        self,
        workload: DataFrame,
        lanes: Lanes,
        settings: Settings = Settings(),
        explain: bool = True,
        strict: bool = False,
        **notes: str,
    ) -> DataFrame:
        """Rewrite and replay a staged workload as a new run, including ``notes`` in its report."""
        run_cols = new_run_columns(settings_column(settings))
        statements = rewrite(workload, explain, strict).drop("event_detail")
        run_notes = {
            **notes,
            "lanes": lanes.count,
            "explain_on": explain,
            "strict": strict,
        }
        results = self.replay(statements.withColumns(run_cols), lanes, run_notes)
        self.report(
            results,
            outcomes.compute_run_statistics(results, run=()).withColumns(run_cols),
            run_notes,
        )
        return results
