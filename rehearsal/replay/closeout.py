"""Build the final report for every run, including stopped runs and runs with no output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from rehearsal.functions.expressions import nulls_last_key
from rehearsal.functions.times import run_label
from rehearsal.operators import outcomes
from rehearsal.sources.folders import materialize, scratch_scope
from rehearsal.sources.reports import export_error_summaries, export_run_records
from rehearsal.sources.spool import parse_spool, rejected_records
from rehearsal.sources.table_store import TableStore

_SETTING_COLUMNS = (
    "config_name",
    "replay_database",
    "log_file_name",
    "optimizer",
    "statement_timeout",
    "standard_conforming_strings",
)
_COUNT_COLUMNS = ("executed", "succeeded", "failed", "rejected", "signatures")


def _with_run_id(df: DataFrame) -> DataFrame:
    return df.withColumn("run_id", run_label(col("run_timestamp")))


def _summarize_signatures(error_summary: DataFrame) -> DataFrame:
    sort_key = struct(-col("failures"), nulls_last_key("signature"))
    return error_summary.groupBy("run_id").agg(
        count("*").alias("signatures"),
        min_by("signature", sort_key).alias("top_signature"),
    )


def finalize_runs(
    results: DataFrame, spool: DataFrame, configs: DataFrame, folder: str
) -> DataFrame:
    """Write the final reports and return one row per run with its settings, counts and end time.

    If a run has several configurations, the settings come from the one that sorts first. A run's
    outcomes are its stored ``results`` plus the valid records in its workers' ``spool`` files,
    regardless of which run those records reference. Under ``folder``, each run gets a report in
    ``runs`` and a ranked summary in ``errors``, which is empty if nothing failed. Invalid records
    go to the ``rejects`` table in the ``error_log`` store. Finalizing a run again overwrites all
    three outputs.
    """
    results = _with_run_id(results)
    spool = _with_run_id(spool)
    configs = _with_run_id(configs.filter(isnotnull("run_timestamp")))
    run_cols = ["run_id", "run_timestamp"]
    outcome_cols = ["run_id", "success", "output", "timestamp_end"]
    error_log = TableStore(results.sparkSession, f"{folder}/error_log")

    with scratch_scope():
        parsed_df = materialize(parse_spool(spool, keep=["run_id"]))
        with error_log.commit() as commit:
            rejects = commit.replace(
                "rejects", rejected_records(parsed_df, ["run_id"]), ["run_id"]
            )
        all_outcomes = results.select(outcome_cols).union(
            parsed_df.filter(isnull("reason")).select(outcome_cols)
        )
        error_summary = materialize(outcomes.summarize_errors(all_outcomes, ["run_id"]))

        runs = (
            results.select(run_cols)
            .union(spool.select(run_cols))
            .union(configs.select(run_cols))
            .distinct()
        )
        for aggregate_df in (
            configs.groupBy("run_id").agg(
                F.min(struct(*_SETTING_COLUMNS)).alias("config")
            ),
            outcomes.compute_run_statistics(all_outcomes, ["run_id"]),
            all_outcomes.groupBy("run_id").agg(
                F.max("timestamp_end").alias("ended_at")
            ),
            rejects.groupBy("run_id").agg(count("*").alias("rejected")),
            _summarize_signatures(error_summary),
        ):
            runs = runs.join(aggregate_df, "run_id", "left")
        runs = runs.select(
            *run_cols, "config.*", *_COUNT_COLUMNS, "top_signature", "ended_at"
        )
        report = materialize(runs.fillna(0, _COUNT_COLUMNS), outlast_scope=True)
        export_error_summaries(error_summary, f"{folder}/errors", report)

    (rejects_folder,) = error_log.live_folders("rejects")
    rejects_path = when(
        col("rejected") > 0, concat(lit(f"{rejects_folder}/run_id="), "run_id")
    )
    export_run_records(
        report.withColumn("rejected_records", rejects_path), f"{folder}/runs"
    )
    return report.drop("run_id")
