"""CLI that runs the pipeline for one config file. Non-interactive, so it can run unattended."""

import argparse
import json
from collections.abc import Sequence

from rehearsal.operators.outcomes import COUNT_COLUMNS, compute_run_statistics
from rehearsal.replay.configured import PipelineSteps, run_pipeline
from rehearsal.replay.runs import Replayer
from rehearsal.replay.targets import DuckDBTarget, ServerTarget, SQLiteTarget
from rehearsal.session import start_session
from rehearsal.sources.config_files import ConfigFile

_EMBEDDED_TARGETS = {"sqlite": SQLiteTarget(), "duckdb": DuckDBTarget()}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rehearsal", description="Replay logged SQL on a target."
    )
    parser.add_argument("config", help="the run's INI file")
    parser.add_argument(
        "--home", required=True, help="shared folder for tables and reports"
    )
    parser.add_argument(
        "--target", choices=["server", *_EMBEDDED_TARGETS], default="server"
    )
    parser.add_argument(
        "--catalog", help="Parquet table of the columns to create in the target"
    )
    steps = parser.add_argument_group("steps")
    steps.add_argument(
        "--declare-log", action="store_true", help="load the configured log file"
    )
    steps.add_argument(
        "--reload-patterns", action="store_true", help="load the exclusion list"
    )
    steps.add_argument(
        "--reset-results", action="store_true", help="empty the result table"
    )
    steps.add_argument(
        "--replay", action="store_true", help="replay the log and write reports"
    )
    steps.add_argument(
        "--resume", action="store_true", help="only finish the latest replay"
    )
    return parser


def _resume_replay(replayer: Replayer) -> dict:
    if replayer.queued_notes() is None:
        return {"status": "nothing_queued"}
    counts = (
        compute_run_statistics(replayer.resume(), run=()).select(*COUNT_COLUMNS).first()
    )
    return {"status": "done", **counts.asDict()}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested steps and print the result as JSON. Return 1 if the request is rejected."""
    parser = _parser()
    args = parser.parse_args(argv)
    config = ConfigFile.read(args.config)
    if args.reload_patterns and not config.pattern_file:
        parser.error(f"{args.config} names no pattern file")
    steps = PipelineSteps(
        reset_results=args.reset_results,
        declare_log=config.log_path if args.declare_log else None,
        reload_patterns=config.pattern_file if args.reload_patterns else None,
        replay=args.replay,
    )
    if args.resume and steps != PipelineSteps():
        parser.error("--resume goes with no other step")

    spark = start_session()
    replayer = Replayer(
        spark,
        f"{args.home}/runs/{config.result_table}",
        _EMBEDDED_TARGETS.get(args.target) or ServerTarget(config.server),
        spark.read.parquet(args.catalog) if args.catalog else None,
    )
    if args.resume:
        result = _resume_replay(replayer)
    else:
        result = (
            run_pipeline(config.to_table(spark), steps, args.home, replayer)
            .first()
            .asDict()
        )
    print(json.dumps(result))
    return 0 if result["status"] in ("ready", "done") else 1
