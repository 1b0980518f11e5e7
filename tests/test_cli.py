"""Tests for the CLI and its configuration file."""

import gzip
import json
from functools import partial
from pathlib import Path

import pytest

from rehearsal.cli import main
from rehearsal.operators.configs import validate_configs
from rehearsal.operators.exclusion import ExclusionList, validate_patterns
from rehearsal.replay.runs import LanesFailedError, Replayer
from rehearsal.schemas import LOG_FIELDS
from rehearsal.session import using_settings
from rehearsal.sources.config_files import ConfigFile
from rehearsal.sources.exclusion_files import read_pattern_file
from rehearsal.sources.results import ResultTable
from tests.support import make_df, record, collect_sorted_tuples

# The host and user are dummy test values.
CONFIG = """
[Result_DB]
ResultTableName = trial

[Replay_DB]
ReplayDatabase = retail
ReplayDatabaseIPAddress = db.example
ReplayDatabaseUsername = tester

[Log_Source]
logFileName = {log}

[Excluded_Queries]
excludedQueryFile = patterns.csv

[Run_Settings]
# A comment.
StatementTimeout = 15s
Optimizer = on
Standard_Conforming_Strings = on
ReplayTypeExecution = distinct
ReplayRunExplain = True
ReplayNumThreads = {lanes}
"""


@pytest.fixture
def call(spark, tmp_path, capsys):
    records = [
        record(sql, n) for n, sql in enumerate(["SELECT 1", "SELEC 2", "VACUUM t"])
    ]
    csv_text = "".join(
        ",".join(row.get(name, "") for name in LOG_FIELDS) + "\n" for row in records
    )
    (tmp_path / "day1.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    (tmp_path / "patterns.csv").write_text("vacuum %\n")

    def run_cli(*flags, log="day1.csv.gz", lanes="2"):
        config_path = tmp_path / "run.ini"
        config_path.write_text(CONFIG.format(log=tmp_path / log, lanes=lanes))
        exit_code = main(
            [
                str(config_path),
                "--home",
                f"{tmp_path}/home",
                "--target",
                "sqlite",
                *flags,
            ]
        )
        return exit_code, json.loads(capsys.readouterr().out)

    with using_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield run_cli


def test_each_step_has_its_own_flag(spark, call, tmp_path):
    results = ResultTable(spark, f"{tmp_path}/home/runs/trial/outcomes")
    exit_code, output = call("--declare-log")
    assert (exit_code, output["status"], output["executed"]) == (0, "ready", None)
    assert not results.exists()

    exit_code, output = call("--replay")
    assert (exit_code, output["status"], output["executed"]) == (0, "done", 3)

    _, output = call("--reset-results", "--reload-patterns", "--replay")
    assert (output["executed"], output["succeeded"], output["failed"]) == (2, 1, 1)
    assert results.read().count() == 2

    for flags in ([], ["--replay"]):
        exit_code, output = call(*flags, log="day2.csv.gz")
        assert (exit_code, output["status"]) == (1, "missing_log")
    assert output["reason"] == "the declared log has no record of day2.csv.gz"
    # This file is corrupt on purpose.
    (tmp_path / "day2.csv.gz").write_text("no gzip")
    _, output = call("--declare-log", "--replay", log="day2.csv.gz")
    assert output["reason"].startswith("day2.csv.gz cannot be read: ")
    assert results.read().count() == 2


def test_resume_completes_replay_after_lane_failure(spark, call, tmp_path, monkeypatch):
    def fail_one_lane(state):
        if state.lane == 1:
            raise RuntimeError("the worker is gone")

    assert call("--resume") == (1, {"status": "nothing_queued"})
    with pytest.raises(SystemExit):
        call("--resume", "--reset-results")
    with monkeypatch.context() as patch, pytest.raises(LanesFailedError):
        patch.setattr("rehearsal.cli.Replayer", partial(Replayer, guard=fail_one_lane))
        call("--declare-log", "--replay")
    results = ResultTable(spark, f"{tmp_path}/home/runs/trial/outcomes")
    rows_before_resume = set(results.read().collect())
    assert call("--resume") == (
        0,
        {"status": "done", "executed": 3, "succeeded": 1, "failed": 2},
    )
    assert rows_before_resume and rows_before_resume < set(results.read().collect())


def test_invalid_config_is_rejected_before_any_step_runs(call, tmp_path):
    exit_code, output = call(
        "--reset-results", "--declare-log", "--replay", lanes="ten"
    )
    assert (exit_code, output["status"], output["faults"]) == (
        1,
        "invalid",
        ["replay_num_threads"],
    )
    assert not (tmp_path / "home").exists()
    assert ConfigFile.read(f"{tmp_path}/run.ini").server == {
        "host": "db.example",
        "user": "tester",
    }


def test_example_config_and_patterns_are_valid(spark):
    config = ConfigFile.read(str(Path(__file__).parents[1] / "examples" / "run.ini"))
    assert validate_configs(config.to_table(spark)).first().faults == []
    patterns_df = read_pattern_file(spark, config.pattern_file)
    assert all(row.usable for row in validate_patterns(patterns_df).collect())
    excluded_statements = [
        "VACUUM",
        "LOCK t",
        "COPY t TO STDOUT",
        "SELECT oid\nFROM pg_catalog.pg_class",
    ]
    statements_df = make_df(
        spark,
        "sql string",
        [(sql,) for sql in [*excluded_statements, "SELECT 1 FROM t"]],
    )
    assert collect_sorted_tuples(
        ExclusionList(patterns_df).remove(statements_df, "sql")
    ) == [("SELECT 1 FROM t",)]
