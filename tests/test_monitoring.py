"""Tests for lane progress monitoring and run recovery after a lane failure."""

import json
import time
from collections import Counter
from itertools import groupby, pairwise

import pytest

from rehearsal.plans import replays, replays_sql
from rehearsal.replay.runs import LanesFailedError, Replayer
from tests.support import assert_matches_sql, collect_sorted_tuples
from tests.test_replay import (
    read_sent_statements,
    make_recording_target,
    replay_sessions,
    read_run_records,
)


def expected_milestones(planned, completed):
    step = max(1, planned // 40)
    return [
        done for done in range(1, completed + 1) if done % step == 0 or done == planned
    ]


def test_worker_failure_reruns_only_the_affected_lane(spark, small_dir, tmp_path):
    reports = replays.replay_monitored_run(spark, small_dir, str(tmp_path))
    results = Replayer(spark, str(tmp_path)).results.read("lane int, position bigint")
    total = assert_matches_sql(
        results, small_dir, replays_sql.SESSION_RUN_STATEMENTS, True
    )
    assert len(set(collect_sorted_tuples(results, "sequence"))) == total
    assert [(run["executed"], run["mode"]) for run in read_run_records(tmp_path)] == [
        (total, "session")
    ]

    (failed_lane, size), *other_lanes = sorted(
        Counter(lane for (lane,) in collect_sorted_tuples(results, "lane")).items()
    )
    first_attempts = [
        (1, failed_lane, size, size // 2),
        *((1, *lane, lane[1]) for lane in other_lanes),
    ]
    assert collect_sorted_tuples(reports, "attempt", "lane", "done", "planned") == [
        (attempt, lane, done, planned)
        for attempt, lane, planned, completed in [
            *first_attempts,
            (2, failed_lane, size, size),
        ]
        for done in expected_milestones(planned, completed)
    ]
    report_rows = collect_sorted_tuples(
        reports, "attempt", "lane", "done", "failed", "reported_at"
    )
    failure_counts = Counter(
        collect_sorted_tuples(results.filter("success = 'False'"), "lane")
    )
    for (attempt, lane), rows in groupby(report_rows, key=lambda row: row[:2]):
        rows = list(rows)
        assert all(a[3] <= b[3] and a[4] <= b[4] for a, b in pairwise(rows))
        assert (attempt, lane) == (1, failed_lane) or rows[-1][3] == failure_counts[
            lane,
        ]


def test_retry_does_not_resend_lane_stopped_by_guard(spark, tmp_path):
    def stop_after_two(state):
        if state.done == 2:
            raise OSError("no worker")

    target = make_recording_target(tmp_path / "target")
    replayer = Replayer(spark, str(tmp_path), target, guard=stop_after_two)
    with pytest.raises(LanesFailedError, match="no worker"):
        replay_sessions(spark, replayer, ["a 1", "a 2", "a 3"])
    assert read_sent_statements(tmp_path / "target") == [["a 1", "a 2"]]
    assert collect_sorted_tuples(replayer.lane_reports(), "attempt", "done") == [
        (1, 1),
        (1, 2),
    ]
