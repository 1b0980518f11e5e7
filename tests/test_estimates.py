"""Tests for approximate and ML jobs against exact results, error bounds and held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import fmean, median

import numpy as np
import pytest

from rehearsal.models import durations, failure_risk, session_kinds
from rehearsal.operators.extraction import WORKLOAD_SESSION
from rehearsal.operators.sketches import find_frequent_statements
from rehearsal.plans import activity, common_sql, estimates, workloads, workloads_sql
from rehearsal.plans.defaults import read_commands
from rehearsal.schemas import SESSION
from rehearsal.sources.table_store import TableStore
from tests import brute_force
from tests.support import (
    disable_coalesce_and_broadcast,
    assert_matches_sql,
    collect_dicts,
    make_df,
    run_sql,
    stored,
    collect_sorted_tuples,
)


def test_approx_workload_sizes_are_within_five_percent(spark, medium_dir):
    sql = f"""
        SELECT database_name, log_file, count(*) AS records, count(DISTINCT [user_name, sql]) AS n
        FROM {common_sql.select_replayable()} GROUP BY database_name, ROLLUP (log_file)"""
    exact_counts = {
        (r["database_name"], r["log_file"]): r
        for r in run_sql(medium_dir, sql).to_pylist()
    }
    for row in collect_dicts(estimates.approx_workload_size(spark, medium_dir)):
        expected = exact_counts.pop((row["database_name"], row["log_file"]))
        assert row["records"] == expected["records"]
        assert abs(row["statements"] - expected["n"]) <= max(2, 0.05 * expected["n"])
    assert not exact_counts


def test_approx_duration_quantiles_are_within_rank_error_bound(spark, awkward_dir):
    sql = f"""
        SELECT database_name, day, list(ms ORDER BY ms) AS sorted
        FROM (SELECT database_name, ({common_sql.EVENT_TIMESTAMP})::DATE AS day,
                     {common_sql.DURATION_US} / 1000 AS ms FROM server_log)
        WHERE day IS NOT NULL AND ms IS NOT NULL GROUP BY ALL"""
    daily_rows = run_sql(awkward_dir, sql).to_pylist()
    sorted_durations = {
        (row["database_name"], row["day"]): row["sorted"] for row in daily_rows
    }
    for row in collect_dicts(estimates.approx_duration_quantiles(spark, awkward_dir)):
        values = sorted_durations.pop((row["database_name"], row["day"]))
        assert row["durations"] == len(values)
        assert row["over_timeout"] == sum(value > 15_000 for value in values)
        for percentile in (50, 95, 99):
            ranks = [
                rank
                for rank, value in enumerate(values, 1)
                if value == row[f"p{percentile}_ms"]
            ]
            rank_error = min(
                abs(rank - percentile / 100 * len(values)) for rank in ranks
            )
            assert rank_error <= 0.005 * len(values) + 1
    assert not sorted_durations


def test_frequent_statements_match_exact_counts(spark, medium_dir):
    sql = """
        SELECT debug_query_string AS sql, count(*) AS records,
               (sum(count(*)) OVER ())::BIGINT AS total_records
        FROM server_log WHERE sql IS NOT NULL GROUP BY sql QUALIFY records * 200 >= total_records"""
    frequent_df = estimates.approx_frequent_statements(spark, medium_dir)
    assert assert_matches_sql(frequent_df, medium_dir, sql) > 0


def test_finds_statements_at_frequency_threshold_in_high_cardinality_log(spark):
    statement_expr = "CASE WHEN id % 200 = 0 THEN 'spread' WHEN id < 1006 THEN 'early' ELSE string(id) END"
    log_df = spark.range(200_000, numPartitions=70).selectExpr(
        f"{statement_expr} AS debug_query_string"
    )
    frequent_df = find_frequent_statements(log_df, Fraction(1, 200))
    assert collect_sorted_tuples(frequent_df, "sql", "records") == [
        ("early", 1000),
        ("spread", 1000),
    ]


def test_reports_every_template_with_a_similar_match(spark, medium_dir):
    trigrams_by_database = defaultdict(dict)
    log_rows = stored(medium_dir, "server_log")
    for database, sql in {
        (row["database_name"], row["debug_query_string"]) for row in log_rows
    }:
        if database is not None and sql is not None:
            tokens = brute_force.tokens(sql)
            trigrams_by_database[database][" ".join(tokens)] = set(
                zip(tokens, tokens[1:], tokens[2:])
            )
    expected_pairs = {
        (database, *pair): similarity
        for database, trigrams_by_template in trigrams_by_database.items()
        for pair, similarity in brute_force.similar_pairs(
            trigrams_by_template, Fraction(4, 5)
        ).items()
    }
    reported = collect_sorted_tuples(activity.similar_templates(spark, medium_dir))
    assert [row[:2] for row in reported] == sorted({key[:2] for key in expected_pairs})
    assert all(expected_pairs[row[:3]] == row[3] for row in reported)


def assert_balanced(assignment_df, num_lanes):
    sizes_by_lane = defaultdict(list)
    for lane, size in collect_sorted_tuples(assignment_df, "lane", "statements"):
        sizes_by_lane[lane].append(size)
    sizes = (
        sorted((size for lane in sizes_by_lane.values() for size in lane), reverse=True)
        + [0] * num_lanes
    )
    assert set(sizes_by_lane) <= set(range(num_lanes))
    for lane in sizes_by_lane.values():
        assert len(lane) == 1 or sum(lane) <= sum(sizes) / num_lanes + sizes[num_lanes]


def test_lane_rebalance_assigns_all_sessions_and_balances_load(spark, awkward_dir):
    assignment_df = workloads.lane_rebalance(spark, awkward_dir)
    sql = f"""
        SELECT {", ".join(WORKLOAD_SESSION)}, count(*) AS statements
        FROM ({workloads_sql.WORKLOAD_SESSION}) GROUP BY ALL"""
    assert_matches_sql(assignment_df, awkward_dir, sql, only_its_columns=True)
    assert_balanced(assignment_df, 10)


def test_failure_prediction_meets_minimum_auc_on_held_out_runs(spark, medium_dir):
    scored_df = estimates.failure_prediction(spark, medium_dir)
    sql = """
        SELECT sequence, success = 'False' AS failed FROM replay_results
        WHERE database_name IS NOT NULL AND statement IS NOT NULL AND success IN ('True', 'False')
        QUALIFY run_timestamp::DATE = max(run_timestamp::DATE) OVER (PARTITION BY database_name)"""
    assert_matches_sql(scored_df, medium_dir, sql, only_its_columns=True)
    rows = collect_sorted_tuples(scored_df, "risk", "failed")
    passed_risks = [risk for risk, failed in rows if not failed]
    failed_risks = [risk for risk, failed in rows if failed]
    doubled_ranks = [
        bisect_left(passed_risks, risk) + bisect_right(passed_risks, risk)
        for risk in failed_risks
    ]
    assert fmean(doubled_ranks) / 2 / len(passed_risks) >= 0.7
    assert 0 <= rows[0][0] <= rows[-1][0] <= 1


@pytest.mark.parametrize(("verdicts", "risk"), [([], 0.5), ([True], 1), ([False], 0)])
def test_failure_risk_handles_empty_or_single_class_training_data(
    spark, tmp_path, verdicts, risk
):
    schema = "database_name string, statement string, failed boolean"
    failure_risk.train(
        make_df(spark, schema, [("d", "q", label) for label in verdicts]),
        f"{tmp_path}/model",
    )
    scored_df = failure_risk.score(
        make_df(spark, schema, [("e", "", None)]), f"{tmp_path}/model"
    )
    assert collect_sorted_tuples(scored_df, "risk") == [(risk,)]


def test_duration_prediction_halves_median_baseline_error(spark, medium_dir):
    predictions_df = estimates.duration_prediction(spark, medium_dir)
    commands_sql = (
        f"SELECT {common_sql.COMMAND_KEYS}, duration_us FROM {common_sql.COMMANDS}"
    )
    train_sql, holdout_sql = [
        f"{commands_sql} WHERE started_at {op} '2025-03-13'" for op in ("<", ">=")
    ]
    assert_matches_sql(predictions_df, medium_dir, holdout_sql, only_its_columns=True)
    train_durations = run_sql(medium_dir, train_sql)["duration_us"].drop_null()
    baseline = median(train_durations.to_pylist())
    rows = collect_sorted_tuples(
        predictions_df.filter("duration_us IS NOT NULL"), "predicted_us", "duration_us"
    )

    def mean_absolute_log_error(pairs):
        return fmean(
            abs(math.log1p(predicted) - math.log1p(actual))
            for predicted, actual in pairs
        )

    assert (
        mean_absolute_log_error(rows)
        <= mean_absolute_log_error((baseline, actual) for _, actual in rows) / 2
    )


def test_duration_prediction_falls_back_from_template_to_outline_to_global(
    spark, tmp_path
):
    schema = "database_name string, sql string, duration_us bigint"
    train_rows = [(None, "select 1 from a", 10), *[("d", "select 1 from b", 30)] * 2]
    train_rows += [("d", "end", 1)] * 4
    holdout_rows = [
        (None, "SELECT 2 FROM a", 99),
        ("d", "select 1 from c", None),
        ("d", "vacuum", None),
    ]
    for rows, expected in (([], [0, 0, 0]), (train_rows, [10, 30, 1])):
        durations.train(make_df(spark, schema, rows), str(tmp_path))
        predictions_df = durations.predict(
            make_df(spark, schema, holdout_rows), str(tmp_path)
        )
        assert [
            predicted
            for _, predicted in collect_sorted_tuples(
                predictions_df, "sql", "predicted_us"
            )
        ] == expected


def test_session_clusters_are_compact_persisted_and_deterministic(
    spark, medium_dir, tmp_path
):
    clustered_df = estimates.session_clusters(spark, medium_dir, f"{tmp_path}/first")
    sql = f"""
        SELECT {common_sql.SESSION_KEYS},
               count(*) FILTER (kind IN ('select', 'with')) / count(*) AS read_share,
               count(*) FILTER (kind IN ('insert', 'update', 'delete')) / count(*) AS write_share,
               count(*) FILTER (kind IN ('begin', 'start', 'commit', 'end', 'rollback', 'abort'))
                   / count(*) AS control_share
        FROM (SELECT *, [t FOR t IN tokens IF t <> '('][1] AS kind
              FROM {common_sql.TOKENIZED_COMMANDS}) GROUP BY ALL"""
    assert_matches_sql(clustered_df, medium_dir, sql, only_its_columns=True)

    matrix = np.array(
        collect_sorted_tuples(
            clustered_df, *session_kinds.SHARES, "cluster", "distance"
        )
    )
    shares = matrix[:, :4]
    labels = matrix[:, 4].astype(int)
    distances = matrix[:, 5]
    centroids = {label: shares[labels == label].mean(axis=0) for label in set(labels)}
    assert np.allclose(shares.sum(axis=1), 1) and set(labels) <= set(range(5))
    assert np.allclose(
        distances,
        np.linalg.norm(shares - [centroids[label] for label in labels], axis=1),
    )
    assert (distances**2).sum() <= 0.25 * ((shares - shares.mean(axis=0)) ** 2).sum()
    stored_centroids = collect_dicts(
        TableStore(spark, f"{tmp_path}/first").read("centres")
    )
    assert {row["cluster"]: row["sessions"] for row in stored_centroids} == Counter(
        labels
    )

    with disable_coalesce_and_broadcast(spark):
        repartitioned_df = session_kinds.session_shares(
            read_commands(spark, medium_dir)
        ).repartition(5)
        reclustered_df = session_kinds.cluster_sessions(
            repartitioned_df, 5, f"{tmp_path}/second"
        )
        assert collect_sorted_tuples(
            reclustered_df, *SESSION, "cluster"
        ) == collect_sorted_tuples(clustered_df, *SESSION, "cluster")
