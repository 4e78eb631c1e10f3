"""Test that jobs derived from the same source data produce consistent results."""

from pyspark.sql import functions as F
from fleetvitals.plans import scheduler, sessions
from fleetvitals.reports import comparison, workload
from fleetvitals.reports.periods import HISTORY_TABLES, resolve_report_periods
from fleetvitals.sources.telemetry import read_table, read_tables
from tests.support import BASE_TIME, collect_sorted_rows


def test_cluster_report_equals_sum_of_instance_reports(spark, small_fleet):
    polls, snapshots, sqlstats = read_tables(spark, small_fleet, *HISTORY_TABLES)
    periods = resolve_report_periods(polls, snapshots, BASE_TIME, 8)
    statement_key = ("db_id", "dbid", "sql_id")
    totals = collect_sorted_rows(
        workload.instance_workload(periods, sqlstats)
        .groupBy(*statement_key)
        .sum("elapsed_us")
    )
    assert totals and totals == collect_sorted_rows(
        workload.cluster_workload(periods, sqlstats), *statement_key, "elapsed_us"
    )


def test_period_compared_with_itself_shows_no_change(spark, small_fleet):
    polls, snapshots, sqlstats = read_tables(spark, small_fleet, *HISTORY_TABLES)
    side = comparison.ComparisonSide(BASE_TIME, ())
    self_comparison = comparison.Comparison(side, side, interval=4, cluster_wide=True)
    result_df = comparison.compare_workloads(
        comparison.resolve_comparison_periods(polls, snapshots, self_comparison),
        sqlstats,
        self_comparison,
    )
    assert set(
        collect_sorted_rows(result_df.filter("elapsed_us_1 != 0"), "elapsed_change_pct")
    ) == {(0.0,)}


def test_sessions_without_root_blocker_are_in_or_blocked_by_a_deadlock(spark, odd_data):
    blocked_count_df = sessions.deadlock_cycles(spark, odd_data).agg(
        F.sum(F.col("cycle_length") + F.col("stuck_behind"))
    )
    assert (
        sessions.blocking_chain_roots(spark, odd_data)
        .filter("outcome = 'cycle'")
        .count()
        == blocked_count_df.first()[0]
    )


def test_every_failed_run_belongs_to_one_streak(spark, odd_data):
    failed_df = (
        read_table(spark, odd_data, "job_runs").filter("status = 'FAILED'").distinct()
    )
    assert (
        scheduler.job_failure_streaks(spark, odd_data).agg(F.sum("failures")).first()[0]
        == failed_df.count()
    )
