"""Test the physical plan properties that the jobs rely on at scale."""

import inspect
import re

import pytest

from fleetvitals.loads.session_lake import SessionLake
from fleetvitals.plans import (
    discover_all_jobs,
    catalog,
    protection,
    scheduler,
    sessions,
    statements,
)
from fleetvitals.reports import pages, workload
from fleetvitals.reports.periods import HISTORY_TABLES, resolve_report_periods
from fleetvitals.sources.telemetry import filter_by_scope, read_table, read_tables
from tests.support import BASE_TIME, settings


def is_read_only_job(job):
    parameters = inspect.signature(job).parameters
    required = [
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    ]
    return "output_dir" not in parameters and required == ["spark", "data_dir"]


READ_ONLY_JOBS = {
    name: job for name, job in discover_all_jobs().items() if is_read_only_job(job)
}
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def explained(spark, capsys):
    def explain(df):
        with settings(spark, NO_BROADCAST_SETTINGS):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_avoid_broadcasts_cross_joins_python_udfs_and_single_partitions(
    spark, small_fleet, explained, name
):
    # A job that creates its own SparkSession copies the config when called, so set it first.
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = explained(READ_ONLY_JOBS[name](spark, small_fleet))
    assert not re.search("Broadcast|CartesianProduct|EvalPython|InPandas|InArrow", plan)
    # Merging one fixed-size sketch per task is the only step allowed to use a single partition.
    assert "SinglePartition" not in plan or name == "approx_heavy_statements"


@pytest.mark.parametrize(
    "job",
    [sessions.top_cpu_sessions, sessions.high_elapsed_sql, statements.fleet_top_sql],
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_fleet, explained, job):
    assert re.search(
        r"row_number\(\), (15|20|21), Partial", explained(job(spark, small_fleet))
    )


@pytest.mark.parametrize(
    "job",
    [sessions.top_cpu_sessions, sessions.session_cpu_rates, catalog.hidden_parameters],
)
def test_scope_filter_is_pushed_down_to_every_scan(spark, small_fleet, explained, job):
    plan = explained(filter_by_scope(job(spark, small_fleet), databases=[7]))
    assert plan.count("EqualTo(db_id,7)") == plan.count("ReadSchema") > 1


def test_time_range_filter_is_pushed_down_to_scan(spark, small_fleet, explained):
    assert "GreaterThan(log_date,2025-03-08T12:00" in explained(
        scheduler.failed_job_runs(spark, small_fleet)
    )


def test_poll_filter_is_pushed_down_to_both_session_scans(
    spark, small_fleet, explained
):
    plan = explained(sessions.undo_sessions(spark, small_fleet, since=BASE_TIME))
    assert plan.count("GreaterThanOrEqual(sample_ts,2025-03-10T08:00") == 2
    plan = explained(sessions.undo_sessions(spark, small_fleet, latest=True))
    assert (
        len(re.findall(r"session_\w+.parquet.*\n.*GreaterThanOrEqual\(sample_ts", plan))
        == 2
    )


def test_reports_filter_history_before_their_only_join(spark, small_fleet, explained):
    polls, snapshots, sqlstats = read_tables(spark, small_fleet, *HISTORY_TABLES)
    workload_df = workload.instance_workload(
        resolve_report_periods(polls, snapshots, BASE_TIME, 8), sqlstats
    )
    with settings(
        spark,
        {
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
        },
    ):
        plan = explained(workload_df)
    assert re.search(
        r"awr_sqlstats.*\n.*GreaterThanOrEqual\(snap_id,\d+\), LessThanOrEqual\(snap_id",
        plan,
    )
    assert re.search(
        r"might_contain\(.*?xxhash64\(xxhash64\(db_id#\d+L, dbid#\d+L, snap_id", plan
    )
    assert plan.count("Join type") == 1


def test_pages_scan_only_samples_within_report_periods(spark, small_fleet, explained):
    polls, snapshots, samples = read_tables(
        spark, small_fleet, "database_polls", "awr_snapshots", "session_samples"
    )
    periods = resolve_report_periods(polls, snapshots, BASE_TIME, 8).withColumnRenamed(
        "outcome", "file_name"
    )
    bounds_pattern = r"GreaterThanOrEqual\(sample_ts,2025-03-10T0.*LessThanOrEqual\(sample_ts,2025-03-10T1"
    assert re.search(
        bounds_pattern, explained(pages.aggregate_period_waits(periods, samples))
    )


def find_shuffle_partitionings(plan, column):
    """Return the partitioning of each shuffle whose input includes the column, ordered from the scan upwards."""
    return re.findall(rf"\) Exchange\nInput .*\b{column}#.*\nArguments: (.*)", plan)


def test_high_elapsed_sql_shuffles_samples_once_before_rank_limit(
    spark, small_fleet, explained
):
    plan = explained(sessions.high_elapsed_sql(spark, small_fleet))
    plan_before_limit, _ = re.split(r"dense_rank\(.*\), 20, Partial", plan)
    assert len(find_shuffle_partitionings(plan_before_limit, "username")) == 1


def test_high_elapsed_sql_has_no_extra_shuffle_after_rank_limit(
    spark, small_fleet, explained
):
    plan = explained(sessions.high_elapsed_sql(spark, small_fleet))
    assert len(find_shuffle_partitionings(plan, "username")) == 2


def test_execution_history_is_shuffled_once(spark, small_fleet, explained):
    assert (
        len(
            find_shuffle_partitionings(
                explained(statements.sql_exec_history(spark, small_fleet)), "sql_id"
            )
        )
        == 1
    )


def test_session_lake_shuffles_new_samples_once(
    spark, small_fleet, explained, tmp_path
):
    lake = SessionLake(spark, str(tmp_path))
    lake.catch_up(small_fleet)
    plan = explained(lake.unstored(read_table(spark, small_fleet, "session_samples")))
    assert "LeftAnti" in plan and len(find_shuffle_partitionings(plan, "sid")) == 2


def test_catalog_view_prunes_unused_array_columns(spark, small_fleet, explained):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", explained(catalog.component_status(spark, small_fleet))
    )
    assert re.findall(r"(\w+):array", read_schema) == ["components"]


@pytest.mark.parametrize(
    "job",
    [
        protection.backup_report,
    ],
)
def test_aggregations_prune_long_nested_text_fields(spark, small_fleet, explained, job):
    read_schemas = re.findall("ReadSchema: (.*)", explained(job(spark, small_fleet)))
    assert read_schemas and not re.search(
        r"\b(file_name|line):", " ".join(read_schemas)
    )
