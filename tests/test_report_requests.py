"""Test that SQL and batch requests return exactly the rows of their report, and that reruns create no duplicates."""

import re

import pytest

from fleetvitals.plans import defaults
from fleetvitals.plans.sql import answer_report_requests
from fleetvitals.reports.requests import (
    REPORTS,
    REQUEST_COLUMNS,
    process_requests,
    parse_requests,
)
from fleetvitals.specifications import load_specification
from fleetvitals.sql.fleet import build_fleet_catalog
from tests.support import (
    assert_matches_sql,
    at,
    plan_of,
    collect_sorted_rows,
    settings,
    write_tables,
)

COLUMNS = "report db_id con_name begin_time interval end_time sql_id baseline_time instances findings".split()
DAY = dict(begin_time=defaults.WORKING_DAY, interval=defaults.WORKING_DAY_SNAPSHOTS)
# Use the default arguments of the report jobs so that their SQL specifications also apply to the request results.
DEFAULT_REPORT_ARGS = {
    "awr_instance_report": DAY,
    "awr_global_report": DAY,
    "awr_sql_report": DAY | dict(sql_id=defaults.WATCHED_STATEMENT),
    "awr_diff_report": dict(
        begin_time=defaults.AFTERNOON,
        baseline_time=defaults.DAY_BEFORE,
        interval=defaults.AFTERNOON_SNAPSHOTS,
    ),
    "awr_global_diff_report": DAY
    | dict(baseline_time=defaults.DAY_BEFORE, instances="1, 2"),
    "ash_instance_report": dict(begin_time=defaults.SERVICE_BEGIN, interval=16),
    "ash_global_report": dict(
        begin_time=defaults.THREE_DAYS_AGO, end_time=defaults.NOW
    ),
    "addm_report": dict(begin_time=defaults.WORKING_DAY),
}


def requests(spark, rows):
    values = [
        [None if row.get(column) is None else str(row[column]) for column in COLUMNS]
        for row in rows
    ]
    return spark.createDataFrame(
        values, ", ".join(f"`{column}` string" for column in COLUMNS)
    )


@pytest.fixture(scope="module")
def standing_answers(spark, odd_data, odd_rows, tmp_path_factory):
    db_ids = {
        row["db_id"]
        for name in ("database_polls", "session_samples")
        for row in odd_rows[name]
    }
    request_rows = [
        dict(report=name, db_id=db_id, **DEFAULT_REPORT_ARGS[name])
        for name in REPORTS
        for db_id in db_ids
    ]
    output_dir = str(tmp_path_factory.mktemp("answers"))
    return process_requests(requests(spark, request_rows * 2), odd_data, output_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_request_results_match_report_specification(standing_answers, odd_data, name):
    result_df = standing_answers.reports[name].drop(*REQUEST_COLUMNS)
    expected_sql = (
        load_specification(name).replace(".txt", ".html")
        if name == "ash_global_report"
        else load_specification(name)
    )
    assert assert_matches_sql(result_df, odd_data, expected_sql) > 0


def test_lateral_join_is_planned_as_equi_joins(spark, small_fleet):
    catalog = build_fleet_catalog(spark, small_fleet)
    for call in (
        "awr_global_report(db_id, con_name, log_date)",
        "ash_global_report(db_id, NULL, :since, log_date)",
    ):
        params = {"since": at()} if ":since" in call else {}
        result_df = catalog.query(
            f"SELECT r.log_id, a.* FROM failed_job_runs AS r, LATERAL {call} AS a",
            **params,
        )
        plan = plan_of(result_df)
        # The only nested loop join allowed combines the arguments with a single-row table.
        assert (
            len(re.findall(r"^\(\d+\) BroadcastNestedLoopJoin", plan, re.MULTILINE))
            <= 1
        )
        assert not re.search(
            "Python|Pandas|Arrow|CartesianProduct|SinglePartition", plan
        )
        assert result_df.select("log_id").distinct().count() > 1


@pytest.mark.parametrize(
    ("call", "column"),
    [
        ("awr_global_report(db_id, con_name, log_date)", "plan_hash_value"),
        (
            "awr_diff_report(db_id, con_name, log_date, log_date - INTERVAL 1 DAY)",
            "elapsed_time_delta",
        ),
        (
            "ash_global_report(db_id, con_name, log_date - INTERVAL 1 DAY, log_date)",
            "(?:sample_ts|times)",
        ),
    ],
)
def test_lateral_join_shuffles_large_table_once(spark, small_fleet, call, column):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(
            build_fleet_catalog(spark, small_fleet).query(
                f"SELECT a.* FROM job_runs, LATERAL {call} AS a"
            )
        )
    (shuffle,) = re.findall(rf"\) Exchange\nInput .*\b{column}#.*", plan)
    assert "times#" not in shuffle


def test_single_call_pushes_database_filter_down_to_every_scan(spark, small_fleet):
    query = "SELECT * FROM awr_instance_report(:db, NULL, :since, intervals => 2)"
    pushed_filters = re.findall(
        "PushedFilters.*",
        plan_of(build_fleet_catalog(spark, small_fleet).query(query, db=7, since=at())),
    )
    assert (
        pushed_filters
        and [filters for filters in pushed_filters if "(db_id,7)" not in filters] == []
    )


def test_invalid_requests_get_a_rejection_reason(spark):
    valid_request = dict(
        report="awr_diff_report",
        db_id=1,
        begin_time="2025/03/09 02.30",
        baseline_time="2025/03/08 08.00",
    )
    bad_times = [
        None,
        "2025-03-10 08:00",
        "2025/3/10 08.00",
        "2025/02/30 08.00",
        "2025/03/10 24.00",
        "2025/03/10 08.00\n",
    ]
    cases = [
        ({}, None),
        *(
            (dict(report=name), "unknown_report")
            for name in ("AWR_DIFF_REPORT", "job_runs", None)
        ),
        *((dict(db_id=db_id), "bad_database") for db_id in ("one", None)),
        *((dict(interval=interval), "bad_interval") for interval in (0, "two", 10**12)),
        *(
            ({column: time}, "bad_time")
            for time in bad_times
            for column in ("begin_time", "baseline_time")
        ),
        *(
            (dict(end_time=time), "bad_time")
            for time in (valid_request["begin_time"], "9999/12/31 00.00")
        ),
        *(
            (dict(instances=instances), "bad_instances")
            for instances in ("1,2", "1;2", "9" * 12)
        ),
        (dict(report="awr_sql_report"), "no_statement"),
        (dict(findings="all"), "bad_findings"),
    ]
    requests_df = requests(spark, [valid_request | overrides for overrides, _ in cases])
    reasons = {row.request: row.reason for row in parse_requests(requests_df).collect()}
    assert [reasons[row] for row in requests_df.collect()] == [
        reason for _, reason in cases
    ]
    with pytest.raises(ValueError, match="begin_time"):
        parse_requests(requests_df.drop("begin_time"))


def test_summary_lists_unanswered_requests_and_rerun_processes_only_those(
    spark, tmp_path
):
    def make_snapshot(snap_id, instance=1):
        return dict(
            snap_id=snap_id,
            instance_number=instance,
            end_interval_time=at(hours=snap_id),
        )

    tables = {
        "database_polls": [dict(containers=[dict(con_id=3, dbid=10, name="APP")])],
        "awr_snapshots": [
            make_snapshot(0),
            make_snapshot(1),
            make_snapshot(2),
            make_snapshot(4, instance=2),
        ],
        "awr_sqlstats": [
            dict(snap_id=snap_id, sql_id=sql_id)
            for snap_id in (1, 3)
            for sql_id in ("q1", "q2")
        ],
    }
    cases = {
        "answered": "APP,2024/01/01 00.00",
        "no_rows": "APP,2025/03/10 08.01",
        "end_missing": "APP,2025/03/10 10.00",
        "begin_missing": ",2025/03/10 11.30",
        "no_snapshot": "APP,2025/03/10 12.01",
        "no_container": "app,2025/03/10 08.00",
        "bad_time": "APP,yesterday",
    }
    lines = [
        f"{ticket},awr_global_report,1,{args}"
        for ticket, args in [*cases.items(), ("again", cases["answered"])]
    ]
    (tmp_path / "requests.csv").write_text(
        "\n".join(["ticket,report,db_id,con_name,begin_time", *lines])
    )

    def run_and_get_outcomes(new_data):
        data_dir = write_tables(tmp_path, new_data)
        summary = answer_report_requests(
            spark, data_dir, f"{tmp_path}/requests.csv", f"{tmp_path}/out"
        )
        return dict(collect_sorted_rows(summary, "ticket", "outcome"))

    expected = {ticket: ticket for ticket in cases} | {"again": "answered"}
    assert run_and_get_outcomes(tables) == expected
    assert run_and_get_outcomes({"awr_snapshots": [make_snapshot(3)]}) == expected | {
        "end_missing": "answered"
    }
    stored = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/awr_global_report"),
        "request.ticket",
        "end_snap",
        "sql_id",
    )
    end_snaps = {"again": 1, "answered": 1, "end_missing": 3}
    assert stored == [
        (ticket, end_snap, sql_id)
        for ticket, end_snap in end_snaps.items()
        for sql_id in ("q1", "q2")
    ]
    assert spark.read.parquet(f"{tmp_path}/out/rejected").count() == 1


def test_empty_requests_produce_no_results(spark, tmp_path):
    results = process_requests(requests(spark, []), str(tmp_path), f"{tmp_path}/out")
    assert results.reports == {} and results.summary().isEmpty()
