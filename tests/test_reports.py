"""Tests for report output files."""

import re
from collections import Counter
from html import unescape
from shutil import copytree

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetvitals.plans import reports as standing
from fleetvitals.reports import (
    activity,
    advisor,
    comparison,
    pages,
    publishing,
    workload,
)
from fleetvitals.sources.delimited import read_delimited
from fleetvitals.sources.documents import sanitize_file_name, write_documents
from fleetvitals.sources.telemetry import read_table
from tests.support import at, read_files, collect_sorted_rows, settings, write_tables

EIGHT = "2025/03/10 08.00"
NINE = "2025/03/10 09.00"
NOON = "2025/03/10 12.00"
LONG_FINDING = "Befund: größer <&>\r\n" * 5000
LONG_STATEMENT = "select * from t where a < 1" + " or b = :b" * 900


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    """Create a two-instance cluster. Container App has three snapshots; container NEW has none."""
    containers = [
        dict(con_id=3, dbid=10, name="App"),
        dict(con_id=4, dbid=11, name="NEW"),
    ]
    tasks = [
        dict(task_name="ADDM:10_1_1", report=LONG_FINDING),
        dict(task_name="ADDM:10_1", report=""),
    ]
    snapshots = [
        dict(instance_number=inst, snap_id=snap)
        for inst in (1, 2)
        for snap in (1, 2, 3)
    ]
    wait_sample = dict(
        con_name="App",
        wait_class="Commit",
        event="log <sync>",
        sql_id="q1",
        sample_ts=at(30),
    )
    tables = {
        "database_polls": [
            dict(containers=containers, instances=[dict(inst_id=1), dict(inst_id=2)])
        ],
        "awr_snapshots": [
            s | dict(end_interval_time=at(hours=s["snap_id"] - 1), advisor_tasks=tasks)
            for s in snapshots
        ],
        "awr_sqlstats": [
            s
            | dict(
                sql_id=sql_id,
                executions_delta=s["instance_number"],
                elapsed_time_delta=elapsed * s["snap_id"],
            )
            for s in snapshots
            for sql_id, elapsed in (("q1", 100), ("q2", 700))
        ],
        "session_samples": [
            wait_sample,
            wait_sample | dict(sid=2, con_name="NEW"),
            wait_sample | dict(inst_id=2),
        ],
        "sql_cursors": [
            dict(
                sql_fulltext=LONG_STATEMENT,
                plan_lines=[dict(line_no=n, operation=f"OP{n}") for n in (10, 9)],
            )
        ],
    }
    return write_tables(tmp_path_factory.mktemp("fleet"), tables)


def parse_html_tables(page: bytes) -> dict[str, list[dict[str, str]]]:
    """Return the rows of each table on an HTML page, keyed by table title."""
    text = page.decode()
    assert text.startswith("<!DOCTYPE html>") and text.endswith("</html>\n")
    tables = {}
    for title, body in re.findall(
        r"<h2>(.*?)</h2>\n<table>(.*?)</table>", text, re.DOTALL
    ):
        headers, *rows = (
            re.findall(r"<t[hd][^>]*>([^<]*)</t[hd]>", row)
            for row in body.split("<tr>")[1:]
        )
        tables[title] = [
            dict(zip(headers, map(unescape, row), strict=True)) for row in rows
        ]
    return tables


@pytest.mark.parametrize(
    "report",
    [
        standing.awr_instance_report,
        standing.awr_global_report,
        standing.awr_sql_report,
        standing.awr_diff_report,
        standing.awr_global_diff_report,
        standing.ash_instance_report,
    ],
)
def test_rows_are_written_to_file_matching_file_name_column(
    spark, small_fleet, tmp_path, report
):
    expected = Counter(
        collect_sorted_rows(
            report(spark, small_fleet, str(tmp_path)), "db_id", "file_name"
        )
    )
    actual = Counter(
        (int(row["db_id"]), path.rpartition("/")[2])
        for path, page in read_files(tmp_path / "Reports").items()
        for rows in parse_html_tables(page).values()
        for row in rows
    )
    assert expected and actual == expected


def test_workload_reports_rank_statements_and_list_missing_reports(
    spark, fleet, tmp_path
):
    result = workload.write_workload_reports(spark, fleet, str(tmp_path), EIGHT)
    report_files = read_files(tmp_path / "Reports")
    assert sorted(report_files) == [
        f"AWR/awr_DB_A_App_{inst}_250310_0800_0900.html" for inst in (1, 2)
    ]
    assert collect_sorted_rows(result.files) == sorted(
        (f"Reports/{path}", len(page)) for path, page in report_files.items()
    )
    (rows,) = parse_html_tables(report_files[min(report_files)]).values()
    assert [(row["sql_id"], row["elapsed_us"]) for row in rows] == [
        ("q2", "1400"),
        ("q1", "200"),
    ]
    missing_df = read_delimited(
        spark, f"{tmp_path}/Missing/AWR/*", result.missing.schema
    )
    assert collect_sorted_rows(missing_df, "con_name", "outcome") == [
        ("NEW", "no_snapshot")
    ]


@pytest.mark.parametrize(
    ("write", "times"),
    [
        (workload.write_workload_reports, [EIGHT]),
        (comparison.write_cluster_comparison_reports, [EIGHT, NINE]),
        (activity.write_activity_reports, ["2025/03/09 00.00", NOON]),
        (advisor.write_advisor_reports, [EIGHT]),
    ],
)
def test_reports_filter_by_database(spark, small_fleet, tmp_path, write, times):
    min_db_id = (
        read_table(spark, small_fleet, "database_polls").agg(F.min("db_id")).first()[0]
    )
    result = write(spark, small_fleet, str(tmp_path), *times, databases=[min_db_id])
    assert set(collect_sorted_rows(result.rows, "db_id")) == {(min_db_id,)}
    assert len(read_files(tmp_path / "Reports")) == len(
        set(collect_sorted_rows(result.rows, "file_name"))
    )


def test_rerun_overwrites_existing_files(spark, fleet, tmp_path):
    def write_and_read_reports():
        workload.write_cluster_workload_reports(
            spark, fleet, str(tmp_path), EIGHT, 2, "aPP", "anything"
        )
        return read_files(tmp_path / "Reports")

    initial_files = write_and_read_reports()
    (path,) = initial_files
    assert path == "AWR_GLOBAL/awr_global_rac_DB_A_App_250310_0800_1000.txt"
    (tmp_path / "Reports" / path).write_text("outdated")
    assert write_and_read_reports() == initial_files
    assert sorted(entry.name for entry in tmp_path.iterdir()) == ["Missing", "Reports"]


def test_compares_two_instances_over_overlapping_periods(spark, fleet, tmp_path):
    result = comparison.write_comparison_reports(
        spark, fleet, str(tmp_path), EIGHT, EIGHT, 1, 2, report_type="hTmL"
    )
    assert collect_sorted_rows(
        result.rows, "sql_id", "executions_1", "executions_2"
    ) == [("q1", 1, 2), ("q2", 1, 2)]
    assert list(read_files(tmp_path / "Reports")) == [
        "AWR_DIFF/1/awrdiff_App_1_250310_08_09_2_250310_08_09.html"
    ]


def test_second_instance_defaults_to_first(spark, fleet, tmp_path):
    result = comparison.write_comparison_reports(
        spark, fleet, str(tmp_path), EIGHT, NINE, first_instance=2
    )
    actual = set(
        collect_sorted_rows(
            result.rows,
            "executions_1",
            "executions_2",
            "elapsed_change_pct",
            "file_name",
        )
    )
    assert actual == {(2, 2, 50.0, "awrdiff_App_2_250310_08_09_2_250310_09_10.html")}


def test_activity_reports_filter_by_container(spark, fleet, tmp_path):
    activity.write_activity_reports(
        spark, fleet, str(tmp_path / "with space"), EIGHT, NOON, container="new"
    )
    ((path, page),) = read_files(tmp_path / "with space").items()
    assert path == "Reports/ASH/1/ashrpt_inst_1_NEW_250310_0800_1200.html"
    ([row],) = parse_html_tables(page).values()
    assert (row["event"], row["pct_activity"]) == ("log <sync>", "100.00")


@pytest.mark.parametrize(
    ("findings", "subject", "text", "missing"),
    [
        ("instances", "1", LONG_FINDING, [("ADDM:10_2_1",)]),
        ("cluster", "ALL_INST", "", []),
    ],
    ids=["instances", "cluster"],
)
def test_advisor_reports_are_not_truncated(
    spark, fleet, tmp_path, findings, subject, text, missing
):
    result = advisor.write_advisor_reports(
        spark, fleet, str(tmp_path), EIGHT, findings, "app"
    )
    assert read_files(tmp_path / "Reports") == {
        f"ADDM/1/addm_App_{subject}_20250310_0700_0800.txt": text.encode()
    }
    assert collect_sorted_rows(result.missing, "task_name") == missing


@pytest.mark.parametrize(
    "time",
    ["2025-03-10 08:00", "2025/3/10 8.00", "2025/02/30 08.00", "2025/03/10 08.00 "],
)
def test_rejects_malformed_timestamps_before_writing(spark, fleet, tmp_path, time):
    with pytest.raises(ValueError):
        workload.write_workload_reports(spark, fleet, str(tmp_path), time)
    with pytest.raises(ValueError):
        activity.write_activity_reports(spark, fleet, str(tmp_path), EIGHT, time)
    assert not list(tmp_path.iterdir())


def test_rejects_invalid_arguments(spark, fleet, tmp_path):
    with pytest.raises(ValueError, match="at least one"):
        workload.write_workload_reports(spark, fleet, str(tmp_path), EIGHT, interval=0)
    with pytest.raises(ValueError, match="commas"):
        comparison.write_cluster_comparison_reports(
            spark, fleet, str(tmp_path), EIGHT, NINE, "1;2"
        )
    with pytest.raises(ValueError, match="not after"):
        activity.write_activity_reports(spark, fleet, str(tmp_path), NOON, EIGHT)


PAGE_COUNTS = dict(
    AWR=2, AWR_GLOBAL=1, SQLRPT=2, AWR_DIFF=1, AWR_DIFF_GLOBAL=1, ASH=2, ASH_GLOBAL=2
)


def read_report_pages(output_dir):
    return {
        path: page
        for path, page in sorted(read_files(output_dir).items())
        if path.startswith("Reports/")
    }


def test_report_pages_contain_all_sections(spark, fleet, tmp_path):
    manifest_df = pages.write_report_pages(
        spark, fleet, str(tmp_path), EIGHT, NOON, NINE, "q1", instance=2
    )
    tables_by_path = {
        path: parse_html_tables(page)
        for path, page in read_report_pages(tmp_path).items()
    }
    assert collect_sorted_rows(manifest_df, "path", "sections", "table_rows") == [
        (path, len(tables), sum(map(len, tables.values())))
        for path, tables in tables_by_path.items()
    ]
    assert Counter(path.split("/")[2] for path in tables_by_path) == PAGE_COUNTS

    def get_column_values(report_kind, title, column_name):
        tables = next(
            tables
            for path, tables in tables_by_path.items()
            if f"/{report_kind}/" in path
        )
        return [row[column_name] for row in tables[title]]

    assert get_column_values("AWR", "Statements ordered by elapsed_us", "sql_id") == [
        "q2",
        "q1",
    ]
    assert get_column_values("AWR", "Wait events", "samples") == ["1"]
    assert get_column_values("AWR", "Statement texts", "sql_fulltext") == [
        LONG_STATEMENT,
        "",
    ]
    assert get_column_values(
        "AWR_GLOBAL", "Statements ordered by elapsed_us", "elapsed_us"
    ) == ["2800", "400"]
    assert get_column_values("AWR_GLOBAL", "Wait events", "samples") == ["2"]
    assert get_column_values("SQLRPT", "Execution plans", "operation") == [
        "OP9",
        "OP10",
    ]
    assert get_column_values(
        "AWR_DIFF", "Statements that took less time", "change_us"
    ) == ["-700", "-100"]
    assert get_column_values("AWR_DIFF", "Periods", "instances") == ["1", "2"]
    assert get_column_values(
        "AWR_DIFF_GLOBAL", "Statements that took less time", "change_us"
    ) == ["-1400", "-200"]
    assert (
        get_column_values("AWR_DIFF_GLOBAL", "Statements that took more time", "sql_id")
        == []
    )
    assert get_column_values("ASH", "Activity by session", "pct") == ["50.00", "50.00"]
    assert get_column_values("ASH_GLOBAL", "Activity by session", "session") == [
        "1:1,1",
        "2:1,1",
    ]
    missing_df = spark.read.csv(
        f"{tmp_path}/Missing/PAGES/AWR_GLOBAL/*", sep="|", header=True
    )
    assert collect_sorted_rows(missing_df, "con_name", "outcome") == [
        ("NEW", "no_snapshot")
    ]


def test_text_pages_include_all_statements(spark, fleet, tmp_path):
    sql_ids = [f"s{i:02}" for i in range(40)]
    extra_rows = {
        "awr_sqlstats": [
            dict(snap_id=2, sql_id=sql_id, elapsed_time_delta=1) for sql_id in sql_ids
        ],
        "session_samples": [
            dict(sid=n, sql_id=s, con_name="App", wait_class="CPU")
            for n, s in enumerate(sql_ids, 9)
        ],
        "sql_cursors": [
            dict(sql_id=sql_id, sql_fulltext=f"text of {sql_id}") for sql_id in sql_ids
        ],
    }
    data_dir = write_tables(copytree(fleet, tmp_path / "data"), extra_rows)
    pages.write_report_pages(
        spark, data_dir, str(tmp_path), EIGHT, NOON, NINE, "q1", report_type="text"
    )
    report_files = read_report_pages(tmp_path)
    assert Counter(path.split("/")[2] for path in report_files) == PAGE_COUNTS
    assert all(
        path.endswith(".txt") and page.endswith(b"End of report\n")
        for path, page in report_files.items()
    )
    for report_kind in PAGE_COUNTS.keys() - {"SQLRPT"}:
        page = next(
            page for path, page in report_files.items() if f"/{report_kind}/" in path
        ).decode()
        assert re.findall(r"text of (\w+)", page) == sql_ids and all(
            page.count(f"\n{sql_id} ") > 1 for sql_id in sql_ids
        )


def test_databases_with_same_name_share_one_well_formed_page(spark, tmp_path):
    tables = {
        "database_polls": [dict(containers=[dict(con_id=3, dbid=10, name="App")])],
        "awr_snapshots": [dict(snap_id=1), dict(snap_id=2, end_interval_time=at(60))],
        "awr_sqlstats": [dict(snap_id=2)],
    }
    two_db_tables = {
        name: [row | dict(db_id=db_id) for row in rows for db_id in (1, 2)]
        for name, rows in tables.items()
    }
    workload.write_workload_reports(
        spark, write_tables(tmp_path, two_db_tables), str(tmp_path), EIGHT
    )
    (page,) = read_report_pages(tmp_path).values()
    (rows,) = parse_html_tables(page).values()
    assert page.count(b"<!DOCTYPE") == page.count(b"</html>") == 1 and [
        row["db_id"] for row in rows
    ] == ["1", "2"]


def test_pages_are_complete_for_edge_case_data(spark, odd_data, tmp_path):
    manifest_df = standing.report_page_rendering(spark, odd_data, str(tmp_path))
    page_stats = sorted(
        (path, len(parse_html_tables(page)), len(page))
        for path, page in read_report_pages(tmp_path).items()
    )
    assert (
        page_stats
        and collect_sorted_rows(manifest_df, "path", "sections", "bytes") == page_stats
    )


def test_page_split_across_tasks_preserves_order(spark, tmp_path):
    fragments_df = spark.range(5000).selectExpr(
        "if(id % 100 = 0, 'short', 'long') AS path",
        "1 AS part",
        "array(-id) AS place",
        "concat(id, ' ') AS text",
    )
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    with settings(
        spark,
        small_batch_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        publishing.write_pages(fragments_df, str(tmp_path), table_rows=10**9)
    assert list(map(int, (tmp_path / "long").read_text().split())) == [
        n for n in range(4999, 0, -1) if n % 100
    ]
    assert list(map(int, (tmp_path / "short").read_text().split())) == list(
        range(4900, -1, -100)
    )


def test_failed_task_preserves_existing_file_and_leaves_no_partial_output(
    spark, tmp_path
):
    (tmp_path / "page").write_text("old")
    invalid_df = spark.createDataFrame(
        [("page", 1, "new"), ("page", 2, None)], "path string, place int, text string"
    )
    with pytest.raises(PySparkException):
        write_documents(invalid_df, str(tmp_path), ["place"])
    assert read_files(tmp_path) == {"page": b"old"}


def test_sanitized_file_names_prevent_path_traversal_and_collisions(spark, tmp_path):
    file_names = [
        "a_../../up.txt",
        "a_..%2F..%2Fup.txt",
        "😀" * 200 + "1" + "x" * 40,
        "😀" * 200 + "2" + "x" * 40,
    ]
    fragments_df = spark.createDataFrame(
        [(name,) for name in file_names], "text string"
    ).withColumn("path", sanitize_file_name(F.col("text")))
    write_documents(fragments_df, str(tmp_path), ["text"])
    assert sorted(path.read_text() for path in tmp_path.iterdir()) == sorted(file_names)
