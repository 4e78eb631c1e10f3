"""Tests that user SQL can query every table and screen, and that arguments are bound only as literals."""

from datetime import UTC, date, timedelta, timezone

import pytest

from fleetvitals import cli
from fleetvitals.plans import catalog, statements
from fleetvitals.plans.menu import SCREENS
from fleetvitals.plans.sql import run_sql, user_sql_run
from fleetvitals.sources.schemas import SCHEMAS
from fleetvitals.sql.fleet import build_fleet_catalog
from tests.odd_fleet import DST_GAP_TIME
from tests.support import at, plan_of, collect_sorted_rows, write_tables

# Synthetic payloads that try to break out of a quoted SQL literal.
SQL_INJECTION_PAYLOADS = [
    "o''clock",
    "%' OR 'a'='a",
    "\\' --",
    "'; DROP VIEW job_runs; --",
    "${spark.master}",
    ":other",
    "{x}\0\n",
]


@pytest.fixture(scope="module")
def sql(spark, odd_data):
    return build_fleet_catalog(spark, odd_data)


def test_catalog_exposes_all_tables_and_screens_without_modifying_caller_session(
    spark, sql
):
    for name in (*SCHEMAS, *SCREENS):
        assert {"db_id", "host_name"} & set(
            sql.query(f"SELECT * FROM `{name.upper()}`;").columns
        )
    assert not spark.catalog.tableExists("job_runs")
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"


def test_parameterized_screens_are_callable_as_table_functions(
    spark, sql, odd_data, odd_rows
):
    table_name = next(
        row["object_name"]
        for row in odd_rows["schema_objects"]
        if row["object_type"] == "TABLE"
    )
    cases = [
        ("plan_lookup(:it)", "q1", statements.plan_lookup(spark, odd_data, "q1")),
        (
            "sql_exec_history(statement => :it)",
            "Q1",
            statements.sql_exec_history(spark, odd_data, "Q1"),
        ),
        (
            "table_statistics(:it)",
            table_name,
            catalog.table_statistics(spark, odd_data, [table_name]),
        ),
        (
            "hidden_parameters(:it)",
            "__%",
            catalog.hidden_parameters(spark, odd_data, "__%"),
        ),
    ]
    for call, value, expected_df in cases:
        assert (
            collect_sorted_rows(sql.query(f"SELECT * FROM {call}", it=value))
            == collect_sorted_rows(expected_df)
            != []
        )
    assert sql.query("SELECT * FROM sql_exec_history(:it)", it="").isEmpty()
    with pytest.raises(Exception, match="must begin with an underscore"):
        sql.query("SELECT * FROM hidden_parameters(:it)", it="%").collect()


def test_bound_arguments_round_trip(sql):
    values = [
        *SQL_INJECTION_PAYLOADS,
        SQL_INJECTION_PAYLOADS,
        2**40,
        -1.5,
        True,
        None,
        date(2025, 3, 9),
        DST_GAP_TIME,
    ]
    arguments = {f"a{i}": value for i, value in enumerate(values)}
    assert (
        list(
            sql.query(
                "SELECT " + ", ".join(f":{name}" for name in arguments), **arguments
            ).first()
        )
        == values
    )
    tz_aware_ts = at().replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=9)))
    assert sql.query(
        "SELECT :text = TIMESTAMP '2025-03-10 08:00', ':text' -- a comment",
        text=tz_aware_ts,
    ).first() == (
        True,
        ":text",
    )


def test_search_matches_quotes_and_wildcards_literally(spark, tmp_path):
    texts = [*SQL_INJECTION_PAYLOADS, "o'clock", "%' or 'a'='a", None]
    cursors = [
        dict(sql_id=f"q{i}", sql_fulltext=text and f"<{text}>")
        for i, text in enumerate(texts, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        dict(
            sql_cursors=cursors, awr_sqlstats=[], awr_snapshots=[], session_samples=[]
        ),
    )
    expected = [
        (i, 1, f"q{i}", 0, None, 0) for i in range(1, len(SQL_INJECTION_PAYLOADS) + 1)
    ]
    assert (
        collect_sorted_rows(
            user_sql_run(spark, data_dir, [*SQL_INJECTION_PAYLOADS, "o_clock"])
        )
        == expected
    )


@pytest.mark.parametrize(
    ("query", "arguments", "complaint"),
    [
        ("SELECT * FROM job_runs WHERE db_id = :db", {}, "db"),
        ("SELECT * FROM plan_lookup(:id) WHERE db_id = :db", {"db": 1}, "id"),
        ("SELECT * FROM job_runs", {"db": 1}, "no use"),
        ("SELECT * FROM no_such_screen", {}, "no_such_screen"),
        ("SELECT no_such_column FROM job_runs", {}, "no_such_column"),
        ("SELECT * FROM no_such_report(1)", {}, "no_such_report"),
        ("SELECT * FROM IDENTIFIER /* */ (:name)", {"name": "job_runs"}, "IDENTIFIER"),
        ("SELECT * FROM parquet.`/tmp`", {}, "cannot be run"),
        ("DROP VIEW job_runs", {}, "cannot be run"),
        ("SELECT 1; SET spark.sql.ansi.enabled = false", {}, "cannot be run"),
        (
            "WITH t AS (SELECT 1) INSERT INTO job_runs SELECT * FROM job_runs",
            {},
            "cannot be run",
        ),
    ],
)
def test_rejects_invalid_or_disallowed_sql(sql, query, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        sql.query(query, **arguments)


def test_parameterized_filters_are_pushed_down_through_screens_and_functions(
    spark, small_fleet
):
    query = """SELECT sql_id FROM active_sessions WHERE db_id = :db AND sample_ts >= :since
               UNION ALL SELECT sql_id FROM sql_exec_history(:id) WHERE db_id = :db"""
    plan = plan_of(
        run_sql(spark, small_fleet, query, {"id": "q1", "db": 7, "since": at()})
    )
    assert (
        plan.count("PushedFilters") == plan.count("EqualTo(db_id,7)") == 3
        and "EqualTo(sql_id,q1)" in plan
    )
    assert "GreaterThanOrEqual(sample_ts,2025-03-10T08:00)" in plan


def test_cli_applies_as_of_time_and_preserves_sort_order(spark, tmp_path, capsys):
    day_offsets = {101: -20, 303: -20, 202: -20, 404: -30}
    job_runs = [
        dict(log_id=log_id, log_date=at(days=offset), status="FAILED")
        for log_id, offset in day_offsets.items()
    ]
    cli_args = [
        "--data-dir",
        write_tables(tmp_path, {"job_runs": job_runs}),
        "--as-of",
        at(days=-20).isoformat(),
    ]
    query = (
        "SELECT log_id FROM failed_job_runs WHERE log_id > :least ORDER BY log_id DESC"
    )
    cli.main(["run_sql", *cli_args, "--query", query, "--arguments", '{"least": 101}'])
    assert [cell.strip() for cell in capsys.readouterr().out.split("|")[1::2]] == [
        "log_id",
        "303",
        "202",
    ]
