from datetime import datetime

import pytest

from fleetvitals import cli
from fleetvitals.plans import discover_all_jobs, scheduler
from fleetvitals.reports.screens import DISPLAY_ORDER, sort_for_display
from tests.support import read_files, collect_sorted_rows


def test_options_are_derived_from_job_parameters():
    command = "container_overview_run --data-dir d --as-of 2025-03-01T08:00+02 --databases 1 2 --sections wait_state"
    options = cli.build_parser().parse_args([*command.split(), "--ordered"])
    assert (options.as_of, options.databases, options.sections) == (
        datetime(2025, 3, 1, 6),
        [1, 2],
        ["wait_state"],
    )
    assert options.ordered and options.container is None


def test_result_is_filtered_and_saved(spark, odd_data, tmp_path):
    filter_args = ["--only-databases", "1", "--only-container", "app"]
    period_args = ["--as-of", "2025-03-11T12:00", "--days", "9"]
    cli.main(
        [
            "failed_job_runs",
            "--data-dir",
            odd_data,
            *period_args,
            *filter_args,
            "--save",
            f"{tmp_path}/out",
        ]
    )
    expected = collect_sorted_rows(
        scheduler.failed_job_runs(spark, odd_data, days=9).filter(
            "db_id = 1 AND con_name = 'APP'"
        )
    )
    assert (
        expected
        and collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == expected
    )


def test_report_is_written_and_its_rows_are_printed(
    spark, small_fleet, tmp_path, capsys
):
    period_args = ["--begin-time", "2025/03/09 00.00", "--end-time", "2025/03/11 00.00"]
    cli.main(
        [
            "write_activity_reports",
            "--data-dir",
            small_fleet,
            "--output-dir",
            str(tmp_path),
            *period_args,
            "--cluster-wide",
        ]
    )
    assert "pct_activity" in capsys.readouterr().out
    assert {path.rpartition("/")[2][:14] for path in read_files(tmp_path)} == {
        "ashrpt_global_"
    }


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["hidden_parameters", "--pattern", "open"], "underscore"),
        (["host_overview", "--only-databases", "1"], "db_id"),
        (["failed_job_runs"], "required: --as-of"),
        (["awr_sql_report"], "required: --begin-time, --sql-id"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(
    spark, small_fleet, capsys, arguments, message
):
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--data-dir", small_fleet])
    assert message in capsys.readouterr().err


@pytest.mark.parametrize("name", DISPLAY_ORDER)
def test_display_order_references_existing_columns(spark, small_fleet, name):
    df = discover_all_jobs()[name](spark, small_fleet)
    assert sort_for_display(name, df).schema == df.schema
