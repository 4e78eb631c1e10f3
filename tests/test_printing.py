"""Test printed screens: text formatting, row order across range partitions and files, and reruns."""

import re
from itertools import groupby

import pytest

from fleetvitals.plans import menu
from fleetvitals.reports.printing import Layout, format_screen, print_screens
from tests.support import (
    at,
    read_files,
    plan_of,
    collect_sorted_rows,
    settings,
    write_tables,
)

SESSIONS_LAYOUT = Layout(
    "Sessions",
    ["db_id"],
    ["inst_id", "-cpu"],
    ["inst_id"],
    {"cpu": "9,990.9", "since": "DDMon"},
)
SCHEMA = "db_id bigint, inst_id int, name string, cpu double, since timestamp_ntz, note string"
ROWS = [
    (1, 2, "carol", 0.25, at(), "two\r\nlines"),
    (1, 1, "bob", None, None, None),
    (1, 1, "Größe 😀", 1234.56, at(days=1), "a|b"),
    (None, None, "dave", 1e9, at(), ""),
]
EXPECTED_HEADER = """\
INST_ID|NAME   |    CPU|SINCE|NOTE
-------|-------|-------|-----|----------
"""


def read_text_files(directory):
    return {name: content.decode() for name, content in read_files(directory).items()}


def test_prints_sorted_rows_with_titles_groups_and_aligned_cells(spark, tmp_path):
    print_screens(
        spark,
        {"sessions": (spark.createDataFrame(ROWS, SCHEMA), SESSIONS_LAYOUT)},
        str(tmp_path),
    )
    assert read_text_files(tmp_path) == {
        "sessions/part-00000.txt": f"Sessions   db_id: 1\n{EXPECTED_HEADER}"
        "      1|Größe 😀|1,234.6|11Mar|a|b\n"
        "       |bob    |       |     |\n"
        "\n"
        "      2|carol  |    0.3|10Mar|two  lines\n"
        f"\nSessions\n{EXPECTED_HEADER}"
        "       |dave   |      #|10Mar|\n"
    }


def test_listing_continues_in_next_file_and_shorter_rerun_clears_stale_rows(
    spark, tmp_path
):
    def print_and_read_titles(rows):
        print_screens(
            spark,
            {"s": (spark.createDataFrame(rows, SCHEMA), SESSIONS_LAYOUT)},
            str(tmp_path),
            rows_per_file=2,
        )
        return {
            name: text.splitlines()[0]
            for name, text in read_text_files(tmp_path).items()
        }

    first = "s/part-00000.txt"
    second = "s/part-00001.txt"
    assert print_and_read_titles(ROWS) == {
        first: "Sessions   db_id: 1",
        second: "Sessions   db_id: 1   (continued)",
    }
    assert print_and_read_titles(ROWS[3:]) == {
        first: "Sessions",
        second: "Sessions: no further rows",
    }
    assert print_and_read_titles([]) == {
        first: "Sessions: no rows",
        second: "Sessions: no rows",
    }


def test_line_numbers_and_groups_are_correct_across_partition_boundaries(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, id % 50, NULL) AS db_id", "nullif(id % 7, 0) AS inst_id", "id"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "37",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        lines, widths = format_screen(
            df, Layout("", ["db_id"], ["inst_id", "-id"], ["inst_id"])
        )
        actual = collect_sorted_rows(
            lines, "row_no", "line_no", "opens_group", "cells.*"
        )
    sorted_rows = sorted(
        df.collect(),
        key=lambda r: (r.db_id is None, r.db_id, r.inst_id is None, r.inst_id, -r.id),
    )
    expected = []
    for _, db_rows in groupby(sorted_rows, lambda row: row.db_id):
        prev_inst_id = object()
        for line_no, row in enumerate(db_rows, 1):
            starts_group = row.inst_id != prev_inst_id
            prev_inst_id = row.inst_id
            expected.append(
                (
                    len(expected),
                    line_no,
                    starts_group,
                    str(row.inst_id or "") * starts_group,
                    str(row.id),
                )
            )
    assert actual == expected and widths == {"inst_id": 7, "id": 4}
    assert "SinglePartition" not in plan_of(lines) and len(lines.inputFiles()) == 37


def test_filters_screens_by_database_and_container(spark, tmp_path):
    runs = [
        dict(db_id=db_id, con_name=name, status="FAILED", run_s=-61)
        for db_id in (1, 2)
        for name in ("APP", "B")
    ]
    outputs = [
        dict(host_name=host, output_text="a 1G 1G 0 99% /a")
        for host in ("alpha.lab", "beta")
    ]
    polls = [dict(db_id=2, instances=[dict(inst_id=1, host_name="ALPHA")])]
    data_dir = write_tables(
        tmp_path, {"job_runs": runs, "host_outputs": outputs, "database_polls": polls}
    )
    screen_names = ["failed_job_runs", "mount_point_alerts"]
    run, alert = collect_sorted_rows(
        menu.screen_printing(
            spark, data_dir, f"{tmp_path}/out", screen_names, [2], "app"
        )
    )
    assert run == (
        "failed_job_runs",
        2,
        "APP",
        None,
        1,
        "|10-MAR-25 08:00|-000 00:01:01|",
    )
    assert alert[:5] == ("mount_point_alerts", None, None, at(), 1) and alert[
        5
    ].startswith("alpha.lab|a|/a|99|")
    with pytest.raises(ValueError, match="no_such_screen"):
        menu.screen_printing(spark, data_dir, screens=["no_such_screen"])
