import csv
import re

import pytest

from fleetvitals.plans import overviews, scheduler
from fleetvitals.reports import screens
from tests.support import plan_of, collect_sorted_rows, settings, write_tables


def read_section_records(section_dir):
    """Yield the records from a section's CSV files without using Spark."""
    for path in sorted(section_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            yield from csv.DictReader(file, delimiter="|")


def test_output_round_trips_through_standard_csv_reader(spark, odd_data, tmp_path):
    overviews.container_overview_run(
        spark, odd_data, str(tmp_path), sections=["failed_job_runs"], container="app"
    )
    expected_df = (
        scheduler.failed_job_runs(spark, odd_data).filter("con_name = 'APP'").fillna("")
    )
    actual = [
        (int(row["log_id"]), row["owner"], row["additional_info"])
        for row in read_section_records(tmp_path / "failed_job_runs")
    ]
    assert actual and sorted(actual) == collect_sorted_rows(
        expected_df, "log_id", "owner", "additional_info"
    )


def test_rerun_rejects_stale_output_dir_after_new_data_arrives(spark, tmp_path):
    def run_with_mount(mount):
        data_dir = write_tables(
            tmp_path / "data",
            {"host_outputs": [dict(output_text=f"/dev/a 1G 1G 0 99% {mount}")]},
        )
        overviews.storage_overview_run(
            spark, data_dir, f"{tmp_path}/out", ["mount_point_alerts"]
        )

    run_with_mount("/a")
    with pytest.raises(ValueError, match="older data"):
        run_with_mount("/b")


def test_performance_hub_applies_bloom_filter_to_samples_before_shuffle(
    spark, small_fleet, tmp_path, monkeypatch
):
    plans = []

    def explain_and_write(df, path, write=screens.write_delimited):
        plans.append(plan_of(df))
        write(df, path)

    monkeypatch.setattr(screens, "write_delimited", explain_and_write)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        original_conf = spark.conf.getAll
        for name in (
            "top_cpu_sessions",
            "temp_sessions",
            "undo_sessions",
            "parallel_sessions",
        ):
            overviews.performance_hub_run(
                spark, small_fleet, str(tmp_path / name), [name]
            )
            bloom_filter_pattern = r"\busername#.*\nCondition : .*might_contain\(.*xxhash64\(db_id#\d+L, sample_ts#"
            assert re.search(bloom_filter_pattern, plans.pop())
        assert spark.conf.getAll == original_conf


def test_current_screens_do_not_broadcast_sessions_resources_or_cursors(
    spark, small_fleet, tmp_path, monkeypatch
):
    plans = []

    def explain_and_replace(session, screen_dfs, output_dir):
        plans.extend(map(plan_of, screen_dfs.values()))
        return screens.replace_screens(session, screen_dfs, output_dir)

    monkeypatch.setattr(overviews, "replace_screens", explain_and_replace)
    overviews.current_session_screens(spark, small_fleet, str(tmp_path))
    assert len(plans) == 8
    assert not re.findall(
        r"\) BroadcastExchange\nInput .*\b(?:sample_ts|sql_id)#", "\n".join(plans)
    )
