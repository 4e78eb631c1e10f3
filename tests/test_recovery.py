"""Test recovery from executor loss (failed tasks and lost shuffle output), simulated on a single machine."""

from uuid import uuid4

import pytest
from pyspark import TaskContext

from fleetvitals.plans import loads, reports
from fleetvitals.sources import documents
from tests.support import read_files


def test_task_failure_between_report_files_is_retried_cleanly(
    spark, small_fleet, tmp_path, monkeypatch
):
    temp_file_ids = []

    def fail_on_second_file():
        temp_file_ids.append(uuid4())
        if len(temp_file_ids) == 2 and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            raise OSError("executor lost")
        return temp_file_ids[-1]

    reports.awr_instance_report(spark, small_fleet, f"{tmp_path}/calm")
    monkeypatch.setattr(documents, "uuid4", fail_on_second_file)
    reports.awr_instance_report(spark, small_fleet, f"{tmp_path}/retried")
    assert (tmp_path / "died").exists()
    assert read_files(tmp_path / "retried" / "Reports") == read_files(
        tmp_path / "calm" / "Reports"
    )
