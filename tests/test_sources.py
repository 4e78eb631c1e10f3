from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals import scratch
from fleetvitals.sources.delimited import read_delimited, write_delimited
from fleetvitals.sources.schemas import SCHEMAS
from fleetvitals.sources.tables import AppendTable, DailyTable, KeyedTable
from fleetvitals.sources.telemetry import read_table
from tests.odd_fleet import DST_GAP_TIME, TEXTS
from tests.support import collect_sorted_rows

MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)
SCHEMA = "day date, key int, value string"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA).coalesce(1)


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schemas_match_parquet_schemas(spark, small_fleet, name):
    assert (
        read_table(spark, small_fleet, name).schema
        == spark.read.parquet(f"{small_fleet}/{name}.parquet").schema
    )


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_tables_can_be_read_from_other_formats(
    spark, small_fleet, tmp_path, file_format
):
    job_runs_df = read_table(spark, small_fleet, "job_runs")
    job_runs_df.write.format(file_format).save(f"{tmp_path}/job_runs.{file_format}")
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "job_runs", file_format)
    ) == collect_sorted_rows(job_runs_df)


def test_delimited_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [*TEXTS, '"', '""', "\r", "\n", "\\", "text|time", None]
    df = spark.createDataFrame(
        [(text, DST_GAP_TIME, text) for text in texts],
        "text string, time timestamp_ntz, last string",
    )
    write_delimited(df, f"{tmp_path}/out")
    assert collect_sorted_rows(
        read_delimited(spark, f"{tmp_path}/out", df.schema)
    ) == collect_sorted_rows(df)


def test_failed_append_leaves_no_partial_output(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), "day")
    assert collect_sorted_rows(table.read()) == []
    table.append(frame((MONDAY, 1, "a")))
    with pytest.raises(PySparkException):
        table.append(
            frame((MONDAY, 2, "b")).withColumn(
                "value", F.raise_error("value").cast("string")
            )
        )
    assert [path.name for path in tmp_path.iterdir()] == ["batch=0"]
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1, "a")]


def test_committed_batch_cannot_be_overwritten(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    table.append(frame((MONDAY, 1, "a")), batch=0)
    with pytest.raises(FileExistsError):
        table.append(frame((MONDAY, 2, "b")), batch=0)
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1, "a")]


def test_upsert_replaces_all_rows_for_key_and_compacts_batches(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"])
    table.upsert(
        frame(
            (MONDAY, 0, "kept"),
            (TUESDAY, 0, "kept"),
            (MONDAY, None, "old"),
            (TUESDAY, None, "old"),
        )
    )
    for batch_id in range(1, 12):
        table.upsert(frame((MONDAY, None, str(batch_id))))
        assert collect_sorted_rows(table.read()) == [
            (MONDAY, 0, "kept"),
            (MONDAY, None, str(batch_id)),
            (TUESDAY, 0, "kept"),
        ]
    assert table.superseded_folders() == [
        f"{tmp_path}/batch={batch_id}" for batch_id in range(8)
    ]


def test_replace_days_overwrites_or_clears_partitions(spark, frame, tmp_path):
    table = DailyTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), "day")
    table.replace_days(frame((MONDAY, 1, "a"), (MONDAY, 2, "b"), (TUESDAY, 1, "c")))
    table.replace_days(frame((MONDAY, 3, "d")))
    assert collect_sorted_rows(table.read()) == [(MONDAY, 3, "d"), (TUESDAY, 1, "c")]
    table.replace_days(frame(), [TUESDAY])
    assert collect_sorted_rows(table.read()) == [(MONDAY, 3, "d")]


def test_scratch_dir_on_cluster_requires_shared_checkpoint_dir():
    def mock_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    configured_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.new_scratch_path(configured_session, "x").startswith(
        "hdfs:///shared/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(mock_cluster_session({}))
