"""Test helpers for building small tables and comparing results with their SQL specifications."""

import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from functools import cache
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetvitals.sources.schemas import SCHEMAS
from fleetvitals.streaming.runtime import StreamJob

BASE_TIME = datetime(2025, 3, 10, 8)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


# Defaults for the non-nullable columns, so that a test only specifies the columns it exercises.
ROW_DEFAULTS = {
    "session_samples": dict(
        db_id=1,
        sample_ts=at(),
        inst_id=1,
        sid=1,
        serial_no=1,
        saddr="A1",
        status="ACTIVE",
        shipped_at=at(),
    ),
    "session_resources": dict(db_id=1, sample_ts=at(), inst_id=1, view_name="process"),
    "sql_cursors": dict(
        db_id=1, con_name="APP", plan_source="CURSOR", sql_id="q1", plan_hash_value=1
    ),
    "awr_snapshots": dict(
        db_id=1,
        dbid=10,
        instance_number=1,
        snap_id=1,
        startup_time=at(days=-9),
        begin_interval_time=at(-60),
        end_interval_time=at(),
    ),
    "awr_sqlstats": dict(
        db_id=1,
        dbid=10,
        instance_number=1,
        snap_id=1,
        con_dbid=10,
        sql_id="q1",
        plan_hash_value=1,
        shipped_at=at(),
    ),
    "database_polls": dict(
        db_id=1, polled_at=at(), db_name="DB", db_unique_name="DB_A"
    ),
    "tablespace_polls": dict(
        db_id=1,
        polled_at=at(),
        con_id=3,
        con_name="APP",
        tablespace_name="DATA",
        contents="PERMANENT",
        extent_management="LOCAL",
        block_size=8192,
    ),
    "archived_logs": dict(
        db_id=1, thread_no=1, sequence_no=1, dest_id=1, collected_at=at()
    ),
    "backup_jobs": dict(db_id=1, session_recid=1, session_stamp=1, collected_at=at()),
    "job_runs": dict(db_id=1, con_name="APP", log_id=1, log_date=at()),
    "schema_objects": dict(
        db_id=1, con_name="APP", object_id=1, owner="SHOP", object_name="ORDERS"
    ),
    "host_outputs": dict(host_name="alpha", captured_at=at(), command="df -h"),
}


@cache
def arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = arrow_schema(name)
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist([ROW_DEFAULTS[name] | row for row in rows], schema)


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, list(rows)), SCHEMAS[name])


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Append one Parquet file with the given rows to each named table in the data directory."""
    for name, rows in tables.items():
        # Write to a temporary file and rename it, so that a running stream never reads a partial file.
        temp_path = data_dir / f"{name}.parquet" / "_draft"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(_to_arrow_table(name, rows), temp_path)
        temp_path.rename(temp_path.with_name(f"{uuid4().hex}.parquet"))
    return str(data_dir)


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is None, value)
        for value in (0.0 if isinstance(v, float) else v for v in row)
    ]
    return exact_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True),
        key=_sort_key,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the result of a DuckDB query, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    return actual.num_rows


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return got == wanted


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments, **_options):
    raise Stopped


def read_files(directory: Path) -> dict[str, bytes]:
    """Return the contents of every file under the directory, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_and_count_state_rows(job: StreamJob) -> int:
    """Run a stream over all available input and return the number of rows left in its state stores."""
    with settings(
        job.spark,
        {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"},
    ):
        query = job.start()
    query.awaitTermination()
    return sum(state.numRowsTotal for state in query.lastProgress.stateOperators)


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as text, with untruncated scan filters."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()
