"""Overview jobs, each of which writes a full menu of screens for the fleet as pipe-delimited text.

Each `*_run` job returns record counts per section and database, read back from the output files. `sections`
and `databases` filter a run, and `ordered` sorts every screen for display at the cost of a shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.concurrency import run_concurrently
from fleetvitals.operators.common.joins import BLOOM_FILTER_CONF
from fleetvitals.operators.hosts.inventory import on_hosts_of
from fleetvitals.operators.sessions import activity, resources
from fleetvitals.operators.sessions.combined import build_session_lines
from fleetvitals.operators.sessions.polls import PollChoice
from fleetvitals.plans import (
    catalog,
    defaults,
    hosts,
    protection,
    scheduler,
    sessions,
    statements,
    storage,
)
from fleetvitals.reports.screens import sort_for_display, replace_screens, write_screens
from fleetvitals.scratch import new_scratch_path, spilled
from fleetvitals.session import create_isolated_session
from fleetvitals.sources import files
from fleetvitals.sources.schemas import ROOT_CONTAINER, SCHEMAS
from fleetvitals.sources.telemetry import filter_by_scope, read_tables

Job = Callable[[SparkSession, str], DataFrame]

_DATABASE_KEY_TYPES = {"db_id": "bigint"}
_CONTAINER_KEY_TYPES = {"db_id": "bigint", "con_name": "string"}


def _restrict_to_root(job: Job) -> Job:
    return lambda spark, data_dir: job(spark, data_dir).filter(
        F.col("con_name") == ROOT_CONTAINER
    )


def _restrict_to_pluggable(
    container: str | None, *jobs: Job, **named_jobs: Job
) -> dict[str, Job]:
    """Return the jobs keyed by name, with their output filtered to pluggable containers (only `container`, if given)."""

    def run_filtered(job: Job, spark: SparkSession, data_dir: str) -> DataFrame:
        return filter_by_scope(
            job(spark, data_dir).filter(F.col("con_name") != ROOT_CONTAINER),
            container=container,
        )

    return {
        name: partial(run_filtered, job)
        for name, job in _index_jobs_by_name(*jobs, **named_jobs).items()
    }


def _index_jobs_by_name(*jobs: Job, **named_jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs} | named_jobs


class _OverviewRun(NamedTuple):
    """Parameters and write logic shared by all overview jobs."""

    spark: SparkSession
    data_dir: str
    output_dir: str | None
    sections: Sequence[str] | None
    databases: Sequence[int] | None
    ordered: bool

    def write(
        self, menu: dict[str, Job], count_key_types: dict[str, str], *arguments: object
    ) -> DataFrame:
        selected_sections = self.sections or list(menu)
        if unknown := [name for name in selected_sections if name not in menu]:
            raise ValueError(f"unknown sections {unknown}; choose from {list(menu)}")
        screens = {
            name: partial(self._screen, name, menu[name]) for name in selected_sections
        }
        input_fingerprint = self.data_dir, [
            files.fingerprint(self.spark, f"{self.data_dir}/{name}.parquet")
            for name in SCHEMAS
        ]
        run_key = (
            list(menu),
            input_fingerprint,
            self.databases and sorted(self.databases),
            self.ordered,
            arguments,
        )
        output_path = self.output_dir or new_scratch_path(self.spark, "overview")
        return write_screens(self.spark, screens, output_path, run_key, count_key_types)

    def _screen(self, name: str, job: Job) -> DataFrame:
        rows = job(self.spark, self.data_dir)
        if self.databases is not None:
            rows = (
                filter_by_scope(rows, self.databases)
                if "db_id" in rows.columns
                else self._on_their_hosts(rows)
            )
        return sort_for_display(name, rows) if self.ordered else rows

    def _on_their_hosts(self, rows: DataFrame) -> DataFrame:
        return on_hosts_of(
            rows,
            filter_by_scope(
                catalog.database_overview(self.spark, self.data_dir), self.databases
            ),
        )


def storage_overview_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sections: Sequence[str] | None = None,
    databases: Sequence[int] | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Write the storage screens: file systems, disk groups, database files and root container tablespaces."""
    menu = _index_jobs_by_name(
        hosts.mount_point_usage,
        hosts.mount_point_alerts,
        storage.disk_group_usage,
        storage.control_file_list,
        storage.redo_log_layout,
        storage.data_file_layout,
        tablespace_utilization=_restrict_to_root(storage.tablespace_utilization),
    )
    return _OverviewRun(
        spark, data_dir, output_dir, sections, databases, ordered
    ).write(menu, _DATABASE_KEY_TYPES)


def database_overview_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
    sections: Sequence[str] | None = None,
    databases: Sequence[int] | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Write the database screens: status, backups, standby, redo, flashback, components and invalid objects."""
    menu = _index_jobs_by_name(
        catalog.database_overview,
        catalog.container_status,
        protection.standby_sync,
        protection.recovery_area_usage,
        protection.recovery_area_by_type,
        protection.flashback_status,
        catalog.component_status,
        backup_report=partial(protection.backup_report, as_of=as_of),
        archive_hourly=partial(protection.archive_hourly, as_of=as_of),
        tablespace_utilization=_restrict_to_root(storage.tablespace_utilization),
        invalid_object_counts=_restrict_to_root(catalog.invalid_object_counts),
        invalid_object_details=_restrict_to_root(catalog.invalid_object_details),
    )
    return _OverviewRun(
        spark, data_dir, output_dir, sections, databases, ordered
    ).write(menu, _DATABASE_KEY_TYPES, as_of)


def container_overview_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
    sections: Sequence[str] | None = None,
    databases: Sequence[int] | None = None,
    container: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Write the pluggable container screens: status, tablespaces, scheduler, sessions, waits and invalid objects."""
    menu = _restrict_to_pluggable(
        container,
        sessions.active_sessions,
        sessions.wait_state,
        catalog.container_status,
        storage.tablespace_utilization,
        scheduler.scheduler_job_status,
        catalog.invalid_object_counts,
        catalog.invalid_object_details,
        failed_job_runs=partial(scheduler.failed_job_runs, as_of=as_of),
    )
    return _OverviewRun(
        spark, data_dir, output_dir, sections, databases, ordered
    ).write(menu, _CONTAINER_KEY_TYPES, as_of, container)


def performance_hub_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sections: Sequence[str] | None = None,
    databases: Sequence[int] | None = None,
    container: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Write the performance screens: sessions, temporary space, undo, statements, statistics and parameters."""
    container_jobs = _restrict_to_pluggable(
        container,
        sessions.top_cpu_sessions,
        sessions.high_elapsed_sql,
        sessions.active_sessions,
        sessions.parallel_sessions,
        sessions.temp_sessions,
        sessions.undo_sessions,
        sessions.blocking_sessions,
        storage.temp_usage,
        storage.undo_usage,
        statements.plan_lookup,
        catalog.table_statistics,
        catalog.invalid_object_counts,
        catalog.invalid_object_details,
    )
    menu = (
        _index_jobs_by_name(
            statements.sql_exec_history,
            catalog.component_status,
            catalog.hidden_parameters,
        )
        | container_jobs
    )
    run = _OverviewRun(
        create_isolated_session(spark, BLOOM_FILTER_CONF),
        data_dir,
        output_dir,
        sections,
        databases,
        ordered,
    )
    return run.write(menu, _CONTAINER_KEY_TYPES, container)


def current_session_screens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
    since: datetime | None = None,
    databases: Sequence[int] | None = None,
    container: str | None = None,
) -> DataFrame:
    """Overwrite the session screens using each database's latest poll, and return one row per session.

    If `since` is given, all polls from `since` to `as_of` are used instead. The large tables are read once for all screens.
    """
    table_names = (
        "session_samples",
        "session_resources",
        "sql_cursors",
        "database_polls",
    )
    *session_tables, cursors, polls = read_tables(
        spark, data_dir, *table_names, databases=databases
    )
    filtered_tables = PollChoice(since, as_of, latest=since is None).rows(
        *session_tables
    )
    samples, resource_usage = run_concurrently(
        spark, (partial(spilled, df) for df in filtered_tables)
    )
    # Force sort-merge joins: both tables grow with the fleet but look small on disk, so each screen would broadcast them via the driver.
    hinted_samples = samples.hint("merge")
    resource_usage = resource_usage.hint("merge")
    menu = {
        "active_sessions": activity.active_sessions(samples),
        "blocking_sessions": activity.blocking_sessions(samples),
        "wait_state": activity.wait_state(samples),
        "top_cpu_sessions": resources.top_cpu_sessions(
            hinted_samples, resource_usage, polls
        ),
        "temp_sessions": resources.temp_sessions(hinted_samples, resource_usage, polls),
        "undo_sessions": resources.undo_sessions(hinted_samples, resource_usage),
        "high_elapsed_sql": resources.high_elapsed_sql(
            hinted_samples, cursors, resource_usage
        ),
        "parallel_sessions": resources.parallel_sessions(
            hinted_samples, resource_usage
        ),
    }
    filtered_screens = {
        name: filter_by_scope(df, container=container) for name, df in menu.items()
    }
    screens = replace_screens(
        spark,
        filtered_screens,
        output_dir or new_scratch_path(spark, "session-screens"),
    )
    # Use the unfiltered result because a session can block sessions in other containers.
    screens["blocking_sessions"] = menu["blocking_sessions"]
    return build_session_lines(
        filter_by_scope(samples, container=container), screens, as_of
    )
