"""The registry of menu screens and the job that prints them."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from inspect import signature
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.operators.hosts.inventory import on_hosts_of
from fleetvitals.plans import (
    catalog,
    defaults,
    hosts,
    discover_jobs,
    protection,
    scheduler,
    sessions,
    statements,
    storage,
)
from fleetvitals.reports.layouts import LAYOUTS
from fleetvitals.reports.printing import print_screens
from fleetvitals.scratch import new_scratch_path
from fleetvitals.sources.telemetry import filter_by_scope


class ScreenJob(NamedTuple):
    """Wraps a read-only job and forwards only the shared screen options that its signature accepts."""

    job: Callable[..., DataFrame]

    def rows(self, spark: SparkSession, data_dir: str, **options: object) -> DataFrame:
        job_params = signature(self.job).parameters
        return self.job(
            spark,
            data_dir,
            **{name: value for name, value in options.items() if name in job_params},
        )


READ_ONLY_JOBS = {
    name: ScreenJob(job)
    for name, job in discover_jobs(
        catalog, hosts, protection, scheduler, sessions, statements, storage
    ).items()
    if "output_dir" not in signature(job).parameters
}
SCREENS = {name: READ_ONLY_JOBS[name] for name in LAYOUTS}
DAILY_SCREENS = ("active_sessions", "tablespace_utilization", "failed_job_runs")


def _summarize_screen(name: str, lines: DataFrame) -> DataFrame:
    """Project a screen's lines onto a common schema. Listing keys with no matching column are prepended to `cells`."""
    layout, mapped_columns = LAYOUTS[name], set()

    def map_key_column(data_type: str, *candidates: str) -> Column:
        mapped_columns.update(candidates)
        return next(
            (F.col(column) for column in candidates if column in layout.listing),
            F.lit(None).cast(data_type),
        )

    keys = map_key_column("bigint", "db_id"), map_key_column("string", "con_name")
    poll_ts = map_key_column("timestamp_ntz", "sample_ts", "polled_at", "captured_at")
    extra_keys = (
        F.coalesce(F.col(column).cast("string"), F.lit(""))
        for column in layout.listing
        if column not in mapped_columns
    )
    summary_cells = (
        F.col("cells")[column]
        for column in layout.brief or lines.schema["cells"].dataType.names
    )
    summary = lines.select(
        F.lit(name),
        *keys,
        poll_ts,
        "line_no",
        F.concat_ws("|", *extra_keys, *summary_cells),
    )
    return summary.toDF("screen", "db_id", "con_name", "poll_ts", "line_no", "cells")


def screen_printing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    screens: Sequence[str] = DAILY_SCREENS,
    databases: Sequence[int] | None = None,
    container: str | None = None,
    as_of: datetime = defaults.AS_OF,
    latest: bool = False,
) -> DataFrame:
    """Print menu screens as sorted, grouped and aligned text, and return the summary cells of every line.

    `container` filters screens that have a `con_name` column, and `databases` restricts host screens to
    those databases' hosts. If `latest` is set, session screens show only each database's latest poll.
    """
    if not screens or set(screens) - set(SCREENS):
        raise ValueError(f"the screens {list(screens)} must be some of {list(SCREENS)}")

    def build_screen(name: str) -> DataFrame:
        df = SCREENS[name].rows(spark, data_dir, as_of=as_of, latest=latest)
        if "db_id" in df.columns:
            return filter_by_scope(
                df, databases, container if "con_name" in df.columns else None
            )
        if databases is None:
            return df
        return on_hosts_of(
            df, filter_by_scope(catalog.database_overview(spark, data_dir), databases)
        )

    output_path = output_dir or new_scratch_path(spark, "screens")
    lines_by_screen = print_screens(
        spark,
        {name: (build_screen(name), LAYOUTS[name]) for name in screens},
        output_path,
    )
    return reduce(
        DataFrame.union,
        (_summarize_screen(name, lines) for name, lines in lines_by_screen.items()),
    )
