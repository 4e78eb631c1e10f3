"""Build and write complete, multi-section report pages.

The basic reports list every row in a single table. These pages add context, rank all statements
and wait events by several measures, and include the full SQL text. Nothing is truncated.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.concurrency import run_concurrently
from fleetvitals.functions.numbers import percent
from fleetvitals.functions.times import (
    timestamp_lit,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from fleetvitals.operators.common.groups import get_latest_polls
from fleetvitals.operators.common.joins import fetch_join, with_percent_of_total
from fleetvitals.operators.sessions.activity import (
    blocker_instance,
    deduplicate_samples,
    is_active,
)
from fleetvitals.operators.statements.cache import plan_lookup, statement_texts
from fleetvitals.operators.statements.history import MEASURES
from fleetvitals.reports import activity, comparison, workload
from fleetvitals.reports.arguments import validate_interval, parse_time
from fleetvitals.reports.periods import (
    REPORT_KEY,
    resolve_report_periods,
    find_unreportable_containers,
)
from fleetvitals.reports.publishing import ReportKind, list_missing, write_pages
from fleetvitals.reports.rendering import (
    Section,
    Style,
    render_page_fragments,
    get_style,
)
from fleetvitals.scratch import spilled, spill_with_metrics
from fleetvitals.sources.schemas import POLL_KEY, ROOT_CONTAINER
from fleetvitals.sources.telemetry import read_tables

PAGE_KEY = ("db_id", "file_name")
CLUSTER_ACTIVITY_REPORT = ReportKind("ASH_GLOBAL", "Cluster active session report")
_PERIOD_COLUMNS = (
    "con_name",
    "dbid",
    "begin_snap",
    "begin_time",
    "end_snap",
    "end_time",
)


class PageSources(NamedTuple):
    """Source tables for the pages, plus the lookup tables shared by all page types."""

    awr_sqlstats: DataFrame
    session_samples: DataFrame
    sql_cursors: DataFrame
    databases: DataFrame
    texts: DataFrame


def _build_database_section(df: DataFrame, sources: PageSources) -> Section:
    pages = df.select(*PAGE_KEY).distinct()
    return Section(
        "Database",
        pages.join(sources.databases, "db_id", "left"),
        sources.databases.columns,
    )


def _build_ranking_section(
    title: str, df: DataFrame, rank_by: Column, columns: Sequence[str]
) -> Section:
    return Section(title, df, columns, [-rank_by])


def _build_sql_text_section(df: DataFrame, sources: PageSources) -> Section:
    sql_ids = df.select(*PAGE_KEY, "sql_id").dropna().distinct()
    sql_texts = fetch_join(sql_ids, sources.texts, ["sql_id"], PAGE_KEY, "left")
    return Section("Statement texts", sql_texts, ["sql_id", "sql_fulltext"])


def _sum_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def aggregate_period_waits(pages: DataFrame, samples: DataFrame) -> DataFrame:
    """Count active samples per page and wait event within each page's period.

    The root container's page covers all containers. Pages with an `instance_number` count that
    instance only. The overall time range is pushed down to the scan, and the range join is bucketed
    by hour, so each poll is only compared with pages for the same container and hour.
    """
    min_time, max_time = pages.agg(F.min("begin_time"), F.max("end_time")).first()
    in_range = (
        F.lit(False)
        if min_time is None
        else F.col("sample_ts").between(
            timestamp_lit(min_time), timestamp_lit(max_time)
        )
    )
    wait_cols = ["wait_class", "event"]
    instance_cols = [name for name in pages.columns if name == "instance_number"]
    poll_counts = (
        deduplicate_samples(
            samples.filter(in_range & is_active()), "con_name", *wait_cols
        )
        .withColumnRenamed("inst_id", "instance_number")
        .withColumn(
            "con_name",
            F.explode(F.array_distinct(F.array(F.lit(ROOT_CONTAINER), "con_name"))),
        )
        .groupBy(*POLL_KEY, *instance_cols, "con_name", *wait_cols)
        .agg(F.count("*").alias("samples"))
        .withColumn("hour", time_bucket_index(F.col("sample_ts")))
    )
    hour_buckets = F.explode(
        F.sequence(
            time_bucket_index(F.col("begin_time")), time_bucket_index(F.col("end_time"))
        )
    )
    waits = poll_counts.join(
        pages.withColumn("hour", hour_buckets),
        ["db_id", *instance_cols, "con_name", "hour"],
    )
    in_period = (F.col("sample_ts") > F.col("begin_time")) & (
        F.col("sample_ts") <= F.col("end_time")
    )
    return _sum_measures(waits.filter(in_period), [*PAGE_KEY, *wait_cols], ["samples"])


def workload_sections(
    sources: PageSources, periods: DataFrame, style: Style, cluster_wide: bool = False
) -> list[Section]:
    """Build per-instance or cluster-wide workload sections: load profile, waits and statements ranked by each measure."""
    if cluster_wide:
        summarize = workload.cluster_workload
        instance_cols = []
        detail_cols = ["instance_count", "plan_count", "pct_elapsed"]
    else:
        summarize = workload.instance_workload
        instance_cols = ["instance_number"]
        detail_cols = ["plan_hash_value", "elapsed_s_per_exec"]
    statements = spilled(summarize(periods, sources.awr_sqlstats, style.extension))
    pages = spilled(
        _sum_measures(
            statements, [*REPORT_KEY, *instance_cols, "file_name"], list(MEASURES)
        ).join(periods, list(REPORT_KEY))
    )
    load_profile = pages.unpivot(
        [*PAGE_KEY, "begin_time", "end_time"], list(MEASURES), "measure", "total"
    ).withColumn(
        "per_second",
        F.try_divide("total", seconds_between(F.col("begin_time"), F.col("end_time"))),
    )
    display_cols = ["sql_id", *MEASURES, *detail_cols]
    waits = aggregate_period_waits(pages, sources.session_samples)
    return [
        _build_database_section(pages, sources),
        Section("Period", pages, [*instance_cols, *_PERIOD_COLUMNS]),
        Section("Load profile", load_profile, ["measure", "total", "per_second"]),
        _build_ranking_section(
            "Wait events", waits, F.col("samples"), ["wait_class", "event", "samples"]
        ),
        *(
            _build_ranking_section(
                f"Statements ordered by {measure}",
                statements,
                F.col(measure),
                display_cols,
            )
            for measure in MEASURES
        ),
        _build_sql_text_section(statements, sources),
    ]


def statement_sections(
    sources: PageSources, periods: DataFrame, style: Style, sql_id: str
) -> list[Section]:
    """Build per-instance sections for one statement: plan statistics, execution plans and SQL text."""
    totals = workload.summarize_statement_workload(
        periods, sources.awr_sqlstats, sql_id, style.extension
    )
    plan_stats = spilled(totals.withColumn("sql_id", F.lit(sql_id)))
    pages = (
        plan_stats.select(*REPORT_KEY, "instance_number", "file_name")
        .distinct()
        .join(periods, list(REPORT_KEY))
    )
    plan_cols = [
        "plan_hash_value",
        "line_no",
        "operation",
        "object_owner",
        "object_name",
    ]
    plan_lines = (
        plan_lookup(sources.sql_cursors, sql_id).select("db_id", *plan_cols).distinct()
    )
    stat_cols = ["plan_hash_value", *MEASURES, "elapsed_s_per_exec", "gets_per_exec"]
    return [
        _build_database_section(plan_stats, sources),
        Section("Period", pages, ["instance_number", *_PERIOD_COLUMNS]),
        _build_ranking_section(
            "Plan statistics", plan_stats, F.col("elapsed_us"), stat_cols
        ),
        Section(
            "Execution plans",
            plan_stats.join(plan_lines, ["db_id", "plan_hash_value"]),
            plan_cols,
            plan_cols[:2],
        ),
        _build_sql_text_section(plan_stats, sources),
    ]


def comparison_sections(
    sources: PageSources,
    periods: DataFrame,
    style: Style,
    compared: comparison.Comparison,
) -> list[Section]:
    """Build per-container sections comparing overall load and each statement across two periods."""
    statements = comparison.compare_workloads(
        periods, sources.awr_sqlstats, compared, style.extension
    )
    deltas = spilled(
        statements.withColumn(
            "change_us", F.col("elapsed_us_2") - F.col("elapsed_us_1")
        )
    )
    measures = [
        f"{measure}_{side}"
        for measure in comparison.COMPARED_MEASURES
        for side in compared.sides()
    ]
    pages = _sum_measures(deltas, [*REPORT_KEY, "file_name"], measures)
    measure_pairs = (
        F.struct(
            F.lit(name).alias("measure"),
            F.col(f"{name}_1").alias("first"),
            F.col(f"{name}_2").alias("second"),
        )
        for name in comparison.COMPARED_MEASURES
    )
    load_profile = pages.select(
        *PAGE_KEY, F.inline(F.array(*measure_pairs))
    ).withColumn(
        "change_pct", percent(F.col("second") - F.col("first"), F.col("first"))
    )
    display_cols = ["sql_id", *measures, "change_us", "elapsed_change_pct"]
    change = F.col("change_us")
    return [
        _build_database_section(deltas, sources),
        Section(
            "Periods",
            pages.join(periods, list(REPORT_KEY)),
            ["side", "instances", *_PERIOD_COLUMNS],
            ["side"],
        ),
        Section(
            "Load profile", load_profile, ["measure", "first", "second", "change_pct"]
        ),
        _build_ranking_section(
            "Statements that took more time",
            deltas.filter(change > 0),
            change,
            display_cols,
        ),
        _build_ranking_section(
            "Statements that took less time",
            deltas.filter(change < 0),
            -change,
            display_cols,
        ),
        Section(
            "Statements that took the same time",
            deltas.filter(change == 0),
            display_cols,
        ),
        _build_sql_text_section(deltas, sources),
    ]


def activity_sections(
    sources: PageSources,
    chosen: activity.ActivityRange,
    style: Style,
    cluster_wide: bool = False,
) -> list[Section]:
    """Build sections that break down active samples by each dimension, aggregated in a single pass.

    There is one page per instance, or one per container across all instances if `cluster_wide`.
    """
    scope_col, breakdown_col = (
        ("con_name", "inst_id") if cluster_wide else ("inst_id", "con_name")
    )
    breakdowns = {
        "wait_class": F.col("wait_class"),
        "event": F.col("event"),
        "sql_id": F.col("sql_id"),
        "module": F.col("module"),
        "session": F.concat_ws(
            " ", F.format_string("%d:%d,%d", "inst_id", "sid", "serial_no"), "username"
        ),
        "blocker": F.concat(blocker_instance(), F.lit(":"), "blocking_session"),
        "instance" if cluster_wide else "container": F.col(breakdown_col).cast(
            "string"
        ),
        "hour": time_bucket_start(F.col("sample_ts")).cast("string"),
    }
    aliased_cols = (expr.alias(name) for name, expr in breakdowns.items())
    counts = (
        deduplicate_samples(
            chosen.active(sources.session_samples).dropna(subset=scope_col),
            "con_name",
            *aliased_cols,
        )
        .unpivot(["db_id", scope_col], list(breakdowns), "breakdown", "value")
        .groupBy("db_id", scope_col, "breakdown", "value")
        .agg(F.count("*").alias("samples"))
    )
    counts_with_pct = with_percent_of_total(
        spilled(counts), ["db_id", scope_col, "breakdown"], "samples", "pct", ["value"]
    )
    file_name_fn = (
        chosen.cluster_file_name if cluster_wide else chosen.instance_file_name
    )
    activity_df = spilled(
        counts_with_pct.select("*", file_name_fn(style.extension)).dropna(
            subset="value"
        )
    )

    def get_breakdown(name: str) -> DataFrame:
        return activity_df.filter(F.col("breakdown") == name).withColumnRenamed(
            "value", name
        )

    ranked_breakdowns = [name for name in breakdowns if name != "hour"]
    return [
        _build_database_section(activity_df, sources),
        *(
            _build_ranking_section(
                f"Activity by {name}",
                get_breakdown(name),
                F.col("samples"),
                [name, "samples", "pct"],
            )
            for name in ranked_breakdowns
        ),
        Section(
            "Activity over time", get_breakdown("hour"), ["hour", "samples", "pct"]
        ),
        _build_sql_text_section(get_breakdown("sql_id"), sources),
    ]


def _write_report_pages(
    kind: ReportKind, sections: Sequence[Section], style: Style, output_dir: str
) -> DataFrame:
    rendered = render_page_fragments(kind.title, sections, style, PAGE_KEY).select(
        "*", kind.path()
    )
    fragments, metrics = spill_with_metrics(rendered, rows=F.count("place"))
    pages = fragments.groupBy(*PAGE_KEY, "path").agg(
        F.count("place").alias("table_rows")
    )
    return pages.join(
        write_pages(fragments, output_dir, metrics["rows"]), "path"
    ).select(
        *PAGE_KEY, "path", F.lit(len(sections)).alias("sections"), "table_rows", "bytes"
    )


def write_report_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    begin_time: str,
    end_time: str,
    baseline_time: str,
    sql_id: str,
    interval: int = 1,
    baseline_instance: int = 1,
    instance: int | None = None,
    container: str | None = None,
    report_type: str = "HTML",
    databases: Sequence[int] | None = None,
) -> DataFrame:
    """Write complete workload, comparison, statement and activity pages, and return one row per page.

    Statement pages are written per instance; all other types are written both per instance and
    cluster-wide. Workload pages cover `interval` snapshots from `begin_time`. Comparison pages compare
    that period with the same number of snapshots from `baseline_time`, both cluster-wide and for
    `baseline_instance` against `instance` (which defaults to `baseline_instance`). Activity pages
    end at `end_time`. Containers with a missing snapshot are listed under `Missing/PAGES`.
    """
    style = get_style(report_type)
    activity_range = activity.ActivityRange.parse(begin_time, end_time, container)
    begin_times = (parse_time(baseline_time), activity_range.begin)
    num_snapshots = validate_interval(interval)
    instance_pair = (baseline_instance,), (
        baseline_instance if instance is None else instance,
    )
    instance_comparison = comparison.Comparison(
        *map(comparison.ComparisonSide, begin_times, instance_pair), num_snapshots
    )
    cluster_comparison = comparison.Comparison(
        *(comparison.ComparisonSide(begin, ()) for begin in begin_times),
        num_snapshots,
        cluster_wide=True,
    )
    table_names = (
        "database_polls",
        "awr_snapshots",
        "awr_sqlstats",
        "session_samples",
        "sql_cursors",
    )
    polls, snapshots, sqlstats, samples, cursors = read_tables(
        spark, data_dir, *table_names, databases=databases
    )
    shared_dfs = (
        get_latest_polls(polls).select(
            "db_id",
            "db_name",
            "db_unique_name",
            "database_role",
            "open_mode",
            "log_mode",
        ),
        statement_texts(cursors),
        *(
            resolve_report_periods(
                polls, snapshots, activity_range.begin, snap_count, container
            )
            for snap_count in (num_snapshots, 1)
        ),
        *(
            comparison.resolve_comparison_periods(polls, snapshots, spec, container)
            for spec in (instance_comparison, cluster_comparison)
        ),
    )
    (
        db_info,
        sql_texts,
        workload_periods,
        statement_periods,
        instance_periods,
        cluster_periods,
    ) = run_concurrently(spark, (partial(spilled, df) for df in shared_dfs))
    sources = PageSources(sqlstats, samples, cursors, db_info, sql_texts)

    def write_report(
        base_kind: ReportKind,
        build_sections: Callable,
        report_range: DataFrame | activity.ActivityRange,
    ) -> DataFrame:
        kind = ReportKind(f"PAGES/{base_kind.folder}", base_kind.title)
        if isinstance(report_range, DataFrame):
            list_missing(kind, find_unreportable_containers(report_range), output_dir)
        written_pages = _write_report_pages(
            kind, build_sections(sources, report_range, style), style, output_dir
        )
        return written_pages.select(F.lit(base_kind.folder).alias("kind"), "*")

    report_specs = (
        (workload.INSTANCE_REPORT, workload_sections, workload_periods),
        (
            workload.CLUSTER_REPORT,
            partial(workload_sections, cluster_wide=True),
            workload_periods,
        ),
        (
            workload.STATEMENT_REPORT,
            partial(statement_sections, sql_id=sql_id),
            statement_periods,
        ),
        (
            comparison.INSTANCE_COMPARISON,
            partial(comparison_sections, compared=instance_comparison),
            instance_periods,
        ),
        (
            comparison.CLUSTER_COMPARISON,
            partial(comparison_sections, compared=cluster_comparison),
            cluster_periods,
        ),
        (activity.ACTIVITY_REPORT, activity_sections, activity_range),
        (
            CLUSTER_ACTIVITY_REPORT,
            partial(activity_sections, cluster_wide=True),
            activity_range,
        ),
    )
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, (partial(write_report, *spec) for spec in report_specs)
        ),
    )
