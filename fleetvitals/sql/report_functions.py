"""Reports exposed as SQL table functions, each scoped to a single database.

    SELECT r.ticket, a.* FROM requests AS r, LATERAL awr_global_report(r.db_id, r.con_name, r.since, 2) AS a

Each function references its arguments only in its innermost subquery. When decorrelating a lateral join,
Spark substitutes the distinct arguments of all outer rows there, and the rest of the plan becomes equi-joins:
timestamps join to snapshots by day, periods to statements by snapshot ID, and time ranges to samples by
hour. All outer rows are therefore processed together, and none is compared with a database's full history.

Container names must match exactly; null selects all containers. Output columns match the report files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.operators.common.joins import LOOKUP_REPLICAS
from fleetvitals.operators.common.series import (
    NUMBERS_PER_CHUNK,
    Fold,
    aggregate_preceding_rows,
)
from fleetvitals.operators.sessions.activity import is_active
from fleetvitals.operators.statements.history import MEASURES, deduplicate_intervals
from fleetvitals.operators.statements.snapshots import LABEL_INSTANCE
from fleetvitals.reports.activity import WAIT_KEY
from fleetvitals.reports.comparison import COMPARED_MEASURES
from fleetvitals.reports.periods import select_containers
from fleetvitals.sources.schemas import HISTORY, SESSION_KEY
from fleetvitals.sql.catalog import Catalog, TableFunction


def snapshot_times(catalog: Catalog) -> DataFrame:
    """Return one row per snapshot, with its end time per instance (`taken`) and its start time on `LABEL_INSTANCE`."""
    interval_start = F.when(
        F.col("instance_number") == LABEL_INSTANCE, F.col("begin_interval_time")
    )
    grouped_snapshots = catalog["awr_snapshots"].groupBy(*HISTORY, "snap_id")
    return grouped_snapshots.agg(
        F.map_from_entries(
            F.collect_set(F.struct("instance_number", "end_interval_time"))
        ).alias("taken"),
        F.min("end_interval_time").alias("first_taken"),
        F.max("end_interval_time").alias("last_taken"),
        F.min(interval_start).alias("interval_began"),
    )


def begin_snapshots(catalog: Catalog) -> DataFrame:
    """Map each time range (`after`, `last_taken`] to a report's begin snapshot, with one row per `day` it spans.

    The first snapshot of a history also covers all earlier times, but has a row only for its own day.
    """
    chunk = F.floor(F.col("snap_id") / NUMBERS_PER_CHUNK)
    running_max = Fold(F.max, F.col("last_taken"))
    ranges_df = aggregate_preceding_rows(
        catalog["snapshot_times"], HISTORY, ["snap_id"], chunk, after=running_max
    )
    days = F.sequence(
        F.coalesce("after", "last_taken").cast("date"), F.col("last_taken").cast("date")
    )
    return ranges_df.filter("after IS NULL OR after < last_taken").withColumn(
        "day", F.explode(days)
    )


def report_containers(catalog: Catalog) -> DataFrame:
    """Return the containers in each database's latest poll, with the end time of their history's first snapshot."""
    end_time = F.col("end_interval_time")
    history_start = F.max_by(
        end_time, F.struct(F.bitwise_not("snap_id"), end_time)
    ).alias("history_began")
    history_starts_df = catalog["awr_snapshots"].groupBy(*HISTORY).agg(history_start)
    return select_containers(catalog["database_polls"], None).join(
        history_starts_df, list(HISTORY), "left"
    )


def statement_intervals(catalog: Catalog) -> DataFrame:
    """Deduplicate the workload history. Repartitioning by snapshot lets the join to periods reuse the same shuffle."""
    return deduplicate_intervals(
        catalog["awr_sqlstats"].repartition(*HISTORY, "snap_id"), *MEASURES.values()
    )


def _active_samples_with_hour(catalog: Catalog) -> DataFrame:
    return (
        catalog["session_samples"]
        .filter(is_active())
        .withColumn("hour", F.date_trunc("hour", "sample_ts"))
    )


def active_hours(catalog: Catalog) -> DataFrame:
    """Return the distinct hours in which each database had an active session."""
    return _active_samples_with_hour(catalog).select("db_id", "hour").distinct()


def session_hours(catalog: Catalog) -> DataFrame:
    """Collect the distinct sample `times` per session, wait and `hour`. `salt` mitigates skew from busy hours."""
    salted_df = _active_samples_with_hour(catalog).withColumn(
        "salt", F.pmod(F.hash(*SESSION_KEY), F.lit(LOOKUP_REPLICAS))
    )
    # Repartition so the aggregation and the join to time ranges share one shuffle.
    grouped_samples = salted_df.repartition("db_id", "hour", "salt").groupBy(
        *SESSION_KEY, "con_name", *WAIT_KEY, "hour", "salt"
    )
    return grouped_samples.agg(F.collect_set("sample_ts").alias("times"))


def advisor_reports(catalog: Catalog) -> DataFrame:
    """Return the report text of each stored advisor task, taking the maximum if snapshots conflict."""
    tasks_df = (
        catalog["awr_snapshots"].select("db_id", F.inline("advisor_tasks")).dropna()
    )
    return tasks_df.groupBy("db_id", "task_name").agg(F.max("report").alias("report"))


_SHARED_VIEW_BUILDERS = (
    snapshot_times,
    begin_snapshots,
    report_containers,
    statement_intervals,
    active_hours,
    session_hours,
    advisor_reports,
)
VIEWS = {builder.__name__: builder for builder in _SHARED_VIEW_BUILDERS}


def _periods_sql(
    start_time: str = "begin_time",
    intervals: str = "intervals",
    instance: str = "1",
    more: str = "",
) -> str:
    """Build SQL that resolves each selected container's begin and end snapshots from `start_time`.

    Snapshot times come from `instance`, or are the earliest across all instances if it is null.
    """
    return f"""(
        SELECT a.*, c.dbid, c.con_name, c.db_unique_name, c.inst_ids, b.snap_id AS begin_snap, e.snap_id AS end_snap,
               nvl2(a.instance, b.taken[a.instance], b.first_taken) AS began, b.interval_began,
               nvl2(a.instance, e.taken[a.instance], e.first_taken) AS ended
        FROM (SELECT *, {start_time} AS time, {instance} AS instance
              FROM (SELECT db_id, container, begin_time, {intervals} AS intervals {more})) AS a
        LEFT JOIN report_containers AS c ON c.db_id = a.db_id AND (a.container IS NULL OR c.con_name = a.container)
        LEFT JOIN begin_snapshots AS b
            ON b.db_id = a.db_id AND b.dbid = c.dbid AND b.day = date(greatest(a.time, c.history_began))
            AND a.time <= b.last_taken AND (b.after IS NULL OR a.time > b.after)
        LEFT JOIN snapshot_times AS e ON e.db_id = a.db_id AND e.dbid = b.dbid AND e.snap_id = b.snap_id + a.intervals
    )"""


def _period_history_sql(periods_sql: str) -> str:
    """Build SQL for the workload history of complete periods. A delta belongs to the snapshot ending its interval."""
    return f"""(
        SELECT *, explode(sequence(begin_snap + 1, end_snap)) AS snap_id
        FROM {periods_sql} WHERE began IS NOT NULL AND ended IS NOT NULL AND end_snap > begin_snap
    ) JOIN statement_intervals USING (db_id, dbid, snap_id)"""


def _period_label_sql(
    begin_col: str = "began",
    end_col: str = "ended",
    date_format: str = "yyMMdd",
    clock: str = "HHmm",
) -> str:
    return f"date_format({begin_col}, '{date_format}_{clock}_') || date_format({end_col}, '{clock}')"


def _file_name_sql(*parts: str, extension: str = "html") -> str:
    return (
        f"any_value(concat_ws('_', {', '.join(parts)}) || '.{extension}') AS file_name"
    )


def _distinct_count_sql(column: str) -> str:
    """Build a distinct count for a low-cardinality column. Multiple count(DISTINCT) would each shuffle a copy of the rows."""
    return f"bigint(size(collect_set({column})))"


def _period_comparison_sql(
    prefix: str, baseline_instances: str, current_instances: str, instance: str
) -> str:
    """Build SQL that compares statement metrics across two periods. An empty instance list selects all instances."""
    sides_sql = f", inline(array(named_struct('side', 1, 'since', baseline_time, 'chosen', {baseline_instances}), "
    sides_sql += (
        f"named_struct('side', 2, 'since', begin_time, 'chosen', {current_instances})))"
    )
    label_expr = f"array_join(chosen::ARRAY<STRING>, ',') || '_' || {_period_label_sql(clock='HH')}"
    label_exprs = (
        f"max(if(side = {side}, {label_expr}, NULL)) OVER (PARTITION BY dbid, con_name)"
        for side in (1, 2)
    )
    periods_sql = f"""(
        SELECT * FROM (SELECT *, {" || '_' || ".join(label_exprs)} AS labels
                       FROM {_periods_sql("since", instance=instance, more=sides_sql)}) WHERE labels IS NOT NULL
    )"""
    total_exprs = (
        f"coalesce(sum({MEASURES[measure]}) FILTER (WHERE side = {side}), 0) AS {measure}_{side}"
        for measure in COMPARED_MEASURES
        for side in (1, 2)
    )
    return f"""
        SELECT * EXCEPT (file_name),
               try_divide(100D * (elapsed_us_2 - elapsed_us_1), elapsed_us_1) AS elapsed_change_pct, file_name
        FROM (SELECT db_id, dbid, con_name, sql_id, {", ".join(total_exprs)}, {_file_name_sql(f"'{prefix}'", "con_name", "labels")}
              FROM {_period_history_sql(periods_sql)} WHERE size(chosen) = 0 OR array_contains(chosen, instance_number)
              GROUP BY db_id, dbid, con_name, sql_id)"""


def _session_activity_sql(
    group_col: str, count_exprs: str, *file_name_parts: str
) -> str:
    """Build SQL that counts active samples in [`begin_time`, `end_time`) per `group_col`, wait and statement."""
    return f"""
        SELECT * EXCEPT (file_name), 100D * samples / sum(samples) OVER (PARTITION BY {group_col}) AS pct_activity,
               file_name
        FROM (
            SELECT db_id, {group_col}, wait_class, event, sql_id, sum(seen) AS samples, {count_exprs},
                   {_file_name_sql(*file_name_parts, _period_label_sql("begin_time", "end_time"))}
            FROM (
                SELECT *, size(filter(times, time -> time >= begin_time AND time < end_time)) AS seen
                FROM (SELECT db_id, container, begin_time, end_time, hour, salt
                      FROM (SELECT * FROM (SELECT db_id, container, begin_time, end_time)
                            LATERAL VIEW explode(sequence(date_trunc('hour', begin_time),
                                date_trunc('hour', greatest(begin_time, end_time)), INTERVAL 1 HOUR)) AS hour)
                      JOIN active_hours USING (db_id, hour)
                      LATERAL VIEW explode(sequence(0, {LOOKUP_REPLICAS - 1})) AS salt)
                JOIN session_hours USING (db_id, hour, salt)
                WHERE {group_col} IS NOT NULL AND (container IS NULL OR con_name = container)
            )
            WHERE seen > 0 GROUP BY db_id, {group_col}, wait_class, event, sql_id
        )"""


_COMMON_PARAMS = "db_id BIGINT, container STRING, begin_time TIMESTAMP_NTZ"
_INTERVALS_PARAM = "intervals BIGINT DEFAULT 1"
_TOTALS_SQL = ", ".join(
    f"coalesce(sum({delta}), 0) AS {total}" for total, delta in MEASURES.items()
)
_ELAPSED_PER_EXEC_SQL = "try_divide(coalesce(sum(elapsed_time_delta), 0) / 1e6, sum(executions_delta)) AS elapsed_s_per_exec"

FUNCTIONS = {
    "report_period": TableFunction(
        f"{_COMMON_PARAMS}, {_INTERVALS_PARAM}, on_instance INT DEFAULT {LABEL_INSTANCE}",
        f"""
        SELECT db_id, dbid, con_name, begin_snap, end_snap, began, ended,
               CASE WHEN dbid IS NULL THEN 'no_container' WHEN begin_snap IS NULL THEN 'no_snapshot'
                    WHEN began IS NULL THEN 'begin_missing' WHEN ended IS NULL THEN 'end_missing' ELSE 'ok'
               END AS outcome
        FROM {_periods_sql(instance="on_instance", more=", on_instance")}""",
    ),
    "awr_instance_report": TableFunction(
        f"{_COMMON_PARAMS}, {_INTERVALS_PARAM}",
        f"""
        SELECT db_id, dbid, con_name, instance_number, sql_id, plan_hash_value, begin_snap, end_snap, {_TOTALS_SQL},
               {_ELAPSED_PER_EXEC_SQL}, {_file_name_sql("'awr'", "db_unique_name", "con_name", "instance_number", _period_label_sql())}
        FROM {_period_history_sql(_periods_sql())}
        GROUP BY db_id, dbid, con_name, instance_number, sql_id, plan_hash_value, begin_snap, end_snap""",
    ),
    "awr_global_report": TableFunction(
        f"{_COMMON_PARAMS}, {_INTERVALS_PARAM}",
        f"""
        SELECT * EXCEPT (file_name),
               try_divide(100D * elapsed_us, sum(elapsed_us) OVER (PARTITION BY dbid, con_name)) AS pct_elapsed,
               file_name
        FROM (SELECT db_id, dbid, con_name, sql_id, begin_snap, end_snap,
                     {_distinct_count_sql("instance_number")} AS instance_count,
                     {_distinct_count_sql("plan_hash_value")} AS plan_count,
                     {_TOTALS_SQL}, {_file_name_sql("'awr_global_rac'", "db_unique_name", "con_name", _period_label_sql())}
              FROM {_period_history_sql(_periods_sql())} GROUP BY db_id, dbid, con_name, sql_id, begin_snap, end_snap)""",
    ),
    "awr_sql_report": TableFunction(
        f"{_COMMON_PARAMS}, statement STRING",
        f"""
        SELECT db_id, dbid, con_name, instance_number, plan_hash_value, begin_snap, end_snap, {_TOTALS_SQL},
               {_ELAPSED_PER_EXEC_SQL}, try_divide(coalesce(sum(buffer_gets_delta), 0), sum(executions_delta)) AS gets_per_exec,
               {_file_name_sql("'awrsql_report'", "sql_id", "con_name", "instance_number", _period_label_sql())}
        FROM {_period_history_sql(_periods_sql(intervals="1", more=", statement"))} WHERE sql_id = statement
        GROUP BY db_id, dbid, con_name, instance_number, plan_hash_value, begin_snap, end_snap""",
    ),
    "awr_diff_report": TableFunction(
        f"""{_COMMON_PARAMS}, baseline_time TIMESTAMP_NTZ, {_INTERVALS_PARAM}, on_instance INT DEFAULT {LABEL_INSTANCE},
        baseline_instance INT DEFAULT NULL""",
        _period_comparison_sql(
            "awrdiff",
            "array(coalesce(baseline_instance, on_instance))",
            "array(on_instance)",
            "chosen[0]",
        ),
    ),
    "awr_global_diff_report": TableFunction(
        f"""{_COMMON_PARAMS}, baseline_time TIMESTAMP_NTZ, {_INTERVALS_PARAM}, on_instances ARRAY<INT> DEFAULT array(),
        baseline_instances ARRAY<INT> DEFAULT array()""",
        _period_comparison_sql(
            "awrdiff_global_rac", "baseline_instances", "on_instances", "int(NULL)"
        ),
    ),
    "ash_instance_report": TableFunction(
        f"{_COMMON_PARAMS}, end_time TIMESTAMP_NTZ",
        _session_activity_sql(
            "inst_id",
            "count(DISTINCT sid, serial_no) AS sessions",
            *("'ashrpt_inst'", "inst_id", "upper(coalesce(container, ''))"),
        ),
    ),
    "ash_global_report": TableFunction(
        f"{_COMMON_PARAMS}, end_time TIMESTAMP_NTZ",
        _session_activity_sql(
            "con_name",
            f"{_distinct_count_sql('inst_id')} AS instance_count, count(DISTINCT inst_id, sid, serial_no) AS sessions",
            *("'ashrpt_global'", "con_name"),
        ),
    ),
    "addm_report": TableFunction(
        f"{_COMMON_PARAMS}, findings STRING DEFAULT 'both'",
        f"""
        SELECT db_id, dbid, con_name, task_name, inst_id, snap_id, file_name, report
        FROM (SELECT db_id, dbid, con_name, inst_id, begin_snap AS snap_id,
                     'ADDM:' || concat_ws('_', dbid, inst_id, begin_snap) AS task_name,
                     concat_ws('_', 'addm', con_name, coalesce(string(inst_id), 'ALL_INST'),
                               {_period_label_sql("interval_began", "began", "yyyyMMdd")}) || '.txt' AS file_name
              FROM {_periods_sql(intervals="0", more=", findings")}
              LATERAL VIEW explode(array_append(inst_ids, NULL)) AS inst_id
              WHERE began IS NOT NULL AND findings IN ('both', nvl2(inst_id, 'instances', 'cluster')))
        JOIN advisor_reports USING (db_id, task_name)""",
    ),
}
