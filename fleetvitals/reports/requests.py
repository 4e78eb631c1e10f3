"""Batch processing for a table of report requests, each with its own arguments.

Each request requires `report`, `db_id` and `begin_time`. Timestamps use the format YYYY/MM/DD HH24.MI.
Extra columns, such as a ticket number, are passed through to the results. These columns are optional
and may be null or absent:

- `con_name`: a single container, matched exactly. Defaults to all containers.
- `interval`: the number of snapshots, or of hours for activity reports. Defaults to 1.
- `end_time`: the end of an activity report, overriding `interval`.
- `sql_id`: the SQL statement for a statement report.
- `baseline_time`: the start of a comparison's first period. The second period starts at `begin_time`.
- `instances`, `baseline_instances`: the instances for those periods, such as 1,2. A cluster comparison
  defaults to all instances. Otherwise each column specifies one instance, defaulting to the other
  column's value and then to the first instance.
- `findings`: the scope of advisor findings: `instances`, `cluster` or `both` (the default).
"""

from functools import partial, reduce
from typing import NamedTuple, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.concurrency import run_concurrently
from fleetvitals.functions.times import HOUR, from_micros, to_micros
from fleetvitals.operators.statements.snapshots import LABEL_INSTANCE
from fleetvitals.reports.advisor import FindingsScope
from fleetvitals.scratch import spilled, spill_with_metrics
from fleetvitals.sources import files
from fleetvitals.sources.tables import AppendTable, KeyedTable
from fleetvitals.sources.telemetry import read_table
from fleetvitals.sql.catalog import Catalog
from fleetvitals.sql.fleet import build_fleet_catalog

REQUEST_COLUMNS = ("request_key", "request")
NO_ROWS = "no_rows"
# Maximum snapshots or hours per request. This is over ten years, so larger values are treated as typos.
MAX_INTERVAL = 100_000
_REQUIRED_COLUMNS = ("report", "db_id", "begin_time")


class _ReportSpec(NamedTuple):
    """SQL arguments that follow the container, for the report function and for each snapshot period it requires."""

    arguments: str
    periods: tuple[str, ...] = ()


REPORTS = {
    "awr_instance_report": _ReportSpec(
        "begin_time, intervals", ("begin_time, intervals",)
    ),
    "awr_global_report": _ReportSpec(
        "begin_time, intervals", ("begin_time, intervals",)
    ),
    "awr_sql_report": _ReportSpec("begin_time, statement", ("begin_time",)),
    "awr_diff_report": _ReportSpec(
        "begin_time, baseline_time, intervals, instance, baseline_instance",
        (
            "begin_time, intervals, instance",
            "baseline_time, intervals, baseline_instance",
        ),
    ),
    "awr_global_diff_report": _ReportSpec(
        "begin_time, baseline_time, intervals, instances, baseline_instances",
        ("begin_time, intervals, NULL", "baseline_time, intervals, NULL"),
    ),
    "ash_instance_report": _ReportSpec("begin_time, end_time"),
    "ash_global_report": _ReportSpec("begin_time, end_time"),
    "addm_report": _ReportSpec("begin_time, findings", ("begin_time, 0",)),
}


class RequestResults(NamedTuple):
    """Stored results for a batch of requests. Every row includes the full `request` and its hash, `request_key`.

    `reports` maps each requested report to its rows. `unanswered` holds requests that returned no rows,
    and `rejected` holds those that failed validation; both include a `reason`.
    """

    reports: dict[str, DataFrame]
    unanswered: DataFrame
    rejected: DataFrame

    def summary(self) -> DataFrame:
        """Return one row per request with its `outcome` and result row count, `answer_rows`."""
        answered_dfs = (
            df.groupBy(*REQUEST_COLUMNS, F.lit("answered")).count()
            for df in self.reports.values()
        )
        failed_dfs = (
            df.select(*REQUEST_COLUMNS, "reason", F.lit(0).cast("bigint"))
            for df in (self.unanswered, self.rejected)
        )
        summary_columns = ("outcome", "answer_rows")
        summary_df = reduce(DataFrame.union, [*answered_dfs, *failed_dfs]).toDF(
            *REQUEST_COLUMNS, *summary_columns
        )
        return summary_df.withColumn(
            "request", F.col("request").dropFields(*summary_columns)
        ).select("request.*", *summary_columns)


def _time(text: Column) -> Column:
    is_well_formed = text.rlike(
        r"^(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}\.[0-9]{2}\z"
    )
    return F.when(
        is_well_formed, F.translate(text, "/.", "-:").try_cast("timestamp_ntz")
    )


def _parse_instance_list(text: Column) -> Column:
    """Parse a list such as 1,2 into an integer array. Null yields an empty array; malformed input yields null."""
    text = F.coalesce(text, F.lit(""))
    is_well_formed = text.rlike(r"^ *([0-9]{1,9} *(, *[0-9]{1,9} *)*+)?\z")
    return F.when(
        is_well_formed,
        F.regexp_extract_all(text, F.lit("[0-9]+"), 0).cast("array<int>"),
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, parse their arguments into typed columns, and set a rejection `reason` on invalid ones."""
    input_columns = {column.lower() for column in requests.columns}
    if missing_columns := [
        column for column in _REQUIRED_COLUMNS if column not in input_columns
    ]:
        raise ValueError(f"the requests lack the columns {missing_columns}")

    def get_field(column: str) -> Column:
        return (
            F.col("request")[column] if column in input_columns else F.lit(None)
        ).cast("string")

    report = get_field("report")
    begin = _time(get_field("begin_time"))
    raw_interval = F.coalesce(get_field("interval"), F.lit("1")).try_cast("bigint")
    intervals = F.when(raw_interval.between(1, MAX_INTERVAL), raw_interval)
    end = F.nvl2(
        get_field("end_time"),
        _time(get_field("end_time")),
        begin + intervals * F.lit(HOUR),
    )
    instance_lists = _parse_instance_list(get_field("instances")), _parse_instance_list(
        get_field("baseline_instances")
    )
    first_instances = [F.get(instances, 0) for instances in instance_lists]
    arguments = {
        "report": report,
        "db_id": get_field("db_id").try_cast("bigint"),
        "container": get_field("con_name"),
        "begin_time": begin,
        "end_time": end,
        "baseline_time": _time(get_field("baseline_time")),
        "intervals": intervals,
        "statement": get_field("sql_id"),
        "instances": instance_lists[0],
        "baseline_instances": instance_lists[1],
        "instance": F.coalesce(*first_instances, F.lit(LABEL_INSTANCE)),
        "baseline_instance": F.coalesce(
            *reversed(first_instances), F.lit(LABEL_INSTANCE)
        ),
        "findings": F.coalesce(get_field("findings"), F.lit("both")),
    }
    needs_baseline = (
        report.endswith("diff_report") | get_field("baseline_time").isNotNull()
    )
    is_valid_range = (end > begin) & (end - begin <= F.lit(MAX_INTERVAL * HOUR))
    has_too_many_instances = (report == "awr_diff_report") & (
        F.greatest(*map(F.array_size, instance_lists)) > 1
    )
    validation_rules = {
        "unknown_report": report.isin(*REPORTS),
        "bad_database": arguments["db_id"].isNotNull(),
        "bad_interval": intervals.isNotNull(),
        "bad_time": is_valid_range
        & (~needs_baseline | arguments["baseline_time"].isNotNull()),
        "bad_instances": F.concat(*instance_lists).isNotNull()
        & ~has_too_many_instances,
        "no_statement": (report != "awr_sql_report") | get_field("sql_id").isNotNull(),
        "bad_findings": arguments["findings"].isin(*get_args(FindingsScope)),
    }
    reason = F.coalesce(
        *(
            F.when(~rule.eqNullSafe(True), error_code)
            for error_code, rule in validation_rules.items()
        )
    )
    timestamp_formats = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    request_key = F.md5(F.to_json("request", {"timeZone": "UTC", **timestamp_formats}))
    keyed_df = requests.select(F.struct("*").alias("request")).select(
        request_key.alias("request_key"), "request"
    )
    return keyed_df.dropDuplicates(["request_key"]).withColumns(
        {**arguments, "reason": reason}
    )


def _build_lateral_query(function: str, arguments: str, columns: str) -> str:
    return f"SELECT {columns} FROM asked AS r, LATERAL {function}(db_id, container, {arguments}) AS answer"


def _build_filtered_catalog(requests_df: DataFrame, data_dir: str) -> Catalog:
    """Build a catalog with the requests as `asked` and its two largest tables filtered to the requested databases and times."""
    spark = requests_df.sparkSession
    time_bounds = (to_micros(F.min("begin_time")), to_micros(F.max("end_time")))
    min_db_id, max_db_id, *bounds_micros = requests_df.agg(
        F.min("db_id"), F.max("db_id"), *time_bounds
    ).first()
    in_time_range = F.col("sample_ts").between(
        *(from_micros(F.lit(bound).cast("bigint")) for bound in bounds_micros)
    )

    def read_filtered_table(name: str, condition: Column) -> DataFrame:
        df = read_table(spark, data_dir, name).filter(
            F.col("db_id").between(min_db_id, max_db_id) & condition
        )
        # Materialize the database IDs. Otherwise their size estimate grows with the requests and soon forces a shuffle.
        return df.join(
            spilled(requests_df.select("db_id").distinct()), "db_id", "left_semi"
        )

    table_filters = {"session_samples": in_time_range, "awr_sqlstats": F.lit(True)}
    catalog = build_fleet_catalog(spark, data_dir)
    for name, condition in table_filters.items():
        catalog.add(name, partial(read_filtered_table, name, condition))
    catalog.add("asked", requests_df)
    return catalog


def _diagnose_empty_results(
    unanswered_df: DataFrame, data_dir: str, spec: _ReportSpec
) -> DataFrame:
    """Return the reason each request produced no rows."""
    if not spec.periods:
        return unanswered_df.select(*REQUEST_COLUMNS, F.lit(NO_ROWS).alias("reason"))
    catalog = build_fleet_catalog(unanswered_df.sparkSession, data_dir)
    catalog.add("asked", unanswered_df)
    # If any of a request's containers has the required snapshots, missing snapshots are not the cause.
    select_list = "r.request_key, nullif(max(outcome), 'ok') AS outcome"
    period_queries = (
        _build_lateral_query("report_period", arguments, select_list) + " GROUP BY 1"
        for arguments in spec.periods
    )
    outcomes_df = (
        catalog.query(" UNION ALL ".join(period_queries))
        .groupBy("request_key")
        .agg(F.max("outcome").alias("lack"))
    )
    return unanswered_df.join(outcomes_df, "request_key").select(
        *REQUEST_COLUMNS, F.coalesce("lack", F.lit(NO_ROWS)).alias("reason")
    )


def _process_report_requests(
    requests: DataFrame, data_dir: str, folder: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Process one report's pending requests. Return its new and existing results, and the requests still unanswered."""
    report_requests_df = requests.filter(F.col("report") == name)
    spec = REPORTS[name]
    answered_keys = AppendTable(
        requests.sparkSession,
        f"{folder}/{name}",
        report_requests_df.select("request_key").schema,
    )

    def find_unanswered() -> DataFrame:
        return spilled(
            report_requests_df.join(
                answered_keys.read().distinct(), "request_key", "left_anti"
            )
        )

    pending_df = find_unanswered()
    query = _build_lateral_query(
        name, spec.arguments, "r.request_key, r.request, answer.*"
    )
    results_df = _build_filtered_catalog(pending_df, data_dir).query(query)
    table = AppendTable(requests.sparkSession, answered_keys.path, results_df.schema)
    if not pending_df.isEmpty():
        table.append(results_df)
    return table.read().join(
        report_requests_df, "request_key", "left_semi"
    ), _diagnose_empty_results(find_unanswered(), data_dir, spec)


def _upsert_reasons(reasons: DataFrame, path: str) -> DataFrame:
    """Upsert each changed `reason` (null clears it) and return the requests with a non-null reason."""
    table = KeyedTable(reasons.sparkSession, path, reasons.schema, ["request_key"])
    existing_df = table.read().select("request_key", F.col("reason").alias("before"))
    is_changed = ~F.col("reason").eqNullSafe(F.col("before"))
    joined_df, metrics = spill_with_metrics(
        reasons.join(existing_df, "request_key", "left"), changed=F.count_if(is_changed)
    )
    if metrics["changed"]:
        table.upsert(joined_df.filter(is_changed))
    return joined_df.select(*reasons.columns).dropna(subset="reason")


def process_requests(requests: DataFrame, data_dir: str, folder: str) -> RequestResults:
    """Run `requests` against the tables in `data_dir` and write one table per report under `folder`.

    Requests that differ in any column each get a full result, even if they overlap; identical arguments
    are computed once. Invalid requests are listed in `rejected`, and those that return no rows in
    `unanswered`. Reruns skip answered requests and retry the rest, so an interrupted run can be
    resumed without creating duplicates.
    """
    spark = requests.sparkSession
    is_valid = F.col("reason").isNull()
    parsed_df, metrics = spill_with_metrics(
        parse_requests(requests),
        reports=F.collect_set(F.when(is_valid, F.col("report"))),
    )
    files.claim_folder(spark, folder, requests.dtypes)
    report_names = sorted(metrics["reports"])
    results = run_concurrently(
        spark,
        (
            partial(
                _process_report_requests,
                parsed_df.filter(is_valid),
                data_dir,
                folder,
                name,
            )
            for name in report_names
        ),
    )
    validation_df = parsed_df.select(*REQUEST_COLUMNS, "reason")
    reasons_df = reduce(
        DataFrame.union,
        (unanswered_df for _, unanswered_df in results),
        validation_df.filter(is_valid),
    )
    merged_df = reasons_df.groupBy("request_key").agg(
        F.first("request").alias("request"), F.max("reason").alias("reason")
    )
    reasons_by_table = {
        "unanswered": merged_df,
        "rejected": validation_df.filter(~is_valid),
    }
    stored_dfs = run_concurrently(
        spark,
        (
            partial(_upsert_reasons, df, f"{folder}/{name}")
            for name, df in reasons_by_table.items()
        ),
    )
    return RequestResults(
        {name: df for name, (df, _) in zip(report_names, results, strict=True)},
        *stored_dfs,
    )
