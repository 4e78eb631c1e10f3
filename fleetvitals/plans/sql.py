"""Jobs for ad hoc analysis: parameterized SQL queries and batches of report requests."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.plans import defaults
from fleetvitals.reports.requests import process_requests
from fleetvitals.scratch import new_scratch_path
from fleetvitals.sql.fleet import STATEMENT_SEARCH_SQL, build_fleet_catalog


def run_sql(
    spark: SparkSession,
    data_dir: str,
    query: str,
    arguments: Mapping[str, object] | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Run a query over the tables, screens and reports, binding `:name` parameters from `arguments`.

    Screens with a lookback window are evaluated relative to `as_of`.
    """
    return build_fleet_catalog(spark, data_dir, as_of).query(query, **(arguments or {}))


def user_sql_run(
    spark: SparkSession,
    data_dir: str,
    fragments: Sequence[str] = defaults.SEARCH_FRAGMENTS,
    since: datetime = defaults.SEARCH_SINCE,
) -> DataFrame:
    """Search the fleet for statements that contain each of the `fragments`, using a parameterized query.

    Matching is literal. Each match includes its plan count, plus its maximum time per execution and its
    active sample count from `since` onward.
    """
    return run_sql(
        spark,
        data_dir,
        STATEMENT_SEARCH_SQL,
        {"fragments": list(fragments), "since": since},
    )


def answer_report_requests(
    spark: SparkSession, data_dir: str, requests: str, output_dir: str | None = None
) -> DataFrame:
    """Process a table of report requests, write one table per report, and return each request's status.

    `requests` is the path to a Parquet table or to a .csv file with a header.
    """
    df = (
        spark.read.csv(requests, header=True)
        if requests.endswith(".csv")
        else spark.read.parquet(requests)
    )
    return process_requests(
        df, data_dir, output_dir or new_scratch_path(spark, "answers")
    ).summary()
