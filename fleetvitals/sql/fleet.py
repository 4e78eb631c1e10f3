"""The SQL catalog of all views and table functions available for a data directory."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.plans import defaults
from fleetvitals.plans.menu import READ_ONLY_JOBS
from fleetvitals.sources.schemas import SCHEMAS
from fleetvitals.sources.telemetry import read_table
from fleetvitals.sql import report_functions
from fleetvitals.sql.catalog import Catalog, TableFunction

# Parameterized screens. Without parentheses, the same name refers to the unfiltered view.
SCREEN_FUNCTIONS = {
    "plan_lookup": TableFunction(
        "statement STRING", "SELECT * FROM plan_lookup WHERE sql_id = statement"
    ),
    "sql_exec_history": TableFunction(
        "statement STRING",
        "SELECT * FROM sql_exec_history WHERE sql_id = statement AND sql_id <> ''",
    ),
    "table_statistics": TableFunction(
        "name STRING", "SELECT * FROM table_statistics WHERE table_name = name"
    ),
    "hidden_parameters": TableFunction(
        "pattern STRING",
        """SELECT * FROM hidden_parameters
           WHERE param_name LIKE '/' || if(startswith(pattern, '_'), pattern,
               raise_error('a hidden parameter pattern must begin with an underscore')) ESCAPE '/'""",
    ),
}

STATEMENT_SEARCH_SQL = """
    WITH found AS (
        SELECT DISTINCT place + 1 AS search_no, db_id, sql_id
        FROM sql_cursors LATERAL VIEW posexplode(:fragments) AS place, fragment
        WHERE contains(sql_fulltext, fragment)
    ), plans AS (
        SELECT db_id, sql_id, count(DISTINCT plan_hash_value) AS plans FROM plan_lookup GROUP BY ALL
    ), history AS (
        SELECT db_id, sql_id, max(avg_elapsed_s) AS worst_elapsed_s
        FROM sql_exec_history WHERE begin_interval_time >= :since GROUP BY ALL
    ), activity AS (
        SELECT db_id, sql_id, count(*) AS samples FROM active_sessions WHERE sample_ts >= :since GROUP BY ALL
    )
    SELECT search_no, db_id, sql_id, coalesce(plans, 0) AS plan_count, worst_elapsed_s,
           coalesce(samples, 0) AS active_samples
    FROM found
    LEFT JOIN plans USING (db_id, sql_id)
    LEFT JOIN history USING (db_id, sql_id)
    LEFT JOIN activity USING (db_id, sql_id)
"""


def build_fleet_catalog(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> Catalog:
    """Expose tables, screens and analyses as views, and reports and parameterized screens as table functions.

    `as_of` is the reference time for screens with a lookback window, such as `failed_job_runs`.
    """

    def build_table(name: str, catalog: Catalog) -> DataFrame:
        return read_table(catalog.spark, data_dir, name)

    def build_screen(name: str, catalog: Catalog) -> DataFrame:
        return READ_ONLY_JOBS[name].rows(catalog.spark, data_dir, as_of=as_of)

    views = {name: partial(build_table, name) for name in SCHEMAS} | {
        name: partial(build_screen, name) for name in READ_ONLY_JOBS
    }
    return Catalog(
        spark,
        views | report_functions.VIEWS,
        SCREEN_FUNCTIONS | report_functions.FUNCTIONS,
    )
