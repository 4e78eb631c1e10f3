"""Jobs that incrementally load a target table from the data directory and return its updated contents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.loads.backup_register import BackupJobStore
from fleetvitals.loads.catalog_import import CatalogImporter
from fleetvitals.loads.session_lake import SessionLake
from fleetvitals.loads.spool_import import SpoolImporter
from fleetvitals.loads.state_history import StateHistory
from fleetvitals.loads.statement_summary import StatementSummary
from fleetvitals.loads.usage_ledger import update_usage
from fleetvitals.loads.workload_history import WorkloadHistory
from fleetvitals.plans import defaults
from fleetvitals.scratch import new_scratch_path
from fleetvitals.sources import files
from fleetvitals.sources.telemetry import read_table, read_tables


def session_lake_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load deduplicated session samples into a table partitioned by day, quarantining invalid rows."""
    lake = SessionLake(spark, output_dir or new_scratch_path(spark, "session-lake"))
    lake.catch_up(data_dir)
    return lake.contents()


def awr_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge workload history into a daily per-statement summary."""
    tables = StatementSummary(
        spark, output_dir or new_scratch_path(spark, "statement-summary")
    )
    tables.catch_up(*read_tables(spark, data_dir, "awr_sqlstats", "awr_snapshots"))
    return tables.summary.read()


def backup_jobs_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert backup jobs, keeping one current record per job."""
    store = BackupJobStore(
        spark, output_dir or new_scratch_path(spark, "backup-register")
    )
    store.catch_up(read_table(spark, data_dir, "backup_jobs"))
    return store.contents()


def database_state_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the change history of each database's role, open mode, log mode and flashback setting."""
    history = StateHistory(
        spark, output_dir or new_scratch_path(spark, "state-history")
    )
    history.catch_up(read_table(spark, data_dir, "database_polls"))
    return history.periods.read()


def container_daily_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Maintain a daily table of each container's database resource usage, for cost allocation.

    If `since` is given, stored rows for earlier days are left unchanged.
    """
    return update_usage(
        spark,
        data_dir,
        output_dir or new_scratch_path(spark, "container-usage"),
        since and since.date(),
    )


def history_retention_purge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.PURGE_TIME,
) -> DataFrame:
    """Load the workload history into `output_dir`, then purge stored rows past their container's retention period."""
    polls, *history_tables = read_tables(
        spark, data_dir, "database_polls", "awr_snapshots", "awr_sqlstats"
    )
    history = WorkloadHistory(
        spark, output_dir or new_scratch_path(spark, "workload-history")
    )
    history.add(polls, *history_tables)
    purge_cutoffs = history.purge(as_of)
    return history.account(*history_tables, history.retentions(), purge_cutoffs)


def purge_stored_history(
    spark: SparkSession, history_dir: str, as_of: datetime
) -> DataFrame:
    """Purge a `history_retention_purge` output directory without loading new data; return each history's purge cutoff."""
    if not files.exists(spark, f"{history_dir}/settings"):
        raise ValueError(
            f"{history_dir} holds no workload history with retention settings"
        )
    return WorkloadHistory(spark, history_dir).purge(as_of)


def import_spool_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a directory of spooled scheduler-run screens into a typed table."""
    importer = SpoolImporter(
        spark, output_dir or new_scratch_path(spark, "spool-import")
    )
    importer.load(data_dir)
    return importer.contents()


def import_catalog_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a directory of catalog polls in JSON Lines format into one flat table per view."""
    importer = CatalogImporter(
        spark, output_dir or new_scratch_path(spark, "catalog-import")
    )
    importer.load(data_dir)
    return importer.contents()
