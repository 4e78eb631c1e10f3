"""Jobs for backup, standby and recovery monitoring."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators.protection import backups, recovery, redo, restores
from fleetvitals.plans import defaults
from fleetvitals.reports.screens import replace_screens
from fleetvitals.scratch import new_scratch_path, spilled
from fleetvitals.sources.telemetry import read_table, read_tables


def backup_status(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = defaults.AS_OF,
    days: int = backups.BACKUP_DAYS,
) -> DataFrame:
    """Return recent database backups and their status."""
    return backups.backup_status(
        read_table(spark, data_dir, "backup_jobs"), as_of, days
    )


def backup_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pieces written by each backup job, by type."""
    return backups.backup_piece_counts(read_table(spark, data_dir, "backup_jobs"))


def backup_output_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instance that stores each backup job's output."""
    return backups.backup_output_instances(read_table(spark, data_dir, "backup_jobs"))


def backup_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = defaults.AS_OF,
    days: int = backups.BACKUP_DAYS,
) -> DataFrame:
    """Return recent database backups with their piece counts and instance."""
    return backups.backup_report(
        read_table(spark, data_dir, "backup_jobs"), as_of, days
    )


def backup_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Return the age of each database's last successful backup and the redo generated since."""
    tables = read_tables(
        spark, data_dir, "database_polls", "backup_jobs", "archived_logs"
    )
    return backups.backup_exposure(*tables, as_of)


def standby_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standby lag for each instance."""
    tables = read_tables(spark, data_dir, "database_polls", "archived_logs")
    return redo.standby_sync(*tables)


def standby_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redo log sequence ranges that are missing on the standby."""
    return redo.standby_sequence_gaps(read_table(spark, data_dir, "archived_logs"))


def archive_hourly(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = defaults.AS_OF,
    days: int = redo.SWITCH_DAYS,
) -> DataFrame:
    """Count recent log switches per day, pivoted by hour."""
    return redo.archive_hourly(
        read_table(spark, data_dir, "archived_logs"), as_of, days
    )


def recovery_area_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and utilization of each recovery area."""
    return recovery.recovery_area_usage(read_table(spark, data_dir, "database_polls"))


def recovery_area_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage of each recovery area by file type."""
    return recovery.recovery_area_by_type(read_table(spark, data_dir, "database_polls"))


def flashback_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flashback status and available flashback window per instance."""
    return recovery.flashback_status(read_table(spark, data_dir, "database_polls"))


def restore_readiness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: datetime = defaults.RESTORE_TARGET,
) -> DataFrame:
    """Check whether each database can be restored to `target`, and write out the required backups and logs."""
    polls, jobs, logs = read_tables(
        spark, data_dir, "database_polls", "backup_jobs", "archived_logs"
    )
    backup_chains = spilled(restores.select_restore_backups(jobs, target))
    required_logs = spilled(
        restores.get_required_log_ranges(logs, backup_chains, target)
    )
    restore_steps = restores.with_restore_step(backup_chains)
    missing_logs = restores.missing_logs(logs, required_logs)
    restore_plan = {
        "backups": restore_steps,
        "needed_logs": required_logs,
        "missing_logs": missing_logs,
    }
    written_tables = replace_screens(
        spark, restore_plan, output_dir or new_scratch_path(spark, "restore-plans")
    )
    return restores.assess_restore_readiness(polls, *written_tables.values())
