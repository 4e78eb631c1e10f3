"""Jobs that report on hosts: file systems, hardware and hosted databases."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators.hosts import inventory, memory, mounts
from fleetvitals.sources.telemetry import read_table, read_tables


def mount_point_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the usage of every file system in each host listing."""
    return mounts.mount_point_usage(read_table(spark, data_dir, "host_outputs"))


def mount_point_alerts(
    spark: SparkSession, data_dir: str, threshold: int = mounts.ALERT_PERCENT
) -> DataFrame:
    """List file systems that are nearly full."""
    return mounts.mount_point_alerts(
        read_table(spark, data_dir, "host_outputs"), threshold
    )


def mount_point_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each file system's daily growth and the number of days until it is full."""
    return mounts.forecast_mount_usage(read_table(spark, data_dir, "host_outputs"))


def host_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the address, operating system, uptime, CPUs and memory of every host."""
    return inventory.host_overview(read_table(spark, data_dir, "host_outputs"))


def host_memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, used and free memory and swap for each host listing."""
    return memory.parse_memory_usage(read_table(spark, data_dir, "host_outputs"))


def database_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the databases and software homes in each host's registry."""
    return inventory.database_inventory(read_table(spark, data_dir, "host_outputs"))


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nodes and instances of clustered databases."""
    return inventory.cluster_members(read_table(spark, data_dir, "host_outputs"))


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find databases that are registered on a host but not monitored, or vice versa."""
    tables = read_tables(spark, data_dir, "host_outputs", "database_polls")
    return inventory.inventory_reconciliation(*tables)


def shared_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group databases that are connected through shared hosts."""
    return inventory.shared_host_groups(read_table(spark, data_dir, "database_polls"))
