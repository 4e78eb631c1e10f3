"""Jobs that report on the fleet catalog: databases, containers, parameters and schema objects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators.catalog import databases, objects, parameters
from fleetvitals.sources.telemetry import read_table


def database_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every instance with its host and its database's mode and role."""
    return databases.database_overview(read_table(spark, data_dir, "database_polls"))


def container_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the open mode and uptime of every container on every instance."""
    return databases.container_status(read_table(spark, data_dir, "database_polls"))


def container_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the containers that screens and reports can be filtered by."""
    return databases.container_list(read_table(spark, data_dir, "database_polls"))


def component_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the version and status of each database's installed components."""
    return databases.component_status(read_table(spark, data_dir, "database_polls"))


def snapshot_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the snapshot interval and retention period of each container."""
    return databases.snapshot_settings(read_table(spark, data_dir, "database_polls"))


def report_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the containers, instances and snapshot settings available for reporting."""
    return databases.get_report_scope(read_table(spark, data_dir, "database_polls"))


def hidden_parameters(
    spark: SparkSession, data_dir: str, pattern: str = "_%"
) -> DataFrame:
    """List hidden (underscore) parameters with their values and whether they are modifiable."""
    return parameters.hidden_parameters(
        read_table(spark, data_dir, "database_polls"), pattern
    )


def parameter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parameter changes between polls and whether they left a cluster's instances inconsistent."""
    return parameters.parameter_drift(read_table(spark, data_dir, "database_polls"))


def invalid_object_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid objects by owner and type, with a total per container."""
    return objects.invalid_object_counts(read_table(spark, data_dir, "schema_objects"))


def invalid_object_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid object."""
    return objects.invalid_object_details(read_table(spark, data_dir, "schema_objects"))


def table_statistics(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] | None = None
) -> DataFrame:
    """Report optimizer statistics for the given tables (all by default), in partition order."""
    return objects.table_statistics(
        read_table(spark, data_dir, "schema_objects"), table_names
    )
