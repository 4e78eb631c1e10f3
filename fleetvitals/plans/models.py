"""Jobs that train models on the telemetry. Each run saves its model in a separate directory under `output_dir`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.models import backup_durations, job_failures, wait_profiles
from fleetvitals.plans import defaults
from fleetvitals.scratch import new_scratch_path
from fleetvitals.sources.files import generate_run_name
from fleetvitals.sources.telemetry import read_table


def _make_run_path(spark: SparkSession, output_dir: str | None) -> str:
    return f"{output_dir or new_scratch_path(spark, 'models')}/{generate_run_name()}"


def job_failure_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = defaults.JOB_TRAINING_END,
) -> DataFrame:
    """Train on scheduler runs before `cutoff` and predict the failure probability of each run from then on."""
    return job_failures.backtest(
        read_table(spark, data_dir, "job_runs"),
        cutoff,
        _make_run_path(spark, output_dir),
    )


def backup_duration_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = defaults.BACKUP_TRAINING_END,
) -> DataFrame:
    """Train on backups before `cutoff` and predict the duration of each backup from then on."""
    return backup_durations.backtest(
        read_table(spark, data_dir, "backup_jobs"),
        cutoff,
        _make_run_path(spark, output_dir),
    )


def workload_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, groups: int = 4
) -> DataFrame:
    """Cluster databases by wait profile so that similar workloads can be compared and tuned together."""
    samples = read_table(spark, data_dir, "session_samples")
    return wait_profiles.cluster_workloads(
        samples, _make_run_path(spark, output_dir), groups
    )
