"""Maintain the latest record for each backup job as running jobs are re-collected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.loads.deliveries import DeliveryTracker
from fleetvitals.sources.schemas import BACKUP_JOB_KEY, SCHEMAS
from fleetvitals.sources.tables import KeyedTable


class BackupJobStore:
    """Manages the `jobs` table: each job's latest version, including array columns, and its first collection time."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType.fromDDL(
            f"{SCHEMAS['backup_jobs']}, first_collected_at timestamp_ntz"
        )
        self.folder = folder
        self.jobs = KeyedTable(spark, f"{folder}/jobs", schema, BACKUP_JOB_KEY)

    def upsert(self, versions: DataFrame) -> None:
        """Insert new jobs and update changed ones. An older version can only move `first_collected_at` earlier."""
        stored = self.jobs.read(matching=versions).withColumn("is_stored", F.lit(True))
        incoming = versions.withColumns(
            {"first_collected_at": F.col("collected_at"), "is_stored": F.lit(False)}
        )
        payload = F.struct(
            *(name for name in versions.columns if name not in BACKUP_JOB_KEY)
        )
        collection_times = F.struct("first_collected_at", "collected_at")
        merged = (
            stored.unionByName(incoming)
            .groupBy(*BACKUP_JOB_KEY)
            .agg(
                F.max_by(payload, "collected_at").alias("newest"),
                F.min("first_collected_at").alias("first_collected_at"),
                F.max(F.when(F.col("is_stored"), collection_times)).alias("before"),
            )
            .select("*", "newest.*")
        )
        self.jobs.upsert(merged.filter(~collection_times.eqNullSafe(F.col("before"))))

    def catch_up(self, versions: DataFrame, deliveries_per_step: int = 7) -> None:
        """Upsert every delivery in `versions` that has not been loaded."""
        tracker = DeliveryTracker(
            versions, "collected_at", [*BACKUP_JOB_KEY, "collected_at"], self.folder
        )
        tracker.load(tracker.pending(), deliveries_per_step, self.upsert)

    def contents(self) -> DataFrame:
        """Return the current state of every job, excluding array columns."""
        state_columns = [
            "input_type",
            "status",
            "start_time",
            "end_time",
            "output_bytes",
        ]
        return self.jobs.read().select(
            *BACKUP_JOB_KEY, "collected_at", "first_collected_at", *state_columns
        )
