"""The session lake: deduplicated samples partitioned by date, with invalid samples quarantined."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.loads.arrivals import FILES_PER_BATCH, Arrivals
from fleetvitals.operators.sessions.activity import sample_date
from fleetvitals.sources import files
from fleetvitals.sources.schemas import SAMPLE_KEY, SCHEMAS
from fleetvitals.sources.tables import AppendTable, collect_distinct_dates

LATE_ARRIVAL_THRESHOLD = timedelta(minutes=10)


def _rejection_reason() -> Column:
    """Return the reason a sample fails validation, or null if it is valid."""
    return (
        F.when(F.col("logon_time") > F.col("sample_ts"), "logon_after_sample")
        .when(
            (F.col("seconds_in_wait") < 0) | (F.col("last_call_et") < 0),
            "negative_seconds",
        )
        .when(
            F.col("blocking_instance").isNull() != F.col("blocking_session").isNull(),
            "half_blocker",
        )
    )


class SessionLake:
    """Manages the `samples` and `quarantine` tables in one folder, both partitioned by `sample_date`."""

    def __init__(self, spark: SparkSession, folder: str):
        schema_ddl = f"{SCHEMAS['session_samples']}, sample_date date"
        self.folder = folder
        self.samples = AppendTable(
            spark, f"{folder}/samples", StructType.fromDDL(schema_ddl), "sample_date"
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            StructType.fromDDL(f"{schema_ddl}, reason string"),
            "sample_date",
        )

    def unstored(self, samples: DataFrame) -> DataFrame:
        """Return the deduplicated samples that are in neither table, with a quarantine `reason` if invalid.

        Deduplication and the anti join share the same partitioning, so samples are shuffled only once.
        Stored keys are read only for the dates present in the input.
        """
        new_samples = samples.dropDuplicates(list(SAMPLE_KEY))
        if self.samples.batches() or self.quarantine.batches():
            date_filter = F.col("sample_date").isin(
                collect_distinct_dates(samples.select(sample_date()), "sample_date")
            )
            new_samples = new_samples.join(
                self._stored().filter(date_filter), list(SAMPLE_KEY), "left_anti"
            )
        return new_samples.select(
            *samples.columns, sample_date(), _rejection_reason().alias("reason")
        )

    def load(self, samples: DataFrame) -> None:
        """Append the samples that are not stored yet, writing both tables in one pass."""
        tables = {"samples": self.samples, "quarantine": self.quarantine}
        routed = self.unstored(samples).withColumn(
            "table", F.nvl2("reason", F.lit("quarantine"), F.lit("samples"))
        )
        with files.staging_folder(samples.sparkSession, self.folder) as staging_dir:
            routed.write.parquet(staging_dir, partitionBy=["table", "sample_date"])
            for name, table in tables.items():
                if files.exists(samples.sparkSession, f"{staging_dir}/table={name}"):
                    table.adopt(f"{staging_dir}/table={name}")

    def catch_up(self, data_dir: str, files_per_step: int = FILES_PER_BATCH) -> None:
        """Load every session sample file in `data_dir` that has not been loaded."""
        Arrivals(self.samples.spark, data_dir, "session_samples", self.folder).load(
            self.load, files_per_step
        )

    def _stored(self) -> DataFrame:
        return self.samples.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )

    def contents(self) -> DataFrame:
        """Count stored samples, distinct databases and late-arriving samples by date and outcome."""
        return (
            self._stored()
            .groupBy(
                "sample_date", F.coalesce("reason", F.lit("loaded")).alias("outcome")
            )
            .agg(
                F.count("*").alias("samples"),
                F.count_distinct("db_id").alias("database_count"),
                F.count_if(
                    F.col("shipped_at") - F.col("sample_ts") > LATE_ARRIVAL_THRESHOLD
                ).alias("late_samples"),
            )
        )
