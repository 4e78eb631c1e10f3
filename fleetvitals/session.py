"""Build Spark sessions tuned for these jobs. The settings never affect results."""

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow a runtime Bloom filter from a join side that is too large to broadcast. Spark caps the filter's size.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(
    name: str = "fleetvitals", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` take top precedence, and the cluster config overrides `SQL_DEFAULTS`."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_isolated_session(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a session on the same cluster with the caller's runtime config plus `settings`, leaving `spark` unchanged."""
    session = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in (inherited_conf | settings).items():
        session.conf.set(key, value)
    return session
