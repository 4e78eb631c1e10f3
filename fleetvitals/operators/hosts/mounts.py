"""Parse `df -h` output into typed rows and derive disk usage alerts and forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import bytes_to_mb
from fleetvitals.functions.text import fields, lines, size_in_bytes
from fleetvitals.functions.times import format_time
from fleetvitals.operators.common.trends import forecast_growth

LISTING_COMMAND = "df -h"
LISTING_KEY = ("host_name", "captured_at")
ALERT_PERCENT = 80
# Alert template. Arguments: mount point, usage percentage, host and capture time.
ALERT_MESSAGE = 'Mount point :"%s is (%d%%) utilized" on %s as on %s'

# Matches four fields, a percentage and a mount point. Headers, error messages and wrapped lines do not match.
_FILE_SYSTEM_LINE_PATTERN = r"^[ \t]*+(?:[^ \t]++[ \t]++){4}[0-9]{1,3}%[ \t]++[^ \t]"


def get_mount_listings(host_outputs: DataFrame) -> DataFrame:
    return host_outputs.filter(F.col("command") == LISTING_COMMAND).select(
        *LISTING_KEY, "output_text"
    )


def is_watched(line: Column) -> Column:
    """Return whether the line describes a monitored file system, which excludes tmpfs and CD-ROM mounts."""
    is_excluded = (
        line.startswith("Filesystem") | line.contains("tmpfs") | line.contains("cdrom")
    )
    return ~is_excluded & line.rlike(_FILE_SYSTEM_LINE_PATTERN)


def split_mount_line(line: Column) -> Column:
    """Split a file system line into its six fields. The mount point may contain spaces."""
    return fields(line, 6)


def parse_mount_usage(line_fields: Column) -> list[Column]:
    """Extract `use_pct` and `mounted_on` from the fields of a line."""
    use_pct = F.substring_index(F.get(line_fields, 4), "%", 1).try_cast("int")
    return [use_pct.alias("use_pct"), F.get(line_fields, 5).alias("mounted_on")]


def _parse_file_systems(host_outputs: DataFrame, line_filter: Column) -> DataFrame:
    """Parse the lines that satisfy `line_filter`, a predicate on the `line` column."""
    line_fields = F.col("columns")
    return (
        get_mount_listings(host_outputs)
        .distinct()
        .withColumn("line", F.explode(lines(F.col("output_text"))))
        .filter(line_filter)
        .withColumn("columns", split_mount_line(F.col("line")))
        .select(
            *LISTING_KEY,
            F.get(line_fields, 0).alias("filesystem"),
            size_in_bytes(F.get(line_fields, 1)).alias("size_bytes"),
            size_in_bytes(F.get(line_fields, 2)).alias("used_bytes"),
            size_in_bytes(F.get(line_fields, 3)).alias("avail_bytes"),
            *parse_mount_usage(line_fields),
        )
    )


def mount_point_usage(host_outputs: DataFrame) -> DataFrame:
    """Return one row per listing and file system, with sizes in bytes."""
    return _parse_file_systems(
        host_outputs, F.col("line").rlike(_FILE_SYSTEM_LINE_PATTERN)
    )


def mount_point_alerts(
    host_outputs: DataFrame, threshold: int = ALERT_PERCENT
) -> DataFrame:
    """Return an alert for each monitored file system that is at least `threshold` percent full in a listing."""
    breaches = _parse_file_systems(host_outputs, is_watched(F.col("line"))).filter(
        F.col("use_pct") >= threshold
    )
    capture_time = format_time(F.col("captured_at"), "yyyy-MM-dd HH:mm:ss")
    message = F.format_string(
        ALERT_MESSAGE, "mounted_on", "use_pct", "host_name", capture_time
    )
    return breaches.select(
        *LISTING_KEY, "filesystem", "mounted_on", "use_pct", message.alias("message")
    )


def forecast_mount_usage(host_outputs: DataFrame) -> DataFrame:
    """Forecast daily growth and days until full per monitored file system, to give warning before an alert fires."""
    monitored = _parse_file_systems(host_outputs, is_watched(F.col("line")))
    # Space reserved for the superuser is neither used nor available, so usable capacity is less than the total size.
    readings = monitored.groupBy(*LISTING_KEY, "mounted_on").agg(
        F.max(bytes_to_mb(F.col("used_bytes"))).alias("used_mb"),
        F.max(bytes_to_mb(F.col("used_bytes") + F.col("avail_bytes"))).alias("max_mb"),
    )
    return forecast_growth(
        readings.filter(F.col("max_mb").isNotNull()),
        ["host_name", "mounted_on"],
        "captured_at",
    )
