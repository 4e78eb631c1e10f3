"""Parse host memory and swap usage from raw command output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import percent
from fleetvitals.functions.text import (
    SIZE_SUFFIXES,
    fields,
    first_line_matching,
    size_in_bytes,
)
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.operators.hosts.inventory import HOST_COMMANDS

# Maps each memory type to the prefix of its output line.
_LINE_PREFIXES = {"mem": "Mem:", "swap": "Swap:"}
_MEMORY_FIELDS = ("total", "used", "free")


def _bytes(size: Column) -> Column:
    """Parse a size into bytes, also accepting forms such as 512B (for 512) and 7.1Gi (for 7.1G)."""
    return size_in_bytes(
        F.regexp_replace(size, rf"((?<=[0-9])B|(?<=[{SIZE_SUFFIXES}])i)\z", "")
    )


def parse_memory_usage(host_outputs: DataFrame) -> DataFrame:
    """Parse total, used and free memory and swap from each listing, and flag the latest listing per host."""
    listings = host_outputs.filter(
        (F.col("command") == HOST_COMMANDS["memory"]) & F.col("output_text").isNotNull()
    )
    line_fields = {
        kind: fields(first_line_matching(F.col("output_text"), f"^{prefix}"))
        for kind, prefix in _LINE_PREFIXES.items()
    }
    columns = []
    for kind in _LINE_PREFIXES:
        sizes = {
            name: _bytes(F.get(kind, index))
            for index, name in enumerate(_MEMORY_FIELDS, 1)
        }
        columns += [size.alias(f"{kind}_{name}_bytes") for name, size in sizes.items()]
        columns.append(percent(sizes["used"], sizes["total"]).alias(f"{kind}_used_pct"))
    readings = (
        listings.withColumns(line_fields)
        .select("host_name", "captured_at", *columns)
        .distinct()
    )
    latest_captures = listings.groupBy("host_name").agg(
        F.max("captured_at").alias("latest")
    )
    is_latest = (F.col("captured_at") == F.col("latest")).alias("is_latest")
    return lookup_join(
        readings, latest_captures, ["host_name"], ["captured_at"]
    ).select(*readings.columns, is_latest)
