"""Parse spool files (saved query output) into a typed table.

A spool file contains pages of space-padded, '|'-delimited fields. Each page starts with a blank line,
a header and a separator line. Fields are not quoted, so only the last one can contain a '|'.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.functions.times import parse_printed_time
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.scratch import checkpoint_dataframe
from fleetvitals.sources.tables import AppendTable

# Matches a blank line, a separator line, or the row count footer.
_NON_DATA_LINE_PATTERN = r"^[\s|-]*\z|^(?:no rows|[0-9]+ rows?) selected\.? *\z"


class SpoolField(NamedTuple):
    """A spool file column. `read` parses its text into a value or null; the default is a cast to `type`."""

    name: str
    type: str = "string"
    required: bool = False
    read: Callable[[Column], Column] | None = None


def printed_minute(text: Column) -> Column:
    """Parse a timestamp formatted like 09-MAR-2025 14:05."""
    return parse_printed_time(text, "HH:mm")


def printed_seconds(text: Column) -> Column:
    """The seconds in a duration printed like +000 01:02:03."""
    return text.try_cast("interval day to second").cast("bigint")


JOB_RUN_FIELDS = (
    SpoolField("db_id", "bigint", required=True),
    SpoolField("con_name"),
    SpoolField("log_id", "bigint", required=True),
    SpoolField("job_name"),
    SpoolField("status"),
    SpoolField("log_minute", "timestamp_ntz", required=True, read=printed_minute),
    SpoolField("run_s", "bigint", read=printed_seconds),
    SpoolField("error_no", "int"),
    SpoolField("additional_info"),
)


def parse_spool(lines: DataFrame, fields: Sequence[SpoolField]) -> DataFrame:
    """Parse each data `line` into typed columns, with any parse error in `problem`. Non-data lines are dropped."""
    split_lines = lines.withColumn("cells", F.split("line", r"\|", len(fields)))
    raw_values = [
        F.nullif(F.trim(F.get("cells", index)), F.lit(""))
        for index in range(len(fields))
    ]
    is_header = F.lower(raw_values[0]).eqNullSafe(fields[0].name)
    parsed_columns = {
        field.name: field.read(text) if field.read else text.try_cast(field.type)
        for field, text in zip(fields, raw_values, strict=True)
    }
    error = F.when(F.size("cells") < len(fields), "too few fields")
    for field, text in zip(fields, raw_values, strict=True):
        is_invalid = F.col(field.name).isNull() & (text.isNotNull() | field.required)
        error = error.when(is_invalid, f"unreadable {field.name}")
    data_lines = split_lines.filter(
        ~F.col("line").rlike(_NON_DATA_LINE_PATTERN) & ~is_header
    )
    return (
        data_lines.withColumns(parsed_columns)
        .withColumn("problem", error)
        .drop("cells")
    )


class SpoolImporter:
    """Imports one spool layout into the `rows` and `quarantine` tables. Both record each line's `source_file`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Sequence[SpoolField] = JOB_RUN_FIELDS,
    ):
        schema_ddl = ", ".join(f"{field.name} {field.type}" for field in fields)
        self.spark = spark
        self.screen = fields
        self.rows = AppendTable(
            spark,
            f"{folder}/rows",
            StructType.fromDDL(f"{schema_ddl}, source_file string"),
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            StructType.fromDDL("line string, problem string, source_file string"),
        )

    def load(self, spool_dir: str) -> None:
        """Import the files under `spool_dir` that have not been imported. Identical lines are not deduplicated."""
        text = self.spark.read.schema("line string").text(spool_dir)
        lines = text.select("line", F.col("_metadata.file_path").alias("source_file"))
        # `rows` is written last, so any file that appears in it has been fully imported.
        parsed = checkpoint_dataframe(
            parse_spool(self._from_new_files(lines, self.rows), self.screen)
        )
        is_invalid = F.col("problem").isNotNull()
        self.quarantine.append(
            self._from_new_files(parsed.filter(is_invalid), self.quarantine)
        )
        self.rows.append(parsed.filter(~is_invalid))

    def contents(self) -> DataFrame:
        return self.rows.read().drop("source_file")

    @staticmethod
    def _from_new_files(lines: DataFrame, table: AppendTable) -> DataFrame:
        imported_files = table.read().select("source_file").distinct()
        return lookup_join(
            lines, imported_files, ["source_file"], ["line"], "left_anti"
        )
