"""Read and write pipe-delimited text with a header, quoted so that every value round-trips."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable (one task reads each file), so limit their size.
RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "sep": "|",
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_delimited(rows: DataFrame, path: str) -> None:
    rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def format_header_line(rows: DataFrame) -> str:
    return _CSV_OPTIONS["sep"].join(rows.columns) + _CSV_OPTIONS["lineSep"]


def format_record_line() -> Column:
    """Serialize all columns of a row as one delimited record."""
    options = {
        name: str(value) for name, value in _CSV_OPTIONS.items() if name != "header"
    }
    return F.concat(F.to_csv(F.struct("*"), options), F.lit(_CSV_OPTIONS["lineSep"]))


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read delimited files, failing on any malformed record."""
    # An unquoted empty field is null regardless of `nullValue`, but the default would also turn a quoted empty string into null.
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=uuid4().hex)
    return reader.csv(path, multiLine=True, mode="FAILFAST")
