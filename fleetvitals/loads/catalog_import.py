"""Flatten nested JSON exports of catalog polls into one table per view."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from fleetvitals.concurrency import run_concurrently
from fleetvitals.scratch import checkpoint_dataframe, spilled
from fleetvitals.sources.schemas import CATALOG_POLL_KEY, SCHEMAS
from fleetvitals.sources.tables import AppendTable


def _get_entry_fields(view: StructField) -> list[StructField]:
    """Return the fields of an array column's elements. Non-struct elements map to a single `value` field."""
    element_type = view.dataType.elementType
    return (
        element_type.fields
        if isinstance(element_type, StructType)
        else [StructField("value", element_type)]
    )


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse each JSON `line` into a `poll` struct. Invalid records keep the raw `line`, with the error in `problem`."""
    schema = f"{SCHEMAS['database_polls']}, unparsed string"
    parsed = lines.filter(F.trim("line") != "").withColumn(
        "poll", F.from_json("line", schema, {"columnNameOfCorruptRecord": "unparsed"})
    )
    error = F.when(F.col("poll.unparsed").isNotNull(), "malformed")
    for key in CATALOG_POLL_KEY:
        error = error.when(F.col("poll")[key].isNull(), f"no {key}")
    return parsed.select(
        "poll",
        error.alias("problem"),
        F.when(error.isNotNull(), F.col("line")).alias("line"),
    )


class CatalogImporter:
    """Imports polls into one folder: a table per array column, `polls` for the other columns, and `quarantine`.

    `polls.collected_views` lists the non-null arrays, since the flat tables cannot distinguish null from empty.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, fields: list[StructField]) -> AppendTable:
            return AppendTable(spark, f"{folder}/{name}", StructType(fields))

        poll_schema = StructType.fromDDL(SCHEMAS["database_polls"])
        key_fields = [poll_schema[name] for name in CATALOG_POLL_KEY]
        self.spark = spark
        self.views = {
            view.name: make_table(view.name, [*key_fields, *_get_entry_fields(view)])
            for view in poll_schema
            if isinstance(view.dataType, ArrayType)
        }
        non_array_fields = [
            field for field in poll_schema if field.name not in self.views
        ]
        self.polls = make_table(
            "polls",
            [
                *non_array_fields,
                StructField("collected_views", ArrayType(StringType())),
            ],
        )
        self.quarantine = make_table(
            "quarantine",
            [StructField(name, StringType()) for name in ("line", "problem")],
        )

    def load(self, export_dir: str) -> None:
        """Load the polls under `export_dir` that are not stored yet. The JSON is parsed only once."""
        parsed = checkpoint_dataframe(
            parse_export(self.spark.read.schema("line string").text(export_dir))
        )
        valid_polls = (
            parsed.filter(F.col("problem").isNull())
            .select("poll.*")
            .dropDuplicates(list(CATALOG_POLL_KEY))
        )
        # Materialize in a columnar format so that each view reads only its own array column.
        new_polls = spilled(
            valid_polls.join(self.polls.read(), list(CATALOG_POLL_KEY), "left_anti")
        )
        invalid_lines = (
            parsed.filter(F.col("problem").isNotNull())
            .select("line", "problem")
            .distinct()
        )
        self.quarantine.append_missing(invalid_lines, ["line"])
        if new_polls.isEmpty():
            return
        run_concurrently(
            self.spark,
            (partial(self._split_off, new_polls, name) for name in self.views),
        )
        # Write `polls` last, so that polls from an interrupted run are reloaded by the next one.
        collected_views = F.array_compact(
            F.array(*(F.when(F.col(name).isNotNull(), name) for name in self.views))
        )
        self.polls.append(new_polls.withColumn("collected_views", collected_views))

    def contents(self) -> DataFrame:
        """Return the row count for each stored poll and view, and whether the view was collected."""
        records = reduce(
            DataFrame.unionByName,
            (
                table.read().select(*CATALOG_POLL_KEY, F.lit(name).alias("view_name"))
                for name, table in self.views.items()
            ),
        )
        join_keys = [*CATALOG_POLL_KEY, "view_name"]
        poll_views = self.polls.read().withColumn(
            "view_name", F.explode(F.lit(list(self.views)))
        )
        return poll_views.join(
            records.groupBy(*join_keys).count(), join_keys, "left"
        ).select(
            *join_keys,
            F.coalesce("count", F.lit(0)).alias("row_count"),
            F.array_contains("collected_views", F.col("view_name")).alias(
                "was_collected"
            ),
        )

    def _split_off(self, polls: DataFrame, view: str) -> None:
        is_struct_array = isinstance(
            polls.schema[view].dataType.elementType, StructType
        )
        exploded = F.inline(view) if is_struct_array else F.explode(view).alias("value")
        self.views[view].append_missing(
            polls.select(*CATALOG_POLL_KEY, exploded), CATALOG_POLL_KEY
        )
