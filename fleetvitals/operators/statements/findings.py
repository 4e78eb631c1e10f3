"""Parse findings from stored advisor reports and summarize the recurring ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import lines
from fleetvitals.operators.common.joins import fetch_join
from fleetvitals.scratch import spilled
from fleetvitals.sources.schemas import HISTORY

# Columns that uniquely identify a mention (one occurrence of a finding in a report).
MENTION_KEY = (*HISTORY, "snap_id", "report_id", "line_no")

_HEADING_PATTERN = r"^Finding [0-9]{1,9} \(([0-9]{1,9})% of activity\)\z"
_ADVICE_PREFIX = "Advice: "
_SQL_ID_PATTERN = r"[Ss]tatement ([A-Za-z0-9]{13})(?![A-Za-z0-9])"


def mentions(snapshots: DataFrame) -> DataFrame:
    """Return one row per finding in each distinct report, with its share of activity (`pct`) and `advice`.

    Reports are parsed before the shuffle and deduplicated by hash, so the full report text is never shuffled.
    """

    def parse_mention(line: Column, index: Column) -> Column:
        advice_line = F.get("lines", index + 2)
        return F.struct(
            (index + 1).alias("line_no"),
            F.regexp_extract(line, _HEADING_PATTERN, 1).try_cast("int").alias("pct"),
            F.get("lines", index + 1).alias("finding"),
            F.when(
                advice_line.startswith(_ADVICE_PREFIX),
                F.substr(advice_line, F.lit(len(_ADVICE_PREFIX) + 1)),
            ).alias("advice"),
        )

    reports = snapshots.select(
        *HISTORY, "snap_id", F.explode("advisor_tasks").alias("task")
    ).select(
        *HISTORY,
        "snap_id",
        "task.task_name",
        F.sha2(F.to_json("task"), 256).alias("report_id"),
        F.transform(lines(F.col("task.report")), lambda line: F.trim(line)).alias(
            "lines"
        ),
    )
    parsed = reports.select("*", F.inline(F.transform("lines", parse_mention))).drop(
        "lines"
    )
    return parsed.filter(F.col("pct").isNotNull() & (F.col("finding") != "")).distinct()


def summarize_recurring_findings(mentions_df: DataFrame) -> DataFrame:
    """Aggregate frequency and activity share per history and finding, with a fleet-wide count of affected databases."""
    per_history = spilled(
        mentions_df.groupBy(*HISTORY, "finding").agg(
            F.nullif(F.regexp_extract("finding", _SQL_ID_PATTERN, 1), F.lit("")).alias(
                "sql_id"
            ),
            F.min("advice").alias("advice"),
            F.count("*").alias("mentions"),
            F.count_distinct("snap_id").alias("snapshots"),
            F.min("snap_id").alias("first_snap"),
            F.max("snap_id").alias("last_snap"),
            F.avg("pct").alias("avg_pct"),
            F.max("pct").alias("max_pct"),
        )
    )
    database_counts = per_history.groupBy("finding").agg(
        F.count_distinct("db_id").alias("fleet_databases")
    )
    return fetch_join(per_history, database_counts, ["finding"], HISTORY).select(
        *per_history.columns, "fleet_databases"
    )
