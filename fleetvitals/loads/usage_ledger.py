"""Daily usage per container, updated incrementally regardless of how telemetry is split across runs."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.concurrency import run_concurrently
from fleetvitals.loads.arrivals import Arrivals
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.operators.health import usage
from fleetvitals.scratch import spill_with_metrics
from fleetvitals.sources import files
from fleetvitals.sources.schemas import SNAPSHOT_KEY
from fleetvitals.sources.tables import AppendTable, DailyTable, collect_distinct_dates
from fleetvitals.sources.telemetry import read_table

_AGGREGATED_MARKER = "_SUMMED"


class _FactTable(AppendTable):
    """Deduplicated facts of one telemetry table, partitioned by date if possible. A marker flags aggregated batches."""

    def __init__(self, spark: SparkSession, folder: str, data_dir: str, name: str):
        self.source = usage.SOURCE_TABLES[name]
        schema = usage.extract_facts(
            self.source, read_table(spark, data_dir, self.source)
        ).schema
        partition_column = next(
            (column for column in schema.names if column.endswith("_date")), None
        )
        super().__init__(spark, f"{folder}/facts/{name}", schema, partition_column)
        self.arrivals = Arrivals(spark, data_dir, self.source, self.path)

    def add(self, rows: DataFrame) -> None:
        facts = usage.extract_facts(self.source, rows)
        stored = self.read()
        if self.day_column and self.batches():
            facts, metrics = spill_with_metrics(
                facts, days=F.collect_set(F.col(self.day_column).cast("string"))
            )
            stored = stored.filter(F.col(self.day_column).isin(list(metrics["days"])))
        self.append(facts.subtract(stored))

    def unsummed(self) -> list[str]:
        """Return the folders of the batches appended since the last aggregation marker, newest first."""
        folders = []
        for folder in map(self._folder, reversed(self.batches())):
            if files.exists(self.spark, f"{folder}/{_AGGREGATED_MARKER}"):
                break
            folders.append(folder)
        return folders

    def news(self) -> DataFrame:
        return self._scan(self.unsummed())

    def mark_summed(self) -> None:
        for folder in self.unsummed()[:1]:
            files.make_marker(self.spark, f"{folder}/{_AGGREGATED_MARKER}")


def _build_range_filter(rows: DataFrame, *columns: str) -> Column:
    """Build a predicate limiting each column to its min/max range in `rows`, so that a scan can skip files."""
    ranges = rows.agg(
        *(F.array(F.min(column), F.max(column)) for column in columns)
    ).first()
    conditions = (
        F.col(column).between(*bounds)
        for column, bounds in zip(columns, ranges, strict=True)
    )
    return reduce(lambda acc, condition: acc & condition, conditions)


def _get_affected_dates(
    new_facts: usage.UsageFacts, snapshots: DataFrame
) -> list[date]:
    """Return the dates affected by new facts.

    A statement affects its snapshot's date, and a new container affects every snapshot date of its database.
    """
    statement_snapshots = snapshots.join(
        new_facts.statements.select(*SNAPSHOT_KEY).distinct(),
        list(SNAPSHOT_KEY),
        "left_semi",
    )
    affected_db_ids = new_facts.containers.select("db_id").distinct()
    container_snapshots = lookup_join(
        snapshots, affected_db_ids, ["db_id"], ["snap_id"], "left_semi"
    )
    dated_dfs = (
        df
        for df in (*new_facts, statement_snapshots, container_snapshots)
        if "usage_date" in df.columns
    )
    return collect_distinct_dates(
        reduce(DataFrame.union, (df.select("usage_date") for df in dated_dfs)),
        "usage_date",
    )


def update_usage(
    spark: SparkSession, data_dir: str, folder: str, since: date | None = None
) -> DataFrame:
    """Update the `usage` table in `folder` from the unprocessed files in `data_dir`, and return it.

    The columns needed to compute usage are stored deduplicated under `facts`, so files may contain only
    late-arriving rows or a full replay. Only the days affected by new facts are re-aggregated and
    overwritten. Days before `since` are left unchanged until a run without that limit.
    """

    def load_fact_table(name: str) -> _FactTable:
        fact_table = _FactTable(spark, folder, data_dir, name)
        fact_table.arrivals.load(fact_table.add)
        return fact_table

    fact_tables = run_concurrently(
        spark, (partial(load_fact_table, name) for name in usage.UsageFacts._fields)
    )
    stored = usage.UsageFacts(*(table.read() for table in fact_tables))
    affected_dates = _get_affected_dates(
        usage.UsageFacts(*(table.news() for table in fact_tables)), stored.snapshots
    )
    refresh_dates = [day for day in affected_dates if since is None or day >= since]
    usage_table = DailyTable(
        spark,
        f"{folder}/usage",
        usage.compute_container_daily_usage(stored).schema,
        "usage_date",
    )
    if refresh_dates:
        date_filter = F.col("usage_date").isin(refresh_dates)
        facts = usage.UsageFacts(
            *(
                df.filter(date_filter) if "usage_date" in df.columns else df
                for df in stored
            )
        )
        facts = facts._replace(
            statements=facts.statements.filter(
                _build_range_filter(facts.snapshots, "db_id", "snap_id")
            )
        )
        usage_table.replace_days(
            usage.compute_container_daily_usage(facts), refresh_dates
        )
    if refresh_dates == affected_dates:
        for table in fact_tables:
            table.mark_summed()
    return usage_table.read()
