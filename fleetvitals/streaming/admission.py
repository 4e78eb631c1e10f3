"""Route streaming rows either to the input of finalized results or to a corrections table.

The clock is the maximum event time of all on-time rows, and results older than the clock minus the delay
are final. A watermark would silently drop an on-time row that arrives behind that cutoff, for example when
its file is delayed. This router therefore runs upstream of the watermark and admits only rows it will not drop.

Each batch's admitted rows are committed by a single rename, to a directory named after the batch ID and the
updated clock. These names are the only state needed to resume. The directories are re-read only for rows behind
the cutoff ("overtaken"), to distinguish duplicates of admitted rows from rows missing from the results.
"""

import logging
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetvitals.functions.times import from_micros, to_micros
from fleetvitals.sources import files
from fleetvitals.streaming.runtime import DeduplicatedTable, StreamJob

log = logging.getLogger(__name__)

TIMELY, WANTED = "timely", "wanted"


class AdmissionRouter:
    """Puts each wanted row of a stream either into `<folder>/admitted` or, once, into `<folder>/corrections/table`.

    Besides its `keys` and `time`, a row tells whether it is `timely` and whether it is `wanted`. Rows
    that are not wanted only move the clock, and those of which it is unknown whether they are timely do nothing.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        time: str,
        delay: timedelta,
        folder: str,
    ):
        self._rows = rows
        self._keys = list(keys)
        self._time = time
        self._spark = rows.sparkSession
        self._folder = folder
        self._path = f"{folder}/admitted"
        self._delay = delay // timedelta(microseconds=1)
        self._schema = rows.drop(TIMELY, WANTED).schema
        self._corrections = DeduplicatedTable(
            self._spark, f"{folder}/corrections", self._schema, keys, time
        )
        files.make_folder(self._spark, self._path)

    def job(self) -> StreamJob:
        """Build the streaming job that routes the rows. Its result is the corrections table."""
        writer = self._rows.writeStream.foreachBatch(self._sort)
        return StreamJob(
            self._spark, self._corrections.folder, writer, self._corrections.read
        )

    def admitted(self) -> DataFrame:
        """Stream the admitted rows. Each batch adds a heartbeat row that is not `wanted` and carries only the clock."""
        reader = self._spark.readStream.schema(self._rows.drop(TIMELY).schema)
        return reader.option("recursiveFileLookup", True).parquet(self._path)

    def _clocks(self) -> dict[int, int]:
        """Return the clock in microseconds after each batch that had an on-time row, keyed and ordered by batch ID."""
        return dict(
            sorted(
                tuple(map(int, name.split("_")))
                for name in files.list_folder(self._spark, self._path)
            )
        )

    def _batch_path(self, batch_id: int, clock: int) -> str:
        return f"{self._path}/{batch_id:012d}_{clock}"

    def _read(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _never_admitted(
        self, rows: DataFrame, clocks: dict[int, int], earliest: int, latest: int
    ) -> DataFrame:
        """Anti-join `rows`, which span `earliest` to `latest`, against the admitted batches that could contain them."""
        paths = []
        for batch_id, clock in clocks.items():
            if clock >= earliest:
                paths.append(self._batch_path(batch_id, clock))
            if clock - self._delay > latest:
                break
        in_range = F.col(self._time).between(
            *(from_micros(F.lit(bound).cast("bigint")) for bound in (earliest, latest))
        )
        return rows.join(self._read(*paths).filter(in_range), self._keys, "left_anti")

    def _sort(self, batch_df: DataFrame, batch_id: int) -> None:
        clocks = self._clocks()
        if max(clocks, default=batch_id) > batch_id:
            raise RuntimeError(
                f"{self._path} is ahead of the stream's saved progress; start again in a new folder"
            )
        if batch_id in clocks:
            return
        prev_clock = max(clocks.values(), default=None)
        event_micros = to_micros(F.col(self._time))
        observation = Observation()
        is_behind_cutoff = F.col(TIMELY) & (
            event_micros < F.lit(prev_clock).cast("bigint") - self._delay
        )
        route = (
            F.when(is_behind_cutoff, "overtaken")
            .when(F.col(TIMELY), "admitted")
            .when(~F.col(TIMELY), "late")
        )
        delayed_micros = F.when(is_behind_cutoff & F.col(WANTED), event_micros)
        delayed_bounds = F.min(delayed_micros).alias("earliest"), F.max(
            delayed_micros
        ).alias("latest")
        observed_df = batch_df.observe(
            observation,
            F.max(F.when(F.col(TIMELY), event_micros)).alias("clock"),
            *delayed_bounds,
        )
        routed_df = observed_df.withColumn("fate", route).filter(
            F.col(WANTED) & F.col("fate").isNotNull()
        )
        with files.staging_folder(self._spark, self._folder) as staging_dir:
            routed_df.drop(TIMELY).write.partitionBy("fate").parquet(staging_dir)
            clock, earliest, latest = (
                observation.get[name] for name in ("clock", "earliest", "latest")
            )
            late_path = f"{staging_dir}/fate=late"
            admitted_path = f"{staging_dir}/fate=admitted"
            correction_dfs = (
                [self._read(late_path)] if files.exists(self._spark, late_path) else []
            )
            if earliest is not None:
                log.warning(
                    "batch %d of %s has timely rows that came out of order",
                    batch_id,
                    self._folder,
                )
                delayed_df = self._read(f"{staging_dir}/fate=overtaken")
                correction_dfs.append(
                    self._never_admitted(delayed_df, clocks, earliest, latest)
                )
            # Adding corrections is idempotent, so do it before the rename that commits the batch.
            if correction_dfs:
                self._corrections.add(reduce(DataFrame.unionByName, correction_dfs))
            if clock is not None:
                clock = max([clock, *clocks.values()])
                heartbeat_columns = from_micros(F.lit(clock).cast("bigint")).alias(
                    self._time
                ), F.lit(False).alias(WANTED)
                self._spark.range(1, numPartitions=1).select(
                    *heartbeat_columns
                ).write.mode("append").parquet(admitted_path)
                files.publish(
                    self._spark, admitted_path, self._batch_path(batch_id, clock)
                )
