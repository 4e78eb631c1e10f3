"""Incremental loading by delivery. A delivery is the set of rows that arrived on one day."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.times import timestamp_lit
from fleetvitals.sources import files

log = logging.getLogger(__name__)


class Delivery(NamedTuple):
    """A delivery's fingerprint at scan time. Today's delivery may still grow, and is then treated as new."""

    day: date
    rows: int
    digest: int


class DeliveryTracker:
    """Tracks which deliveries in `rows` have been loaded, keeping its state in `table_dir`."""

    def __init__(
        self, rows: DataFrame, arrival_column: str, keys: Sequence[str], table_dir: str
    ):
        self._rows = rows
        self._arrival = F.col(arrival_column)
        self._keys = keys
        self._record = f"{table_dir}/_deliveries"

    def delivered(self) -> list[Delivery]:
        """Return the deliveries in the input, oldest first, at most one per calendar day."""
        daily_stats = self._rows.groupBy(self._arrival.cast("date")).agg(
            F.count("*"), F.sum(F.hash(*self._keys))
        )
        return sorted(Delivery(*row) for row in daily_stats.collect())

    def loaded(self) -> set[Delivery]:
        markers = (
            name.split("_")
            for name in files.list_folder(self._rows.sparkSession, self._record)
        )
        return {
            Delivery(date.fromisoformat(day), int(rows), int(digest))
            for day, rows, digest in markers
        }

    def pending(self) -> list[Delivery]:
        loaded = self.loaded()
        return [delivery for delivery in self.delivered() if delivery not in loaded]

    def load(
        self,
        deliveries: Sequence[Delivery],
        per_step: int,
        load_fn: Callable[[DataFrame], None],
    ) -> None:
        """Pass the deliveries to `load_fn` in batches of `per_step`, recording each batch on completion.

        Larger batches mean fewer scans of the input; smaller ones lose less work on failure. A batch
        interrupted before it is recorded is reprocessed, so `load_fn` must be idempotent.
        """
        for batch in batched(deliveries, per_step):
            days = [delivery.day for delivery in batch]
            start = datetime.combine(min(days), time.min)
            end = datetime.combine(max(days), time.max)
            # The range predicate can be pushed down to the scan; the `isin` on dates cannot.
            in_batch = self._arrival.between(
                timestamp_lit(start), timestamp_lit(end)
            ) & self._arrival.cast("date").isin(days)
            load_fn(self._rows.filter(in_batch))
            for delivery in batch:
                files.make_marker(
                    self._rows.sparkSession,
                    f"{self._record}/{'_'.join(map(str, delivery))}",
                )
            log.info("loaded the deliveries of %s to %s", min(days), max(days))
