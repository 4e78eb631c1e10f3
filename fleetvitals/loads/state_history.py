"""SCD Type 2 history of each database's role, open mode, log mode and flashback setting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetvitals.loads.deliveries import DeliveryTracker
from fleetvitals.operators.catalog.databases import STATE_COLUMNS, build_state_periods
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.sources.schemas import CATALOG_POLL_KEY
from fleetvitals.sources.tables import AppendTable, KeyedTable

_STATE_SCHEMA = ", ".join(f"{name} string" for name in STATE_COLUMNS)
_OBSERVATION_SCHEMA = f"db_id bigint, polled_at timestamp_ntz, {_STATE_SCHEMA}"
_PERIOD_SCHEMA = f"db_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, version int, {_STATE_SCHEMA}, polls bigint"


class StateHistory:
    """Manages the `periods` table and the `observations` table, which holds the state at each poll.

    A late-arriving poll can split a period in two, and the new boundaries depend on the adjacent polls.
    All observations are therefore retained, and each load recomputes the periods of the affected databases.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.observations = AppendTable(
            spark, f"{folder}/observations", StructType.fromDDL(_OBSERVATION_SCHEMA)
        )
        # Adding polls never reduces the number of periods, so an upsert leaves no stale versions behind.
        self.periods = KeyedTable(
            spark,
            f"{folder}/periods",
            StructType.fromDDL(_PERIOD_SCHEMA),
            ["db_id", "version"],
        )

    def load(self, database_polls: DataFrame) -> None:
        """Merge polls into the history, including late-arriving ones."""
        self.observations.append_missing(
            database_polls.select(*CATALOG_POLL_KEY, *STATE_COLUMNS).distinct(),
            CATALOG_POLL_KEY,
        )
        affected_db_ids = database_polls.select("db_id").distinct()
        observations = lookup_join(
            self.observations.read(),
            affected_db_ids,
            ["db_id"],
            ["polled_at"],
            "left_semi",
        )
        self.periods.upsert(build_state_periods(observations))

    def catch_up(self, database_polls: DataFrame, days_per_step: int = 7) -> None:
        """Load every day that has new polls."""
        tracker = DeliveryTracker(
            database_polls, "polled_at", CATALOG_POLL_KEY, self.folder
        )
        tracker.load(tracker.pending(), days_per_step, self.load)
