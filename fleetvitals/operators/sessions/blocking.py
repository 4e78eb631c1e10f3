"""Blocking analysis. Each poll forms a wait-for graph in which a session has at most one blocker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.operators.common.graphs import find_cycle_members, resolve_chain_ends
from fleetvitals.operators.common.joins import fetch_join
from fleetvitals.operators.sessions.activity import (
    blocker_instance,
    deduplicate_samples,
    is_blocked,
)
from fleetvitals.operators.sessions.resources import INSTANCE_POLL, view_rows
from fleetvitals.sources.schemas import POLL_KEY, SAMPLE_KEY, SESSION_KEY


def _build_wait_edges(samples: DataFrame) -> DataFrame:
    waits = deduplicate_samples(
        samples.filter(is_blocked()), "blocking_instance", "blocking_session"
    )
    return waits.select(
        *POLL_KEY,
        F.struct("inst_id", "sid").alias("node"),
        F.struct(
            blocker_instance().alias("inst_id"), F.col("blocking_session").alias("sid")
        ).alias("target"),
    )


def compute_blocker_impact(samples: DataFrame, resources: DataFrame) -> DataFrame:
    """Summarize each direct blocker's waiter count, longest wait, idle polls and uncommitted undo records."""
    waits = deduplicate_samples(
        samples.filter(is_blocked()),
        "serial_no",
        "blocking_instance",
        "blocking_session",
        "seconds_in_wait",
    ).select(
        *POLL_KEY,
        F.struct("inst_id", "sid", "serial_no").alias("waiter"),
        "seconds_in_wait",
        blocker_instance().alias("inst_id"),
        F.col("blocking_session").alias("sid"),
    )
    blockers = samples.select(
        *SAMPLE_KEY, "serial_no", "saddr", (F.col("status") == "INACTIVE").alias("idle")
    )
    waits_with_blockers = fetch_join(waits, blockers, SAMPLE_KEY, ["waiter"])
    waiter_stats = waits_with_blockers.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("waiter_samples"),
        F.count_distinct("waiter").alias("waiter_sessions"),
        F.max("seconds_in_wait").alias("max_wait_s"),
    )
    undo_usage = (
        view_rows(resources, "transaction")
        .groupBy(*INSTANCE_POLL, F.col("addr").alias("saddr"))
        .agg(F.max("used_urec").alias("used_urec"))
    )
    poll_stats = (
        waits_with_blockers.select(*blockers.columns)
        .distinct()
        .join(undo_usage, [*INSTANCE_POLL, "saddr"], "left")
        .groupBy(*SESSION_KEY)
        .agg(
            F.count("*").alias("polls"),
            F.min("sample_ts").alias("first_seen"),
            F.max("sample_ts").alias("last_seen"),
            F.count_if("idle").alias("idle_polls"),
            F.max("used_urec").alias("max_undo_records"),
        )
    )
    return poll_stats.join(waiter_stats, list(SESSION_KEY)).select(
        *SESSION_KEY,
        "polls",
        "first_seen",
        "last_seen",
        "idle_polls",
        "waiter_samples",
        "waiter_sessions",
        "max_wait_s",
        "max_undo_records",
    )


def find_root_blockers(samples: DataFrame) -> DataFrame:
    """Find the root blocker of each waiting session by traversing its blocking chain across instances.

    `outcome` is 'root' if the root blocker appears in the poll, 'unseen' if it does not, and 'cycle' if the
    chain leads into a cycle.
    """
    chains = resolve_chain_ends(_build_wait_edges(samples), POLL_KEY).select(
        *POLL_KEY, "node", "end.inst_id", "end.sid", "steps"
    )
    chains_with_roots = fetch_join(
        chains,
        samples.select(*SAMPLE_KEY, "username", "status"),
        SAMPLE_KEY,
        ["node"],
        "left",
    )
    return chains_with_roots.select(
        *POLL_KEY,
        "node.inst_id",
        "node.sid",
        F.when(F.col("steps").isNull(), "cycle")
        .when(F.col("status").isNull(), "unseen")
        .otherwise("root")
        .alias("outcome"),
        F.col("inst_id").alias("root_inst_id"),
        F.col("sid").alias("root_sid"),
        F.col("steps").cast("int").alias("depth"),
        F.col("username").alias("root_username"),
        F.col("status").alias("root_status"),
    )


def find_deadlock_cycles(samples: DataFrame) -> DataFrame:
    """Return each deadlock cycle, keyed by its smallest member, with the number of other sessions it blocks."""
    member = F.struct(
        "position", F.concat_ws(":", "node.inst_id", "node.sid").alias("name")
    )
    return (
        find_cycle_members(_build_wait_edges(samples), POLL_KEY)
        .groupBy(*POLL_KEY, "leader.inst_id", "leader.sid")
        .agg(
            F.count("*").cast("int").alias("cycle_length"),
            F.array_join(F.sort_array(F.collect_list(member))["name"], ">").alias(
                "cycle_path"
            ),
            F.sum(F.col("arrivals") - 1).alias("stuck_behind"),
        )
    )
