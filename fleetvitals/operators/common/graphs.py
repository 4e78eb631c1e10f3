"""Find chain ends, cycles and connected components with self-joins in a logarithmic number of passes.

No graph is ever collected into a single task. In `edges` every `node` has one `target`, and node IDs
are unique within the `scope` columns. Each pass replaces a node's target with its target's target
(pointer jumping) and materializes the result, so lineage stays short and a lost executor costs one pass.
Both sides of these joins come directly from a shuffle, which lets adaptive query execution (AQE)
split the skewed partition of a target with a very high in-degree.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.scratch import spilled, spill_with_metrics

# Self-joins per pass. Each pass multiplies the path length covered by JUMPS_PER_PASS + 1.
JUMPS_PER_PASS = 3


def _key_paths_by_start(paths: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Pack each path into the struct `ahead`, with its start node as the join key `target`."""
    value_columns = [name for name in paths.columns if name not in (*scope, "node")]
    return paths.select(
        *scope, F.struct(*value_columns).alias("ahead"), F.col("node").alias("target")
    )


def _extend_paths(
    paths: DataFrame, next_paths: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Extend each path with the one that starts at its target, or mark it as ended if there is none."""
    return paths.join(next_paths, [*scope, "target"], "left").select(
        *scope,
        "node",
        F.coalesce("ahead.target", "target").alias("target"),
        (F.col("steps") + F.coalesce("ahead.steps", F.lit(0))).alias("steps"),
        F.coalesce("ahead.ended", F.lit(True)).alias("ended"),
    )


def resolve_chain_ends(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the `end` of each `node`'s chain and the `steps` to it; both are null if the chain enters a cycle."""
    initial_paths = spilled(
        edges.withColumns({"steps": F.lit(1).cast("bigint"), "ended": F.lit(False)})
    )
    # Most nodes have no incoming edges. Exclude them from the loop and join them to the resolved paths afterwards.
    targets = initial_paths.select(*scope, F.col("target").alias("node")).distinct()
    active_paths = initial_paths.join(targets, [*scope, "node"], "left_semi")
    resolved_paths: list[DataFrame] = []
    should_continue = True
    next_paths = _key_paths_by_start(active_paths, scope)
    while should_continue:
        for _ in range(JUMPS_PER_PASS):
            active_paths = _extend_paths(active_paths, next_paths, scope)
        paths, counts = spill_with_metrics(
            active_paths, ended=F.count_if("ended"), open=F.count_if(~F.col("ended"))
        )
        resolved_paths.append(paths.filter("ended"))
        active_paths = paths.filter(~F.col("ended"))
        next_paths = _key_paths_by_start(
            reduce(DataFrame.unionByName, resolved_paths, active_paths), scope
        )
        # A chain has a node at every distance from its end, so if a pass resolves no paths, only cycles remain.
        should_continue = counts["open"] and counts["ended"]
    return _extend_paths(initial_paths, next_paths, scope).select(
        *scope,
        "node",
        F.when(F.col("ended"), F.col("target")).alias("end"),
        F.when(F.col("ended"), F.col("steps")).alias("steps"),
    )


def find_cycle_members(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return every `node` on a cycle, with the cycle's minimum node as `leader` and its `position` after the leader.

    Summing `arrivals` over a cycle gives the number of nodes that are on it or lead into it.
    """
    one = F.lit(1).cast("bigint")
    # Each path tracks the minimum node it has visited and the step at which it first reached that node.
    paths = spilled(
        edges.select(
            *scope,
            "node",
            "target",
            one.alias("steps"),
            F.col("target").alias("least"),
            one.alias("least_at"),
        )
    )
    while True:
        next_paths = _key_paths_by_start(paths, scope)
        for _ in range(JUMPS_PER_PASS):
            has_new_min = F.col("ahead.least") < F.col("least")
            paths = paths.join(next_paths, [*scope, "target"]).select(
                *scope,
                "node",
                F.col("ahead.target").alias("target"),
                (F.col("steps") + F.col("ahead.steps")).alias("steps"),
                F.least("least", "ahead.least").alias("least"),
                F.when(has_new_min, F.col("steps") + F.col("ahead.least_at"))
                .otherwise(F.col("least_at"))
                .alias("least_at"),
            )
        paths = spilled(paths)
        reached = paths.groupBy(*scope, F.col("target").alias("node")).agg(
            F.count("*").alias("arrivals")
        )
        members = paths.join(reached, [*scope, "node"])
        # Every cycle node is the target of some path. A leader's path has returned to its start, which gives
        # the cycle length. The loop has converged once these lengths sum to the number of nodes reached.
        cycle_length = F.when(
            F.col("least") == F.col("node"), F.col("least_at")
        ).otherwise(0)
        if not members.agg(F.sum(1 - cycle_length)).first()[0]:
            break
    lengths = members.filter(cycle_length > 0).select(
        *scope, "least", cycle_length.alias("length")
    )
    return members.join(lengths, [*scope, "least"]).select(
        *scope,
        "node",
        F.col("least").alias("leader"),
        (F.col("length") - F.col("least_at")).alias("position"),
        "arrivals",
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges `a`, `b`, map each `node` to its component's minimum node, `leader`. Leaders are omitted.

    Each pass links every node to its smallest neighbour and contracts the resulting trees to their roots,
    then repeats on the edges between roots. Two passes at least halve a component's node count.
    """

    def replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
        joined = df.join(
            roots.select(F.col("node").alias(column), "end"), column, "left"
        )
        return joined.withColumn(column, F.coalesce("end", column)).drop("end")

    leaders = edges.select(F.col("a").alias("node"), F.col("b").alias("leader")).limit(
        0
    )
    while True:
        oriented_edges = edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges, counts = spill_with_metrics(
            oriented_edges.filter("a != b").distinct(), left=F.count("*")
        )
        if not counts["left"]:
            return leaders.select("node", "leader")
        roots = spilled(
            resolve_chain_ends(
                edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("target"))
            )
        )
        new_assignments = roots.select("node", F.col("end").alias("leader"))
        leaders = replace_with_root(leaders, "leader", roots).unionByName(
            new_assignments
        )
        edges = replace_with_root(replace_with_root(edges, "a", roots), "b", roots)
