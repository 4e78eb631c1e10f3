"""Test the skew-resistant joins, running aggregates and graph algorithms against brute-force Python."""

import random
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from fleetvitals.operators.common import graphs, joins, series
from tests.support import collect_sorted_rows, settings


@pytest.fixture(scope="module")
def points(spark):
    """Build even- and odd-sized groups with many tied values and one hot key that holds most rows."""
    rng = random.Random(7)
    group_sizes = {"hot": 400, "odd": 11, "pair": 2, "lone": 1}
    rows = [
        (key, pos, rng.randrange(20) / 4)
        for key, size in group_sizes.items()
        for pos in rng.sample(range(999), size)
    ]
    return sorted(rows), spark.createDataFrame(
        rows, "key string, place int, value double"
    )


def test_aggregate_preceding_rows_spans_chunks_and_handles_null_keys(points):
    rows, df = points
    value = F.when(F.col("value") > 1, F.col("value"))
    aggregated_df = series.aggregate_preceding_rows(
        df.withColumn("group", F.nullif("key", F.lit("hot"))),
        ["group"],
        ["place"],
        F.floor(F.col("place") / 10),
        total=series.Fold(F.sum, value),
        least=series.Fold(F.min, value),
    )
    expected = []
    for key, pos, _ in rows:
        preceding = [v for k, p, v in rows if k == key and p < pos and v > 1]
        expected.append(
            (
                key,
                pos,
                sum(preceding) if preceding else None,
                min(preceding, default=None),
            )
        )
    assert (
        collect_sorted_rows(aggregated_df, "key", "place", "total", "least") == expected
    )


@pytest.mark.parametrize("task_rows", [10, 1000])
def test_row_numbers_match_for_range_and_window_strategies(spark, points, task_rows):
    rows, df = points
    row_counts, expected = Counter(), []
    for key, pos, value in sorted(rows, key=lambda row: (-row[2], row[1])):
        row_counts[key] += 1
        expected.append((key, pos, value, row_counts[key]))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted_rows(
            series.with_row_number(
                df, ["key"], [F.desc("value"), "place"], "n", task_rows
            )
        ) == sorted(expected)


@pytest.mark.parametrize("task_rows", [10, 1000])
def test_medians_are_exact_for_groups_of_any_size(spark, points, task_rows):
    rows, df = points
    groups = defaultdict(list)
    for key, _, value in rows:
        groups[key].append(value)
    group_stats = {
        key: (len(v), median(v), median(abs(x - median(v)) for x in v))
        for key, v in groups.items()
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = series.with_median_and_mad(df, ["key"], "value", "place", task_rows)
        assert collect_sorted_rows(result_df) == [
            (*row, *group_stats[row[0]]) for row in rows
        ]


@pytest.mark.parametrize("join", [joins.lookup_join, joins.fetch_join])
def test_salted_joins_distribute_hot_key_and_match_unsalted_join(spark, join):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 101)
    )
    lookup_df = spark.range(90).groupBy(F.col("id").alias("key")).count()
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = join(skewed_df, lookup_df, ["key"], ["id"], "left")
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        assert max(row[1] for row in partition_stats) < 30_000 / 4
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(lookup_df, "key", "left")
        )


def test_lookup_join_lets_aqe_split_skewed_partition_with_identical_salts(spark):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 20 > 0, 0, id % 99) AS key"
    )
    lookup_df = spark.range(99).groupBy(F.col("id").alias("key")).count()
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, low_threshold_conf):
        joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], spread_by=["key"])
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("id"), F.sum("count"))
            .collect()
        )
    assert (
        sum(row[1] for row in partition_stats) == 200_000
        and max(row[1] for row in partition_stats) < 200_000 / 4
    )


def build_wait_graphs():
    rng = random.Random(3)
    chain = {node: node + 1 for node in range(300)}
    cycle = rng.sample(range(70), 70)
    return {
        "long chain": chain,
        "long tail into a pair": chain | {300: 299},
        "ring": dict(zip(cycle, cycle[1:] + cycle[:1], strict=True)),
        "star on a self-wait": dict.fromkeys(range(50), 20),
        **{
            f"random {n}": {node: rng.randrange(42) for node in range(40)}
            for n in range(12)
        },
    }


def walk_wait_chain(targets, node):
    """Return the path from `node` and the first node that has no target or was already visited."""
    path = []
    while node in targets and node not in path:
        path.append(node)
        node = targets[node]
    return path, node


@pytest.fixture(scope="module")
def links(spark):
    rows = [
        (name, *edge)
        for name, targets in build_wait_graphs().items()
        for edge in targets.items()
    ]
    return spark.createDataFrame(rows, "graph string, node int, target int")


def test_resolve_chain_ends_finds_the_end_of_every_chain(links):
    expected = []
    for name, targets in build_wait_graphs().items():
        for node in targets:
            path, end = walk_wait_chain(targets, node)
            expected.append(
                (name, node, None, None)
                if end in path
                else (name, node, end, len(path))
            )
    assert collect_sorted_rows(graphs.resolve_chain_ends(links, ["graph"])) == sorted(
        expected
    )


def test_cycle_members_are_found_in_order(links):
    members, component_sizes = set(), Counter()
    for name, targets in build_wait_graphs().items():
        for path, end in (walk_wait_chain(targets, node) for node in targets):
            if end in path:
                leader = min(walk_wait_chain(targets, end)[0])
                component_sizes[name, leader] += 1
                members |= {
                    (name, node, leader, pos)
                    for pos, node in enumerate(walk_wait_chain(targets, leader)[0])
                }
    members_df = graphs.find_cycle_members(links, ["graph"])
    assert collect_sorted_rows(
        members_df, "graph", "node", "leader", "position"
    ) == sorted(members)
    assert collect_sorted_rows(
        members_df.groupBy("graph", "leader").sum("arrivals")
    ) == sorted((*k, n) for k, n in component_sizes.items())


def test_connected_components_handle_long_paths_with_shuffled_ids(spark):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            graphs.find_connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint")
            )
        )
        == expected
    )
