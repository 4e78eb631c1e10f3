"""Test that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from fleetvitals.operators.sessions.sketches import (
    QUANTILES,
    find_heavy_hitter_statements,
)
from fleetvitals.plans import sessions
from fleetvitals.specifications import load_specification
from tests.support import at, collect_sorted_rows, run_sql, write_tables

ACTIVE = f"({load_specification('active_samples')})"


@pytest.fixture(params=["large_fleet", "odd_data"])
def fleet(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_percentiles_are_observed_values_within_rank_error(spark, fleet):
    sql = f"""SELECT sample_ts::DATE, wait_class, event, list_sort(list(seconds_in_wait))
              FROM {ACTIVE} WHERE seconds_in_wait >= 0 GROUP BY ALL"""
    waits_by_group = {row[:3]: row[3] for row in query_exact_rows(fleet, sql)}
    estimates = sessions.approx_wait_percentiles(spark, fleet).collect()
    assert len(estimates) == len(waits_by_group)
    for row in estimates:
        waits = waits_by_group[row[:3]]
        assert (row.samples, row.max_s) == (len(waits), waits[-1])
        assert row.p50_s <= row.p95_s <= row.p99_s
        for name, quantile in QUANTILES.items():
            lower_rank = bisect_left(waits, row[name])
            upper_rank = bisect_right(waits, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * len(waits) + 1
                and upper_rank >= (quantile - 0.002) * len(waits) - 1
            )


def test_distinct_counts_are_within_five_percent(spark, fleet):
    sql = """SELECT sample_ts::DATE AS day, count(DISTINCT (db_id, inst_id, sid, serial_no)), count(DISTINCT sql_id),
             count(DISTINCT machine) FROM session_samples GROUP BY ROLLUP (day)"""
    expected = {
        day: pytest.approx(counts, rel=0.05, abs=2)
        for day, *counts in query_exact_rows(fleet, sql)
    }
    assert {
        day: counts
        for day, *counts in collect_sorted_rows(
            sessions.approx_distinct_activity(spark, fleet)
        )
    } == expected


def test_stored_sketches_retain_counts_without_source_samples(spark, tmp_path):
    for day, sids in enumerate([(1, 2), (2, 3)]):
        samples = [dict(sample_ts=at(days=day), sid=sid, machine="") for sid in sids]
        data_dir = write_tables(tmp_path / str(day), {"session_samples": samples})
        estimates_df = sessions.approx_distinct_activity(
            spark, data_dir, f"{tmp_path}/sketches"
        )
    assert collect_sorted_rows(estimates_df) == [
        (at().date(), 2, 0, 1),
        (at(days=1).date(), 2, 0, 1),
        (None, 3, 0, 1),
    ]


def test_late_sample_merges_into_daily_sketch_idempotently(spark, tmp_path):
    def load_and_count_sessions(batch_name, sids):
        data_dir = write_tables(
            tmp_path / batch_name, {"session_samples": [dict(sid=sid) for sid in sids]}
        )
        return collect_sorted_rows(
            sessions.approx_distinct_activity(spark, data_dir, f"{tmp_path}/sketches"),
            "sessions",
        )

    assert load_and_count_sessions("on time", range(100)) == [(100,)] * 2
    assert (
        load_and_count_sessions("late", [100])
        == load_and_count_sessions("again", [100, 5])
        == [(101,)] * 2
    )


def assert_heavy_hitters(result_df, exact_counts):
    total = sum(exact_counts.values())
    heavy_hitters = collect_sorted_rows(result_df)
    assert {
        sql_id for sql_id, count in exact_counts.items() if count > 0.005 * total
    } <= {row[0] for row in heavy_hitters}
    for sql_id, estimate, reported_total in heavy_hitters:
        assert reported_total == total and exact_counts[sql_id] >= 0.004 * total
        assert abs(estimate - exact_counts[sql_id]) <= 0.001 * total


def test_finds_all_heavy_hitter_statements(spark, fleet):
    counts = dict(
        query_exact_rows(
            fleet,
            f"SELECT sql_id, count(*) FROM {ACTIVE} WHERE sql_id IS NOT NULL GROUP BY ALL",
        )
    )
    assert_heavy_hitters(sessions.approx_heavy_statements(spark, fleet), counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    samples_df = spark.range(400_000).selectExpr(
        "1 AS db_id",
        "timestamp_ntz '2025-03-10' AS sample_ts",
        "1 AS inst_id",
        "id AS sid",
        "'ACTIVE' AS status",
        "'Commit' AS wait_class",
        "CASE WHEN id < 2100 THEN 'heavy' WHEN id < 3600 THEN 'light' ELSE string(id) END AS sql_id",
    )
    assert_heavy_hitters(
        find_heavy_hitter_statements(samples_df),
        {"heavy": 2100, "light": 1500}
        | dict.fromkeys(map(str, range(3600, 400_000)), 1),
    )
