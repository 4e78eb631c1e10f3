from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from fleetvitals.functions import numbers, text, times


def assert_column_results(spark, data_type, column_fn, cases):
    """Assert that a column function returns the expected value for each (input, expected) pair."""
    df = spark.createDataFrame([(value,) for value, _ in cases], f"value {data_type}")
    assert [row[0] for row in df.select(column_fn(F.col("value"))).collect()] == [
        expected for _, expected in cases
    ]


def test_rounded_ratio_avoids_floating_point_error(spark):
    pairs = [
        (1005, 1000),
        (-1005, 1000),
        (1, -8),
        (5 * 10**15 - 1, 10**18),
        (2, 3),
        (0, 7),
    ]
    cases = [
        (
            pair,
            float(
                (Decimal(pair[0]) / pair[1]).quantize(Decimal("0.01"), ROUND_HALF_UP)
            ),
        )
        for pair in pairs
    ]
    cases += [((1, 0), None), ((None, 1), None)]
    assert_column_results(
        spark,
        "struct<n: bigint, d: bigint>",
        lambda pair: numbers.rounded_ratio(pair["n"], pair["d"], 2),
        cases,
    )


def test_list_sum_follows_sql_null_semantics(spark):
    assert_column_results(
        spark,
        "array<bigint>",
        numbers.list_sum,
        [([None, 2, None, 2], 4), ([None], None), ([], None), (None, None)],
    )


def test_size_in_bytes_uses_binary_units(spark):
    invalid_cases = [
        (size, None) for size in ("-", "1.", ".5G", "1g", "1E", "G", "", "1\n", None)
    ]
    assert_column_results(
        spark,
        "string",
        text.size_in_bytes,
        [("512", 512.0), ("1.5K", 1536.0), ("2P", 2.0**51), *invalid_cases],
    )


def test_statement_pattern_replaces_only_literals(spark):
    cases = [
        (
            " SELECT\t12.5 FROM t1\r\nWHERE a = 'it''s' ",
            "select ?.? from t1 where a = ?",
        ),
        ("x = :12 and v$3 = c_45", "x = :12 and v$3 = c_45"),
        ("ÄB 'a' 'open", "Äb ? 'open"),
        ("''" * 50_000, "?"),
    ]
    assert_column_results(spark, "string", text.statement_pattern, cases)


def test_parse_printed_time_rejects_invalid_or_malformed_timestamps(spark):
    invalid_inputs = [
        "29-FEB-2023 00:00:00",
        "01-JAN-2024 24:00:00",
        "1-JAN-2024 10:00:00",
        "01-JAN-2024 10:00",
        "",
        None,
    ]
    cases = [
        ("09-mar-2025 02:30:59", datetime(2025, 3, 9, 2, 30, 59)),
        *((value, None) for value in invalid_inputs),
    ]
    assert_column_results(spark, "string", times.parse_printed_time, cases)


def test_timestamps_in_session_time_zone_dst_gap_are_not_shifted(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 34, 56, 789)
    cases = {
        lambda ts: times.format_time(ts, "yyyy yyMMdd_HHmm:ss"): "2025 250309_0234:56",
        lambda ts: times.time_bucket_start(ts, timedelta(minutes=5)): datetime(
            2025, 3, 9, 2, 30
        ),
        lambda ts: times.seconds_between(
            times.timestamp_lit(datetime(2025, 3, 9, 1, 34, 56)), ts
        ): 3600.000789,
        lambda ts: times.from_micros(
            F.unix_micros(times.to_zoned_timestamp(ts))
        ): dst_gap_ts,
        lambda ts: times.from_micros(times.to_micros(ts)): dst_gap_ts,
        lambda ts: F.unix_seconds(times.to_zoned_timestamp(ts)): int(
            dst_gap_ts.replace(tzinfo=UTC).timestamp()
        ),
    }
    for column_fn, expected in cases.items():
        assert_column_results(
            spark, "timestamp_ntz", column_fn, [(dst_gap_ts, expected)]
        )


def test_timestamp_lit_converts_aware_datetime_to_utc(spark):
    aware_ts = datetime(2025, 3, 9, 1, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(times.timestamp_lit(aware_ts)).first()[0] == datetime(
        2025, 3, 8, 23
    )
