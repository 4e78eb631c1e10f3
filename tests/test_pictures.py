"""Test every format mask (picture) used by the screens against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetvitals.functions.pictures import (
    INTEGER_FORMAT,
    duration_text,
    number_text,
    time_text,
)
from fleetvitals.reports.layouts import LAYOUTS
from fleetvitals.reports.printing import DURATION_FORMAT

NUMBER_FORMAT_CASES = {
    "99,999,999.99": {
        -1234.5: "-1,234.50",
        0.0: ".00",
        -0.004: ".00",
        -0.125: "-.13",
        12.345: "12.35",
        1000.0: "1,000.00",
        99_999_999.994: "99,999,999.99",
        99_999_999.995: "#",
        -1e300: "#",
        float("nan"): "#",
        float("inf"): "#",
    },
    "99,999,990.99": {
        0.0: "0.00",
        -0.5: "-0.50",
        1_000_000.0: "1,000,000.00",
        1e8: "#",
    },
    "999.00": {0.005: ".01", 100.0: "100.00", 999.995: "#"},
    "999.99": {
        Decimal("0.5"): ".50",
        Decimal("-999.994"): "-999.99",
        Decimal(1000): "#",
    },
    "990.99": {0.0: "0.00", 7.1: "7.10", -1000.0: "#"},
    "0,009": {5: "0,005", 10_000: "#"},
    "999999999.99": {1234567.891: "1234567.89", 1e9: "#"},
    "999,999.999": {0.0005: ".001", 1500.25: "1,500.250", 1e6: "#"},
    "999,999,999.9": {0.04: ".0", 123456789.06: "123,456,789.1", 1e9: "#"},
    "999,999,999": {0: "0", 1_002_003: "1,002,003", 10**9: "#"},
    "999,999,999,999,999,999": {2**53: "9,007,199,254,740,992", 10**18: "#"},
    "9,999": {999: "999", -1000: "-1,000", 10_000: "#"},
    "9999": {0.49: "0", -0.49: "0", -0.5: "-1", 2.5: "3", 9999.5: "#"},
    "99999": {99_999: "99999", 100_000: "#"},
    "999999": {0.5: "1", 1e6: "#"},
    "9999999": {1e6: "1000000", 1e7: "#"},
    "99999999": {1e7: "10000000", 1e8: "#"},
    "999999999": {1e8: "100000000", 1e9: "#"},
    "99999999999": {1e10: "10000000000", 1e11: "#"},
    INTEGER_FORMAT: {
        2**63 - 1: "9223372036854775807",
        -(2**63): "-9223372036854775808",
    },
}

# This time does not exist in the session time zone (it falls in a DST gap).
SAMPLE_TIME = datetime(2025, 3, 9, 2, 5, 59, 999_999)
TIME_FORMAT_CASES = {
    "DDMon HH24:MI": "09Mar 02:05",
    "ddmon hh24:mi": "09mar 02:05",
    "DDMON HH24:MI": "09MAR 02:05",
    "DD-MON HH24:MI": "09-MAR 02:05",
    "DD-MON/HH24:MI": "09-MAR/02:05",
    "DD-MON-YY": "09-MAR-25",
    "DD-MON-YY HH24:MI": "09-MAR-25 02:05",
    "DD-MON-YYYY HH24:MI": "09-MAR-2025 02:05",
    "DD-MON-YYYY HH24:MI:SS": "09-MAR-2025 02:05:59",
    "DDMONYYYY HH24:MI": "09MAR2025 02:05",
    "YYYY-MM-DD HH24:MI:SS": "2025-03-09 02:05:59",
    "YYYY/MM/DD HH24.MI": "2025/03/09 02.05",
    "YYYYMMDD_HH24MI": "20250309_0205",
    "YYMMDD_HH24MI": "250309_0205",
    "YYMMDD_HH24": "250309_02",
    "HH24MI": "0205",
    "hh24": "02",
    "Dy": "Sun",
    "d": "1",
    "DAY, Month": "SUNDAY, March",
}


def apply_formats(spark, values, *formatters):
    """Apply each formatter to the values plus a trailing null, returning one tuple of results per formatter."""
    table = pa.table({"value": [*values, None]})
    df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    return list(
        zip(
            *df.select(
                *(formatter(F.col("value")) for formatter in formatters)
            ).collect(),
            strict=True,
        )
    )


@pytest.mark.parametrize("picture", NUMBER_FORMAT_CASES)
def test_formats_numbers(spark, picture):
    cases = NUMBER_FORMAT_CASES[picture]
    assert apply_formats(spark, cases, lambda value: number_text(value, picture)) == [
        (*cases.values(), None)
    ]


def test_formats_timestamps_and_dates(spark):
    formatters = [
        lambda value, mask=mask: time_text(value, mask) for mask in TIME_FORMAT_CASES
    ]
    assert apply_formats(spark, [SAMPLE_TIME], *formatters) == [
        (text, None) for text in TIME_FORMAT_CASES.values()
    ]
    formatted_dates = apply_formats(
        spark, [date(905, 12, 31)], lambda value: time_text(value, "YYYY YY Mon HH24")
    )
    assert formatted_dates == [("0905 05 Dec 00", None)]


def test_formats_durations(spark):
    cases = {
        0: "+000 00:00:00",
        3723: "+000 01:02:03",
        -86_401: "-001 00:00:01",
        86_400_059: "+1000 00:00:59",
    }
    cases[-(2**63)] = "-106751991167300 15:30:08"
    assert apply_formats(spark, cases, duration_text) == [(*cases.values(), None)]


@pytest.mark.parametrize(
    ("text", "picture"),
    [
        *((number_text, p) for p in ("", "9.9.9", "9,", "$99", "9" * 31)),
        *((time_text, p) for p in ("", "HH", "DD Q")),
    ],
)
def test_rejects_unsupported_format_masks(spark, text, picture):
    with pytest.raises(ValueError, match="picture"):
        text(F.col("value"), picture)


def test_every_layout_format_mask_has_a_test_case():
    format_specs = [
        spec for layout in LAYOUTS.values() for spec in layout.pictures.values()
    ]
    used_masks = {
        mask
        for spec in format_specs
        for mask in ([spec] if isinstance(spec, str) else spec.values())
    }
    assert used_masks <= {*NUMBER_FORMAT_CASES, *TIME_FORMAT_CASES, DURATION_FORMAT}
