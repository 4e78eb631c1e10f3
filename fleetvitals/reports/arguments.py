"""Parsing and validation of user-supplied report arguments, done before any data is read or written."""

import re
from datetime import datetime


def parse_time(text: str) -> datetime:
    """A time in the form YYYY/MM/DD HH24.MI, such as 2025/03/10 08.00."""
    if not re.fullmatch(r"\d{4}/\d\d/\d\d \d\d\.\d\d", text, re.ASCII):
        raise ValueError(f"a report time has the form YYYY/MM/DD HH24.MI, not {text!r}")
    return datetime.strptime(text, "%Y/%m/%d %H.%M")


def parse_instances(text: str) -> tuple[int, ...]:
    """Parse a comma-separated list of instance numbers. An empty list means all instances."""
    if not re.fullmatch(r" *(\d+ *(, *\d+ *)*)?", text, re.ASCII):
        raise ValueError(f"instances are numbers separated by commas, not {text!r}")
    return tuple(int(number) for number in re.findall(r"\d+", text))


def validate_interval(interval: int) -> int:
    if interval < 1:
        raise ValueError(
            f"a report spans at least one snapshot interval, not {interval}"
        )
    return interval
