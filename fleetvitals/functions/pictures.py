"""Format numbers, timestamps and durations using the format masks (pictures) familiar to DBAs.

Each mask is compiled once into native column expressions. Nulls propagate, and the output is
independent of the session time zone and locale.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

OVERFLOW_CHAR = "#"
# Format mask wide enough for any 64-bit integer.
INTEGER_FORMAT = "9" * 19

_MAX_DIGITS = 30
_MONTHS = "January February March April May June July August September October November December".split()
_WEEKDAYS = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()
# Maps each time format element to its field extractor and either a digit width or a list of names (1-based).
_TIME_ELEMENTS = {
    "YYYY": (F.year, 4),
    "YY": (lambda time: F.pmod(F.year(time), F.lit(100)), 2),
    "MONTH": (F.month, _MONTHS),
    "MON": (F.month, [name[:3] for name in _MONTHS]),
    "MM": (F.month, 2),
    "DAY": (F.dayofweek, _WEEKDAYS),
    "DY": (F.dayofweek, [name[:3] for name in _WEEKDAYS]),
    "DD": (F.day, 2),
    "D": (F.dayofweek, 1),
    "HH24": (F.hour, 2),
    "MI": (F.minute, 2),
    "SS": (F.second, 2),
}


def _zero_pad(number: Column, min_width: int) -> Column:
    """Left-pad an integer with zeros to at least `min_width` digits."""
    text = number.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(min_width)), "0")


def number_text(number: Column, picture: str) -> Column:
    """`number` by a picture such as 99,999,990.99, without padding.

    A 9 is a digit that is left out while it is a leading zero, and a 0 one that is always shown. So 0.5
    is .50 by 9.99 and 0.50 by 0.99; a picture without decimals still shows 0. Halves round away from
    zero, and what rounds to zero has no sign. A number with too many digits, or none at all, is `OVERFLOW`.
    """
    mask_match = re.fullmatch(r"([09]+(?:,[09]+)*)(?:\.([09]+))?", picture)
    precision = sum(map(str.isdigit, picture))
    if not mask_match or precision > _MAX_DIGITS:
        raise ValueError(
            f"a number picture is up to {_MAX_DIGITS} of 9 and 0 with commas and a point, not {picture!r}"
        )
    integer_mask = mask_match[1]
    scale = len(mask_match[2] or "")
    # This cast rounds, and returns null on overflow.
    rounded = number.try_cast(f"decimal({precision}, {scale})")
    padded_digits = F.lpad(
        (F.abs(rounded) * 10**scale).cast(f"decimal({precision}, 0)").cast("string"),
        precision,
        "0",
    )
    groups = re.findall("([09]+)([,.]?)", picture)
    if len(groups) > 1:
        group_pattern = "".join(f"(.{{{len(digits)}}})" for digits, _ in groups)
        padded_digits = F.regexp_replace(
            padded_digits,
            group_pattern,
            "".join(f"${n}{separator}" for n, (_, separator) in enumerate(groups, 1)),
        )
    optional_width = (
        integer_mask.index("0")
        if "0" in integer_mask
        else len(integer_mask) - (not scale)
    )
    text = F.concat(
        F.when(rounded < 0, "-").otherwise(""),
        F.regexp_replace(padded_digits, f"^[0,]{{0,{optional_width}}}", ""),
    )
    return F.when(number.isNotNull(), F.coalesce(text, F.lit(OVERFLOW_CHAR)))


def _format_time_element(time: Column, element: str) -> Column:
    extract_field, width_or_names = _TIME_ELEMENTS[element.upper()]
    if isinstance(width_or_names, int):
        return _zero_pad(extract_field(time), width_or_names)
    apply_case = (
        str.lower
        if element[0].islower()
        else str.upper if element[1].isupper() else str.title
    )
    return F.elt(
        extract_field(time), *(F.lit(apply_case(name)) for name in width_or_names)
    )


def time_text(time: Column, picture: str) -> Column:
    """A time or date by a picture such as DD-MON-YY HH24:MI. What the picture leaves out is cut, not rounded.

    Its elements are YYYY, YY, MONTH, MON, MM, DD, DAY, DY, D (1 for Sunday), HH24, MI and SS, between
    spaces and punctuation. Names are English and take the case of their element: MAR, Mar or mar.
    """
    tokens = re.split(
        f"({'|'.join(_TIME_ELEMENTS)})", picture, flags=re.IGNORECASE | re.ASCII
    )
    if len(tokens) == 1 or any(
        character.isalnum() for literal in tokens[0::2] for character in literal
    ):
        raise ValueError(
            f"a time picture is made of {list(_TIME_ELEMENTS)} and punctuation, not {picture!r}"
        )
    time = time.cast("timestamp_ntz")
    return F.concat(
        *(
            _format_time_element(time, token) if n % 2 else F.lit(token)
            for n, token in enumerate(tokens)
            if token
        )
    )


def duration_text(seconds: Column) -> Column:
    """Seconds like +000 01:02:03: a sign, at least three digits of days, and the rest. Fractions are cut."""
    total_seconds = seconds.cast("bigint")

    def format_component(unit_seconds: int, modulus: int | None = None) -> Column:
        units = F.abs(
            F.call_function(
                "div",
                total_seconds % modulus if modulus else total_seconds,
                F.lit(unit_seconds),
            )
        )
        return _zero_pad(units, 2 if modulus else 3)

    time_part = F.concat_ws(
        ":",
        format_component(3600, 86_400),
        format_component(60, 3600),
        format_component(1, 60),
    )
    return F.concat(
        F.when(total_seconds < 0, "-").otherwise("+"),
        format_component(86_400),
        F.lit(" "),
        time_part,
    )
