"""Parsing and normalization of command output, hostnames and SQL text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes of human-readable sizes, in ascending powers of 1024.
SIZE_SUFFIXES = "KMGTP"


def truncate_column(name: str, width: int) -> Column:
    """Truncate a column to the display `width`, preserving its name."""
    return F.substring(name, 1, width).alias(name)


def remove_carriage_returns(text: Column) -> Column:
    return F.replace(text, F.lit("\r"))


def lines(text: Column) -> Column:
    """Split text into lines, handling both LF and CRLF line endings."""
    return F.split(remove_carriage_returns(text), "\n")


def first_line_matching(text: Column, pattern: str) -> Column:
    return F.get(F.filter(lines(text), lambda line: line.rlike(pattern)), 0)


def fields(line: Column, limit: int = -1) -> Column:
    """Split a line on spaces and tabs. With a `limit`, the last field holds the rest of the line."""
    return F.split(F.btrim(line, F.lit(" \t")), "[ \t]+", limit)


def try_parse_int(text: Column) -> Column:
    """Parse one to nine digits as an integer; return null for anything else."""
    return F.when(text.rlike(r"^[0-9]{1,9}\z"), text.try_cast("int"))


def size_in_bytes(text: Column) -> Column:
    """Convert a human-readable size such as 7.1G to bytes; return null for anything else."""
    amount = F.regexp_extract(
        text, rf"^([0-9]+(?:\.[0-9]+)?)[{SIZE_SUFFIXES}]?\z", 1
    ).try_cast("double")
    return amount * F.pow(1024, F.instr(F.lit(SIZE_SUFFIXES), F.substring(text, -1, 1)))


def strip_domain(host: Column) -> Column:
    return F.substring_index(host, ".", 1)


def normalize_hostname(host: Column) -> Column:
    """Uppercase a hostname and strip its domain, so that it matches across sources."""
    return F.upper(strip_domain(host))


def statement_pattern(sql: Column) -> Column:
    """Normalize a SQL statement by replacing literals with `?`, collapsing whitespace and lowercasing."""
    # Use possessive quantifiers so that thousands of adjacent strings do not overflow the regex engine's stack.
    strings_masked = F.regexp_replace(sql, r"(?:'[^']*+')++", "?")
    # Digits that are part of an identifier or bind variable are not literals.
    literals_masked = F.regexp_replace(
        strings_masked, r"(?<![A-Za-z0-9_$#:])[0-9]+", "?"
    )
    single_spaced = F.trim(F.regexp_replace(literals_masked, r"[ \t\r\n]+", " "))
    return F.translate(single_spaced, ascii_uppercase, ascii_lowercase)


def apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
