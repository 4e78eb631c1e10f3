"""Render rows as HTML or plain-text pages using Spark expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructField

from fleetvitals.functions.pictures import number_text
from fleetvitals.functions.text import apply_replacements

# Format masks for floating-point values. A single execution may take only microseconds.
_HUNDREDTHS_FORMAT = "999,999,999,999,999,999,990.99"
_MICROSECONDS_FORMAT = "999,999,999,999,990.999999"


@dataclass(frozen=True)
class Section:
    """A titled table that appears on every page. `db_id` and `file_name` in `rows` identify each row's page.

    Rows are sorted by the integer expressions in `order`, then by their rendered text.
    """

    title: str
    rows: DataFrame
    columns: Sequence[str]
    order: Sequence[Column | str] = ()

    @property
    def fields(self) -> list[StructField]:
        return [self.rows.schema[name] for name in self.columns]


def _format_cell(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, DoubleType):
        value = number_text(
            value,
            (
                _MICROSECONDS_FORMAT
                if field.name.endswith("_s_per_exec")
                else _HUNDREDTHS_FORMAT
            ),
        )
    return F.coalesce(value.cast("string"), F.lit(""))


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


class HtmlStyle:
    extension = ".html"
    section_closing = "</table>\n"
    page_closing = "</body>\n</html>\n"

    _ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
    _OPENING = (
        '<!DOCTYPE html>\n<html lang="en">\n<head>\n<meta charset="utf-8">\n<title>%1$s</title>\n'
        "<style>body{font:14px sans-serif} table{border-collapse:collapse} "
        "th,td{border:1px solid #ccc;padding:2px 8px;white-space:pre-wrap} td.n{text-align:right}</style>\n"
        "</head>\n<body>\n<h1>%1$s</h1>\n"
    )

    def page_opening(self, title: Column) -> Column:
        return F.format_string(self._OPENING, apply_replacements(title, self._ENTITIES))

    def section_opening(self, section: Section) -> str:
        header_cells = "".join(f"<th>{name}</th>" for name in section.columns)
        return f"<h2>{section.title}</h2>\n<table>\n<tr>{header_cells}</tr>\n"

    def row(self, fields: Sequence[StructField]) -> Column:
        return F.concat(
            F.lit("<tr>"),
            F.concat_ws("</td>", *map(self._opened_cell, fields)),
            F.lit("</td></tr>\n"),
        )

    def _opened_cell(self, field: StructField) -> Column:
        if _is_numeric(field):
            return F.concat(F.lit('<td class="n">'), _format_cell(field))
        return F.concat(
            F.lit("<td>"), apply_replacements(_format_cell(field), self._ENTITIES)
        )


class PlainTextStyle:
    """Plain text with aligned columns. Values wider than their column are not truncated and shift the rest of the line."""

    extension = ".txt"
    section_closing = ""
    page_closing = "\nEnd of report\n"

    _NUMBER_WIDTH = 14
    _TEXT_WIDTH = 30

    def _width(self, field: StructField) -> int:
        return max(
            len(field.name),
            self._NUMBER_WIDTH if _is_numeric(field) else self._TEXT_WIDTH,
        )

    def page_opening(self, title: Column) -> Column:
        return F.format_string("%s\n%s\n", title, F.repeat(F.lit("="), F.length(title)))

    def section_opening(self, section: Section) -> str:
        header = " ".join(
            (
                field.name.rjust(self._width(field))
                if _is_numeric(field)
                else field.name.ljust(self._width(field))
            )
            for field in section.fields
        )
        return f"\n{section.title}\n\n{header.rstrip()}\n{'-' * len(header)}\n"

    def row(self, fields: Sequence[StructField]) -> Column:
        line = F.rtrim(F.concat_ws(" ", *map(self._padded_cell, fields)))
        return F.concat(apply_replacements(line, {"\r": " ", "\n": " "}), F.lit("\n"))

    def _padded_cell(self, field: StructField) -> Column:
        cell = _format_cell(field)
        pad = F.lpad if _is_numeric(field) else F.rpad
        return pad(cell, F.greatest(F.length(cell), F.lit(self._width(field))), " ")


Style = HtmlStyle | PlainTextStyle


def get_style(report_type: str) -> Style:
    """Return the HTML style for "HTML" (case-insensitive) or an empty string, and plain text otherwise."""
    return HtmlStyle() if report_type.upper() in ("HTML", "") else PlainTextStyle()


def render_page_fragments(
    title: str, sections: Sequence[Section], style: Style, page_key: Sequence[str]
) -> DataFrame:
    """Render all pages as `text` fragments, keyed by `page_key` and sortable by `part`, `place` and `text`.

    The first section defines the set of pages; later sections must not contain rows for any other page.
    """
    section_headers = [style.section_opening(section) for section in sections]
    page_header = style.page_opening(F.concat(F.lit(f"{title}: "), "file_name"))
    template_parts = [
        F.concat(page_header, F.lit(section_headers[0])),
        *(
            F.lit(style.section_closing + next_text)
            for next_text in (*section_headers[1:], style.page_closing)
        ),
    ]
    pages = sections[0].rows.select(*page_key).distinct()
    # Interleave the fragments: text around the tables gets even part numbers, and table rows get odd ones.
    indexed_parts = pages.select(
        *page_key, F.posexplode(F.array(*template_parts)).alias("part", "text")
    )
    template_df = indexed_parts.withColumn("part", 2 * F.col("part"))
    body_dfs = (
        section.rows.select(
            *page_key,
            F.lit(2 * index + 1).alias("part"),
            style.row(section.fields).alias("text"),
            F.array(*section.order).cast("array<bigint>").alias("place"),
        )
        for index, section in enumerate(sections)
    )
    return reduce(DataFrame.unionByName, body_dfs).unionByName(
        template_df, allowMissingColumns=True
    )
