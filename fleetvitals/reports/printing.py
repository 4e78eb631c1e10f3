"""Format screens as sorted text listings with titles, column headers, aligned cells and group breaks.

Listings can be heavily skewed: one may hold a third of a screen's rows. To avoid processing a whole
listing in one task, each screen is range-partitioned evenly and sorted, and each partition gets the
state of the preceding rows from a single summary row. Output is split into files by row count,
regardless of listing boundaries.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    NumericType,
    StructField,
    TimestampNTZType,
)

from fleetvitals.concurrency import run_concurrently
from fleetvitals.functions.numbers import coalesce_zero
from fleetvitals.functions.pictures import (
    INTEGER_FORMAT,
    duration_text,
    number_text,
    time_text,
)
from fleetvitals.operators.common.series import Fold, aggregate_preceding_rows
from fleetvitals.scratch import spilled, spill_with_metrics
from fleetvitals.sources import files
from fleetvitals.sources.documents import write_documents

ROWS_PER_FILE = 200_000
# Use in place of a format mask to print a number of seconds as days and time.
DURATION_FORMAT = "duration"
# Columns are sized to their longest value, up to this limit. Longer values are not truncated and shift the rest of the line.
MAX_WIDTH = 128

_DEFAULT_FORMATS = {
    TimestampNTZType: "YYYY-MM-DD HH24:MI:SS",
    DateType: "DD-MON-YY",
    FractionalType: f"{INTEGER_FORMAT}0.99",
}
_PART_FILE_PATTERN = re.compile(r"part-([0-9]+)\.txt")
# monotonically_increasing_id() stores the row index in this many low bits, and the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class Layout:
    """Print layout for one screen.

    Rows with the same values in the `listing` columns are printed under one title and sorted by
    `order`, where a '-' prefix means descending. Nulls sort last, and the remaining columns break ties.
    The `break_on` columns are shown only when one of them changes, after a blank line. `pictures` maps
    each column to a format mask, or to a mapping from SQL conditions to masks where the first match
    applies. `brief` lists the columns that summarize a row, and defaults to all columns.
    """

    title: str
    listing: Sequence[str]
    order: Sequence[str] = ()
    break_on: Sequence[str] = ()
    pictures: Mapping[str, str | Mapping[str, str]] = field(default_factory=dict)
    brief: Sequence[str] = ()


def _format_cell(
    column: StructField, format_mask: str | Mapping[str, str] | None
) -> Column:
    value = F.col(column.name)
    data_type = column.dataType
    if isinstance(format_mask, Mapping):
        return F.coalesce(
            *(
                F.when(F.expr(condition), _format_cell(column, mask))
                for condition, mask in format_mask.items()
            )
        )
    format_mask = format_mask or next(
        (
            default
            for base_type, default in _DEFAULT_FORMATS.items()
            if isinstance(data_type, base_type)
        ),
        None,
    )
    if format_mask is None:
        return value.cast("string")
    if format_mask == DURATION_FORMAT:
        return duration_text(value)
    return (
        number_text(value, format_mask)
        if isinstance(data_type, NumericType)
        else time_text(value, format_mask)
    )


def _build_sort_order(df: DataFrame, layout: Layout) -> list[Column]:
    descending_cols = {name[1:] for name in layout.order if name.startswith("-")}
    sort_cols = dict.fromkeys(
        [*layout.listing, *(name.lstrip("-") for name in layout.order), *df.columns]
    )
    return [
        F.desc_nulls_last(name) if name in descending_cols else F.asc_nulls_last(name)
        for name in sort_cols
    ]


def format_screen(df: DataFrame, layout: Layout) -> tuple[DataFrame, dict[str, int]]:
    """Sort and format a screen, returning its rows and the width of each printed column.

    Each row has the listing key columns, a 0-based `row_no` within the screen, a 1-based `line_no`
    within the listing, an `opens_group` flag, and a `cells` struct with the remaining columns as text.
    Nulls and repeated group values become empty strings in `cells`.
    """
    display_fields = [
        column for column in df.schema if column.name not in layout.listing
    ]
    sort_order = _build_sort_order(df, layout)
    cells = (
        F.coalesce(_format_cell(c, layout.pictures.get(c.name)), F.lit("")).alias(
            c.name
        )
        for c in display_fields
    )
    sorted_df = df.repartitionByRange(*sort_order).sortWithinPartitions(*sort_order)
    row_marker = F.struct(
        F.monotonically_increasing_id().alias("place"), *layout.break_on
    )
    # Range partition boundaries come from sampling, so materialize the result before it is read more than once.
    partitioned_df, max_lengths = spill_with_metrics(
        sorted_df.select(
            *layout.listing, row_marker.alias("mark"), F.struct(*cells).alias("cells")
        ),
        **{
            column.name: F.max(F.length(F.col("cells")[column.name]))
            for column in display_fields
        },
    )
    widths = {
        name: max(len(name), min(length or 0, MAX_WIDTH))
        for name, length in max_lengths.items()
    }

    partition_id = F.shiftright("mark.place", _ROW_BITS).cast("int")
    partition_sizes = dict(partitioned_df.groupBy(partition_id).count().collect())
    partition_offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    running_aggs = {
        "lines_before": Fold(F.sum, F.lit(1)),
        "previous": Fold(F.max, F.col("mark")),
    }
    aggregated_df = aggregate_preceding_rows(
        partitioned_df, layout.listing, ["mark.place"], partition_id, **running_aggs
    )

    break_conditions = (
        ~F.col("mark")[name].eqNullSafe(F.col("previous")[name])
        for name in layout.break_on
    )
    is_group_start = reduce(
        lambda acc, condition: acc | condition,
        break_conditions,
        F.col("previous").isNull(),
    )
    cells = F.col("cells")
    for name in layout.break_on:
        cells = cells.withField(
            name, F.when(is_group_start, F.col("cells")[name]).otherwise("")
        )
    lines = aggregated_df.select(
        *layout.listing,
        (
            F.get(F.lit(partition_offsets), partition_id)
            + F.col("mark.place") % (1 << _ROW_BITS)
        ).alias("row_no"),
        (coalesce_zero("lines_before") + 1).alias("line_no"),
        is_group_start.alias("opens_group"),
        cells.alias("cells"),
    )
    return lines, {column.name: widths[column.name] for column in display_fields}


def _to_single_line(text: Column) -> Column:
    return F.translate(text, "\n\r\t", "   ")


def _render_row(
    df: DataFrame, layout: Layout, widths: Mapping[str, int], rows_per_file: int
) -> Column:
    """Render a row as a line of text, preceded where needed by a blank line, title and column headers."""
    numeric_cols = {c.name for c in df.schema if isinstance(c.dataType, NumericType)}
    last_col = list(widths)[-1]

    def align_cell(name: str) -> Column:
        cell = F.col("cells")[name]
        padding = F.repeat(F.lit(" "), widths[name] - F.length(cell))
        return (
            F.concat(padding, cell)
            if name in numeric_cols
            else cell if name == last_col else F.concat(cell, padding)
        )

    header_cells = (
        (str.rjust if name in numeric_cols else str.ljust)(name.upper(), width)
        for name, width in widths.items()
    )
    header = "\n".join(
        [
            "",
            "|".join(header_cells).rstrip(),
            "|".join("-" * width for width in widths.values()),
            "",
        ]
    )
    key_labels = (
        F.concat(F.lit(f"{name}: "), F.col(name).cast("string"))
        for name in layout.listing
    )
    title = _to_single_line(F.concat_ws("   ", F.lit(layout.title), *key_labels))
    is_file_start = F.col("row_no") % rows_per_file == 0
    is_listing_start = F.col("line_no") == 1
    return F.concat_ws(
        "",
        F.when(F.col("opens_group") & ~is_file_start, "\n"),
        F.when(
            is_file_start | is_listing_start,
            F.array(title, F.when(~is_listing_start, "   (continued)"), F.lit(header)),
        ),
        _to_single_line(F.concat_ws("|", *map(align_cell, widths))),
        F.lit("\n"),
    )


def print_screens(
    spark: SparkSession,
    screens: Mapping[str, tuple[DataFrame, Layout]],
    output_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> dict[str, DataFrame]:
    """Write each screen to part files starting at `<name>/part-00000.txt`, and return its `format_screen` lines.

    Each existing file is replaced with a complete new one. If a screen is empty, or has too few rows
    to fill all its existing files, each unused file holds only a "no rows" or "no further rows" message.
    """
    if rows_per_file < 1:
        raise ValueError("a file must have room for a row")

    def prepare_screen(name: str) -> tuple[DataFrame, DataFrame]:
        df, layout = screens[name]
        lines, widths = format_screen(df, layout)
        lines = spilled(lines)
        num_files = -(-lines.count() // rows_per_file)
        existing_parts = filter(
            None,
            map(
                _PART_FILE_PATTERN.fullmatch,
                files.list_folder(spark, f"{output_dir}/{name}"),
            ),
        )
        placeholder_parts = spark.range(
            num_files,
            max(1, num_files, *(int(match[1]) + 1 for match in existing_parts)),
            numPartitions=1,
        )
        text = _render_row(df, layout, widths, rows_per_file)
        fragments = lines.select(
            F.floor(F.col("row_no") / rows_per_file), "row_no", text
        ).union(
            placeholder_parts.select(
                "id",
                F.lit(0),
                F.lit(f"{layout.title}: no {'further ' * bool(num_files)}rows\n"),
            )
        )
        path = F.format_string(f"{name}/part-%05d.txt", "part")
        return lines, fragments.toDF("part", "row_no", "text").withColumn("path", path)

    line_dfs, fragment_dfs = zip(
        *run_concurrently(spark, (partial(prepare_screen, name) for name in screens)),
        strict=True,
    )
    write_documents(reduce(DataFrame.union, fragment_dfs), output_dir, ["row_no"])
    return dict(zip(screens, line_dfs, strict=True))
