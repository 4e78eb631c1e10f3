"""Write reports to `<output>/Reports/<kind>/` and list those that could not be generated."""

import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.concurrency import run_concurrently
from fleetvitals.operators.common.groups import MAX_ROWS_PER_TASK
from fleetvitals.reports.rendering import Section, Style, render_page_fragments
from fleetvitals.scratch import spill_with_metrics
from fleetvitals.sources import files
from fleetvitals.sources.delimited import write_delimited
from fleetvitals.sources.documents import (
    sanitize_file_name,
    build_sorted_blocks,
    write_documents,
)

log = logging.getLogger(__name__)


class Published(NamedTuple):
    """A report's `rows`, its output `files` (path, bytes), and any entries `missing` from it."""

    rows: DataFrame
    files: DataFrame
    missing: DataFrame | None = None


@dataclass(frozen=True)
class ReportKind:
    """A report type. Each database gets its own folder unless the file names include the database name."""

    folder: str
    title: str
    named_by_database: bool = False

    @property
    def page(self) -> list[str]:
        """Key columns that identify an output file. With `named_by_database`, same-named databases share a page."""
        return ["file_name"] if self.named_by_database else ["db_id", "file_name"]

    def path(self) -> Column:
        *folder_cols, file_name_col = self.page
        return F.concat_ws(
            "/",
            F.lit(f"Reports/{self.folder}"),
            *folder_cols,
            sanitize_file_name(F.col(file_name_col)),
        ).alias("path")


def write_pages(pieces: DataFrame, output_dir: str, table_rows: int) -> DataFrame:
    """Write rendered page fragments, containing `table_rows` rows in total, to their paths.

    If a page could be too large for a single task to sort, run a distributed sort first.
    """
    sort_cols = ["part", "place", "text"]
    if table_rows > MAX_ROWS_PER_TASK:
        pieces = build_sorted_blocks(pieces, sort_cols)
        sort_cols = ["block"]
    return write_documents(pieces, output_dir, sort_cols)


def list_missing(kind: ReportKind, missing: DataFrame, output_dir: str) -> None:
    """Write the entries this run could not report on to a new folder under `<output>/Missing/<kind>/`."""
    parent_dir = f"{output_dir}/Missing/{kind.folder}"
    run_name = files.generate_run_name()
    with files.published_folder(missing.sparkSession, parent_dir, run_name) as folder:
        write_delimited(missing, folder)
    log.info(
        "%s: whatever could not be reported is listed in %s/%s",
        kind.title,
        parent_dir,
        run_name,
    )


def publish(
    kind: ReportKind,
    df: DataFrame,
    rank_by: str,
    style: Style,
    output_dir: str,
    missing: DataFrame | None = None,
) -> Published:
    """Write the rows for each `file_name` as a table, sorted by `rank_by` in descending order."""
    df, metrics = spill_with_metrics(df, rows=F.count("*"))
    display_cols = [name for name in df.columns if name != "file_name"]
    section = Section(f"Ordered by {rank_by}", df, display_cols, [-F.col(rank_by)])
    fragments = render_page_fragments(kind.title, [section], style, kind.page).select(
        "*", kind.path()
    )
    write_tasks = [partial(write_pages, fragments, output_dir, metrics["rows"])]
    if missing is not None:
        write_tasks.append(partial(list_missing, kind, missing, output_dir))
    written_files, *_ = run_concurrently(df.sparkSession, write_tasks)
    log.info("%s: written under %s/Reports/%s", kind.title, output_dir, kind.folder)
    return Published(df, written_files, missing)
