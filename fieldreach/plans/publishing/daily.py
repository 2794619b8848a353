"""Daily job that builds and publishes the coverage outputs from the six input tables."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.concurrency import run_concurrently
from fieldreach.cycle import REPORT_DATE, format_month_label
from fieldreach.jobs import job
from fieldreach.operators.frames import union_all
from fieldreach.plans.accounts.table import build_account_table
from fieldreach.plans.publishing.book import Book, Sheet, plan_book_writes
from fieldreach.plans.publishing.extracts import EXTRACTS
from fieldreach.plans.publishing.message import render_message_lines, write_message
from fieldreach.plans.publishing.monthly import monthly_book_name, build_monthly_sheets
from fieldreach.plans.reports.summary import (
    SUMMARY_LAYOUTS,
    heat_scores,
    build_summary_cells,
)
from fieldreach.storage.publish import WriteTask, replacing
from fieldreach.storage.scratch import materialize, resolve_output_dir


@job
def daily_coverage_run(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
    sheet_format: str = "parquet",
) -> DataFrame:
    """Publish the monthly book, both extracts and the summary, and return the row count of each sheet.

    Inputs are validated before any write. They are scanned once to build the typed account table, which is
    also published. All outputs are staged until every write has succeeded, and only the report month's
    outputs are overwritten.
    """
    accounts_plan = build_account_table(spark, input_dir, report_date)
    month = format_month_label(report_date)
    table_name = f"Account Table {month}"
    summary_name = f"Coverage Summary {month}"
    book_names = [
        monthly_book_name(report_date),
        *(extract.book_name(report_date) for extract in EXTRACTS),
    ]

    output_root = resolve_output_dir(spark, output_dir)
    with replacing(
        spark, output_root, [table_name, summary_name, *book_names]
    ) as staging_dir:
        accounts = materialize(accounts_plan, f"{staging_dir}/{table_name}")
        monthly_sheets = build_monthly_sheets(accounts, report_date)
        books = [
            monthly_sheets,
            *([extract.sheet(extract.select(accounts))] for extract in EXTRACTS),
        ]
        write_tasks = _plan_summary_writes(
            monthly_sheets, f"{staging_dir}/{summary_name}"
        )
        for name, sheets in zip(book_names, books):
            write_tasks += plan_book_writes(
                spark, f"{staging_dir}/{name}", sheets, sheet_format
            )
        run_concurrently(spark, write_tasks)
    return count_sheet_rows(spark, output_root, book_names)


def _plan_summary_writes(monthly_sheets: Sequence[Sheet], path: str) -> list[WriteTask]:
    reports = {
        sheet.title: sheet.rows
        for sheet in monthly_sheets
        if sheet.title in SUMMARY_LAYOUTS
    }
    return [
        lambda: write_message(render_message_lines(reports), f"{path}/message"),
        lambda: build_summary_cells(reports).write.parquet(f"{path}/tables"),
        lambda: heat_scores(reports).write.parquet(f"{path}/heat_scores"),
    ]


def count_sheet_rows(
    spark: SparkSession, output_root: str, book_names: Iterable[str]
) -> DataFrame:
    """Return the row count of each sheet in the given books, computed from the published files."""
    books = {name: Book(spark, f"{output_root}/{name}") for name in book_names}
    return union_all(
        book.read(entry).select(
            F.lit(name).alias("book"),
            F.lit(entry.sheet_no).alias("sheet_no"),
            F.lit(entry.query_name).alias("query_name"),
            F.count("*").alias("row_count"),
        )
        for name, book in books.items()
        for entry in book.contents
    )
