"""Build and publish the monthly book, which contains eight reports and the account table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldreach.cycle import REPORT_DATE, format_month_label
from fieldreach.jobs import job
from fieldreach.operators.frames import union_all
from fieldreach.plans.accounts.table import build_account_table, is_open
from fieldreach.plans.publishing.book import Sheet, publish_book
from fieldreach.plans.reports import coverage
from fieldreach.plans.reports.disposition import disposition_by_zone
from fieldreach.plans.reports.lines import (
    build_coverage_report,
    build_report_from_aggregates,
    aggregate_measures,
)
from fieldreach.storage.scratch import (
    checkpoint,
    materialize,
    resolve_output_dir,
    new_scratch_folder,
)

# (title, query name, layout) of the first sheets, in order. All group by location, bucket or intensity keys.
_GEOGRAPHY_SHEETS = (
    ("Bucket and Zone Level", "report_bucket_zone", coverage.BUCKET_ZONE),
    ("Zone Level", "report_zone", coverage.ZONE),
    ("Zone and Bucket Level", "report_zone_bucket", coverage.ZONE_BUCKET),
    ("State Level", "report_state_bucket", coverage.STATE_BUCKET),
    ("Call Intensity Lvl Zero & One", "report_call_intensity", coverage.CALL_INTENSITY),
    (
        "Visit Intensity Lvl Zero & One",
        "report_visit_intensity",
        coverage.VISIT_INTENSITY,
    ),
)


def monthly_book_name(report_date: date) -> str:
    """Return the book name for the report month. Daily runs share the name, so each overwrites the last."""
    return f"Monthly Collection Coverage {format_month_label(report_date)}"


def build_data_sheet(accounts: DataFrame, report_date: date) -> Sheet:
    """Build the sheet that lists every account."""
    return Sheet(f"{format_month_label(report_date)} Data", "account_table", accounts)


def build_monthly_sheets(accounts: DataFrame, report_date: date) -> list[Sheet]:
    """Build the book's nine sheets from a materialized account table. The first six share a single scan."""
    open_accounts = accounts.filter(is_open())
    keys = sorted({key for _, _, layout in _GEOGRAPHY_SHEETS for key in layout.keys})
    agg_df = checkpoint(
        aggregate_measures(coverage.with_low_intensity_keys(open_accounts), *keys)
    )
    return [
        *(
            Sheet(title, name, build_report_from_aggregates(agg_df, layout))
            for title, name, layout in _GEOGRAPHY_SHEETS
        ),
        Sheet(
            "Allocated Officer Level",
            "report_officer",
            build_coverage_report(open_accounts, coverage.OFFICER),
        ),
        Sheet(
            "Disposition Report",
            "report_disposition",
            disposition_by_zone(open_accounts),
        ),
        build_data_sheet(accounts, report_date),
    ]


@job
def monthly_book_export(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
    sheet_format: str = "parquet",
    stored_table: str | None = None,
) -> DataFrame:
    """Publish the monthly book and read back every cell of its eight reports."""
    accounts_plan = build_account_table(spark, input_dir, report_date, stored_table)
    output_root = resolve_output_dir(spark, output_dir)
    with new_scratch_folder(spark) as scratch_dir:
        sheets = build_monthly_sheets(
            (
                accounts_plan
                if stored_table
                else materialize(accounts_plan, f"{scratch_dir}/account_table")
            ),
            report_date,
        )
        book = publish_book(
            spark, output_root, monthly_book_name(report_date), sheets, sheet_format
        )
    return union_all(
        book.read_cells(entry) for entry in book.contents if entry.numbered
    )


@job
def account_sheet(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
    sheet_format: str = "parquet",
    stored_table: str | None = None,
) -> DataFrame:
    """Publish only the account sheet for business users and read it back as text with the original column names."""
    accounts = build_account_table(spark, input_dir, report_date, stored_table)
    output_root = resolve_output_dir(spark, output_dir)
    name = f"Account Data {format_month_label(report_date)}"
    book = publish_book(
        spark,
        output_root,
        name,
        [build_data_sheet(accounts, report_date)],
        sheet_format,
    )
    return book.read(book.contents[0]).toDF(*accounts.columns)
