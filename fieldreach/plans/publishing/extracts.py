"""Extracts for the field teams, listing open accounts with at most one contact in a channel."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.concurrency import run_concurrently
from fieldreach.cycle import REPORT_DATE, format_month_label
from fieldreach.jobs import job
from fieldreach.plans.accounts.table import build_account_table, is_open
from fieldreach.plans.publishing.book import Sheet, plan_book_writes
from fieldreach.plans.reports.coverage import LOW_INTENSITY
from fieldreach.storage.publish import replacing
from fieldreach.storage.scratch import materialize, resolve_output_dir

_TYPED_ROWS_DIR = "_rows/typed"


@dataclass(frozen=True)
class Extract:
    """Definition of a contact channel's extract, published as a single-sheet book."""

    channel: str
    intensity: str
    query_name: str

    def book_name(self, report_date: date) -> str:
        return (
            f"Zero and One {self.channel} Intensity {format_month_label(report_date)}"
        )

    def select(self, accounts: DataFrame) -> DataFrame:
        """Filter the account table to open accounts with low contact intensity in this channel."""
        return accounts.filter(is_open() & (F.col(self.intensity) <= LOW_INTENSITY))

    def sheet(self, df: DataFrame) -> Sheet:
        return Sheet(f"{self.channel} Intensity Lvl 0 & 1", self.query_name, df)


CALL_EXTRACT = Extract(labels.CALL, "call_intensity", "extract_call_01")
VISIT_EXTRACT = Extract(labels.VISIT, "visit_intensity", "extract_visit_01")
EXTRACTS = (CALL_EXTRACT, VISIT_EXTRACT)


def publish_extract(
    extract: Extract,
    accounts: DataFrame,
    report_date: date,
    output_root: str,
    sheet_format: str = "parquet",
) -> DataFrame:
    """Publish an extract of the account table and return its rows with data types and nulls preserved.

    The typed rows are stored in the book's ``_rows`` directory so that the next run overwrites them too.
    """
    spark = accounts.sparkSession
    name = extract.book_name(report_date)
    with replacing(spark, output_root, [name]) as staging_dir:
        df = materialize(
            extract.select(accounts), f"{staging_dir}/{name}/{_TYPED_ROWS_DIR}"
        )
        run_concurrently(
            spark,
            plan_book_writes(
                spark, f"{staging_dir}/{name}", [extract.sheet(df)], sheet_format
            ),
        )
    return spark.read.schema(df.schema).parquet(
        f"{output_root}/{name}/{_TYPED_ROWS_DIR}"
    )


@job
def extract_call_01(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
    sheet_format: str = "parquet",
    stored_table: str | None = None,
) -> DataFrame:
    """Publish the open accounts with at most one call."""
    accounts = build_account_table(spark, input_dir, report_date, stored_table)
    return publish_extract(
        CALL_EXTRACT,
        accounts,
        report_date,
        resolve_output_dir(spark, output_dir),
        sheet_format,
    )


@job
def extract_visit_01(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
    sheet_format: str = "parquet",
    stored_table: str | None = None,
) -> DataFrame:
    """Publish the open accounts with at most one visit."""
    accounts = build_account_table(spark, input_dir, report_date, stored_table)
    return publish_extract(
        VISIT_EXTRACT,
        accounts,
        report_date,
        resolve_output_dir(spark, output_dir),
        sheet_format,
    )
