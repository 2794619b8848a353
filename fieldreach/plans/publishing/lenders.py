"""Per-lender report packs, each containing only that lender's open accounts and zone report."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.cycle import REPORT_DATE, format_month_label
from fieldreach.jobs import job
from fieldreach.plans.accounts.table import open_field_accounts
from fieldreach.plans.reports.coverage import ZONE
from fieldreach.plans.reports.lines import build_coverage_report
from fieldreach.storage.publish import write_partitioned, replacing
from fieldreach.storage.scratch import resolve_output_dir

ACCOUNTS_SHEET = "open_accounts"
ZONE_REPORT_SHEET = "zone_report"


def packs_folder_name(report_date: date) -> str:
    """Return the directory name for the report month's lender packs."""
    return f"Lender Packs {format_month_label(report_date)}"


def lender_folder(lender: Column) -> Column:
    """Build a filesystem-safe directory name from a readable slug and a hash of the exact lender name.

    The hash prevents collisions between names that differ only in case, accents or punctuation.
    """
    slug = F.regexp_replace(lender, "[^A-Za-z0-9]+", "-").substr(1, 60)
    return F.concat(slug, F.lit("_"), F.sha2(lender, 256).substr(1, 16))


def publish_lender_packs(
    open_accounts: DataFrame, output_root: str, name: str
) -> DataFrame:
    """Write all packs partitioned as ``name/lender=<lender>/sheet=<sheet>`` and read back the zone reports."""
    spark = open_accounts.sparkSession

    def write_sheet(df: DataFrame, packs_dir: str, sheet_name: str) -> None:
        output_df = df.withColumns(
            {"lender": lender_folder(F.col("nbfc")), "sheet": F.lit(sheet_name)}
        )
        write_partitioned(output_df, packs_dir, "lender", "sheet")

    def read_sheet(
        template_df: DataFrame, packs_dir: str, sheet_name: str
    ) -> DataFrame:
        reader = spark.read.schema(
            f"{template_df.schema.toNullable().toDDL()}, lender string, sheet string"
        )
        return (
            reader.parquet(packs_dir)
            .filter(F.col("sheet") == sheet_name)
            .select(*template_df.columns)
        )

    with replacing(spark, output_root, [name]) as staging_dir:
        staged_path = f"{staging_dir}/{name}"
        write_sheet(
            open_accounts.filter(F.col("nbfc").isNotNull()), staged_path, ACCOUNTS_SHEET
        )
        reports = build_coverage_report(
            read_sheet(open_accounts, staged_path, ACCOUNTS_SHEET), ZONE, per=["nbfc"]
        )
        write_sheet(reports, staged_path, ZONE_REPORT_SHEET)
    return read_sheet(reports, f"{output_root}/{name}", ZONE_REPORT_SHEET)


@job
def lender_packs(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one pack per lender, replacing all existing packs for the month, and return the zone reports."""
    accounts = open_field_accounts(spark, input_dir, report_date)
    return publish_lender_packs(
        accounts, resolve_output_dir(spark, output_dir), packs_folder_name(report_date)
    )
