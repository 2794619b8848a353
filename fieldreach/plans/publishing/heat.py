"""Heat map scores for the monthly book."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.cycle import REPORT_DATE
from fieldreach.jobs import job
from fieldreach.operators.frames import union_all
from fieldreach.plans.accounts.table import build_account_table
from fieldreach.plans.publishing.book import Sheet
from fieldreach.plans.publishing.monthly import build_monthly_sheets
from fieldreach.plans.reports.disposition import TOTAL, ZONES, share_column
from fieldreach.storage.scratch import checkpoint, materialize, new_scratch_folder

# Columns included in the heat map on any sheet that contains them.
BOOK_HEAT_MEASURES = (
    "total_ftd_calls_pct",
    "ftd_visits_pct",
    "call_intensity",
    "visit_intensity",
    "call_coverage_pct",
    *map(share_column, (*ZONES, TOTAL)),
)
# Pruned because no report or score uses them, and they drive most of the account table's size and joins.
_UNUSED_COLUMNS = (
    "customer_name",
    "officer_mobile",
    "risk_segment_1",
    "risk_segment_2",
    "ptp_date",
    "ptp_type",
)


def score_sheets(sheets: Sequence[Sheet]) -> DataFrame:
    """Compute ``heat`` for each heat map cell: 0 at the column minimum, 0.5 at the exact median, 1 at the maximum.

    Total rows are included. A constant column gets null scores. The values are counts and rounded numbers with
    low cardinality, so the frequency-based median stays cheap regardless of sheet size.
    """
    cells = checkpoint(union_all(map(_unpivot_measures, sheets)))
    group_keys = ["query_name", "measure_name"]
    value = F.col("measure_value")
    median = F.col("median_value")
    measure_stats = cells.groupBy(*group_keys).agg(
        F.min(value).alias("lowest"),
        F.median(value).alias("median_value"),
        F.max(value).alias("highest"),
    )
    min_value = F.col("lowest")
    max_value = F.col("highest")
    heat_score = (
        F.when(value < median, 0.5 * (value - min_value) / (median - min_value))
        .when(value > median, 0.5 + 0.5 * (value - median) / (max_value - median))
        .when(min_value < max_value, 0.5)
    )
    # The stats are safe to broadcast: at most one row per sheet and measure.
    return cells.join(F.broadcast(measure_stats), group_keys).select(
        *cells.columns, median, heat_score.alias("heat")
    )


def _unpivot_measures(sheet: Sheet) -> DataFrame:
    sheet_columns = sheet.rows.columns
    row_id_columns = [
        (F.col(name) if name in sheet_columns else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in (("line_no", "long"), ("application_no", "string"))
    ]
    measures = {
        name: F.col(name).cast("double")
        for name in BOOK_HEAT_MEASURES
        if name in sheet_columns
    }
    keys = [F.lit(sheet.query_name).alias("query_name"), *row_id_columns]
    cells = sheet.rows.withColumns(measures).unpivot(
        keys, list(measures), "measure_name", "measure_value"
    )
    return cells.filter(F.col("measure_value").isNotNull())


@job
def book_heat_scores(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    stored_table: str | None = None,
) -> DataFrame:
    """Compute heat map scores for the key measures on every sheet of the monthly book."""
    accounts_plan = build_account_table(
        spark, input_dir, report_date, stored_table
    ).drop(*_UNUSED_COLUMNS)
    with new_scratch_folder(spark) as scratch_dir:
        accounts = (
            accounts_plan
            if stored_table
            else materialize(accounts_plan, f"{scratch_dir}/account_table")
        )
        return score_sheets(build_monthly_sheets(accounts, report_date))
