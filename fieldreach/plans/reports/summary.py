"""The two daily summary tables and their heat map scores.

Both are aggregated reports with at most one detail row per zone and bucket, regardless of portfolio size.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreach.cycle import REPORT_DATE
from fieldreach.jobs import job
from fieldreach.operators.frames import union_all
from fieldreach.plans.accounts.table import read_open_accounts
from fieldreach.plans.reports.coverage import ZONE, ZONE_BUCKET
from fieldreach.plans.reports.headers import header
from fieldreach.plans.reports.lines import (
    build_report_from_aggregates,
    aggregate_measures,
)
from fieldreach.storage.scratch import checkpoint

SUMMARY_LAYOUTS = {"Zone Level": ZONE, "Zone and Bucket Level": ZONE_BUCKET}

# Measures included in the heat map.
HEAT_MEASURES = (
    "total_ftd_calls_pct",
    "ftd_visits_pct",
    "call_intensity",
    "visit_intensity",
    "call_coverage_pct",
    "total_coverage_pct",
)


def cell(
    header_text: str, text: Column | None = None, number: Column | None = None
) -> Column:
    """Build a table cell as a struct of ``header``, ``text_value`` and ``number_value``."""
    return F.struct(
        F.lit(header_text).alias("header"),
        F.lit(text).cast("string").alias("text_value"),
        F.lit(number).cast("double").alias("number_value"),
    )


def is_highlighted() -> Column:
    """Return a predicate matching the rows to highlight as totals."""
    return F.col("zone_name").rlike("(?i)total")


def with_heat(report: DataFrame) -> DataFrame:
    """Add ``is_last`` and a ``heat`` struct with each heat map measure min-max scaled to [0, 1].

    The last row (the grand total) is excluded. A measure that is constant across the other rows gets null scores.
    """
    report_window = Window.partitionBy()

    def min_max_scale(name: str) -> Column:
        value = F.when(~F.col("is_last"), F.col(name))
        min_value = F.min(value).over(report_window)
        max_value = F.max(value).over(report_window)
        return F.try_divide(value - min_value, max_value - min_value).alias(name)

    is_last = F.col("line_no") == F.max("line_no").over(report_window)
    return report.withColumn("is_last", is_last).withColumn(
        "heat", F.struct(*map(min_max_scale, HEAT_MEASURES))
    )


def _union_with_titles(
    reports: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        transform(report).select(F.lit(title).alias("title"), "*")
        for title, report in reports.items()
    )


def build_summary_cells(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the reports to one row per cell, flagging cells in total rows as ``highlighted``."""

    def unpivot_cells(report: DataFrame) -> DataFrame:
        cells = [
            (
                cell(header(name), text=F.col(name))
                if dtype == "string"
                else cell(header(name), number=F.col(name))
            )
            for name, dtype in report.drop("line_no").dtypes
        ]
        return report.select(
            "line_no", F.inline(F.array(*cells)), is_highlighted().alias("highlighted")
        )

    return _union_with_titles(reports, unpivot_cells)


def heat_scores(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one heat map score per report row and measure, excluding grand totals."""
    scores = [
        F.struct(
            F.lit(name).alias("measure_name"),
            "zone_name",
            F.col(name).alias("measure_value"),
            F.col("heat")[name].alias("heat"),
        )
        for name in HEAT_MEASURES
    ]

    def unpivot_scores(report: DataFrame) -> DataFrame:
        return (
            with_heat(report)
            .filter(~F.col("is_last"))
            .select("line_no", F.inline(F.array(*scores)))
        )

    return _union_with_titles(reports, unpivot_scores)


def read_summary_reports(
    spark: SparkSession,
    input_dir: str,
    report_date: date,
    stored_table: str | None = None,
) -> dict[str, DataFrame]:
    """Return the summary reports keyed by title, built from a single scan of the inputs."""
    agg_df = checkpoint(
        aggregate_measures(
            read_open_accounts(spark, input_dir, report_date, stored_table),
            *ZONE_BUCKET.keys
        )
    )
    return {
        title: build_report_from_aggregates(agg_df, layout)
        for title, layout in SUMMARY_LAYOUTS.items()
    }


@job
def summary_tables(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    stored_table: str | None = None,
) -> DataFrame:
    """Return the cells of the two daily summary tables with their display headers."""
    return build_summary_cells(
        read_summary_reports(spark, input_dir, report_date, stored_table)
    )


@job
def summary_heat_scores(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    stored_table: str | None = None,
) -> DataFrame:
    """Compute heat map scores for the key measures in the summary tables."""
    return heat_scores(
        read_summary_reports(spark, input_dir, report_date, stored_table)
    )
