"""Roll up accounts into ordered report rows: details, subtotals and the grand total.

Accounts are first pre-aggregated into additive measures. These can be re-aggregated, so several reports can
share one scan of the accounts and a streaming job can update the aggregates incrementally.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldreach.functions.numbers import half_even, percent
from fieldreach.operators.frames import append_null_row
from fieldreach.operators.keyed import sum_per_key
from fieldreach.operators.ordering import number_rows
from fieldreach.plans.contacts.profile import PREVIOUS_DAY_COUNTS

COVERAGES = ("call_coverage", "visit_coverage", "total_coverage")
INTENSITIES = ("call_intensity", "visit_intensity", "total_intensity")
MEASURES = ("accounts", *PREVIOUS_DAY_COUNTS, *COVERAGES, *INTENSITIES)

GRAND_TOTAL = "Grand Total"
SUBTOTAL_SUFFIX = " Total"

Rounding = Callable[[Column], Column]


def one_decimal(value: Column) -> Column:
    """Round half-even to one decimal place, the default for report layouts."""
    return half_even(value, 1)


class GroupOrder(Enum):
    """Sort order of the groups in a two-key report. Ties are always broken by key."""

    BY_KEY = "by key"
    SHORTEST_FIRST = "fewest detail lines first"
    LONGEST_FIRST = "most detail lines first"


@dataclass(frozen=True)
class ReportLayout:
    """Grouping, rounding and sort configuration for a coverage report.

    Attributes:
        keys: One or two grouping columns. With two, each value of the first gets a subtotal.
        day_calls: Previous-day call count column to also show as a percentage, or None to omit
            previous-day activity.
        rounding: Rounding function for percentages in detail and subtotal rows.
        total_rounding: Rounding function for percentages in the grand total.
        group_order: Sort order of the first key's values.
        long: Whether the row count grows with the portfolio, as it does for staff but not for locations
            and buckets. Long reports use distributed row numbering.
        whole_subtotals: Whether subtotals include accounts whose second key is null. These accounts are still
            excluded from the detail rows and the grand total.
    """

    keys: tuple[str, ...]
    day_calls: str | None = "total_ftd_calls"
    rounding: Rounding = one_decimal
    total_rounding: Rounding = one_decimal
    group_order: GroupOrder = GroupOrder.BY_KEY
    long: bool = False
    whole_subtotals: bool = False


def has_non_null_keys(keys: Sequence[str]) -> Column:
    """Return a predicate that all keys are non-null, which an account must satisfy to count in a detail row."""
    return reduce(and_, (F.col(key).isNotNull() for key in keys))


def aggregate_measures(accounts: DataFrame, *keys: str) -> DataFrame:
    """Count accounts and sum their measures, grouped by ``keys``."""
    return sum_per_key(
        accounts.withColumn("accounts", F.lit(1)).select(*keys, *MEASURES), keys
    )


def build_coverage_report(
    accounts: DataFrame, layout: ReportLayout, per: Sequence[str] = ()
) -> DataFrame:
    """Build a coverage report, or a separate report for each distinct value of the ``per`` columns.

    Accounts with a null key are excluded from detail rows. Without ``per``, empty input still yields a grand total.
    """
    return _build_report(aggregate_measures(accounts, *per, *layout.keys), layout, per)


def build_report_from_aggregates(agg_df: DataFrame, layout: ReportLayout) -> DataFrame:
    """Build a coverage report from pre-aggregated measures whose grouping keys include the layout's keys."""
    return _build_report(
        sum_per_key(agg_df.select(*layout.keys, *MEASURES), layout.keys), layout, ()
    )


def _build_report(
    agg_df: DataFrame, layout: ReportLayout, per: Sequence[str]
) -> DataFrame:
    numbered_df = _add_line_numbers(_roll_up_lines(agg_df, layout, per), layout, per)
    return numbered_df.select(
        *per, "line_no", *_label_columns(layout.keys), *_measure_columns(layout)
    )


def _roll_up_lines(
    agg_df: DataFrame, layout: ReportLayout, per: Sequence[str]
) -> DataFrame:
    """Compute detail, subtotal and grand total rows. A key is null if and only if the row rolls it up."""
    keys = layout.keys
    grouping_sets = [[*per, *keys[:depth]] for depth in range(len(keys) + 1)]
    is_grand_total = F.grouping(keys[0]) == 1
    sums = _line_aggregates()
    if layout.whole_subtotals:
        sums = sums | {
            name: F.when(is_grand_total, sums[name]).otherwise(F.sum(name))
            for name in MEASURES
        }
    return (
        (agg_df if per else append_null_row(agg_df))
        .withColumn("listed", has_non_null_keys(keys))
        .groupingSets(grouping_sets, *per, *keys)
        .agg(is_grand_total, *sums.values())
        .toDF(*per, *keys, "is_grand_total", *sums)
        .filter(F.col("is_grand_total") | (F.col("details") > 0))
    )


@cache
def _line_aggregates() -> dict[str, Column]:
    """Return expressions that count the ``listed`` rows and sum their measures and rounded mean intensities.

    Means are summed as whole tenths so that, unlike a sum of rounded doubles, the result is exact and
    independent of row order.
    """
    values = {"details": F.lit(1)} | {name: F.col(name) for name in MEASURES}
    values |= {
        f"{name}_tenths": F.rint(F.try_divide(name, "accounts") * 10)
        for name in INTENSITIES
    }
    is_listed = F.col("listed")
    return {
        name: F.sum(F.when(is_listed, value).otherwise(0))
        for name, value in values.items()
    }


def _add_line_numbers(
    report: DataFrame, layout: ReportLayout, per: Sequence[str]
) -> DataFrame:
    sort_columns = [F.col("is_grand_total")]
    if layout.group_order is not GroupOrder.BY_KEY:
        group_window = Window.partitionBy(*per, layout.keys[0])
        report = report.withColumn("group_length", F.max("details").over(group_window))
        direction = F.asc if layout.group_order is GroupOrder.SHORTEST_FIRST else F.desc
        sort_columns.append(direction("group_length"))
    sort_columns += [F.asc_nulls_last(key) for key in layout.keys]

    if layout.long:
        if per:
            raise ValueError(
                "a long report is numbered as a whole and cannot be split with per"
            )
        return number_rows(report, sort_columns, "line_no")
    line_no = (
        F.row_number()
        .over(Window.partitionBy(*per).orderBy(*sort_columns))
        .cast("long")
    )
    return report.withColumn("line_no", line_no)


def _label_columns(keys: Sequence[str]) -> list[Column]:
    first_key = F.col(keys[0]).cast("string")
    first_label = (
        F.when(F.col("is_grand_total"), GRAND_TOTAL)
        .when(F.col(keys[-1]).isNull(), F.concat(first_key, F.lit(SUBTOTAL_SUFFIX)))
        .otherwise(first_key)
    )
    other_labels = [
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias(key) for key in keys[1:]
    ]
    return [first_label.alias(keys[0]), *other_labels]


def _measure_columns(layout: ReportLayout) -> list[Column | str]:
    def percent_of_accounts(name: str) -> Column:
        return _percentage_column(name, layout.rounding, layout.total_rounding)

    columns = ["accounts"]
    if layout.day_calls:
        columns += [
            "click_to_ftd_calls",
            "total_ftd_calls",
            percent_of_accounts(layout.day_calls),
        ]
        columns += ["ftd_visits", percent_of_accounts("ftd_visits")]
    return [
        *columns,
        *COVERAGES,
        *map(_mean_column, INTENSITIES),
        *map(percent_of_accounts, COVERAGES),
    ]


@cache
def _percentage_column(
    name: str, rounding: Rounding, total_rounding: Rounding
) -> Column:
    raw_pct = percent(F.col(name), F.col("accounts"))
    rounded_pct = F.when(F.col("is_grand_total"), total_rounding(raw_pct)).otherwise(
        rounding(raw_pct)
    )
    return rounded_pct.alias(f"{name}_pct")


@cache
def _mean_column(name: str) -> Column:
    """Return the per-account mean of a measure.

    By business convention, the grand total instead uses the unweighted mean of the rounded detail rows.
    """
    detail_mean = F.rint(F.try_divide(f"{name}_tenths", "details")) / 10
    account_mean = one_decimal(F.try_divide(name, "accounts"))
    return (
        F.when(F.col("is_grand_total"), detail_mean).otherwise(account_mean).alias(name)
    )
