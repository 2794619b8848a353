"""Render the daily summary as an HTML email body. The scheduler is responsible for sending it."""

from collections.abc import Mapping
from datetime import date
from html import escape

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.cycle import REPORT_DATE, format_day_label
from fieldreach.jobs import job
from fieldreach.operators.frames import union_all
from fieldreach.plans.reports.headers import header
from fieldreach.plans.reports.summary import (
    HEAT_MEASURES,
    is_highlighted,
    read_summary_reports,
    with_heat,
)
from fieldreach.storage.publish import replacing
from fieldreach.storage.scratch import checkpoint, resolve_output_dir

# Business-defined colours: the heat map scale (worst, midpoint, best) and the header and total row background.
HEAT_SCALE = ("#f8696b", "#ffeb82", "#63be7b")
TOTALS_TINT = "#d9e1f2"

_TABLE_TAG = '<table border="1" cellpadding="4" style="border-collapse:collapse;text-align:center">'
_HIGHLIGHTED_ROW_TAG = f'<tr style="font-weight:bold;background:{TOTALS_TINT}">'


def heat_colour(score: Column) -> Column:
    """Map a score in [0, 1] to a ``#rrggbb`` colour by interpolating between adjacent ``HEAT_SCALE`` colours."""

    def interpolate_channel(low: int, mid: int, high: int) -> Column:
        endpoint = F.when(score < 0.5, low).otherwise(high)
        return F.rint(mid + (endpoint - mid) * F.abs(score * 2 - 1)).cast("int")

    channels = map(
        interpolate_channel, *(bytes.fromhex(colour[1:]) for colour in HEAT_SCALE)
    )
    return F.when(score.isNotNull(), F.format_string("#%02x%02x%02x", *channels))


def _render_cell(name: str) -> Column:
    text = F.coalesce(F.col(name).cast("string"), F.lit(labels.DASH))
    for character in "&<>":
        text = F.replace(text, F.lit(character), F.lit(escape(character)))
    if name not in HEAT_MEASURES:
        return F.format_string("<td>%s</td>", text)
    colour = F.coalesce(heat_colour(F.col("heat")[name]), F.lit("inherit"))
    return F.format_string('<td style="background:%s">%s</td>', colour, text)


def _render_table_rows(table_no: int, title: str, report: DataFrame) -> DataFrame:
    columns = report.drop("line_no").columns
    header_cells = "".join(f"<th>{escape(header(name))}</th>" for name in columns)
    html = F.concat_ws(
        "",
        F.when(
            F.col("line_no") == 1,
            f"<h3>{escape(title)}</h3>{_TABLE_TAG}{_HIGHLIGHTED_ROW_TAG}{header_cells}</tr>",
        ),
        F.when(is_highlighted(), _HIGHLIGHTED_ROW_TAG).otherwise("<tr>"),
        *map(_render_cell, columns),
        F.when(F.col("is_last"), "</tr></table>").otherwise("</tr>"),
    )
    return with_heat(report).select(
        F.lit(table_no).alias("table_no"), "line_no", html.alias("html")
    )


def render_message_lines(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Render one HTML fragment per report row. Concatenating the fragments in order produces the message."""
    tables = (
        _render_table_rows(table_no, title, report)
        for table_no, (title, report) in enumerate(reports.items(), start=1)
    )
    return union_all(tables)


def write_message(html_lines: DataFrame, path: str) -> None:
    """Write the output of ``render_message_lines`` as a single text file.

    A single partition is safe because the row count is bounded by the number of zones and buckets.
    """
    html_lines.repartition(1).sortWithinPartitions("table_no", "line_no").select(
        "html"
    ).write.text(path)


@job
def summary_message(
    spark: SparkSession,
    input_dir: str,
    report_date: date = REPORT_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the two daily summary tables as HTML, with highlighted total rows and heat map colours."""
    html_lines = checkpoint(
        render_message_lines(read_summary_reports(spark, input_dir, report_date))
    )
    name = f"Coverage Message {format_day_label(report_date)}"
    with replacing(spark, resolve_output_dir(spark, output_dir), [name]) as staging_dir:
        write_message(html_lines, f"{staging_dir}/{name}")
    return html_lines
