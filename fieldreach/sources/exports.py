"""Definitions and readers for the collections desk's CSV exports, which use their own file names and headers."""

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.cycle import format_day_label
from fieldreach.functions.dates import normalize_date_string, parse_day
from fieldreach.functions.numbers import parse_double, parse_integer
from fieldreach.functions.text import is_blank
from fieldreach.sources import schemas
from fieldreach.sources.schemas import TableSchema
from fieldreach.sources.tables import InputError, require_columns
from fieldreach.storage.delimited import read_cells, read_headers
from fieldreach.storage.files import Files

_CELL_PARSERS = {
    "int": parse_integer,
    "double": parse_double,
    "date": lambda cell: parse_day(normalize_date_string(cell)),
}
# Spark formats the URI scheme and host differently in file listings and in row metadata.
_SCHEME_AND_HOST = r"^[^/]*:(//[^/]*)?"
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class Export:
    """Mapping between a CSV export and an input table.

    Attributes:
        table: Target table, whose core columns the export provides.
        title: Base name of the export's file or directory.
        headers: Source header for each required column. The column name itself is also accepted.
        optional: Source header for each extra column, loaded only if present in the export.
        dated: Whether the export is produced daily, with the date appended to the title.
        position: Name of a column generated from the row's position rather than read from the export.
    """

    table: TableSchema
    title: str
    headers: dict[str, str]
    optional: dict[str, str] = field(default_factory=dict)
    dated: bool = False
    position: str | None = None


ACCOUNT_EXPORT = Export(
    schemas.LOAN_ACCOUNTS,
    "Account Export",
    headers={
        "application_no": "ApplicationNo",
        "nbfc": "Nbfc",
        "dpd_bucket": "DpdBucket",
        "opening_pos": "OpeningPos",
        "paid_emi_count": "NoOfPaidEmiInCurrentMonth",
        "city": "City",
        "state_name": "State",
        "zone_name": "Zone",
    },
    optional={
        "last_payment_date": "LastPaymentDate",
        "bounce_status": "BounceStatus",
        "category": "Category",
        "mob": "MOB",
    },
    dated=True,
)
CONTACT_EXPORT = Export(
    schemas.CONTACT_LOG,
    "Contact Export",
    headers={
        "application_id": "Application Id",
        "customer_name": "Name",
        "contact_date": "Date Of Call Or Visit",
        "contact_time": "Time of Call/Visit",
        "feedback_type": "Feedback Type",
        "disposition": "Disposition",
        "ptp_date": "Ptp Date",
    },
    dated=True,
    position="contact_id",
)
ALLOCATION_SHEET = Export(
    schemas.ALLOCATIONS,
    "Allocation Sheet",
    headers={
        "application_no": "ApplicationNo",
        "officer_name": "Officer Name",
        "officer_mobile": "Officer mobile",
        "officer_emp_id": "Officer EMP ID",
        "cluster_name": "Cluster",
        "allocation_logic": "Allocation Logic",
        "allocation_status": "Allocation Status",
    },
    position="row_no",
)
RISK_SHEET = Export(
    schemas.RISK_SCRUB,
    "Risk Scrub",
    headers={"loan_acc_no": "loanaccno", "prediction": "Prediction"},
    position="row_no",
)
ROSTER_SHEET = Export(
    schemas.STAFF_ROSTER,
    "Staff Roster",
    headers={
        "employee_id": "Employee Id",
        "job_role": "Job Role",
        "reports_to": "Reports To",
    },
    position="row_no",
)
DELINQUENCY_SHEET = Export(
    schemas.DELINQUENCY_BASE,
    "Delinquency Base",
    headers={"application_no": "ApplicationNo", "pending_emi_count": "PendingEmiCount"},
)
EXPORTS = (
    ACCOUNT_EXPORT,
    CONTACT_EXPORT,
    ALLOCATION_SHEET,
    RISK_SHEET,
    ROSTER_SHEET,
    DELINQUENCY_SHEET,
)


def export_name(export: Export, report_date: date) -> str:
    """The export's name on a report date: ``Account Export 05-Feb-2025``, or just ``Staff Roster``."""
    return (
        f"{export.title} {format_day_label(report_date)}"
        if export.dated
        else export.title
    )


def find_export(
    spark: SparkSession, export_dir: str, export: Export, report_date: date
) -> str:
    """Return the path of the export's file or directory, which may have a ``.csv`` suffix."""
    fs = Files(spark)
    base_path = f"{export_dir}/{export_name(export, report_date)}"
    for path in (base_path, f"{base_path}.csv"):
        if fs.exists(path) and fs.any_file(path):
            return path
    raise InputError(f"the export {base_path} is missing")


def read_export(spark: SparkSession, path: str, export: Export) -> DataFrame:
    """Parse every row of an export into its table's declared types, adding two data quality columns.

    ``fault`` is null for valid rows. For rows with the wrong field count or an invalid number in a core column, it
    contains the ``reason``, the ``file`` and the raw ``cells``. A parse failure in an optional column does not
    invalidate the row; the value becomes null and is counted in ``unreadable_cells``.

    Columns are matched by header, so they may be in any order, and other columns, even unnamed ones, are ignored.
    Directories are read recursively, and all files must have the same header. Fields may contain line breaks, so
    files are not splittable: a large export should be a directory of many files.
    """
    source_headers, files = read_headers(spark, path)
    _require_equal_headers(spark, files)
    header_by_column = {
        name: name if name in source_headers else header
        for name, header in (export.headers | export.optional).items()
    }
    require_columns(
        path, source_headers, (header_by_column[name] for name in export.headers)
    )
    raw_cols = {
        name: F.col(f"cell_{source_headers.index(header)}")
        for name, header in header_by_column.items()
        if header in source_headers
    }

    types = export.table.columns(*export.optional)
    parsed_cols = {
        name: _CELL_PARSERS[types[name]](col)
        for name, col in raw_cols.items()
        if types[name] != "string"
    }

    def count_parse_failures(columns: dict[str, str]) -> Column:
        failures = [
            parsed_cols[name].isNull() & ~is_blank(raw_cols[name])
            for name in columns
            if name in parsed_cols
        ]
        return sum((failure.cast("int") for failure in failures), F.lit(0))

    def build_error(reason: str, raw_record: Column) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"), "file", raw_record.alias("cells")
        )

    df = read_cells(spark, path, len(source_headers)).select(
        "*",
        F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "").alias("file"),
        (F.monotonically_increasing_id() % _ROWS_PER_TASK).alias("row_in_task"),
    )
    output_cols = raw_cols | parsed_cols
    if export.position:
        df = df.join(_index_files(spark, files), "file", "left")
        file_no = F.coalesce(
            "file_no",
            F.raise_error(F.concat("file", F.lit(" appeared while it was being read"))),
        )
        output_cols = {
            export.position: file_no * _ROWS_PER_TASK + F.col("row_in_task") + 1
        } | output_cols

    raw_json = F.to_json(
        F.array(*(f"cell_{index}" for index in range(len(source_headers))))
    )
    first_error = F.when(
        F.col("misfit").isNotNull(), build_error("bad_width", F.col("misfit"))
    ).when(
        count_parse_failures(export.headers) > 0, build_error("bad_number", raw_json)
    )
    output_cols |= {
        "fault": first_error,
        "unreadable_cells": count_parse_failures(export.optional),
    }
    return df.select(*(col.alias(name) for name, col in output_cols.items()))


def _require_equal_headers(spark: SparkSession, files: Sequence[str]) -> None:
    header_lines = zip(files, map(Files(spark).first_line, files))
    file_by_header = {
        tuple(next(csv.reader([line.removeprefix("\ufeff")]))): file
        for file, line in header_lines
        if line
    }
    if len(file_by_header) > 1:
        reference_file, mismatched_file, *_ = file_by_header.values()
        raise InputError(
            f"in {mismatched_file}, the header does not conform to that of {reference_file}"
        )


def _index_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Number the files in full path order. Row positions increase across files, with possible gaps between them."""
    paths = sorted((re.sub(_SCHEME_AND_HOST, "", file) for file in files), key=unquote)
    return spark.createDataFrame(
        pa.table({"file": paths, "file_no": range(len(paths))})
    )
