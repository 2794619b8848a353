"""Read and write report books. A book is a folder of sheets, each a table of string columns with business headers.

The ``_contents.json`` manifest lists the sheets in order with their columns. Report sheets also include ``line_no``,
because row order is not preserved when a table is split across files.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach import labels
from fieldreach.concurrency import run_concurrently
from fieldreach.functions.numbers import decimal_text
from fieldreach.plans.reports.headers import header
from fieldreach.plans.reports.summary import cell
from fieldreach.sources.schemas import to_ddl, quoted
from fieldreach.storage.delimited import read_csv, write_csv
from fieldreach.storage.files import Files
from fieldreach.storage.publish import WriteTask, replacing

SHEET_FORMATS = ("parquet", "csv")
_MANIFEST_FILE = "_contents.json"


@dataclass(frozen=True)
class Sheet:
    """A typed DataFrame to publish, with its title and source query name."""

    title: str
    query_name: str
    rows: DataFrame


@dataclass(frozen=True)
class ManifestEntry:
    """Metadata for one sheet in a book's manifest. ``types`` and ``headers`` are keyed by column name."""

    sheet_no: int
    title: str
    query_name: str
    sheet_format: str
    numbered: bool
    types: dict[str, str]
    headers: dict[str, str]

    @property
    def folder_name(self) -> str:
        return f"{self.sheet_no:02d} {self.title}"


class Book:
    """Reader for a published book."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.contents = [
            ManifestEntry(**entry)
            for entry in json.loads(Files(spark).read_text(f"{path}/{_MANIFEST_FILE}"))
        ]

    def read(self, entry: ManifestEntry) -> DataFrame:
        """Read a sheet as stored, without parsing its values."""
        line_no_field = {"line_no": "bigint"} if entry.numbered else {}
        schema = to_ddl(line_no_field | dict.fromkeys(entry.headers.values(), "string"))
        path = f"{self._path}/{entry.folder_name}"
        if entry.sheet_format == "csv":
            return read_csv(self._spark, path, schema)
        return self._spark.read.schema(schema).parquet(path)

    def read_cells(self, entry: ManifestEntry) -> DataFrame:
        """Unpivot a report sheet to one row per cell, casting numeric columns back to numbers."""
        cells = F.inline(
            F.array(
                *(
                    _parse_cell(entry.headers[name], dtype)
                    for name, dtype in entry.types.items()
                )
            )
        )
        return self.read(entry).select(
            F.lit(entry.title).alias("sheet_name"), "line_no", cells
        )


def for_readers(rows: DataFrame) -> DataFrame:
    """Format rows for display: cast values to strings, apply business headers and replace nulls with a dash."""
    return rows.select(
        *(
            name if name == "line_no" else _format_column(name, dtype)
            for name, dtype in rows.dtypes
        )
    )


@cache
def _format_column(name: str, kind: str) -> Column:
    text = decimal_text(F.col(name)) if kind == "double" else F.col(name).cast("string")
    return F.coalesce(text, F.lit(labels.DASH)).alias(header(name))


@cache
def _parse_cell(heading: str, kind: str) -> Column:
    text = F.col(quoted(heading))
    if kind == "string":
        return cell(heading, text=text)
    return cell(
        heading, text=F.when(text == labels.DASH, text), number=text.try_cast("double")
    )


def plan_book_writes(
    spark: SparkSession, path: str, sheets: Sequence[Sheet], sheet_format: str
) -> list[WriteTask]:
    """Return independent tasks that write a book's manifest and sheets to ``path``."""
    if sheet_format not in SHEET_FORMATS:
        raise ValueError(
            f"sheet_format must be one of {SHEET_FORMATS}, not {sheet_format!r}"
        )

    def write_sheet(entry: ManifestEntry, sheet: Sheet) -> None:
        formatted = for_readers(sheet.rows)
        sheet_path = f"{path}/{entry.folder_name}"
        if sheet_format == "csv":
            write_csv(formatted, sheet_path)
        else:
            formatted.write.parquet(sheet_path)

    entries = [
        _build_manifest_entry(sheet_no, sheet, sheet_format)
        for sheet_no, sheet in enumerate(sheets, start=1)
    ]
    manifest_json = json.dumps([asdict(entry) for entry in entries], indent=2)
    return [
        partial(Files(spark).write_text, f"{path}/{_MANIFEST_FILE}", manifest_json),
        *(partial(write_sheet, entry, sheet) for entry, sheet in zip(entries, sheets)),
    ]


def _build_manifest_entry(
    sheet_no: int, sheet: Sheet, sheet_format: str
) -> ManifestEntry:
    dtypes = dict(sheet.rows.dtypes)
    has_line_no = dtypes.pop("line_no", None) is not None
    headers = {name: header(name) for name in dtypes}
    return ManifestEntry(
        sheet_no,
        sheet.title,
        sheet.query_name,
        sheet_format,
        has_line_no,
        dtypes,
        headers,
    )


def publish_book(
    spark: SparkSession,
    folder: str,
    name: str,
    sheets: Sequence[Sheet],
    sheet_format: str = "parquet",
) -> Book:
    """Write the sheets to ``folder/name``, overwriting any previous version, and return the published book."""
    with replacing(spark, folder, [name]) as staging_dir:
        run_concurrently(
            spark,
            plan_book_writes(spark, f"{staging_dir}/{name}", sheets, sheet_format),
        )
    return Book(spark, f"{folder}/{name}")
