"""Batch and streaming readers for input tables, each a Parquet file or directory named ``<table>.parquet``."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fieldreach.sources.schemas import TableSchema, to_ddl
from fieldreach.storage.files import Files

# By default, a file stream skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


class InputError(ValueError):
    """Raised when an input is missing or lacks a required column."""


def require_columns(path: str, actual: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``InputError`` if any required column is missing from the actual columns at ``path``."""
    missing = sorted(set(required) - set(actual))
    if missing:
        raise InputError(f"{path} lacks the column(s) {', '.join(missing)}")


def require_distinct_output_dir(
    spark: SparkSession, input_dir: str, output_dir: str
) -> None:
    """Raise ``InputError`` if the two directories are the same, so that a job cannot overwrite its own input."""
    if Files(spark).are_same(input_dir, output_dir):
        raise InputError(f"the output folder must not be the input folder {input_dir}")


def read_table(
    spark: SparkSession, input_dir: str, table: TableSchema, *extra: str
) -> DataFrame:
    """Read a table's core columns and the requested extra columns, with their declared types."""
    path = f"{input_dir}/{table.file_name}"
    columns = table.columns(*extra)
    validate_table(spark, path, columns, may_be_empty=False)
    return spark.read.schema(to_ddl(columns)).parquet(path)


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table: TableSchema,
    *extra: str,
    files_per_batch: int,
) -> DataFrame:
    """Read a table as a file stream that picks up both existing and new files."""
    columns = table.columns(*extra)
    validate_table(spark, f"{input_dir}/{table.file_name}", columns, may_be_empty=True)
    # A single-name glob also matches a single file; a plain path would have to be a directory.
    pattern = f"{input_dir}/{{{table.file_name}}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(to_ddl(columns)).parquet(pattern)


def validate_table(
    spark: SparkSession, path: str, columns: Iterable[str], may_be_empty: bool
) -> None:
    """Validate that the table exists and has the given columns, as either data or partition columns.

    The Parquet reader fills missing columns with nulls, which would silently corrupt the reports. Only one
    footer is read, to avoid listing all of the table's files a second time.
    """
    fs = Files(spark)
    if not fs.exists(path):
        raise InputError(f"the input {path} is missing")
    sample_file = fs.any_file(path)
    if sample_file:
        partition_columns = re.findall(r"/([^/=]+)=", sample_file.removeprefix(path))
        require_columns(
            path, fs.parquet_columns(sample_file) + partition_columns, columns
        )
    elif not may_be_empty:
        raise InputError(f"the input {path} holds no file")
