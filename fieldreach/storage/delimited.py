"""CSV (RFC 4180) readers and writers that round-trip data losslessly.

Spark's defaults would trim surrounding whitespace, treat backslashes as escapes, split rows at quoted line breaks,
drop NUL characters and read empty strings as null.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one file per partition, each with a header. Nulls become empty fields and empty strings ``""``."""
    df.write.options(**_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, failing fast if a value or header does not match the schema."""
    return _build_reader(spark).csv(
        path, schema=schema, enforceSchema=False, mode="FAILFAST"
    )


def read_headers(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Return the first file's column names and the URIs of all files under ``path``, listed recursively."""
    df = _build_reader(spark).csv(path)
    return df.columns, df.inputFiles()


def read_cells(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read fields by position as ``cell_<n>`` strings. ``misfit`` holds the raw row if its field count is wrong."""
    schema = ", ".join(
        f"{name} string"
        for name in [*(f"cell_{index}" for index in range(num_columns)), "misfit"]
    )
    return _build_reader(spark).csv(
        path, schema=schema, mode="PERMISSIVE", columnNameOfCorruptRecord="misfit"
    )


def _build_reader(spark: SparkSession) -> DataFrameReader:
    # With a nullValue that never occurs in the data, unquoted empty fields are still null but quoted ones are not.
    return spark.read.options(
        **_DIALECT, nullValue=uuid4().hex, multiLine=True, recursiveFileLookup=True
    )
