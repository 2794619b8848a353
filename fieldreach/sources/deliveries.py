"""File-level change detection for input tables, so that merges can read incrementally."""

import hashlib
import json
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.sources.schemas import TableSchema, to_ddl
from fieldreach.sources.tables import validate_table
from fieldreach.storage.files import Files


def list_file_signatures(
    spark: SparkSession, input_dir: str, table: TableSchema
) -> dict[str, str]:
    """Map each of the table's file paths to its size and modification time, without reading any rows."""
    path = f"{input_dir}/{table.file_name}"
    validate_table(spark, path, table.core, may_be_empty=False)
    signature = F.concat_ws("@", "length", F.unix_millis("modificationTime"))
    return dict(
        spark.read.format("binaryFile").load(path).select("path", signature).collect()
    )


def fingerprint(spark: SparkSession, input_dir: str, *tables: TableSchema) -> str:
    """Return a hash that changes whenever a file in any of the tables is added, removed or rewritten."""
    signatures = [list_file_signatures(spark, input_dir, table) for table in tables]
    return hashlib.sha256(json.dumps(signatures, sort_keys=True).encode()).hexdigest()


def find_new_or_changed_files(
    spark: SparkSession, input_dir: str, table: TableSchema, seen: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``list_file_signatures`` entries that are new or changed compared with ``seen``."""
    return {
        path: signature
        for path, signature in list_file_signatures(spark, input_dir, table).items()
        if seen.get(path) != signature
    }


def read_files(
    spark: SparkSession,
    input_dir: str,
    table: TableSchema,
    paths: Iterable[str],
    *extra: str,
) -> DataFrame:
    """Read a subset of a table's files with the same schema and validation as ``read_table``."""
    base_path = f"{input_dir}/{table.file_name}"
    columns = table.columns(*extra)
    validate_table(spark, base_path, columns, may_be_empty=False)
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    reader = spark.read.schema(to_ddl(columns))
    if escaped_paths and Files(spark).any_file(base_path) != base_path:
        # Set basePath so that Spark discovers any partition columns under the table root.
        reader = reader.option("basePath", base_path)
    return reader.parquet(*escaped_paths).select(*columns)
