"""Helpers for building inputs and comparing results."""

import itertools
import math
import os
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldreach.sources import schemas
from fieldreach.statements import statement

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.TableSchema)
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def make_arrow_table(name, rows):
    """Build an Arrow input table. Sequential IDs and ``received_at`` get defaults; other omitted columns are null."""
    table = TABLES[name]
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in table.columns(*table.extra).items()
        }
    )
    rows_with_defaults = [
        {
            "row_no": number,
            "contact_id": number,
            "payment_id": number,
            "received_at": utc(2025, 2, 1),
            **row,
        }
        for number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, schema)


def append_input_file(folder, name, rows):
    """Atomically add a Parquet file to an input table, so a running stream never reads a partial file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_unfinished"
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(
        table_dir / f"part-{len(list_visible_names(table_dir)):03d}.parquet"
    )


def write_inputs(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in TABLES:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def corrupt_table_files(folder, name):
    """Corrupt a table's Parquet data so that rereading it fails, preserving each file's footer, size and timestamps."""
    for file in Path(folder, f"{name}.parquet").glob("part-*"):
        stat, data = file.stat(), file.read_bytes()
        footer = data[-8 - int.from_bytes(data[-8:-4], "little") :]
        file.write_bytes(footer.rjust(len(data), b"\xff"))
        os.utime(file, ns=(stat.st_atime_ns, stat.st_mtime_ns))


def make_input_df(spark, name, rows):
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df_from_columns(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def open_account(number, **values):
    """Build a ``loan_accounts`` row for an unpaid account."""
    return {
        "application_no": number,
        "paid_emi_count": 0,
        "dpd_bucket": 0,
        "zone_name": "East",
        **values,
    }


def held(number, **values):
    """Build an ``allocations`` row that assigns an account to field collection."""
    return {"application_no": number, "allocation_logic": "Field ", **values}


def contact(number, day="2025-02-01", time="10:00", channel="Call", **values):
    return {
        "application_id": number,
        "contact_date": day,
        "contact_time": time,
        "feedback_type": channel,
        **values,
    }


def run_sql(sql, input_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(input_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df, name, input_dir):
    """Assert that the DataFrame matches the result of the named reference SQL query on the same inputs."""
    assert_same_tables(actual_df.toArrow(), run_sql(statement(name), input_dir))


def assert_same_rows(actual_df, expected_df):
    assert_same_tables(actual_df.toArrow(), expected_df.toArrow())


def assert_same_tables(actual, expected):
    """Assert equal columns, types and rows, ignoring row order. Doubles use a tolerance as summation order can vary."""
    actual, expected = _without_time_zones(actual), _without_time_zones(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same_value, got.values(), wanted.values())
        ), f"{got} != {wanted}"


def _without_time_zones(table):
    types = {
        f.name: pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    return table.cast(pa.schema(types))


def _sorted_rows(table):
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by(
        [(column.name, "ascending") for column in sort_columns]
    ).to_pylist()


def _same_value(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def collect_sorted_tuples(df, *columns):
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def list_visible_names(folder):
    """Return the sorted entry names in a directory, skipping hidden ones that start with ``_`` or ``.``."""
    return sorted(
        path.name for path in Path(folder).iterdir() if path.name[0] not in "_."
    )


def physical_plan(df):
    """Return the physical plan as text: the final plan if ``df`` has been collected, otherwise the initial plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def outage(owner, name, on_call=1):
    """Inject a failure into the n-th call of ``owner.name`` and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == on_call:
            raise InjectedFailure("outage caused by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, fail_on_nth_call), pytest.raises(
        Exception, match="outage caused by the test"
    ):
        yield


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
