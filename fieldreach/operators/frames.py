"""DataFrame transformations that do not require a shuffle."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that a rollup produces a grand total even for empty input."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def prevent_filter_pushdown(df: DataFrame, *cols: str) -> DataFrame:
    """Prevent filter pushdown on the given derived columns, leaving the data unchanged.

    Spark pushes a filter below a projection by inlining the column's whole expression, so text would be parsed
    again for every predicate. It does not push a filter below the generator that produces the column, and a
    single-row generator has negligible cost. Filters on other columns are still pushed down to the scan.
    """
    other_cols = [name for name in df.columns if name not in cols]
    return df.select(*other_cols, F.inline(F.array(F.struct(*cols)))).select(
        *df.columns
    )
