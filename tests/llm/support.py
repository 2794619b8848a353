"""Helpers for small test corpora. All texts, chat turns, insults and personal data in these tests are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "It's  ÉTÉ, isn't it?\r\n\r\n  x\x0b\x0cy\x1c\x85z   ",
    "😀😀 中文 é ́ J̌ ΟΔΟΣ İ ﬁ ﻿\0",
    "\x01 a\x01 \x01\x01 | <|endoftext|> </s> ▁ <unk>",
    "12345 67,890.1 ٣٤",
    "x" * 20_000,
    "word after word, " * 12_000,
]

# Column names that the operators use internally, plus some that require quoting.
CLASHING_NAMES = (
    "row key document document_ node shard slot weight size score spans copy copies first identity steps before "
    "count set token_ids decoded toxic kind rank vector cell place leaf shuffle_key a.b x`y"
).split()


def table(spark, schema, rows):
    """Create a DataFrame from tuples, filling omitted columns with nulls."""
    schema = pa.schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark, rows):
    """Create a documents DataFrame from tuples of ID, text and, optionally, language and source."""
    columns = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    return table(spark, columns | {"n_chars": pa.int64()}, rows).coalesce(3)


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def read_sample_rows(sample_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def brute_force_components(nodes, edges):
    """Compute connected components by brute force, mapping each node to the smallest node in its component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}
