"""Corpus table schemas and column expressions shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.sources.schemas import TableSchema
from fieldreach.sources.tables import InputError

DOCUMENTS = TableSchema(
    "documents",
    core={
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
# Binary (0/1) toxicity labels for a subset of the documents.
LABELS = TableSchema("labels", core={"doc_id": "bigint", "toxic": "int"})
EMBEDDINGS = TableSchema(
    "embeddings", core={"vec_id": "bigint", "embedding": "array<float>"}
)
CONVERSATIONS = TableSchema(
    "conversations",
    core={"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)


def sanitize_text(column_name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def document_size_bytes() -> Column:
    """Return the UTF-8 byte length of ``text`` plus one separator byte, so the size is never zero."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and a text hash, to distinguish documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def join_on_document(
    documents: DataFrame, attributes: DataFrame, how: str
) -> DataFrame:
    """Join ``attributes`` on its ``document`` key. Its other columns replace same-named columns in ``documents``."""
    documents = documents.drop(
        *(name for name in attributes.columns if name != "document")
    )
    join_key = unique_column_name(documents, "document")
    keyed_df = documents.withColumn(join_key, document_key())
    return keyed_df.join(
        attributes.withColumnRenamed("document", join_key), join_key, how
    ).drop(join_key)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return f"{tokenizer_dir}/{filename}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
