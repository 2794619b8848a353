"""Read and write token ids as Huffman-encoded files, sorted by ascending ``doc_id``.

A token folder holds two tables. Parquet is used only as a container, so that Spark's commit protocol handles failed
and duplicate task attempts on any file system, and filters on ``doc_id`` or ``start`` can skip files.

``code``
    ``token_id`` and ``code_bits`` for every id in the corpus. These determine the canonical Huffman code.
``sequences/shard=<number>``
    One file with a row per document: ``doc_id``; ``start``, the number of ids in all preceding documents;
    ``n_tokens``; ``bits``, the encoded ids; and ``checkpoints``, the offset in ``bits`` of each block of 128 ids.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldreach.llm.corpus import get_shuffle_partitions
from fieldreach.llm.huffman import CanonicalCode, count_blocks, compute_code_lengths
from fieldreach.llm.running import with_exclusive_prefix_sum
from fieldreach.llm.workers import (
    build_list_array,
    split_list_array,
    flatten_list_array,
    prepare_workers,
)
from fieldreach.llm.workspace import Workspace
from fieldreach.storage.publish import replacing

_CODE_TABLE_SCHEMA = "token_id int, code_bits int"
_SEQUENCE_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, bits binary"
)


def write_token_files(
    tokenized: DataFrame,
    folder: str,
    end_id: int,
    max_code_bits: int = 20,
    ids_per_file: int | None = None,
) -> None:
    """Write each row's ``token_ids``, followed by ``end_id``, using one Huffman code built from corpus-wide counts.

    A file holds at most ``ids_per_file`` ids plus one document; the default is one file per shuffle partition. A null
    or empty list is written as just the end id. Rows with a null ``doc_id`` sort first, and rows with a duplicate
    ``doc_id`` are all written consecutively. Other columns are ignored. Empty input produces two empty tables.
    Existing output in the folder is replaced only after the new output is complete.

    The ids are materialized once as unencoded integers for counting, and are shuffled only after encoding.
    """
    spark = tokenized.sparkSession
    prepare_workers(spark)
    with Workspace(spark) as workspace, replacing(
        spark, folder, ["code", "sequences"]
    ) as staging_dir:
        packed = workspace.table(_pack_token_ids(tokenized, end_id))
        counts = _count_ids(packed)
        lengths = compute_code_lengths(counts, max_code_bits)
        shards = _plan_shards(
            packed,
            ids_per_file or int(counts.sum()) // get_shuffle_partitions(spark) + 1,
        )

        used_ids = np.flatnonzero(lengths)
        code_table = pa.table(
            {
                "token_id": used_ids.astype(np.int32),
                "code_bits": lengths[used_ids].astype(np.int32),
            }
        )
        spark.createDataFrame(code_table, _CODE_TABLE_SCHEMA).coalesce(1).write.parquet(
            f"{staging_dir}/code"
        )
        sequences = _with_start_offsets(
            _huffman_encode(packed, lengths.tobytes(), shards), shards.num_rows
        )
        sequences.write.partitionBy("shard").parquet(
            f"{staging_dir}/sequences", compression="none"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` and the decoded ``token_ids``, including the end id, for every document."""
    prepare_workers(spark)
    # Safe to collect: one row per vocabulary id.
    code_table = (
        spark.read.schema(_CODE_TABLE_SCHEMA).parquet(f"{folder}/code").toArrow()
    )
    lengths = (
        _scatter_by_id(code_table["token_id"], code_table["code_bits"])
        .astype(np.uint8)
        .tobytes()
    )

    @F.arrow_udf("array<int>")
    def decode(bits: pa.Array, checkpoints: pa.Array, n_tokens: pa.Array) -> pa.Array:
        sizes = np.asarray(n_tokens)
        return build_list_array(
            _build_canonical_code(lengths).decode(
                bits.to_pylist(), flatten_list_array(checkpoints)[0], sizes
            ),
            sizes,
        )

    sequences = spark.read.schema(_SEQUENCE_SCHEMA).parquet(f"{folder}/sequences")
    return sequences.select(
        "doc_id", "start", decode("bits", "checkpoints", "n_tokens").alias("token_ids")
    )


def _pack_token_ids(tokenized: DataFrame, end_id: int) -> DataFrame:
    """Append ``end_id`` and pack each document's ``ids`` into the smallest unsigned type that fits, with their count."""

    @F.arrow_udf("n_tokens long, ids binary")
    def pack(token_lists: pa.Array) -> pa.Array:
        sequences = [np.append(ids, end_id) for ids in split_list_array(token_lists)]
        ids = pa.array(
            [ids.astype(np.min_scalar_type(ids.max())).tobytes() for ids in sequences],
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [pa.array(map(len, sequences), pa.int64()), ids], ["n_tokens", "ids"]
        )

    return tokenized.select(
        F.col("doc_id").cast("long"), pack("token_ids").alias("plain")
    ).select("doc_id", "plain.*")


def _unpack_token_ids(batch: pa.RecordBatch) -> np.ndarray:
    rows = zip(batch["ids"].to_pylist(), batch["n_tokens"].to_pylist())
    return np.concatenate(
        [np.frombuffer(ids, f"u{len(ids) // size}") for ids, size in rows],
        dtype=np.intp,
    )


def _count_ids(packed: DataFrame) -> np.ndarray:
    """Count occurrences of each token id in the corpus. Each task pre-aggregates to one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            prev_counts = counts
            counts = np.bincount(_unpack_token_ids(batch), minlength=len(counts))
            counts[: len(prev_counts)] += prev_counts
        yield pa.record_batch({"token_id": np.arange(len(counts)), "n": counts}).filter(
            counts > 0
        )

    partial_counts = packed.select("n_tokens", "ids").mapInArrow(
        count_partition, "token_id long, n long"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    return _scatter_by_id(totals["token_id"], totals["n"])


def _plan_shards(packed: DataFrame, ids_per_file: int) -> pa.Table:
    """Return one row per shard, in order, with its first document's ``position`` and its token offset, ``before``."""
    sizes = packed.groupBy(_position().alias("position")).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    offsets = with_exclusive_prefix_sum(sizes, [], ["position"], "n_tokens")
    grouped = offsets.groupBy(F.expr(f"before div {ids_per_file:d}").alias("shard"))
    return (
        grouped.agg(
            F.min("position").alias("position"), F.min("before").alias("before")
        )
        .toArrow()
        .sort_by("shard")
    )


def _huffman_encode(packed: DataFrame, lengths: bytes, shards: pa.Table) -> DataFrame:
    shard_boundaries = np.asarray(shards["position"])
    shard_offsets = np.asarray(shards["before"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use small slices so the encoder's working arrays fit in the CPU cache.
        for chunk in (
            batch.slice(offset, 128)
            for batch in batches
            for offset in range(0, batch.num_rows, 128)
        ):
            sizes = np.asarray(chunk["n_tokens"])
            bits, checkpoints = _build_canonical_code(lengths).encode(
                _unpack_token_ids(chunk), sizes
            )
            shard = (
                np.searchsorted(shard_boundaries, chunk["position"], side="right") - 1
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "start": shard_offsets[shard],
                    "n_tokens": sizes,
                    "checkpoints": build_list_array(checkpoints, count_blocks(sizes)),
                    "bits": pa.array(bits, pa.binary()),
                    "shard": shard.astype(np.int32),
                }
            )

    return packed.withColumn("position", _position()).mapInArrow(
        encode, f"{_SEQUENCE_SCHEMA}, shard int"
    )


def _with_start_offsets(encoded: DataFrame, n_shards: int) -> DataFrame:
    """Sort each shard in its own partition and add each row's offset within the shard to ``start``."""
    order_by = ("doc_id", "bits")
    running_window = (
        Window.partitionBy("shard")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.col("start") + F.sum("n_tokens").over(running_window) - F.col("n_tokens")
    partitioned = encoded.repartitionById(max(n_shards, 1), "shard").withColumn(
        "start", start
    )
    return partitioned.withColumn(
        "shard", F.lpad("shard", 8, "0")
    ).sortWithinPartitions("shard", "start")


def _position() -> Column:
    return F.coalesce("doc_id", F.lit(-(2**63)))


def _scatter_by_id(ids: pa.ChunkedArray, values: pa.ChunkedArray) -> np.ndarray:
    ids = np.asarray(ids)
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = values
    return dense


@lru_cache(maxsize=1)
def _build_canonical_code(lengths: bytes) -> CanonicalCode:
    return CanonicalCode(np.frombuffer(lengths, np.uint8))
