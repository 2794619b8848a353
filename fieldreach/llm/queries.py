"""Queries that run each operator on a full input table with production settings and return compact, verifiable results."""

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.llm import byte_bpe, chat_template
from fieldreach.llm.corpus import (
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    document_size_bytes,
    resolve_tokenizer_path,
    sanitize_text,
)
from fieldreach.llm.grid_join import find_near_duplicate_vectors
from fieldreach.llm.jaccard_join import find_near_duplicate_groups
from fieldreach.llm.kd_shards import build_kd_tree, with_slots
from fieldreach.llm.knn_join import quantize, top_inner_products
from fieldreach.llm.mentions import KNOWN_KINDS
from fieldreach.llm.mixing import mix_sources
from fieldreach.llm.personal_data import find_personal_data
from fieldreach.llm.piece_cache import packed
from fieldreach.llm.reply_trees import to_reply_chains, format_best_branches
from fieldreach.llm.token_files import read_token_files, write_token_files
from fieldreach.llm.toxicity import TrainingConfig, score_toxicity
from fieldreach.llm.word_tokenizer import tokenize
from fieldreach.llm.workers import split_list_array, prepare_workers
from fieldreach.sources.tables import read_table
from fieldreach.storage.scratch import resolve_output_dir

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation, then parse it back and hash its turns and the text selected by the loss mask."""
    prepare_workers(conversations.sparkSession)

    @F.arrow_udf(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string"
    )
    def compute_digests(texts: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_conversation_digest, texts.to_pylist(), masks.to_pylist()))
        )

    formatted = format_best_branches(to_reply_chains(conversations))
    return formatted.withColumn("digest", compute_digests("text", "loss_spans")).select(
        F.col("tree_id").alias("conv_id"),
        "digest.*",
        F.length("text").cast("long").alias("formatted_chars"),
    )


def document_shards(
    spark: SparkSession, input_dir: str, n_shards: int = 8
) -> DataFrame:
    """Partition documents into shards of roughly equal byte size, by length, line length and script.

    All three features derive from the text, so identical texts share a shard unless a split must divide their group.
    """
    documents = read_table(spark, input_dir, DOCUMENTS).select("doc_id", "text")
    size = document_size_bytes()
    n_lines = size - F.octet_length(F.replace(sanitize_text(), F.lit("\n")))
    tree = build_kd_tree(
        documents,
        [F.log(size), F.log(size / n_lines), size / (F.length("text") + 1)],
        shards=n_shards,
    )
    assignments = tree.assign(documents).select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    return with_slots(assignments).withColumn("grown_shard", F.lit(None).cast("int"))


def token_file_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to Huffman-coded token files, read them back, and return each document's offset and checksum."""

    @F.arrow_udf("n_tokens long, ids_crc32 long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                {"n_tokens": len(ids), "ids_crc32": zlib.crc32(packed(ids))}
                for ids in split_list_array(id_lists)
            ]
        )

    path = resolve_output_dir(spark, output_dir)
    tokenized = tokenize(
        read_table(spark, input_dir, DOCUMENTS),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    write_token_files(tokenized, path, end_id=1)
    return (
        read_token_files(spark, path)
        .withColumn("ids", checksum("token_ids"))
        .select("doc_id", "start", "ids.*")
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score documents for toxicity. ``predicted`` uses the default threshold, ``rejected`` the per-language one."""
    config = TrainingConfig()
    scores = score_toxicity(
        read_table(spark, input_dir, DOCUMENTS),
        training_labels(spark, input_dir),
        config,
    )
    predicted = (
        (F.col("score") >= config.default_threshold).cast("int").alias("predicted")
    )
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the training split of the labels. One third is held out to evaluate accuracy."""
    return read_table(spark, input_dir, LABELS).filter(~_is_held_out())


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and hash each document's PII spans of known kinds, and list all spans, including discovered identifiers."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, input_dir, DOCUMENTS)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*KNOWN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, quantizing components to steps of 1/256."""
    vectors = read_table(spark, input_dir, EMBEDDINGS).withColumn(
        "vector", quantize(F.col("embedding"), 256)
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one shuffled epoch in which each source's share of bytes is proportional to the square root of its size."""
    return mix_sources(read_table(spark, input_dir, DOCUMENTS))


def byte_bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary, and hash both results."""

    @F.arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_sha256(packed(ids)) for ids in split_list_array(id_lists)], pa.string()
        )

    ranks_path = resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    return byte_bpe.decode(
        byte_bpe.encode(read_table(spark, input_dir, DOCUMENTS), ranks_path), ranks_path
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate embeddings into connected components at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, input_dir, EMBEDDINGS), min_cosine=0.9
    )


def shingle_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at Jaccard similarity >= 90% on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, input_dir, DOCUMENTS), width=3, percent=90
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _conversation_digest(
    text: str, loss_spans: list[dict[str, int]]
) -> dict[str, int | str]:
    turns = chat_template.parse_turns(text)
    loss_text = "".join(
        chat_template.unescape_markers(text[span["start"] : span["end"]])
        for span in loss_spans
    )
    return {
        "n_turns": len(turns),
        "turns_sha256": _sha256(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        ),
        "loss_chars": len(loss_text),
        "loss_sha256": _sha256(loss_text.encode()),
    }


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
