"""Convert raw documents to shuffled token IDs: filter toxic text, deduplicate, redact PII, mix sources, tokenize.

Each stage takes a Spark session, the previous stage's output, and the input directory. All stages except the last
preserve their input columns. Null and empty texts, null IDs, duplicate rows, extra columns and empty tables are
handled as documented by each stage's operator.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldreach.llm import byte_bpe
from fieldreach.llm.corpus import DOCUMENTS, resolve_tokenizer_path, sanitize_text
from fieldreach.llm.jaccard_join import drop_near_duplicates
from fieldreach.llm.mixing import mix_sources
from fieldreach.llm.personal_data import redact
from fieldreach.llm.queries import BYTE_RANKS, training_labels
from fieldreach.llm.toxicity import drop_toxic
from fieldreach.session import build_session
from fieldreach.sources.tables import read_table
from fieldreach.storage.publish import publish_table
from fieldreach.storage.scratch import (
    materialize,
    resolve_output_dir,
    new_scratch_folder,
)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, using the training labels in ``sf_dir``."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity over five-word shingles, keeping the smallest ID in each group."""
    return drop_near_duplicates(docs, width=5, percent=80)


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type. No documents are dropped."""
    return redact(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle, weighting each source's byte share by the square root of its size. Copies keep their ID."""
    return mix_sources(docs, with_order=False)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``token_ids`` and flag whether decoding them reproduces the sanitized text."""
    return byte_bpe.round_trip(docs, resolve_tokenizer_path(BYTE_RANKS)).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == sanitize_text().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("source_mix", mixed),
    ("byte_bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and publish the final result as the ``token_ids`` table.

    Each intermediate result is materialized as Parquet in shared storage, so executor loss only reruns tasks from
    one stage. It is deleted once the next stage has written its output or failed.
    """
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, DOCUMENTS)
    with ExitStack() as cleanup:
        previous_scratch_dir = None
        for name, stage in intermediate_stages:
            scratch_dir = new_scratch_folder(spark)
            docs = materialize(
                stage(spark, docs, sf_dir),
                f"{cleanup.enter_context(scratch_dir)}/{name}",
            )
            if previous_scratch_dir:
                previous_scratch_dir.discard()
            previous_scratch_dir = scratch_dir
        return publish_table(
            final_stage(spark, docs, sf_dir),
            resolve_output_dir(spark, output_dir),
            "token_ids",
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        metavar="DIR",
        help="the folder that holds documents and labels",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="the folder to publish token_ids in",
    )
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
