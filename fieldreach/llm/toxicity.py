"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldreach.llm.convnet import ConvNet, ConvNetConfig, hash_words
from fieldreach.llm.corpus import (
    document_key,
    join_on_document,
    unique_column_name,
    document_size_bytes,
    sanitize_text,
)
from fieldreach.llm.workers import prepare_workers
from fieldreach.llm.workspace import (
    MAX_BROADCAST_ENTRIES,
    Workspace,
    broadcast_if_small,
    checkpoint_result,
)
from fieldreach.operators.frames import union_all

# Threshold grid resolution: thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for classifier training and threshold calibration.

    The network is trained on the driver, using a hash-based sample. For each label, the sample is capped at
    ``max_rows_per_label`` documents and at ``max_bytes_per_label`` of text plus one document. One in ``reserve_one_in``
    labelled documents is always held out. All labelled documents outside the sample are used for calibration;
    a language with fewer than ``min_rows_to_calibrate`` of either label falls back to ``default_threshold``.
    """

    max_rows_per_label: int = 6000
    max_bytes_per_label: int = 24_000_000
    reserve_one_in: int = 10
    min_rows_to_calibrate: int = 20
    default_threshold: float = 0.7
    recipe: ConvNetConfig = ConvNetConfig()


@dataclass(frozen=True)
class ToxicityFilter:
    """A trained network and its thresholds. Classifies batch or streaming documents in the tasks that read them.

    The score ranges from 0 to 1 and depends only on the full ``text``; null text is scored as an empty string. A null
    ``lang`` is treated as a separate language. Duplicate rows are scored individually, and other columns are ignored.
    """

    network: Broadcast[ConvNet]
    # One row per calibrated language: ``lang`` and ``threshold``.
    thresholds: DataFrame
    default_threshold: float

    def verdicts(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and a ``rejected`` flag for every row."""
        df = self._with_threshold(
            documents.select("doc_id", "lang", "text"), "threshold"
        )
        scored = df.select(
            "doc_id",
            "lang",
            _predict_toxicity(self.network).alias("score"),
            "threshold",
        )
        return scored.withColumn("rejected", F.col("score") >= F.col("threshold"))

    def keep_clean(self, documents: DataFrame) -> DataFrame:
        """Return the rows that score below their threshold, preserving all columns."""
        threshold = unique_column_name(documents, "threshold")
        return (
            self._with_threshold(documents, threshold)
            .filter(_predict_toxicity(self.network) < F.col(threshold))
            .drop(threshold)
        )

    def _with_threshold(self, documents: DataFrame, name: str) -> DataFrame:
        lang_col = unique_column_name(documents, "calibrated_lang")
        thresholds = broadcast_if_small(self.thresholds.toDF(lang_col, name))
        joined = documents.join(
            thresholds, F.col("lang").eqNullSafe(F.col(lang_col)), "left"
        ).drop(lang_col)
        return joined.withColumn(name, F.coalesce(name, F.lit(self.default_threshold)))


def fit_filter(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityFilter:
    """Train the network on a bounded sample of the labelled documents and calibrate thresholds on the rest.

    ``labels`` has ``doc_id`` and ``toxic``. Labels other than 0 and 1 and labels for unknown documents are ignored;
    conflicting labels resolve to 1. Every score is 0 if there are no toxic examples, and 1 if there are no clean ones.
    Only the text of sampled documents is ever shuffled.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    with Workspace(spark) as workspace:
        valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
            F.col("toxic").isin(0, 1)
        )
        labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        doc_sizes = documents.select(
            "doc_id", document_key(), document_size_bytes().alias("bytes")
        )
        labelled = workspace.table(
            doc_sizes.join(labels, "doc_id").drop("doc_id").distinct()
        )
        sample = workspace.table(_select_training_sample(labelled, config))
        network = spark.sparkContext.broadcast(
            _fit_network(documents, sample, config.recipe)
        )
        holdout = labelled.join(F.broadcast(sample), "document", "left_anti")
        thresholds = checkpoint_result(
            calibrate_thresholds(_score_examples(documents, holdout, network), config)
        )
    return ToxicityFilter(network, thresholds, config.default_threshold)


def score_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Run ``fit_filter`` on the labelled documents and return ``ToxicityFilter.verdicts`` for all documents."""
    return fit_filter(documents, labels, config).verdicts(documents)


def drop_toxic(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` rejects, preserving all columns."""
    return fit_filter(documents, labels, config).keep_clean(documents)


def calibrate_thresholds(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return a ``threshold`` for each ``lang`` with enough examples, given rows of ``lang``, ``score`` and ``toxic``.

    The threshold minimizes misclassifications; ties go to the value closest to the default.
    """
    is_toxic = F.col("toxic") == 1
    histogram = examples.groupBy(
        "lang", "toxic", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    ).count()
    misclassified = F.when(
        (F.col("step") >= F.col("cut")) != is_toxic, F.col("count")
    ).otherwise(0)
    n_toxic, n_clean = (
        F.sum(F.when(in_class, F.col("count")).otherwise(0))
        for in_class in (is_toxic, ~is_toxic)
    )
    threshold = F.col("cut") / _THRESHOLD_STEPS
    sort_key = F.struct("misjudged", F.abs(threshold - config.default_threshold), "cut")
    return (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            F.sum(misclassified).alias("misjudged"),
            F.least(n_toxic, n_clean).alias("rarer"),
        )
        .filter(F.col("rarer") >= config.min_rows_to_calibrate)
        .groupBy("lang")
        .agg(F.min_by(threshold, sort_key).alias("threshold"))
    )


def _predict_toxicity(network: Broadcast[ConvNet]) -> Column:
    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [network.value.score(text) for text in texts.to_pylist()], pa.float64()
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a downstream filter on its result.
    return score_texts.asNondeterministic()(sanitize_text())


def _score_examples(
    documents: DataFrame, labelled: DataFrame, network: Broadcast[ConvNet]
) -> DataFrame:
    """Return the labelled rows with their ``lang`` and ``score``.

    If the labels are too large to broadcast, all documents are scored before the join to avoid shuffling their text.
    """
    texts = documents.select("doc_id", "lang", "text")
    if labelled.count() <= MAX_BROADCAST_ENTRIES:
        examples = join_on_document(texts, F.broadcast(labelled), "inner")
        return examples.select(
            "lang", _predict_toxicity(network).alias("score"), "toxic"
        )
    return texts.select(
        document_key(), "lang", _predict_toxicity(network).alias("score")
    ).join(labelled, "document")


def _select_training_sample(labelled: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return ``document`` and ``toxic`` for the bounded training sample. The row limit also caps each task's output."""
    eligible = labelled.withColumn("lot", F.xxhash64("document")).filter(
        F.pmod("lot", config.reserve_one_in) > 0
    )
    sampled = union_all(
        eligible.filter(F.col("toxic") == label)
        .orderBy("lot")
        .limit(config.max_rows_per_label)
        for label in (0, 1)
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("toxic").orderBy("lot")
    ) - F.col("bytes")
    within_budget = sampled.withColumn("before", preceding_bytes).filter(
        F.col("before") < config.max_bytes_per_label
    )
    return within_budget.select("document", "toxic")


def _fit_network(
    documents: DataFrame, sample: DataFrame, network_config: ConvNetConfig
) -> ConvNet:
    """Train on the sample after removing near-duplicates, which would cause overfitting to their rare words."""
    sampled_docs = join_on_document(
        documents.select("doc_id", "text"), F.broadcast(sample), "inner"
    )
    examples = sampled_docs.select(sanitize_text().alias("text"), "toxic").distinct()
    texts, labels, seen = [], [], set()
    for text, label in sorted(examples.toLocalIterator()):
        dedup_keys = {
            (label, minhash) for minhash in _minhash_signature(hash_words(text))
        }
        if seen.isdisjoint(dedup_keys):
            seen |= dedup_keys
            texts.append(text)
            labels.append(label)
    return ConvNet(texts, labels, network_config)


def _minhash_signature(
    word_hashes: np.ndarray, shingle_width: int = 8, n_hashes: int = 3
) -> list[int]:
    """Return a text's ``n_hashes`` smallest shingle hashes. Near-duplicates are likely to share at least one."""
    prefix_sums = np.cumsum(word_hashes.view("<u8")[:, 0])
    return np.sort(prefix_sums[shingle_width:] - prefix_sums[:-shingle_width])[
        :n_hashes
    ].tolist()
