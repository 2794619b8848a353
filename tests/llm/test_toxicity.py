import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fieldreach.llm import convnet, queries, toxicity
from fieldreach.llm.convnet import ConvNet
from fieldreach.llm.toxicity import (
    TrainingConfig,
    calibrate_thresholds,
    drop_toxic,
    fit_filter,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_sorted_tuples

LABELS = {"doc_id": pa.int64(), "toxic": pa.int32()}


def generate_synthetic_texts(count, toxic_phrases, clean_phrases=("",)):
    """Return phrases padded with random words, and their labels. Every third text is toxic, using made-up insults."""
    rng = random.Random(0)

    def random_words():
        return " ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(20)))

    labels = [int(i % 3 == 0) for i in range(count)]
    return [
        f"{random_words()} {rng.choice(toxic_phrases if y else clean_phrases)} {random_words()}"
        for y in labels
    ], labels


def test_wide_filters_learn_toxic_phrase_of_non_toxic_words(monkeypatch):
    texts, labels = generate_synthetic_texts(
        1500, ["grum blat"], ["blat grum", "grum w1 w2 blat"]
    )
    model = ConvNet(texts[:1200], labels[:1200])
    assert (
        np.mean(
            [
                (model.score(text) >= 0.7) == y
                for text, y in zip(texts[1200:], labels[1200:])
            ]
        )
        > 0.95
    )

    long_text = "w7 " * 99_999 + "“GRUM, blat”!"
    baseline_score = model.score(long_text)
    monkeypatch.setattr(convnet, "_STRETCH", 50_000)
    assert baseline_score > 0.7 and model.score(long_text) == pytest.approx(
        baseline_score, abs=1e-5
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([0, 0], 0), ([1], 1)])
def test_score_is_constant_with_fewer_than_two_classes(labels, score):
    assert ConvNet(["some text"] * len(labels), labels).score("any") == score


def test_thresholds_minimize_misclassifications_per_language(spark):
    examples = [
        ("low", 0.1, 0),
        ("low", 0.305, 1),
        ("high", 0.855, 0),
        ("high", 1.0, 1),
    ]
    examples += [(None, 0.0, 0), (None, 0.9, 1)]
    rows = examples * 20 + [("low", 0.5, 0), ("rare", 0.1, 0), ("rare", 0.2, 1)]
    thresholds_df = calibrate_thresholds(
        table(
            spark,
            {"lang": pa.string(), "score": pa.float64(), "toxic": pa.int32()},
            rows,
        )
    )
    assert collect_sorted_tuples(thresholds_df) == [
        (None, 0.7),
        ("high", 0.86),
        ("low", 0.3),
    ]


def test_drops_only_toxic_rows_with_capped_training_sample(spark, monkeypatch):
    training_labels = []

    def spy_convnet(texts, labels, config):
        training_labels.extend(labels)
        return ConvNet(texts, labels, config)

    monkeypatch.setattr(toxicity, "ConvNet", spy_convnet)
    texts, labels = generate_synthetic_texts(600, ["snarg", "Vlorp!"])
    clean_rows = [(n, text) for n, text in enumerate(texts) if not labels[n]] + list(
        enumerate(EDGE_CASE_TEXTS, start=1000)
    )
    clean_rows += [(None, "w1 w2"), (2000, "w3"), (2000, "w3")]
    toxic_rows = [(n, text) for n, text in enumerate(texts) if labels[n]] + [
        (None, "w1 vlorp"),
        (2000, "SNARG w4"),
    ]
    labels_df = table(
        spark,
        LABELS,
        [*enumerate(labels[:450]), (0, 0), (1, None), (2, 7), (None, 1), (9999, 1)],
    )
    documents_df = with_clashing_columns(documents(spark, clean_rows + toxic_rows))
    filtered_df = drop_toxic(
        documents_df,
        with_clashing_columns(labels_df),
        TrainingConfig(max_rows_per_label=100),
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        with_clashing_columns(documents(spark, clean_rows))
    )
    assert 150 < len(training_labels) <= 200


def test_fitted_filter_scores_new_batches_and_streams_in_one_pass(spark, tmp_path):
    texts, labels = generate_synthetic_texts(300, ["snarg"])
    fitted_filter = fit_filter(
        documents(spark, enumerate(texts)), table(spark, LABELS, enumerate(labels))
    )
    documents(
        spark, [(1, "w1 snarg w2", "xx"), (2, "w1 w2", "xx"), (3, None)]
    ).write.parquet(str(tmp_path / "new"))
    batch_df = spark.read.parquet(str(tmp_path / "new"))
    for result_df, doc_ids in (fitted_filter.keep_clean(batch_df), [(2,), (3,)]), (
        fitted_filter.verdicts(batch_df).where("rejected"),
        [(1,)],
    ):
        assert physical_plan(result_df).count(
            "score_texts"
        ) == 1 and "hashpartitioning" not in physical_plan(result_df)
        assert collect_sorted_tuples(result_df, "doc_id") == doc_ids

    stream_df = fitted_filter.keep_clean(
        spark.readStream.schema(batch_df.schema).parquet(str(tmp_path / "new"))
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(tmp_path / "clean")).awaitTermination()
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "clean")), "doc_id"
    ) == [(2,), (3,)]


def test_thresholds_are_unchanged_when_labels_exceed_broadcast_limit(
    spark, monkeypatch
):
    # The made-up word "vlorp" is toxic in one language and clean in the other.
    texts, labels = generate_synthetic_texts(900, ["snarg", "vlorp"])
    rows = [(n, text, "aa") for n, text in enumerate(texts)]
    other_texts, other_labels = generate_synthetic_texts(900, ["snarg"], ["vlorp"])
    rows += [(n, text, "bb") for n, text in enumerate(other_texts, start=len(rows))]
    fit_args = (
        documents(spark, rows),
        table(spark, LABELS, enumerate(labels + other_labels)),
        TrainingConfig(200),
    )
    thresholds = dict(collect_sorted_tuples(fit_filter(*fit_args).thresholds))
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_ENTRIES", 0)
    assert (
        dict(collect_sorted_tuples(fit_filter(*fit_args).thresholds)) == thresholds
        and thresholds["aa"] < thresholds["bb"]
    )


def test_empty_labels_reject_nothing_and_empty_input_returns_no_rows(spark):
    empty_labels_df = table(spark, LABELS, [])
    assert (
        collect_sorted_tuples(
            score_toxicity(documents(spark, [(1, None)] * 2), empty_labels_df)
        )
        == [(1, None, 0.0, 0.7, False)] * 2
    )
    assert (
        collect_sorted_tuples(score_toxicity(documents(spark, []), empty_labels_df))
        == []
    )


def test_query_has_high_precision_and_recall_on_held_out_documents(spark, data_dir):
    labels = dict(read_sample_rows(data_dir / "sf0.1", "labels", "doc_id", "toxic"))
    scores_pdf = (
        queries.toxicity_scores(spark, str(data_dir / "sf0.1")).toArrow().to_pandas()
    )
    assert scores_pdf.doc_id.is_unique and len(scores_pdf) == len(
        read_sample_rows(data_dir / "sf0.1", "documents", "doc_id")
    )
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )

    held_out_pdf = (
        scores_pdf[scores_pdf.held_out]
        .assign(toxic=scores_pdf.doc_id.map(labels))
        .dropna()
    )
    for flagged in (held_out_pdf.predicted == 1, held_out_pdf.rejected):
        assert (
            held_out_pdf.toxic[flagged].mean() > 0.9
            and flagged[held_out_pdf.toxic == 1].mean() > 0.9
        )
