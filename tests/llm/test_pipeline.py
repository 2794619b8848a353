import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from fieldreach.llm import byte_bpe, queries
from fieldreach.storage.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns


def write_labels(output_dir, labels):
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), output_dir / "labels.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    # The toxic term and the email address are synthetic test data.
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(f"w{rng.randrange(200)}" for _ in range(60))
        for doc_id in range(300)
    }
    toxic_ids = set(range(200, 300))
    texts |= {doc_id: f"{texts[doc_id]} snarg" for doc_id in toxic_ids} | dict(
        enumerate(EDGE_CASE_TEXTS, start=500)
    )
    texts |= {
        400: texts[0],
        401: f"{texts[1]} w9",
        2: f"{texts[2]} me@example.org",
        None: "no id",
    }
    write_labels(
        tmp_path, {doc_id: int(doc_id in toxic_ids) for doc_id in range(50, 280)}
    )
    rows = [
        (doc_id, text, None, "large" if n % 10 else None)
        for n, (doc_id, text) in enumerate(texts.items())
    ]
    docs_df = with_clashing_columns(documents(spark, rows + rows[3:4]))

    columns, stage_outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs[name] = docs_df.toArrow().to_pylist()

    assert {row["doc_id"] for row in stage_outputs["toxicity"]} == set(
        texts
    ) - toxic_ids
    deduplicated = {
        doc_id: texts[doc_id] for doc_id in set(texts) - toxic_ids - {400, 401}
    }
    assert (
        len(stage_outputs["near_duplicates"])
        == len(stage_outputs["personal_data"])
        == len(deduplicated)
    )
    redacted = deduplicated | {2: texts[2].replace("me@example.org", "[EMAIL]")}
    assert {
        row["doc_id"]: row["text"] for row in stage_outputs["personal_data"]
    } == redacted
    assert {
        row["doc_id"]: row["n_chars"]
        for row in stage_outputs["personal_data"]
        if row["n_chars"]
    } == {2: len(redacted[2])}
    assert {row["copy"] for row in stage_outputs["source_mix"]} == {"extra"}

    decoded = (
        byte_bpe.decode(docs_df, f"{tokenizer_dir}/{queries.BYTE_RANKS}")
        .drop("token_ids")
        .collect()
    )
    assert (
        len(decoded)
        == len(stage_outputs["source_mix"])
        > len({row.doc_id for row in decoded})
    )
    assert all(
        row.round_trips and row.decoded.decode() == (redacted[row.doc_id] or "")
        for row in decoded
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(tmp_path, {})
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and "token_ids" in result_df.columns
