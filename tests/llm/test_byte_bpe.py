import base64
import hashlib
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from fieldreach.llm import byte_bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import physical_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return f"{tokenizer_dir}/{queries.BYTE_RANKS}"


def load_reference_encoder(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, Path(path).read_text().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(spark, ranks_path):
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x250)), *"  \n'stre" * 30, *"中あ한😀　​"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=60)) for _ in range(300)),
        "twice",
        "twice",
    ]
    df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    decoded_df = byte_bpe.decode(byte_bpe.encode(df, ranks_path), ranks_path)
    assert decoded_df.columns == df.columns
    assert byte_bpe.round_trip(df, ranks_path).toArrow() == decoded_df.toArrow()

    reference_encode = load_reference_encoder(ranks_path)
    actual = decoded_df.select("text", "token_ids", "decoded").toArrow().to_pylist()
    assert len(actual) == len(texts)
    for row in actual:
        assert row["token_ids"] == reference_encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_unicode_character_classes_match_tiktoken(spark, ranks_path):
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    chunks = (characters[start : start + 16] for start in range(0, len(characters), 16))
    texts = [
        "".join(f"a{character}'s 1{character}  " for character in chunk)
        for chunk in chunks
    ]
    encoded = (
        byte_bpe.encode(documents(spark, enumerate(texts)), ranks_path)
        .toArrow()
        .sort_by("doc_id")
    )
    expected = map(load_reference_encoder(ranks_path), texts)
    assert [
        text
        for text, ids, expected_ids in zip(
            texts, encoded["token_ids"].to_pylist(), expected
        )
        if ids != expected_ids
    ] == []


def test_encode_handles_rank_gaps_ties_and_unreachable_tokens(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"aa", b"ab", b"aab", b"xyz"]
    path = tmp_path / "small.tiktoken"
    path.write_text(
        "\n".join(
            f"{base64.b64encode(token).decode()} {3 * rank}"
            for rank, token in enumerate(tokens)
        )
    )
    texts = ["aaa", "aaab aabab", "xyz", "xyzx"]
    encoded_df = byte_bpe.encode(documents(spark, enumerate(texts)), str(path))
    assert [
        ids for _, ids in collect_sorted_tuples(encoded_df, "doc_id", "token_ids")
    ] == list(map(load_reference_encoder(path), texts))


def test_invalid_token_ids_decode_to_null(spark, ranks_path):
    id_lists = [
        load_reference_encoder(ranks_path)("fine"),
        [],
        None,
        [None],
        [-1],
        [5, 10**6],
    ]
    df = table(
        spark, {"n": pa.int64(), "token_ids": pa.list_(pa.int32())}, enumerate(id_lists)
    ).coalesce(1)
    decoded = [
        text
        for _, text in collect_sorted_tuples(
            byte_bpe.decode(df, ranks_path), "n", "decoded"
        )
    ]
    assert decoded == [b"fine", b"", None, None, None, None]


def test_handles_empty_input_and_invalid_utf8(spark, ranks_path):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(documents(spark, []), ranks_path), ranks_path
        ).collect()
        == []
    )
    encoded_df = byte_bpe.encode(
        spark.sql("SELECT CAST(X'61FF' AS string) AS text"), ranks_path
    )
    assert collect_sorted_tuples(encoded_df, "token_ids") == [
        (load_reference_encoder(ranks_path)("a�"),)
    ]


def test_query_hashes_every_document_and_encodes_once_without_shuffle(
    spark, sample_dir, ranks_path
):
    def build_expected_row(doc_id, text):
        ids = reference_encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    reference_encode = load_reference_encoder(ranks_path)
    result_df = queries.byte_bpe_round_trip(spark, sample_dir)
    assert collect_sorted_tuples(result_df) == sorted(
        build_expected_row(*row)
        for row in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert physical_plan(result_df).count(
        "encode_texts"
    ) == 1 and "Exchange" not in physical_plan(result_df)
