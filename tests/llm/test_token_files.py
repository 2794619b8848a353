import itertools
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldreach.llm import queries
from fieldreach.llm.huffman import (
    BLOCK_IDS,
    MAX_CODE_BITS,
    CanonicalCode,
    compute_code_lengths,
)
from fieldreach.llm.token_files import read_token_files, write_token_files
from fieldreach.llm.word_tokenizer import tokenize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples

hypothesis_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=7), st.integers(3, 5))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    counts = np.array(sorted(counts, reverse=True))
    candidates = itertools.combinations_with_replacement(
        range(1, max_bits + 1), len(counts)
    )
    min_cost = min(
        counts @ lengths
        for lengths in candidates
        if sum(2.0**-bits for bits in lengths) <= 1
    )
    lengths = compute_code_lengths(counts, max_bits).astype(int)
    assert (
        counts @ lengths == min_cost
        and lengths.max() <= max_bits
        and (2.0**-lengths).sum() == 1
    )


def test_raises_when_max_bits_is_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="5 different ids"):
        compute_code_lengths(np.ones(5, int), 2)


def test_code_words_are_canonical():
    streams, _ = CanonicalCode(np.array([3, 1, 0, 3, 2], np.uint8)).encode(
        np.array([1, 4, 0, 3]), np.array([4])
    )
    assert streams == [bytes([0b0_10_110_11, 0b1_0000000])]


@hypothesis_settings
@given(
    st.lists(st.integers(1, 3 * BLOCK_IDS), min_size=1, max_size=5),
    st.integers(1, 40),
    st.integers(6, MAX_CODE_BITS),
)
def test_sequences_round_trip_and_blocks_decode_independently(sizes, n_ids, max_bits):
    sizes, ids = np.array(sizes), np.random.default_rng(n_ids).integers(
        n_ids, size=sum(sizes)
    )
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(n_ids), max_bits))
    streams, checkpoints = code.encode(ids, sizes)
    assert code.decode(streams, checkpoints, sizes).tolist() == ids.tolist()
    last_block_size = (sizes[-1:] - 1) % BLOCK_IDS + 1
    assert (
        code.decode(streams[-1:], checkpoints[-1:], last_block_size).tolist()
        == ids[-last_block_size[0] :].tolist()
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_and_random_texts_match_whole_text_tokenization(
    spark, tokenizer_dir, name
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x370)), *"  \n'stre.,<" * 60, *"中한😀\u3000\u200b"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=60)) for _ in range(1500)),
    ]
    tokenized_df = tokenize(
        with_clashing_columns(documents(spark, enumerate(texts))),
        f"{tokenizer_dir}/{name}",
    )
    actual = (
        tokenized_df.select("doc_id", "token_ids")
        .toArrow()
        .sort_by("doc_id")["token_ids"]
        .to_pylist()
    )
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_token_files_contain_all_rows_in_order_and_respect_size_limit(spark, tmp_path):
    rows = [(doc_id, [doc_id % 5] * (doc_id % 40)) for doc_id in range(90, -10, -1)]
    rows += [(None, [7]), (3, [3, 3, 3]), (500, None), (501, [100_000, 300] * 400)]
    tokenized_df = table(
        spark, {"doc_id": pa.int64(), "token_ids": pa.list_(pa.int32())}, rows
    )
    write_token_files(
        with_clashing_columns(tokenized_df), str(tmp_path), end_id=1, ids_per_file=300
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    ids_with_eos = [[*(ids or []), 1] for _, ids in rows]
    offsets = list(itertools.accumulate(map(len, ids_with_eos[:-1]), initial=0))
    expected = list(zip(offsets, (doc_id for doc_id, _ in rows), ids_with_eos))
    assert (
        collect_sorted_tuples(
            read_token_files(spark, str(tmp_path)), "start", "doc_id", "token_ids"
        )
        == expected
    )

    files = [
        pq.ParquetFile(file).read()
        for file in sorted(tmp_path.glob("sequences/*/*.parquet"))
    ]
    assert [offset for file in files for offset in file["start"].to_pylist()] == offsets
    assert all(sum(file["n_tokens"].to_pylist()[:-1]) < 300 for file in files)

    write_token_files(tokenized_df.limit(0), str(tmp_path), end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_round_trips_every_document_through_compressed_files(
    spark, data_dir, tokenizer_dir, tmp_path
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.WORD_TOKENIZER}")
    expected = []
    offset = 0
    for doc_id, text in sorted(
        read_sample_rows(data_dir / "sf0.001", "documents", "doc_id", "text")
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert (
        collect_sorted_tuples(
            queries.token_file_index(spark, str(data_dir / "sf0.001"), str(tmp_path))
        )
        == expected
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("sequences/*/*.parquet"))
        < 1.5 * offset
    )
