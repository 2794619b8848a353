"""Tokenize text using a ``tokenizers`` JSON file, caching the token ids of common words."""

import json
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldreach.llm.corpus import sanitize_text
from fieldreach.llm.piece_cache import PieceCache, packed
from fieldreach.llm.workers import prepare_workers

# Steps that are safe for word-level encoding, as serialized in a tokenizer file: the pre-tokenizer that splits text
# into words and drops whitespace, and the steps that never operate across whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_LEVEL_STEPS = (
    _WORD_SPLIT,
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
)
# _WORD_SPLIT always splits between a Latin-1 letter and ASCII punctuation. Pre-splitting leaves fewer distinct words.
_LETTER_PUNCT_PATTERN = r"([A-Za-zÀ-ÖØ-öø-ÿ])([[:punct:]])"


def tokenize(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids``: the tokenizer's output for the full ``text``, without adding special tokens.

    Null or empty text yields an empty list. All rows and columns are preserved, except that an existing ``token_ids``
    column is overwritten. The tokenizer file is read only on the driver.
    """
    prepare_workers(documents.sparkSession)
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    @F.arrow_udf("array<int>")
    def tokenize_texts(texts: pa.Array) -> pa.Array:
        return _get_encoder(definition).encode(texts)

    return documents.withColumn("token_ids", tokenize_texts(sanitize_text()))


class _Encoder:
    """Encodes word by word, which is several times faster, when that is guaranteed to match full-text encoding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = None
        if _supports_word_level_encoding(json.loads(definition)):
            vocabulary = self._tokenizer.get_vocab()
            suffix = self._tokenizer.model.end_of_word_suffix
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._cache = PieceCache(self._encode_words, capacity=1_200_000)

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._cache is None:
            return pa.array(self._ids(texts.to_pylist()), pa.list_(pa.int32()))
        presplit = pc.replace_substring_regex(texts, _LETTER_PUNCT_PATTERN, r"\1 \2")
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            presplit = pc.if_else(
                pc.match_substring(texts, added_token.content), texts, presplit
            )
        return self._cache.encode_lists(pc.ascii_split_whitespace(presplit))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode alphabetic words as one string and split the ids at end-of-word tokens; encode the rest separately.

        Every word yields at least one end-of-word token, so the split is valid when their count equals the word count.
        """
        alpha_words = list(filter(str.isalpha, words))
        ids = np.array(self._ids([" ".join(alpha_words)])[0], np.int32)
        ends = (np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize
        encoded = {}
        if len(ends) == len(alpha_words):
            buffer = packed(ids)
            encoded = {
                word: buffer[start:end]
                for word, (start, end) in zip(
                    alpha_words, pairwise([0, *ends.tolist()])
                )
            }
        remaining = [word for word in words if word not in encoded]
        encoded.update(zip(remaining, map(packed, self._ids(remaining))))
        return [encoded[word] for word in words]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return the worker process's shared encoder, so that its cache is reused across tasks."""
    return _Encoder(definition)


def _supports_word_level_encoding(definition: dict) -> bool:
    stages = [
        stage
        for stage in (definition["normalizer"], definition["pre_tokenizer"])
        if stage
    ]
    steps = [
        step
        for stage in stages
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    ]
    return (
        _WORD_SPLIT in steps
        and bool(definition["model"].get("end_of_word_suffix"))
        and all(step in _WORD_LEVEL_STEPS for step in steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
    )
