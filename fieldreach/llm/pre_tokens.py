"""Split texts into the pre-tokens that a vocabulary was trained on.

The ``regex`` module is the fast path, but it often supports a newer Unicode version than the tokenizer libraries, which
treat recently added letters and digits as unassigned. The rare texts that contain one fall back to ``tokenizers``.
"""

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_LETTERS_AND_DIGITS = r"[\p{L}\p{N}]+"
# A permanently unassigned code point, used to keep the character class non-empty.
_NONCHARACTER = chr(0xFFFF)


def split_texts(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` for each text. ``texts`` must not contain nulls."""
    fast_split = regex.compile(pattern).findall
    fallback = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
    mismatch_mask = pc.match_substring_regex(texts, _unicode_mismatch_char_class())
    for text, has_mismatch in zip(texts.to_pylist(), mismatch_mask.to_pylist()):
        yield (
            [piece for piece, _ in fallback(text)]
            if has_mismatch
            else fast_split(text, concurrent=False)
        )


@cache
def _unicode_mismatch_char_class() -> str:
    """Build a character class of the letters and digits recognised by ``regex`` but not by ``tokenizers``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    remove_alnum = Split(Regex(_LETTERS_AND_DIGITS), "removed").pre_tokenize_str
    mismatches = (
        piece
        for run in regex.findall(_LETTERS_AND_DIGITS, all_chars)
        for piece, _ in remove_alnum(run)
    )
    return f"[{''.join(mismatches)}{_NONCHARACTER}]"
