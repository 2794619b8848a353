"""Word shingle sets, represented as sorted 64-bit hashes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fieldreach.llm.workers import build_list_array

# Number of 64-bit words in a set's parity sketch.
SKETCH_WORDS = 16

# The 64-bit golden ratio constant: an odd multiplier that propagates each input bit to the higher bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers. The mapping is bijective, so it adds no collisions."""
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(32))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of ``width`` words.

    A shorter text yields a single shingle, or none if it has no words. Lowercasing and whitespace are ASCII-only.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = max(min(width, len(words)), 1)
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles = mix_bits(shingles + word_hashes[offset : offset + len(shingles)])
    shingles = np.sort(shingles.view(np.int64))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def build_shingle_struct(
    width: int, share: float = 1.0, sketched: bool = False
) -> Column:
    """Build a struct column that summarizes the shingle set of ``text``.

    It contains the set's ``size``, a 128-bit ``fingerprint``, and the ``shingles`` in the lowest ``share`` of the hash
    range. If ``sketched``, each bit of ``sketch`` is the parity of the shingles that hash to it, so the Hamming distance
    between two sketches is at most the size of their sets' symmetric difference (Sandes et al., "Bitmap Filter", 2017).
    """
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63

    @F.arrow_udf(
        "size long, fingerprint binary, shingles array<long>, sketch array<long>"
    )
    def shingle_texts(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(text or b"", width) for text in texts.to_pylist()]
        fields = {
            "size": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(
                [xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
            ),
            "shingles": _arrays_to_list_array(
                [shingles[shingles <= max_hash] for shingles in sets]
            ),
            "sketch": _arrays_to_list_array(
                [
                    _build_parity_sketch(shingles) if sketched else shingles[:0]
                    for shingles in sets
                ]
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return shingle_texts(F.col("text").cast("binary"))


def _build_parity_sketch(shingles: np.ndarray) -> np.ndarray:
    n_bits = 64 * SKETCH_WORDS
    return np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )


def _arrays_to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return build_list_array(
        np.concatenate([np.empty(0, np.int64), *arrays]), list(map(len, arrays))
    )
