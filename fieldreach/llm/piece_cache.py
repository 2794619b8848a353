"""Cache token ids per piece (pre-token), since most pieces in a text have been encoded before."""

from collections.abc import Callable, Iterable
from itertools import filterfalse, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldreach.llm.workers import build_list_array

ID_TYPE = np.dtype("<i4")
# Delimits the ids of adjacent pieces. Token ids are non-negative, so their packed bytes never contain this pattern.
SEPARATOR_ID = -1

_ENCODE_BATCH_SIZE = 200


class PieceCache:
    """Bounded cache of token ids by piece. ``encode_new`` returns the packed ids for each cache miss."""

    def __init__(
        self, encode_new: Callable[[list[str]], Iterable[bytes]], capacity: int
    ):
        self._encode_new = encode_new
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def encode(self, pieces: list[str]) -> np.ndarray:
        """Return the concatenated token ids of all pieces, in order."""
        return np.frombuffer(b"".join(self._look_up(pieces)), ID_TYPE)

    def encode_lists(self, piece_lists: pa.Array) -> pa.Array:
        """Return the token ids for each list of pieces. Each distinct piece is converted to Python once per batch."""
        pieces = piece_lists.flatten().dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._look_up(distinct_pieces), pa.binary()).take(
            pieces.indices
        )
        joined = pc.binary_join(
            build_list_array(encoded, piece_lists.value_lengths()), b""
        ).to_pylist()
        return build_list_array(
            np.frombuffer(b"".join(joined), ID_TYPE),
            [len(ids) // ID_TYPE.itemsize for ids in joined],
        )

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        if len(self._known) > self._capacity:
            # Frequent pieces tend to be cached first, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        cache = self._known
        misses = iter(set(filterfalse(cache.__contains__, pieces)))
        while batch := list(islice(misses, _ENCODE_BATCH_SIZE)):
            cache.update(zip(batch, self._encode_new(batch), strict=True))
        return list(map(cache.__getitem__, pieces))


def packed(ids: Iterable[int] | np.ndarray) -> bytes:
    """Serialize ids as little-endian 32-bit integers."""
    return np.asarray(ids, ID_TYPE).tobytes()


def split_at_separators(ids: np.ndarray) -> list[bytes]:
    """Split ``ids`` on ``SEPARATOR_ID`` and return the packed ids of each segment."""
    return packed(ids).split(packed([SEPARATOR_ID]))
