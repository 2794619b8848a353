"""Canonical, length-limited Huffman coding for token ids, with independently decodable blocks."""

import numpy as np

# A codeword must fit in a 32-bit window that may start up to 7 bits before it.
MAX_CODE_BITS = 25
# Token ids per block. Each block's starting bit offset is stored as a checkpoint.
BLOCK_IDS = 128


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length for each id, limited to ``max_bits``. Ids that never occur get length 0.

    Uses package-merge (Larmore and Hirschberg, "A Fast Algorithm for Optimal Length-Limited Huffman Codes", 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"max_bits must be 1 to {MAX_CODE_BITS}, and enough for {len(used_ids)} different ids"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) <= 1:
        lengths[used_ids] = 1
        return lengths

    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, leaf_masks = np.empty(0, np.int64), []
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([counts[ids_by_frequency], packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(used_ids))

    n_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids_by_frequency[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


def count_blocks(sizes: np.ndarray) -> np.ndarray:
    """Return the number of blocks (one checkpoint each) for each sequence size."""
    return -(-sizes // BLOCK_IDS)


class CanonicalCode:
    """Canonical Huffman code built from code lengths, with codewords assigned in order of length, then id.

    Encoding and decoding operate on batches of sequences. Bits are packed most significant first, and every sequence
    starts on a byte boundary.
    """

    def __init__(self, lengths: np.ndarray):
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        self._lengths = lengths.astype(np.int64)
        self._window_bits = int(lengths.max(initial=1))
        n_entries = 1 << (self._window_bits - self._lengths[ids])
        # Codewords are left-aligned in 64 bits.
        self._words = np.zeros(len(lengths), np.uint64)
        self._words[ids] = (np.cumsum(n_entries) - n_entries).astype(
            np.uint64
        ) << np.uint64(64 - self._window_bits)
        # Lookup table mapping every possible bit window to the id and length of its leading codeword.
        self._table = np.zeros(1 << self._window_bits, np.uint32)
        self._table[: n_entries.sum()] = np.repeat(
            ids << 5 | self._lengths[ids], n_entries
        )

    def encode(
        self, ids: np.ndarray, sizes: np.ndarray
    ) -> tuple[list[bytes], np.ndarray]:
        """Encode concatenated, non-empty sequences, returning the bytes of each and a flat array of checkpoints."""
        seq_starts = np.cumsum(sizes) - sizes
        bit_lengths = self._lengths[ids]
        seq_bits = np.add.reduceat(bit_lengths, seq_starts)
        bit_lengths[seq_starts + sizes - 1] += -seq_bits % 8
        offsets = np.cumsum(bit_lengths) - bit_lengths

        # Codewords starting in the same 32-bit word share a 64-bit buffer whose low half overflows into the next word.
        word_idx = offsets >> 5
        shifted = self._words[ids] >> (offsets & 31).view(np.uint64)
        word_starts = np.concatenate(
            [[0], np.flatnonzero(word_idx[1:] != word_idx[:-1]) + 1]
        )
        buffers = np.bitwise_or.reduceat(shifted, word_starts)
        packed_words = np.zeros(word_idx[-1] + 2, np.uint32)
        packed_words[word_idx[word_starts]] = buffers >> np.uint64(32)
        packed_words[word_idx[word_starts] + 1] |= buffers.astype(np.uint32)
        stream = packed_words.astype(">u4").tobytes()

        seq_idx, block_starts = _locate_blocks(sizes)
        checkpoints = (
            offsets[seq_starts[seq_idx] + block_starts] - offsets[seq_starts[seq_idx]]
        )
        spans = zip((offsets[seq_starts] // 8).tolist(), ((seq_bits + 7) // 8).tolist())
        return [stream[start : start + length] for start, length in spans], checkpoints

    def decode(
        self, streams: list[bytes], checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode all sequences into a flat array of ids. Vectorized across blocks, with one table lookup per id."""
        seq_idx, block_starts = _locate_blocks(sizes)
        byte_offsets = np.cumsum([0, *map(len, streams)])
        offsets = 8 * byte_offsets[seq_idx] + checkpoints
        # Pad the stream because a sequence's last block reads past its end. The extra ids are discarded.
        stream = b"".join([*streams, bytes(4 * BLOCK_IDS + 4)])
        word_at_byte = np.ndarray(len(stream) - 3, ">u4", stream, strides=1).astype(
            np.uint32
        )

        entries = np.empty((BLOCK_IDS, len(seq_idx)), np.uint32)
        for step_entries in entries:
            windows = word_at_byte[offsets >> 3] << (offsets & 7).astype(np.uint32)
            step_entries[:] = self._table[windows >> np.uint32(32 - self._window_bits)]
            offsets += step_entries & 31
        return (
            entries.T[np.arange(BLOCK_IDS) < (sizes[seq_idx] - block_starts)[:, None]]
            >> 5
        ).view(np.int32)


def _locate_blocks(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's sequence index and its starting token offset within that sequence."""
    block_counts = count_blocks(sizes)
    seq_idx = np.repeat(np.arange(len(sizes)), block_counts)
    return (
        seq_idx,
        (np.arange(len(seq_idx)) - (np.cumsum(block_counts) - block_counts)[seq_idx])
        * BLOCK_IDS,
    )
