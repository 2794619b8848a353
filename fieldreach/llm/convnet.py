"""A small convolutional text classifier in NumPy, based on Kim, "Convolutional Neural Networks for Sentence
Classification" (2014).

Embeddings are looked up by multiple hashes of each word and its stem, so no vocabulary is needed, a single collision
does not conflate two words, and learned weights generalize to other word forms. Filters of several widths are
convolved over the full text, followed by max pooling and a logistic output layer. Two embedding channels are
precomputed and frozen: the smoothed log odds of the word, and of its stem, occurring in a positive example. Max
pooling propagates gradients to only one position per filter, so without these features the network would overfit
long before it found the few predictive words.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from fieldreach.llm.shingles import mix_bits

_NON_ASCII_SYMBOL_PATTERN = re.compile(r"[^\x00-\x7f\w]")
_ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_STEM_BYTES = 6
# Chunk size in words. Long texts are convolved in overlapping chunks to bound memory usage.
_STRETCH = 16_384
# Pseudocount that smooths each word's odds toward the prior over all words.
_SMOOTHING = 4


@dataclass(frozen=True)
class ConvNetConfig:
    """Network architecture and training hyperparameters."""

    count_buckets: int = 2**20
    embedding_buckets: int = 2**17
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 300
    batch_size: int = 16
    learning_rate: float = 0.02
    embedding_rate: float = 0.01
    weight_decay: float = 0.002
    seed: int = 0


def hash_words(text: str) -> np.ndarray:
    """Return one row per lowercased alphanumeric word, with two 32-bit hashes of the word and two of its stem."""
    normalized = (
        text.lower()
        if text.isascii()
        else _NON_ASCII_SYMBOL_PATTERN.sub(" ", text.lower())
    )
    words = normalized.encode().translate(_ASCII_SYMBOLS_TO_SPACES).split()
    stems = np.array(words, f"S{_STEM_BYTES}").astype("S8").view("<u8")
    hashes = np.fromiter(map(xxh3_64_intdigest, words), "<u8", len(words)), mix_bits(
        mix_bits(stems)
    )
    return np.stack(hashes, axis=1).view("<u4")


class ConvNet:
    """A binary classifier trained on texts with 0/1 labels.

    Model size depends only on the config. Given a single class it always predicts that class; given no data, 0.
    Word hashes are recomputed on demand because caching them would take more than twice the memory of the texts.
    """

    def __init__(
        self,
        texts: Sequence[str],
        labels: Sequence[int],
        config: ConvNetConfig = ConvNetConfig(),
    ):
        self._recipe = config
        self._span = max(config.widths)
        self._only_label = (
            None if len(set(labels)) == 2 else float(max(labels, default=0))
        )
        if self._only_label is None:
            rng = np.random.default_rng(config.seed)
            self._count_words(texts, labels)
            self._initialise(rng)
            self._descend(texts, np.asarray(labels), rng)

    def score(self, text: str) -> float:
        """Return the probability that the text has label 1, assuming balanced classes."""
        if self._only_label is not None:
            return self._only_label
        words = hash_words(text)
        starts = range(0, max(len(words), 1), _STRETCH)
        chunks = (
            self._windows(words[start : start + _STRETCH + self._span])[:_STRETCH]
            for start in starts
        )
        max_activations = np.max(
            [(self._filters @ windows.T).max(axis=1) for windows in chunks], axis=0
        )
        return self._chance(np.maximum(max_activations + self._biases, 0))

    def _chance(self, pooled: np.ndarray) -> float:
        return float(
            0.5 + 0.5 * np.tanh(float(pooled @ self._output + self._offset[0]) / 2)
        )

    def _count_words(self, texts: Sequence[str], labels: Sequence[int]) -> None:
        """Compute per-class document frequencies for each hash function and bucket."""
        self._counts = np.zeros(
            (4, self._recipe.count_buckets, 2), np.min_scalar_type(len(texts))
        )
        for text, label in zip(texts, labels):
            for counts, buckets in zip(
                self._counts, (hash_words(text) % self._recipe.count_buckets).T
            ):
                counts[buckets, label] += 1
        totals = self._counts[0].sum(axis=0) + 1
        self._imagined = (_SMOOTHING * totals / totals.sum()).astype(np.float32)

    def _initialise(self, rng: np.random.Generator) -> None:
        config = self._recipe
        widths = np.repeat(config.widths, config.filters_per_width)
        # Narrower filters are zero-padded to the maximum width.
        self._in_use = np.repeat(
            np.arange(self._span) < widths[:, None], config.dimensions, axis=1
        )
        self._filters = (rng.normal(0, 0.2, self._in_use.shape) * self._in_use).astype(
            np.float32
        )
        self._filters[0::4, 0] += 1
        self._filters[1::4, 1] += 1
        self._biases = np.zeros(len(widths), np.float32)
        self._output = rng.normal(0, 0.1, len(widths)).astype(np.float32)
        self._offset = np.zeros(1, np.float32)
        self._embeddings = rng.normal(
            0, 0.01, (config.embedding_buckets, config.dimensions)
        ).astype(np.float32)

    def _windows(
        self, words: np.ndarray, training_label: int | None = None
    ) -> np.ndarray:
        """Build one sliding window of concatenated embeddings per word, or a single zero row if there are no words.

        Pass ``training_label`` to exclude a training text from the counts (leave-one-out) and avoid target leakage.
        """
        bucket_counts = [
            table.take(idx, 0)
            for table, idx in zip(self._counts, (words % self._recipe.count_buckets).T)
        ]
        counts = np.minimum(bucket_counts[0::2], bucket_counts[1::2]).astype(np.float32)
        if training_label is not None:
            counts[..., training_label] -= 1
        log_counts = np.log1p(counts / self._imagined)

        num_windows = max(len(words), 1)
        vectors = np.zeros(
            (num_windows + self._span - 1, self._recipe.dimensions), np.float32
        )
        vectors[: len(words)] = self._embeddings.take(
            (words % self._recipe.embedding_buckets).T, 0
        ).sum(axis=0)
        vectors[: len(words), :2] = (log_counts[..., 1] - log_counts[..., 0]).T
        return np.concatenate(
            [vectors[shift : shift + num_windows] for shift in range(self._span)],
            axis=1,
        )

    def _descend(
        self, texts: Sequence[str], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train on class-balanced mini-batches using Adam with linear learning rate decay."""
        config = self._recipe
        parameters = [self._filters, self._biases, self._output, self._offset]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        for step in range(1, config.steps + 1):
            batch = np.concatenate(
                [
                    rng.choice(indices, config.batch_size // 2)
                    for indices in class_indices
                ]
            )
            gradients = zip(
                *(
                    self._backpropagate(hash_words(texts[idx]), labels[idx])
                    for idx in batch
                )
            )
            lr = config.learning_rate * (1 - (step - 1) / config.steps)
            for param, m, v, sample_grads in zip(
                parameters, first_moments, second_moments, gradients
            ):
                gradient = np.mean(sample_grads, axis=0) + config.weight_decay * param
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                param -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
                )

    def _backpropagate(self, words: np.ndarray, label: int) -> list[np.ndarray]:
        """Return one example's log-loss gradients for the dense parameters, and update its embeddings in place."""
        windows = self._windows(words, label)
        activations = self._filters @ windows.T
        max_positions = activations.argmax(axis=1)
        pooled = np.maximum(activations.max(axis=1) + self._biases, 0)
        error = np.float32(self._chance(pooled) - label)
        conv_grads = error * self._output * (pooled > 0)

        embedding_grads = (conv_grads[:, None] * self._filters).reshape(
            -1, self._recipe.dimensions
        )
        word_indices = (max_positions[:, None] + np.arange(self._span)).ravel()
        in_bounds = word_indices < len(words)
        for buckets in (
            words[word_indices[in_bounds]] % self._recipe.embedding_buckets
        ).T:
            np.subtract.at(
                self._embeddings,
                buckets,
                self._recipe.embedding_rate * embedding_grads[in_bounds],
            )
        return [
            conv_grads[:, None] * windows[max_positions] * self._in_use,
            conv_grads,
            error * pooled,
            np.array([error]),
        ]
