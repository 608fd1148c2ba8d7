"""A convolutional text classifier (Kim, EMNLP 2014) over hashed word embeddings, in NumPy.

A word vector is the sum of the embeddings of its whole-word hash and its stem hashes. Only hashes that occur in at
least two training texts have an embedding, so an out-of-vocabulary word cannot collide with a predictive one. The
first channel is frozen: it holds the smoothed log odds of the label given the hash, so max pooling selects informative
words from the first step, even when the training set is only a few hundred long texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import as_strided

_BLOCK_WORDS = 8192
_PRIOR_TEXTS = 3.0


@dataclass(frozen=True)
class NetSettings:
    """Architecture and training hyperparameters.

    The vocabulary is limited to the `max_hashes` most frequent hashes. K-max pooling keeps each filter's top `peaks`
    activations, to distinguish one spurious match from several matches. Training runs fewer `steps` if it would
    otherwise process more than `max_words_read` words.
    """

    stem_lengths: tuple[int, ...] = (3, 4, 5, 6)
    max_hashes: int = 1 << 17
    channels: int = 8
    filter_widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    peaks: int = 3
    steps: int = 600
    batch_texts: int = 32
    max_words_read: int = 30_000_000
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    seed: int = 1


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.asarray(logits, np.float64) / 2)


class _Adam:
    def __init__(self, parameters: list[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


class ConvNet:
    """A text CNN with embeddings, filters of several widths, global k-max pooling and a logistic output.

    Each input text is a matrix of 32-bit hashes with one row per word. The last embedding is zero and is used for
    out-of-vocabulary hashes and trailing padding.
    """

    def __init__(
        self, vocab: np.ndarray, settings: NetSettings, rng: np.random.Generator
    ) -> None:
        self._known = pd.Index(vocab)
        self._width = max(settings.filter_widths)
        widths = np.repeat(settings.filter_widths, settings.filters_per_width)
        self._in_reach = (np.arange(self._width) < widths[:, None])[:, :, None]
        self.embeddings = rng.normal(
            0, 0.01, (len(vocab) + 1, settings.channels)
        ).astype(np.float32)
        self.embeddings[-1] = 0
        self.filters = rng.normal(
            0, 0.5, (len(widths), self._width, settings.channels)
        ).astype(np.float32)
        self.filters *= self._in_reach
        # Only the narrowest filters start with weight on the log-odds channel; the rest can learn what counts miss.
        self.filters[:, :, 0] = 0
        self.filters[widths == widths.min(), 0, 0] = 1
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = np.full(
            (settings.peaks, len(widths)), 1 / settings.peaks / len(widths), np.float32
        )
        self.output_bias = np.zeros(1, np.float32)

    @classmethod
    def fit(
        cls, hashed_texts: list[np.ndarray], labels: np.ndarray, settings: NetSettings
    ) -> ConvNet:
        """Train on texts labelled 0 or 1. With an empty training set, every score is well below 0.5."""
        rng = np.random.default_rng(settings.seed)
        vocab, doc_freq, positive_doc_freq = _count_document_frequencies(
            hashed_texts, labels, settings.max_hashes
        )
        net = cls(vocab, settings, rng)
        base_rate = (labels.sum() + 0.01) / (len(labels) + 1)
        net.output_bias[:] = _log_odds(base_rate)

        def compute_log_odds_ratios(
            positive: np.ndarray, total: np.ndarray
        ) -> np.ndarray:
            rate = (np.clip(positive, 0, total) + _PRIOR_TEXTS * base_rate) / (
                total + _PRIOR_TEXTS
            )
            return np.append(
                np.maximum(_log_odds(rate) - _log_odds(base_rate), 0), 0
            ).astype(np.float32)

        net.embeddings[:, 0] = compute_log_odds_ratios(positive_doc_freq, doc_freq)
        # Train on leave-one-out counts to avoid target leakage and match what an unseen text gets at inference.
        leave_one_out = [
            compute_log_odds_ratios(positive_doc_freq - label, doc_freq - 1)
            for label in (0, 1)
        ]
        texts = list(map(net._rows, hashed_texts))
        adam = _Adam([net.filters, net.filter_bias, net.output, net.output_bias])
        batches = _make_batches(np.array(list(map(len, texts))), settings, rng)
        for step, batch in enumerate(batches):
            token_ids, windows = map(
                np.stack,
                zip(*(net._peaks(texts[i], leave_one_out[labels[i]]) for i in batch)),
            )
            *dense_grads, word_grads = net.gradients(windows, labels[batch])
            decay = 1 - step / len(batches)
            adam.step(dense_grads, settings.learning_rate * decay)
            # Keep output weights non-negative, so that no amount of benign text can cancel out a filter's match.
            np.maximum(net.output, 0, out=net.output)
            np.subtract.at(
                net.embeddings[:, 1:],
                token_ids,
                settings.embedding_rate * decay * word_grads[..., None, 1:],
            )
            net.embeddings[-1] = 0
        return net

    def scores(self, hashed_texts: list[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each text. Requires at least one text."""
        return self.head(
            np.stack([self._peaks(self._rows(hashes))[1] for hashes in hashed_texts])
        )[1]

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self._known.get_indexer(hashes.ravel())
            .astype(np.int32)
            .reshape(hashes.shape)
        )

    def _vectors(
        self, token_ids: np.ndarray, log_odds: np.ndarray | None
    ) -> np.ndarray:
        embedded = self.embeddings.take(token_ids.T, axis=0)
        vectors = embedded.sum(axis=0)
        vectors[:, 0] = (
            embedded[:, :, 0] if log_odds is None else log_odds.take(token_ids.T)
        ).max(axis=0)
        return vectors

    def _peaks(
        self, token_ids: np.ndarray, log_odds: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply k-max pooling: return the token ids and word vectors of each filter's top windows, highest first."""
        k, num_filters = self.output.shape
        padded = np.concatenate(
            [
                token_ids,
                np.full((self._width + k - 1, token_ids.shape[1]), -1, token_ids.dtype),
            ]
        )
        flat_filters = self.filters.reshape(num_filters, -1)
        block_peaks = []
        for start in range(0, len(token_ids) + k, _BLOCK_WORDS):
            block = padded[start : start + _BLOCK_WORDS + self._width - 1]
            vectors = self._vectors(block, log_odds)
            windows = as_strided(
                vectors,
                (len(block) - self._width + 1, flat_filters.shape[1]),
                vectors.strides,
            )
            positions = _pop_top_k_indices(flat_filters @ windows.copy().T, k)[
                :, :, None
            ] + np.arange(self._width)
            block_peaks.append((block[positions], vectors[positions]))
        if len(block_peaks) == 1:
            return block_peaks[0]
        peak_ids, peak_vectors = map(np.concatenate, zip(*block_peaks))
        top_k = _pop_top_k_indices(
            np.einsum("pfwc,fwc->fp", peak_vectors, self.filters), k
        ), np.arange(num_filters)
        return peak_ids[top_k], peak_vectors[top_k]

    def head(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's pooled activations and score from its top-k windows."""
        pooled = np.maximum(
            (windows * self.filters).sum(axis=(3, 4)) + self.filter_bias, 0
        )
        return pooled, _sigmoid(
            (pooled * self.output).sum(axis=(1, 2)) + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradients for the filters, filter bias, output weights, output bias and windows."""
        pooled, scores = self.head(windows)
        logit_grads = ((scores - labels) / len(labels)).astype(windows.dtype)
        conv_grads = logit_grads[:, None, None] * self.output * (pooled > 0)
        return [
            np.einsum("tpf,tpfwc->fwc", conv_grads, windows) * self._in_reach,
            conv_grads.sum(axis=(0, 1)),
            np.tensordot(logit_grads, pooled, 1),
            logit_grads.sum(keepdims=True),
            conv_grads[..., None, None] * self.filters,
        ]


def _make_batches(
    lengths: np.ndarray, settings: NetSettings, rng: np.random.Generator
) -> list[np.ndarray]:
    """Sample text indices for each step. Very long texts are not truncated, but are weighted by inverse length."""
    if not len(lengths):
        return []
    weights = _BLOCK_WORDS / np.maximum(lengths, _BLOCK_WORDS)
    sampled = rng.choice(
        len(lengths), settings.steps * settings.batch_texts, p=weights / weights.sum()
    )
    sampled = sampled[
        : np.searchsorted(np.cumsum(lengths[sampled]), settings.max_words_read) + 1
    ]
    return np.split(
        sampled, range(settings.batch_texts, len(sampled), settings.batch_texts)
    )


def _pop_top_k_indices(activations: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top `k` values, as columns. Overwrites those values with -inf in place."""
    indices = np.empty((min(k, activations.shape[1]), len(activations)), np.int64)
    for rank_indices in indices:
        activations[
            np.arange(len(activations)), activations.argmax(axis=1, out=rank_indices)
        ] = -np.inf
    return indices


def _log_odds(rate: np.ndarray | float) -> np.ndarray:
    return np.log(rate / (1 - rate))


def _count_document_frequencies(
    texts: list[np.ndarray], labels: np.ndarray, max_hashes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the most frequent hashes found in at least two texts, with total and positive document frequencies."""
    doc_hashes = [pd.unique(hashes.ravel()) for hashes in texts]
    empty = np.empty(0, np.uint32)
    vocab, doc_freq = np.unique(
        np.concatenate([empty, *doc_hashes]), return_counts=True
    )
    most_frequent = np.argsort(-doc_freq, kind="stable")[
        : min(max_hashes, np.count_nonzero(doc_freq > 1))
    ]
    vocab = vocab[most_frequent]
    doc_freq = doc_freq[most_frequent]
    positive_hashes = np.sort(
        np.concatenate(
            [empty, *(hashes for hashes, label in zip(doc_hashes, labels) if label)]
        )
    )
    return (
        vocab,
        doc_freq,
        np.searchsorted(positive_hashes, vocab, "right")
        - np.searchsorted(positive_hashes, vocab),
    )
