"""A small byte-level convolutional text classifier, implemented in NumPy.

Bytes are embedded and passed through a 1D convolution. Each filter's output is max-pooled over chunks that
overlap by half and cover the whole text. A hidden layer encodes each chunk; the chunk features are then
mean- and max-pooled to produce one probability per text.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillrank.llm.batches import lengths_to_offsets, offsets_to_run_ids

EMBEDDING_SIZE = 6
FILTER_BYTES = 8
FILTERS = 24
HIDDEN_UNITS = 16

# A chunk spans two segments of STRIDE filter positions each, and consecutive chunks share one segment.
STRIDE = 128
CHUNK_BYTES = 2 * STRIDE + FILTER_BYTES - 1

# This byte never occurs in UTF-8.
_PADDING = b"\xff"
_STEPS_IN_CACHE = 32


def split_into_chunks(text: bytes) -> np.ndarray:
    """Split a text into overlapping chunks, one row of :data:`CHUNK_BYTES` each. An empty text yields one chunk."""
    return sliding_window_view(np.frombuffer(_pad_text(text), np.uint8), CHUNK_BYTES)[
        ::STRIDE
    ]


@dataclass(frozen=True)
class ByteNetwork:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Create a network with random weights and a zeroed output layer, so it predicts 0.5 for every text."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        weights = (
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            np.zeros(FILTERS),
            rng.normal(0, 0.5 * FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(2 * HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each full text. Overlapping chunks share one convolution pass."""
        padded = [_pad_text(text) for text in texts]
        sizes = np.array([len(text) for text in padded])
        segment_offsets = lengths_to_offsets(sizes // STRIDE)
        text_ids = offsets_to_run_ids(segment_offsets)
        starts = STRIDE * np.arange(len(text_ids)) + (FILTER_BYTES - 1) * text_ids
        windows = sliding_window_view(
            np.frombuffer(b"".join(padded), np.uint8), STRIDE + FILTER_BYTES - 1
        )
        batches = np.split(starts, range(_STEPS_IN_CACHE, len(starts), _STEPS_IN_CACHE))
        maxima = np.hstack(
            [self._responses(windows[batch]).max(axis=2) for batch in batches]
        ).T
        pooled = np.maximum(maxima[:-1], maxima[1:])[text_ids[:-1] == text_ids[1:]]
        return self._head(pooled, segment_offsets - np.arange(len(segment_offsets)))[-1]

    def loss_and_gradients(
        self, examples: list[np.ndarray], labels: np.ndarray
    ) -> tuple[float, "ByteNetwork"]:
        """Compute the mean log loss and its gradient for every weight. Each example holds all chunks of one text."""
        chunks = np.concatenate(examples)
        offsets = lengths_to_offsets([len(example) for example in examples])
        pooled, argmax = self._peaks(chunks, offsets)
        activations, chunk_features, text_features, probs = self._head(pooled, offsets)
        loss = -np.log(np.where(labels, probs, 1 - probs) + 1e-12).mean()

        d_logit = (probs - labels) / len(labels)
        d_mean, d_max = np.hsplit(np.outer(d_logit, self.output), 2)
        text_ids = offsets_to_run_ids(offsets)
        is_max = chunk_features == text_features[text_ids, HIDDEN_UNITS:]
        d_chunk_features = (d_mean / np.diff(offsets)[:, None])[text_ids]
        d_chunk_features += (
            is_max * (d_max / np.add.reduceat(is_max, offsets[:-1]))[text_ids]
        )
        d_hidden = d_chunk_features * (1 - chunk_features**2)
        d_pooled = d_hidden @ self.hidden.T * (activations > 0)
        d_embedding, d_filters = self._filter_gradients(chunks, argmax, d_pooled)
        gradients = (
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            activations.T @ d_hidden,
            d_hidden.sum(axis=0),
        )
        return loss, ByteNetwork(
            *gradients, text_features.T @ d_logit, d_logit.sum(keepdims=True)
        )

    def _peaks(
        self, chunks: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Max-pool each filter over each chunk, returning maxima and their indices. Each segment is convolved once."""
        segments = np.concatenate(
            [chunks[:, :-STRIDE], chunks[offsets[1:] - 1, STRIDE:]]
        )
        maxima, argmax = [], []
        for start in range(0, len(segments), _STEPS_IN_CACHE):
            feature_maps = self._responses(segments[start : start + _STEPS_IN_CACHE])
            argmax.append(feature_maps.argmax(axis=2))
            maxima.append(
                np.take_along_axis(feature_maps, argmax[-1][:, :, None], axis=2)[
                    :, :, 0
                ]
            )
        maxima = np.hstack(maxima).T
        argmax = np.hstack(argmax).T
        # A chunk's second segment is the next chunk's first, except at the end of a text.
        first = slice(len(chunks))
        second = np.arange(1, len(chunks) + 1)
        second[offsets[1:] - 1] = np.arange(len(chunks), len(segments))
        use_second = maxima[second] > maxima[first]
        return np.maximum(maxima[first], maxima[second]), np.where(
            use_second, STRIDE + argmax[second], argmax[first]
        )

    def _filter_gradients(
        self, chunks: np.ndarray, argmax: np.ndarray, d_pooled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the embedding and filter gradients. Only the windows selected by max pooling contribute.

        Gradients are accumulated per byte value first, to avoid embedding all windows of a long text at once.
        """
        windows = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            np.arange(len(chunks)), argmax.T
        ]
        by_filter = zip(windows, np.ascontiguousarray(d_pooled.T))
        sums = np.array(
            [
                [np.bincount(column, weights, 256) for column in rows.T]
                for rows, weights in by_filter
            ]
        )
        d_embedding = sums.reshape(-1, 256).T @ self.filters.T.reshape(
            -1, EMBEDDING_SIZE
        )
        return d_embedding, (sums @ self.embedding).reshape(FILTERS, -1).T

    def _responses(self, segments: np.ndarray) -> np.ndarray:
        """Embed and convolve byte segments, returning feature maps of shape (filters, segments, positions)."""
        embedded = self.embedding.take(segments, axis=0).reshape(len(segments), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        return (self.filters.T @ windows.reshape(-1, len(self.filters)).T).reshape(
            FILTERS, len(segments), -1
        )

    def _head(self, pooled: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        activations = np.maximum(pooled + self.filter_bias, 0)
        chunk_features = np.tanh(activations @ self.hidden + self.hidden_bias).astype(
            float
        )
        means = (
            np.add.reduceat(chunk_features, offsets[:-1]) / np.diff(offsets)[:, None]
        )
        features = np.hstack([means, np.maximum.reduceat(chunk_features, offsets[:-1])])
        return (
            activations,
            chunk_features,
            features,
            1 / (1 + np.exp(-(features @ self.output + self.output_bias))),
        )


def train(
    examples: list[np.ndarray],
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 32,
) -> ByteNetwork:
    """Train all weights with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    moments = {
        name: np.zeros((2, *weights.shape)) for name, weights in vars(network).items()
    }
    for step in range(1, steps + 1 if examples else 0):
        batch_indices = rng.integers(len(examples), size=batch_size)
        _, gradients = network.loss_and_gradients(
            [examples[i] for i in batch_indices], labels[batch_indices]
        )
        learning_rate = (
            0.01 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for name, gradient in vars(gradients).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            vars(network)[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
    return network


def _pad_text(text: bytes) -> bytes:
    return text.ljust(
        STRIDE * max(2, -(-len(text) // STRIDE)) + FILTER_BYTES - 1, _PADDING
    )
