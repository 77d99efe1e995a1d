"""Encode batches of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillrank.llm.batches import (
    WORKER_CACHE,
    Words,
    from_binaries,
    lengths_to_offsets,
    to_binaries,
)

# Token ids are passed between operators as binary values with this dtype.
ID_TYPE = np.dtype("<u4")

# Each worker caches the token ids of the first words it encounters, using at most about 100 MB.
_CACHE_SLOTS = 2**23
_MAX_CACHED_WORDS = 2**21
_MAX_CACHED_BYTES = 2**25

_ENCODE_BATCH_SIZE = 256


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


@dataclass(frozen=True)
class Encoder:
    """Encodes full texts without special tokens and appends ``end_id`` to each. Null text is treated as empty.

    ``path`` must be readable on every executor. Set ``by_word`` if the tokenizer discards whitespace and tokenizes
    each word independently: each distinct word is then encoded only once, which is about five times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def id_count(self) -> int:
        """Return the largest possible token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values()) + 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the offsets of each text."""
        tokenizer, word_cache = _load_tokenizer(self.path)
        if self.by_word:
            words = Words.of(texts)
            ids, word_offsets = from_binaries(word_cache.encode(words), ID_TYPE)
            offsets = word_offsets[words.offsets]
        else:
            ids, offsets = _encode_full_texts(tokenizer, texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _BinaryArena:
    """Append-only storage for binary values in fixed-size buffers. Entry 0 is the empty value."""

    def __init__(self):
        self._data = np.empty(_MAX_CACHED_BYTES, np.uint8)
        self._offsets = np.zeros(_MAX_CACHED_WORDS + 1, np.int32)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)

    def has_room(self, values: pa.Array) -> bool:
        free_bytes = _MAX_CACHED_BYTES - self._offsets[self.count]
        return (
            self.count + len(values) <= _MAX_CACHED_WORDS
            and values.nbytes <= free_bytes
        )

    def extend(self, values: pa.Array) -> None:
        (data, offsets), used_bytes = (
            from_binaries(values, np.uint8),
            self._offsets[self.count],
        )
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.count += len(values)


class _WordCache:
    """An array-backed hash table that maps words to token ids. A dict would use four times the memory."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._entries = np.zeros(_CACHE_SLOTS, np.int32)
        self._words = _BinaryArena()
        self._ids = _BinaryArena()

    def encode(self, words: Words) -> pa.Array:
        """Return one binary value of token ids per word, tokenizing only the cache misses."""
        distinct_words = words.distinct.cast(pa.binary())
        slots = words.distinct_hashes() % _CACHE_SLOTS
        entries = self._entries[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), distinct_words))
        new_ids = to_binaries(
            *_encode_full_texts(self._tokenizer, words.distinct.take(misses))
        )
        self._remember(distinct_words.take(misses), new_ids, slots[misses])
        positions = np.arange(len(distinct_words))
        positions[misses] = len(distinct_words) + np.arange(len(misses))
        return pa.concat_arrays([self._ids.take(entries), new_ids]).take(
            positions[words.codes]
        )

    def _remember(self, words: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        # Never evict on a hash collision: the word cached first tends to be the more frequent one.
        insert_indices = np.flatnonzero(self._entries[slots] == 0)
        words = words.take(insert_indices)
        ids = ids.take(insert_indices)
        if self._words.has_room(words) and self._ids.has_room(ids):
            self._entries[slots[insert_indices]] = self._words.count + np.arange(
                len(insert_indices)
            )
            self._words.extend(words)
            self._ids.extend(ids)


def _load_tokenizer(path: str) -> tuple[Tokenizer, _WordCache]:
    if path not in WORKER_CACHE:
        WORKER_CACHE.clear()
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        WORKER_CACHE[path] = tokenizer, _WordCache(tokenizer)
    return WORKER_CACHE[path]


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    strings = texts.fill_null("").to_numpy(zero_copy_only=False).tolist()
    ids, lengths = array("I"), array("q")
    # Encode in small batches, since an Encoding object uses many times the memory of its token ids.
    for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
        for encoding in tokenizer.encode_batch_fast(
            strings[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
        ):
            ids.extend(encoding.ids)
            lengths.append(len(encoding))
    return np.asarray(ids, ID_TYPE), lengths_to_offsets(lengths)
