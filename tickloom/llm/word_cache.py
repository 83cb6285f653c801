"""A per-word token id cache that avoids re-tokenizing repeated words."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa

from tickloom.llm.texts import TextBuffer, to_binary_array

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Each cached word uses about 170 bytes in every Python worker.
MAX_CACHED_WORDS = 700_000


def get_tokenizer_path(filename: str) -> str:
    """Return the path of ``filename`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class WordCache:
    """Caches the packed token ids of up to roughly ``capacity`` short words.

    The encoding function is passed in on each call. Storing it would create a reference cycle between the
    cache and its owner, keeping both in worker memory long after the job has finished.
    """

    _LONGEST = 64

    def __init__(self, capacity: int = MAX_CACHED_WORDS):
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def word(self, word: bytes, encode: Callable[[bytes], bytes]) -> bytes:
        ids = self._known.get(word)
        if ids is None:
            ids = encode(word)
            if len(word) <= self._LONGEST:
                self._known[word] = ids
        return ids

    def texts(
        self, words: pa.Array, offsets: np.ndarray, encode: Callable[[bytes], bytes]
    ) -> pa.Array:
        """Return the packed token ids of each text, where text ``i`` is ``words[offsets[i]:offsets[i + 1]]``."""
        dict_array = words.dictionary_encode()
        unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = [
            ids or self.word(word, encode)
            for word, ids in zip(unique_words, map(self._known.get, unique_words))
        ]
        if len(self._known) > self._capacity:
            # Evict the newest entries, since frequent words tend to be cached first.
            for word in list(
                islice(
                    reversed(self._known), len(self._known) - self._capacity * 3 // 4
                )
            ):
                del self._known[word]
        packed = TextBuffer(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        return to_binary_array(packed.data, packed.bounds[offsets])
