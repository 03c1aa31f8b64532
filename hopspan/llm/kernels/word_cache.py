"""Tokenize texts with a word-level cache, so that a task tokenizes each distinct word only once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hopspan.llm.kernels.arrays import (
    bounded_slices,
    byte_lengths,
    to_byte_buffers,
    from_byte_buffers,
)

TEXT_BYTES = 4 << 20
CACHE_BYTES = 32 << 20


class WordTokenizer(Protocol):
    """A tokenizer whose tokens never span the word boundaries given by ``word_starts``."""

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes before which the text can be split."""

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of ``words``, which must be sorted and distinct."""


class WordCache:
    """A cache of token ids per word, cleared whenever it exceeds ``CACHE_BYTES``."""

    def __init__(self, tokenizer: WordTokenizer) -> None:
        self.tokenizer = tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in size-bounded chunks."""
        for rows in bounded_slices(byte_lengths(texts), TEXT_BYTES):
            text_offsets, data = to_byte_buffers(texts[rows])
            starts = np.append(self.tokenizer.word_starts(data), True)
            # Drop any split before a text's last byte, as it may depend on the next text.
            starts[text_offsets - 1] = False
            starts[text_offsets] = True
            word_offsets = np.flatnonzero(starts)
            words = from_byte_buffers(word_offsets, data).dictionary_encode()
            ids = self._look_up(words.dictionary).take(words.indices)
            first_word_idx = np.searchsorted(word_offsets, text_offsets)
            yield pa.ListArray.from_arrays(ids.offsets.take(first_word_idx), ids.values)
        # Workers are reused across tasks and would otherwise hold on to their peak memory.
        pa.default_memory_pool().release_unused()

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self.words.nbytes + self.ids.nbytes > CACHE_BYTES:
            self._forget()
        query_idx = (
            pc.index_in(self.words, value_set=words).fill_null(len(words)).to_numpy()
        )
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[query_idx] = np.arange(len(self.words))
        misses = np.flatnonzero(cache_idx[:-1] < 0)
        misses = misses[pc.sort_indices(words.take(misses)).to_numpy()]
        cache_idx[misses] = len(self.words) + np.arange(len(misses))

        new_words = words.take(misses)
        new_strings = (
            new_words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids = pa.concat_arrays(
            [self.ids, self.tokenizer.encode_words(new_strings)]
        )
        return self.ids.take(cache_idx[:-1])

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.list_(pa.int32()))
