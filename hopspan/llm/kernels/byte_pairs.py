"""Encode individual words with a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# UTF-8 lead bytes of non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
PUNCTUATION_BYTES = string.punctuation.encode()
# Words the pre-tokenizer never splits: Latin or Cyrillic letters with an optional leading space.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
# Byte-level vocabularies map these bytes to code points from U+0100, and all others to Latin-1.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CODE_POINT = [
    0x100 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte
    for byte in range(256)
]


class ByteLevelBPETokenizer:
    """A ``WordTokenizer`` that only splits text when the standard byte-level pre-tokenizer is used.

    If ``special_as_text`` is set, special token strings are encoded as ordinary text.
    """

    def __init__(self, definition: bytes, special_as_text: bool = False) -> None:
        self.tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.encode_special_tokens = special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if hasattr(tokenizer.model, "_resize_cache"):
            # Disable the cache: words are deduplicated, and it would outlive the task in the worker.
            tokenizer.model._resize_cache(0)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.splits_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                t.lstrip or t.rstrip or t.content.split() != [t.content]
                for t in added_tokens
            )
        )
        self.opens_word = np.arange(256) > ord(" ")
        self.opens_word[
            MULTIBYTE_SPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens]
        ] = False
        added_token_bytes = b"".join(token.content.encode() for token in added_tokens)
        self.closes_word = np.isin(
            np.arange(256), list(set(PUNCTUATION_BYTES) - set(added_token_bytes))
        )

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word boundaries that are consistent with the pre-tokenizer.

        Boundaries fall before a word's leading space, on both sides of a newline that precedes a
        word, and between an ASCII letter and following punctuation.
        """
        is_start = np.zeros(len(data), bool)
        if self.splits_words:
            before_punctuation = np.flatnonzero(self.closes_word.take(data[1:]))
            is_start[before_punctuation + 1] = np.isin(
                data[before_punctuation], list(string.ascii_letters.encode())
            )
            precedes_word = self.opens_word.take(data[1:])
            is_leading_newline = precedes_word & (data[:-1] == ord("\n"))
            is_start[:-1] |= is_leading_newline | (
                precedes_word & (data[:-1] == ord(" "))
            )
            is_start[1:] |= is_leading_newline
        return is_start

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return each word's token ids. Plain words take a fast path directly to the model."""
        plain_mask = pc.match_substring_regex(
            pa.array(words, pa.large_string()), PLAIN_WORD_PATTERN
        )
        tokenize = self.tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word, is_plain in zip(
            words, plain_mask.to_numpy(zero_copy_only=False).tolist()
        ):
            if is_plain and self.splits_words:
                byte_level_word = (
                    word.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
                )
                ids += [token.id for token in tokenize(byte_level_word)]
            else:
                ids += self.tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
        )
