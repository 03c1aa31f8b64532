"""SentencePiece tokenization using a Viterbi search that reuses work across common prefixes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from hopspan.functions.task_kernels import list_offsets_and_lengths
from hopspan.llm.kernels.arrays import (
    lengths_to_offsets,
    bounded_slices,
    byte_lengths,
    to_byte_buffers,
    from_byte_buffers,
)
from hopspan.llm.kernels.word_cache import TEXT_BYTES, WordCache

WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary, with the word boundary marker replaced by a plain space.

    ``merging`` is true for a BPE model, whose scores only rank its merges, and false for a
    unigram model. ``byte_ids`` is empty unless the model uses byte fallback for unknown characters.
    ``surfaces`` holds the decoded surface form of each id.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    merging: bool
    unknown_id: int
    byte_ids: list[int]
    surfaces: pa.Array

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null and out-of-range ids map to the unknown token."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown_id
        )
        offsets, data = to_byte_buffers(self.surfaces.take(valid_ids))
        return from_byte_buffers(
            offsets[lengths_to_offsets(list_offsets_and_lengths(ids)[1])], data
        ).cast(pa.binary())


class BPEPairValidator(dict):
    """A memoized check that running BPE on two concatenated pieces yields the same two pieces.

    A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
    valid in this sense. Allowing only valid transitions makes the Viterbi path that encoding.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        parts = list("".join(pair))
        while merge_scores := [
            self.scores.get(a + b, -math.inf) for a, b in pairwise(parts)
        ]:
            if (best_score := max(merge_scores)) == -math.inf:
                break
            merge_idx = merge_scores.index(best_score)
            parts[merge_idx] += parts.pop(merge_idx + 1)
        if len(self) >= PAIR_CACHE_SIZE:
            self.clear()
        self[pair] = is_valid = parts == [piece for piece in pair if piece]
        return is_valid


class PrefixViterbi:
    """A ``WordTokenizer`` for a SentencePiece vocabulary and normalized text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.stable = (
            BPEPairValidator(vocabulary.scores) if vocabulary.merging else None
        )
        scores = (
            dict.fromkeys(vocabulary.scores, 0.0)
            if vocabulary.merging
            else vocabulary.scores
        )
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        # Map each piece prefix to its suffixes that are pieces or a single unknown character.
        self.endings = {
            prefix: [
                (
                    prefix[-length:],
                    -length,
                    scores.get(prefix[-length:], self.unknown_score),
                )
                for length in range(len(prefix), 0, -1)
                if length == 1 or prefix[-length:] in scores
            ]
            for prefix in {
                piece[: end + 1] for piece in scores for end in range(len(piece))
            }
        }
        self.splits_words = " " in scores and not any(
            " " in piece.lstrip(" ") for piece in scores
        )
        self.splits_lines = bool(vocabulary.byte_ids) and not any(
            "\n" in piece for piece in scores
        )

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark splits before runs of spaces and around newlines, if no piece can span them."""
        starts = np.zeros(len(data), bool)
        if self.splits_words:
            starts[1:] |= (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        if self.splits_lines:
            starts[1:] |= (data[1:] == ord("\n")) | (data[:-1] == ord("\n"))
        return starts

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode sorted words, which amounts to a depth-first traversal of their trie.

        The stacks hold the path to the current node: for each depth, the forward score, the last
        piece of the best segmentation, and the longest suffix that is a prefix of some piece.
        Moving to the next word pops back to the common prefix, so every node is scored once.
        """
        pieces_by_suffix = self.endings
        valid_pairs = self.stable
        scores, pieces, suffixes = [0.0], [""], [""]
        prev_word, ids, offsets = "", [], [0]
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del (
                scores[prefix_len + 1 :],
                pieces[prefix_len + 1 :],
                suffixes[prefix_len + 1 :],
            )
            for character in word[prefix_len:]:
                suffix = suffixes[-1] + character
                while suffix and suffix not in pieces_by_suffix:
                    suffix = suffix[1:]
                candidates = (
                    pieces_by_suffix[suffix]
                    if suffix
                    else [(character, -1, self.unknown_score)]
                )
                best_score, best_piece = -math.inf, character
                for piece, prev_idx, score in candidates:
                    total = scores[prev_idx] + score
                    if total > best_score and (
                        valid_pairs is None or valid_pairs[pieces[prev_idx], piece]
                    ):
                        best_score, best_piece = total, piece
                scores.append(best_score)
                pieces.append(best_piece)
                suffixes.append(suffix)
            ids += self._trace_back(pieces)
            offsets.append(len(ids))
            prev_word = word
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
        )

    def _trace_back(self, pieces: list[str]) -> list[int]:
        vocabulary = self.vocabulary
        ids = []
        end = len(pieces) - 1
        while end:
            piece = pieces[end]
            end -= len(piece)
            if piece in vocabulary.ids:
                ids.append(vocabulary.ids[piece])
            elif vocabulary.byte_ids:
                ids += [vocabulary.byte_ids[byte] for byte in reversed(piece.encode())]
            elif ids[-1:] != [vocabulary.unknown_id]:
                ids.append(vocabulary.unknown_id)
        return ids[::-1]


def encode_texts(
    batches: Iterable[pa.Array], normalize: Callable[[str], str], vocabulary: Vocabulary
) -> Iterator[pa.ListArray]:
    """Yield the token ids of a task's texts in size-bounded chunks."""
    cache = WordCache(PrefixViterbi(vocabulary))
    for texts in batches:
        for rows in bounded_slices(byte_lengths(texts), TEXT_BYTES * 3 // 4):
            normalized = [
                normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
                for text in texts[rows].to_pylist()
            ]
            yield from cache.encode(pa.array(normalized, pa.large_string()))
