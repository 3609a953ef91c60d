"""Tokenize a batch of texts into arrays of word offsets and 64-bit hashes."""

import re
from collections.abc import Sequence

import numpy as np

from perilbook.llm.arrays import (
    GOLDEN_RATIO_64,
    uint64_windows,
    mix64,
    parent_indices,
    concat_ranges,
)

_ALL_BYTES = bytes(range(256))

# Translation tables for ``bytes.translate`` that map word delimiters to spaces.
PRESERVE_CASE = re.sub(rb"\s", b" ", _ALL_BYTES)
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_CASE_WITHOUT_PUNCTUATION = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", LOWER_CASE)


class Words:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch.

    Per text: ``counts`` (word count) and ``firsts`` (index of the first word). Per word: ``hashes``,
    ``texts`` (index of the source text), and ``starts`` and ``stops`` (byte offsets within that text).
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        data = b" ".join([b"", *texts, b""]).translate(translation_table)
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = word_boundaries[::2]
        stops = word_boundaries[1::2]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        text_boundaries = np.searchsorted(starts, text_starts)

        self.firsts = text_boundaries[:-1]
        self.counts = np.diff(text_boundaries)
        self.texts = parent_indices(self.counts)
        self.hashes = _span_hashes(data, starts, stops)
        base_offsets = text_starts[self.texts]
        self.starts = starts - base_offsets
        self.stops = stops - base_offsets

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` words within a single text."""
        return concat_ranges(self.firsts, np.maximum(self.counts - length + 1, 0))


def _span_hashes(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte blocks, mixing each block with its distance from the end of the span."""
    block_counts = (stops - starts + 7) >> 3
    block_offsets = np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    remaining_bytes = (np.repeat(stops, block_counts) - block_offsets).astype(np.uint64)
    blocks = uint64_windows(data)[block_offsets] << 8 * (
        8 - np.minimum(remaining_bytes, 8)
    )
    prefix_sums = np.cumsum(mix64(mix64(blocks) + remaining_bytes * GOLDEN_RATIO_64))[
        np.cumsum(block_counts) - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0))
