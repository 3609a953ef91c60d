"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from perilbook.llm.columns import utf8_bytes, with_struct_fields
from perilbook.llm.frames import chunked_udf_column

# Pre-tokenization pattern for the rank files. BPE merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The Unicode White_Space characters, which \s matches in SPLIT_PATTERN.
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# A pre-token always ends where whitespace begins, and between a letter or digit and punctuation.
_SAFE_SPLIT_PATTERN = re.compile(
    f"[^{_WHITESPACE_CHARS}](?=[{_WHITESPACE_CHARS}])|[0-9A-Za-z\u4e00-\u9fa5](?=[!-/:-@、。，])"
)

# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_LONG_WHITESPACE_PATTERN = re.compile(
    f"(?<![{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]{{1000,}}(?![^{_WHITESPACE_CHARS}])"
)


class ByteBpe:
    """A byte-level BPE tokenizer that encodes long texts in chunks of about ``part_chars`` characters."""

    def __init__(self, ranks: dict[bytes, int], part_chars: int = 2**15):
        self.ranks = ranks
        self.part_chars = part_chars
        self._encodings: dict[str, tiktoken.Encoding] = {}

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load one base64 token and rank per line. Executors receive the ranks and don't need the file."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs, without special tokens. Chunking does not affect the result."""
        ids = [
            self._encoding(pattern).encode_to_numpy(chunk)
            for chunk, pattern in self._parts(text)
        ]
        return np.concatenate(ids).astype(np.int32)

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token IDs to bytes, which may not be valid UTF-8. Return None if any ID is unknown."""
        try:
            return self._encoding(SPLIT_PATTERN).decode_bytes(
                ids.astype(np.int64).tolist()
            )
        except (KeyError, OverflowError):
            return None

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
            )
        return self._encodings[pattern]

    def _parts(self, text: str) -> Iterator[tuple[str, str]]:
        """Split text at pre-token boundaries and yield each chunk with its pre-tokenization pattern."""
        start = 0
        for whitespace in (
            _LONG_WHITESPACE_PATTERN.finditer(text)
            if len(text) > self.part_chars
            else ()
        ):
            yield from self._cut_safely(text, start, whitespace.start())
            yield whitespace[0], r"\s+"
            start = whitespace.end()
        yield from self._cut_safely(text, start, len(text))

    def _cut_safely(
        self, text: str, start: int, stop: int
    ) -> Iterator[tuple[str, str]]:
        while boundary := _SAFE_SPLIT_PATTERN.search(
            text, start + self.part_chars, stop
        ):
            yield text[start : boundary.end()], SPLIT_PATTERN
            start = boundary.end()
        yield text[start:stop], SPLIT_PATTERN


def with_token_ids(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each full text and add or replace the ``token_ids`` and ``n_tokens`` columns.

    Null or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, without a shuffle, so null IDs, duplicate rows and empty tables pass through as they are.
    """

    def encode(texts: list[bytes]) -> Iterator[tuple[np.ndarray, int]]:
        for text in texts:
            ids = tokenizer.encode(text.decode(errors="replace"))
            yield ids, len(ids)

    return with_struct_fields(
        docs,
        chunked_udf_column(
            encode, "token_ids array<int>, n_tokens bigint", utf8_bytes()
        ),
    )


def with_round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode as in ``with_token_ids``, then decode, using a single Python worker per task.

    Adds ``packed_ids`` (the IDs as little-endian uint32 values, the format used in training files),
    ``n_tokens``, and the ``decoded`` bytes.
    """

    def encode_and_decode(texts: list[bytes]) -> Iterator[tuple[bytes, int, bytes]]:
        for text in texts:
            ids = tokenizer.encode(text.decode(errors="replace"))
            yield ids.astype("<u4").tobytes(), len(ids), tokenizer.decode(ids)

    schema = "packed_ids binary, n_tokens bigint, decoded binary"
    return with_struct_fields(
        docs, chunked_udf_column(encode_and_decode, schema, utf8_bytes())
    )


def with_decoded_bytes(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``decoded``, the raw bytes of ``token_ids``, so that splitting a multibyte character is lossless.

    A null or empty array yields empty bytes. An array with a null or unknown ID yields null.
    """

    def decode(id_arrays: list[np.ndarray]) -> list[bytes | None]:
        return [
            None if np.isnan(ids).any() else tokenizer.decode(ids) for ids in id_arrays
        ]

    ids = coalesce("token_ids", array().cast("array<int>"))
    return df.withColumn("decoded", chunked_udf_column(decode, "binary", ids))
