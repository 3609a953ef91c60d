"""Naive Python reference implementations that compute the operators' expected results."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import tiktoken

from perilbook.llm.byte_bpe import SPLIT_PATTERN

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def build_reference_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a standard tiktoken encoder, which encodes text without chunking."""
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_greedy_pieces(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    """Count a word's pieces using greedy longest-match tokenization. Return 0 if tokenization fails."""
    n_pieces, position = 0, 0
    while position < len(word):
        vocabulary = continuation_pieces if n_pieces else initial_pieces
        ends = [
            end
            for end in range(position, len(word) + 1)
            if word[position:end] in vocabulary
        ]
        if not ends:
            return 0
        n_pieces, position = n_pieces + 1, ends[-1]
    return n_pieces


def compute_benchmark_overlap(
    text: str | None, items: list[tuple], window: int = 13
) -> tuple[int, int, list[str]]:
    """Return the word count, the number of words overlapping the benchmark, and the matching item IDs."""

    def tokenize(value: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
            )
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item = tokenize(item_text)
        size = min(window, len(item))
        ngrams = (
            {item[start : start + size] for start in range(len(item) - size + 1)}
            if item
            else set()
        )
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def remove_repeated_word_spans(rows: list[tuple], window: int = 50) -> list[tuple]:
    """Return each row's ID, word count, removed word count and remaining words joined by spaces."""
    tokenized = [
        (doc_id, tuple(WORD_PATTERN.findall(text or ""))) for doc_id, text in rows
    ]
    first_doc_ids: dict[tuple, int] = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(words[start : start + window], doc_id)
    result = []
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if first_doc_ids[words[start : start + window]] < doc_id
        ]
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window)
        }
        remaining_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), remaining_text))
    return result


def remove_repeated_byte_spans(rows: list[tuple], window: int = 200) -> list[tuple]:
    """Return each row's ID, byte count, removed byte count, removed span count and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + window]
        for _, data in encoded
        for i in range(len(data) - window + 1)
    )
    result = []
    for doc_id, data in encoded:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                removed_mask[i : i + window] = b"\1" * window
        remaining_bytes = bytes(
            byte for byte, removed in zip(data, removed_mask) if not removed
        )
        result.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                len(re.findall(b"\1+", removed_mask)),
                remaining_bytes,
            )
        )
    return result


def find_duplicate_clusters(rows: list[tuple], threshold: float = 0.8) -> list[tuple]:
    """Return each row's ID, the minimum ID in its near-duplicate cluster, and the cluster size."""
    shingle_counts = {}
    for text in {text or "" for _, text in rows}:
        words = text.encode().lower().split()
        starts = range(max(len(words) - 4, bool(words)))
        shingle_counts[text] = Counter(
            tuple(words[start : start + 5]) for start in starts
        )
    inverted_index = defaultdict(list)
    for text, counts in shingle_counts.items():
        for shingle in counts:
            inverted_index[shingle].append(text)
    idf = {
        key: 1 + math.log((1 + len(shingle_counts)) / (1 + len(texts)))
        for key, texts in inverted_index.items()
    }
    weights = {}
    for text, counts in shingle_counts.items():
        trimmed_idfs = sorted(idf[key] for key in counts)[
            len(counts) // 4 : len(counts) - len(counts) // 4
        ]
        interquartile_mean = sum(trimmed_idfs) / max(len(trimmed_idfs), 1)
        weights[text] = Counter(
            {key: n * min(idf[key], interquartile_mean) for key, n in counts.items()}
        )

    clusters = {text: frozenset([text]) for text in shingle_counts}
    for left, right in {
        pair for texts in inverted_index.values() for pair in combinations(texts, 2)
    }:
        if (weights[left] & weights[right]).total() / (
            weights[left] | weights[right]
        ).total() >= threshold:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    ids_by_cluster = defaultdict(list)
    for doc_id, text in rows:
        ids_by_cluster[clusters[text or ""]].append(doc_id)
    memberships = [
        (doc_id, ids_by_cluster[clusters[text or ""]]) for doc_id, text in rows
    ]
    return [
        (doc_id, min(set(members) - {None}, default=None), len(members))
        for doc_id, members in memberships
    ]
