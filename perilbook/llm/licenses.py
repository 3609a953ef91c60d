"""Detect license notices using MinHash LSH for candidate retrieval and exact containment for verification.

Templates range from three words to whole paragraphs, so each is indexed in parts of similar size. Text
signatures are computed over windows with 50% overlap, so a part at any offset fits entirely in one window.
This gives a lower bound on their Jaccard similarity, which determines the number of bands.
"""

import math
import tomllib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from perilbook.llm.arrays import (
    GOLDEN_RATIO_64,
    ngram_hashes,
    mix64,
    parent_indices,
    concat_ranges,
)
from perilbook.llm.columns import utf8_bytes, with_struct_fields
from perilbook.llm.frames import chunked_udf_column
from perilbook.llm.words import LOWER_CASE_WITHOUT_PUNCTUATION, Words

# Sizes are measured in shingles (word bigrams).
_STRIDE = 3
_WINDOW = 2 * _STRIDE
_PART = _STRIDE + 1

_LICENSE_RESULT_SCHEMA = """licenses array<string>,
    license_matches array<struct<license: string, containment: double, start: bigint, stop: bigint>>"""


def load_templates(path: str | Path | None = None) -> dict[str, list[str]]:
    """Load the notice templates for each license from a TOML file, defaulting to the bundled one."""
    return tomllib.loads(
        Path(path or Path(__file__).with_suffix(".toml")).read_text(encoding="utf-8")
    )


def with_licenses(docs: DataFrame, index: "TemplateIndex") -> DataFrame:
    """Add or replace the columns ``license_matches`` (in text order) and ``licenses`` (distinct and sorted).

    Each match has a half-open UTF-8 byte span and a ``containment`` score, the fraction of the template's
    shingles found in that span. When matches overlap, the one with the highest count of found minus missing
    shingles is kept, with ties broken by license name. Null and empty texts have no matches. Rows are
    processed independently without a shuffle, so null ids, duplicate rows and empty tables are preserved.
    """
    return with_struct_fields(
        docs, chunked_udf_column(index.scan, _LICENSE_RESULT_SCHEMA, utf8_bytes())
    )


class _Template(NamedTuple):
    license: str
    words: int
    shingles: set[tuple[bytes, bytes]]


class _Match(NamedTuple):
    """A verified match. Fields are ordered so that better matches sort first."""

    missed_less_found: int
    license: str
    containment: float
    start: int
    stop: int


class TemplateIndex:
    """LSH index of the band keys of all templates, copied to every task.

    A notice with at least one intact part is missed with probability below ``false_negative_rate``. Editing
    every part changes a quarter of the shingles, which is more than the default ``min_containment`` allows.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        min_containment: float = 0.8,
        false_negative_rate: float = 1e-4,
    ):
        self.min_containment = min_containment
        self.templates: list[_Template] = []
        parts = []
        for name, notice in (
            (name, notice.encode()) for name in templates for notice in templates[name]
        ):
            hashes = _shingle_hashes(Words([notice], LOWER_CASE_WITHOUT_PUNCTUATION))
            if not len(hashes):
                raise ValueError(f"a notice of {name} has fewer than two words")
            for positions in np.array_split(
                np.arange(len(hashes)), math.ceil(len(hashes) / _PART)
            ):
                parts.append(
                    (len(self.templates), int(positions[0]), hashes[positions])
                )
            self.templates.append(
                _Template(name, len(hashes) + 1, set(_shingles(notice)))
            )

        min_similarity = (
            min((len(set(hashes)) for *_, hashes in parts), default=_PART) / _WINDOW
        )
        self.bands = math.ceil(
            math.log(false_negative_rate) / math.log(1 - min_similarity**2)
        )
        part_hashes = np.array(
            [np.resize(hashes, _PART) for *_, hashes in parts], np.uint32
        ).reshape(-1, _PART)
        self._buckets = [defaultdict(list) for _ in range(self.bands)]
        for buckets, keys in zip(self._buckets, self._band_keys(part_hashes.T)):
            for key, (template_index, offset, _) in zip(keys.tolist(), parts):
                buckets[key].append((template_index, offset))
        self._occupied = np.zeros((self.bands, 2**16), bool)
        for occupied, buckets in zip(self._occupied, self._buckets):
            occupied[np.array(list(buckets), np.uint32).astype(np.uint16)] = True

    def scan(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield one ``_LICENSE_RESULT_SCHEMA`` tuple per text."""
        words = Words(texts, LOWER_CASE_WITHOUT_PUNCTUATION)
        matches_by_text: list[list[_Match]] = [[] for _ in texts]
        for text_index, template_index, approx_start in self._retrieve(words):
            if match := self._verify(
                self.templates[template_index],
                texts[text_index],
                words,
                text_index,
                approx_start,
            ):
                matches_by_text[text_index].append(match)
        for matches in matches_by_text:
            best_matches = sorted(
                _drop_overlapping_matches(matches), key=lambda match: match.start
            )
            yield sorted({match.license for match in best_matches}), [
                match[1:] for match in best_matches
            ]

    def _band_keys(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the keys for each band, combining two MinHash values per column of shingle hashes."""
        seeds = mix64(
            np.arange(1, 2 * self.bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        for seed_a, seed_b in (seeds.astype(np.uint32) | 1).reshape(-1, 2):
            yield (windows * seed_a).min(axis=0) + (windows * seed_b).min(axis=0)

    def _retrieve(self, words: Words) -> set[tuple[int, int, int]]:
        """Return candidate matches as (text index, template index, approximate start word position)."""
        shingle_counts = np.maximum(words.counts - 1, 0)
        window_counts = -(-shingle_counts // _STRIDE)
        text_indices = parent_indices(window_counts)
        starts = words.firsts[text_indices] + concat_ranges(0, window_counts) * _STRIDE
        positions = np.minimum(
            starts + np.arange(_WINDOW)[:, None],
            (words.firsts + shingle_counts - 1)[text_indices],
        )
        candidates = set()
        for band, keys in enumerate(self._band_keys(_shingle_hashes(words)[positions])):
            hits = np.flatnonzero(self._occupied[band].take(keys.astype(np.uint16)))
            for key, text_index, start in zip(
                keys[hits].tolist(), text_indices[hits].tolist(), starts[hits].tolist()
            ):
                for template_index, offset in self._buckets[band].get(key, ()):
                    candidates.add((text_index, template_index, start - offset))
        return candidates

    def _verify(
        self,
        template: _Template,
        text: bytes,
        words: Words,
        text_index: int,
        approx_start: int,
    ) -> _Match | None:
        """Check a candidate's exact containment, comparing words rather than hashes.

        The search range is padded by one inserted word for each edit that the threshold allows.
        """
        padding = _WINDOW + math.ceil(template.words * (1 - self.min_containment))
        first_word = max(approx_start - padding, words.firsts[text_index])
        last_word = (
            min(
                approx_start + template.words + padding,
                words.firsts[text_index] + words.counts[text_index],
            )
            - 1
        )
        candidate_shingles = _shingles(
            text[words.starts[first_word] : words.stops[last_word]]
        )
        n_matched = len(template.shingles.intersection(candidate_shingles))
        containment = n_matched / len(template.shingles)
        if containment < self.min_containment:
            return None
        start, stop = _shortest_covering_span(
            candidate_shingles, template.shingles, n_matched
        )
        span = int(words.starts[first_word + start]), int(
            words.stops[first_word + stop + 1]
        )
        return _Match(
            len(template.shingles) - 2 * n_matched, template.license, containment, *span
        )


def _shingles(text: bytes) -> list[tuple[bytes, bytes]]:
    return list(pairwise(text.translate(LOWER_CASE_WITHOUT_PUNCTUATION).split()))


def _shingle_hashes(words: Words) -> np.ndarray:
    return ngram_hashes(words.hashes, 2).astype(np.uint32)


def _shortest_covering_span(
    shingles: list, targets: set, count: int
) -> tuple[int, int]:
    """Return the inclusive bounds of the shortest span containing ``count`` distinct target shingles."""
    last_seen, spans = {}, []
    for position, shingle in enumerate(shingles):
        if shingle in targets:
            last_seen[shingle] = position
            if len(last_seen) == count:
                spans.append((min(last_seen.values()), position))
    return min(spans, key=lambda span: span[1] - span[0])


def _drop_overlapping_matches(matches: list[_Match]) -> Iterator[_Match]:
    covered = bytearray(max((match.stop for match in matches), default=0))
    for match in sorted(set(matches)):
        if not any(covered[match.start : match.stop]):
            covered[match.start : match.stop] = b"\1" * (match.stop - match.start)
            yield match
