"""Benchmark decontamination: detect benchmark passages in training documents using winnowing.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding window. Two
texts that share a full window are guaranteed to share its fingerprint (Schleimer, Wilkerson and Aiken, 2003).
The two sides are joined on fingerprint, and each hit is extended word by word to find the matching span.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    length,
    octet_length,
    struct,
    zeroifnull,
)

from perilbook.llm.arrays import (
    ngram_hashes,
    minimizer_positions,
    slices_by_size,
    concat_ranges,
    find_runs,
)
from perilbook.llm.columns import (
    DOC_KEY_COLUMNS,
    document_key,
    temp_column_name,
    utf8_bytes,
    with_struct_fields,
    join_document_results,
)
from perilbook.llm.frames import chunks, flatten_lists, chunked_udf_column
from perilbook.llm.words import LOWER_CASE_WITHOUT_PUNCTUATION, Words
from perilbook.sources.scratch import stored, working_tables

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# A benchmark's index is about four times the size of its texts and ids.
MAX_BROADCAST_BYTES = 8 * 2**20

_HIT_BATCH_SIZE = 2**18
_DOC_KEY_SCHEMA = "doc bigint, variant bigint"
_ITEM_WINDOWS_SCHEMA = (
    "size bigint, fingerprint bigint, hash bigint, item_id string, text binary"
)
_OVERLAP_SCHEMA = """n_words bigint, n_hit bigint, hit_spans array<struct<start: bigint, stop: bigint>>,
    item_ids array<string>, contaminated boolean"""


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark items (``item_id``, ``text``).

    A word is a run of ASCII letters (case-insensitive), digits and non-ASCII characters. A window is
    ``window`` consecutive words of an item, or the whole item if shorter. These columns are added or replaced:

    - ``n_words``: the total word count
    - ``n_hit``: the number of words covered by a matching window
    - ``hit_spans``: runs of matched words, as half-open ranges of zero-based word indices
    - ``item_ids``: the distinct ids of the matched items, sorted as strings
    - ``contaminated``: true if ``n_hit`` is nonzero and at least 5% of ``n_words``

    Null text is treated as empty on both sides. Items with a null id still match but are omitted from
    ``item_ids``. Rows with a null or duplicate ``doc_id`` are each evaluated on their own text. An empty
    benchmark produces no matches.

    A benchmark of up to ``max_broadcast_bytes`` uses a map-side join. A larger one uses a shuffle join on
    fingerprints, with the same result.
    """
    return _with_overlap(
        docs, benchmark, window, max_broadcast_bytes, lambda overlap: overlap
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that ``with_benchmark_overlap`` flags as contaminated, leaving the rest unchanged."""
    flag_col = temp_column_name()

    def select_flag(overlap: Column) -> Column:
        return struct(overlap["contaminated"].alias(flag_col))

    flagged_df = _with_overlap(
        docs, benchmark, window, max_broadcast_bytes, select_flag
    )
    return flagged_df.filter(~col(flag_col)).drop(flag_col)


def _with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_broadcast_bytes: int,
    select_fields: Callable[[Column], Column],
) -> DataFrame:
    """Compute each document's ``_OVERLAP_SCHEMA`` struct and add the fields chosen by ``select_fields``."""
    items_df = benchmark.select(
        col("item_id").cast("string"), utf8_bytes().alias("text")
    )
    item_bytes = length("text") + zeroifnull(octet_length("item_id")) + 16
    if (items_df.agg(F.sum(item_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        index = _ItemIndex(
            [(item_id, bytes(text)) for item_id, text in items_df.collect()], window
        )
        return with_struct_fields(
            docs,
            select_fields(
                chunked_udf_column(index.overlaps, _OVERLAP_SCHEMA, utf8_bytes())
            ),
        )

    def compute_overlaps(
        texts: list[bytes], candidates: list[list[dict] | None]
    ) -> Iterator[tuple]:
        for text, windows in zip(texts, candidates):
            candidate_items = [
                (match["item_id"], match["text"]) for match in windows or ()
            ]
            yield from _ItemIndex(candidate_items, window).overlaps([text])

    def build_overlap_column(matches: Column) -> Column:
        return select_fields(
            chunked_udf_column(
                compute_overlaps, _OVERLAP_SCHEMA, utf8_bytes(), matches["windows"]
            )
        )

    return join_document_results(
        docs, _find_matching_windows(docs, items_df, window), build_overlap_column
    )


def _guarantee_thresholds(word_counts: np.ndarray, window: int) -> np.ndarray:
    """Return each item's guarantee threshold: the match length its fingerprints must always detect.

    Lengths of short items are rounded down to a power of two to limit the winnowing passes per document.
    """
    rounded = 1 << np.log2(np.maximum(word_counts, 1)).astype(np.int64)
    return np.where(word_counts >= window, window, rounded)


def _winnow(words: Words, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes, with at least one in every ``threshold`` consecutive words."""
    positions, hashes = _find_minimizers(words, threshold, words.windows(threshold))
    run_starts = find_runs(positions)[0]
    return positions[run_starts], hashes[run_starts]


def _find_minimizers(
    words: Words, threshold: int, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and value of the minimum k-gram hash in the ``threshold`` words from each start."""
    ngram_size = threshold // 2 + 1
    hashes = ngram_hashes(words.hashes, ngram_size)
    positions = minimizer_positions(hashes, threshold - ngram_size + 1)[starts]
    return positions, hashes[positions].view(np.int64)


def _winnow_items(
    words: Words, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct guarantee threshold with the fingerprint positions and hashes of its items."""
    thresholds = _guarantee_thresholds(words.counts, window)
    for threshold in np.unique(thresholds[words.counts > 0]).tolist():
        positions, hashes = _winnow(words, threshold)
        threshold_mask = thresholds[words.texts[positions]] == threshold
        yield threshold, positions[threshold_mask], hashes[threshold_mask]


class _ItemIndex:
    """In-memory index of sorted item fingerprints, plus the word hashes needed to extend hits."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        ids_by_text: dict[bytes, set[str]] = {}
        for item_id, text in items:
            ids_by_text.setdefault(text, set()).update({item_id} - {None})
        words = Words(list(ids_by_text), LOWER_CASE_WITHOUT_PUNCTUATION)
        self.window = window
        self.ids = list(ids_by_text.values())
        self.hashes = words.hashes
        self.firsts = words.firsts
        self.counts = words.counts
        self.fingerprints = {}
        for threshold, positions, hashes in _winnow_items(words, window):
            order = np.argsort(hashes)
            self.fingerprints[threshold] = hashes[order], positions[order]

    def overlaps(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield one ``_OVERLAP_SCHEMA`` tuple per text."""
        words = Words(texts, LOWER_CASE_WITHOUT_PUNCTUATION)
        hit_mask = np.zeros(len(words.hashes), bool)
        matched_ids: list[set[str]] = [set() for _ in texts]
        for doc_positions, item_positions in self._join(words):
            starts, sizes, item_indices = self._extend(
                words, doc_positions, item_positions
            )
            hit_mask[concat_ranges(starts, sizes)] = True
            for pair_key in np.unique(
                words.texts[starts] * len(self.ids) + item_indices
            ).tolist():
                matched_ids[pair_key // len(self.ids)] |= self.ids[
                    pair_key % len(self.ids)
                ]

        for start, n_words, item_ids in zip(
            words.firsts.tolist(), words.counts.tolist(), matched_ids
        ):
            doc_hits = hit_mask[start : start + n_words]
            n_hit = np.count_nonzero(doc_hits)
            bounds = (
                np.flatnonzero(np.diff(doc_hits, prepend=False, append=False)).tolist()
                if n_hit
                else []
            )
            contaminated = bool(n_hit and 100 * n_hit >= CONTAMINATED_PERCENT * n_words)
            yield n_words, n_hit, list(zip(bounds[::2], bounds[1::2])), sorted(
                item_ids
            ), contaminated

    def _join(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join on fingerprint and yield the matching document and item positions in bounded batches."""
        for threshold, (item_hashes, item_positions) in self.fingerprints.items():
            positions, hashes = _winnow(words, threshold)
            starts = np.searchsorted(item_hashes, hashes)
            hit_mask = item_hashes.take(starts, mode="clip") == hashes
            positions = positions[hit_mask]
            starts = starts[hit_mask]
            counts = np.searchsorted(item_hashes, hashes[hit_mask], "right") - starts
            for batch_slice in slices_by_size(counts, _HIT_BATCH_SIZE):
                matched_positions = item_positions[
                    concat_ranges(starts[batch_slice], counts[batch_slice])
                ]
                yield np.repeat(
                    positions[batch_slice], counts[batch_slice]
                ), matched_positions

    def _extend(
        self, words: Words, doc_positions: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Extend hits and return the start, length and item index of each match that covers a full window.

        Extending by one window in each direction is enough, since any window beyond that has its own hit.
        """
        doc_indices = words.texts[doc_positions]
        item_indices = np.searchsorted(self.firsts, item_positions, "right") - 1
        doc_offsets = doc_positions - words.firsts[doc_indices]
        item_offsets = item_positions - self.firsts[item_indices]

        def count_matching_words(offsets: range, limits: np.ndarray) -> np.ndarray:
            counts = np.zeros_like(doc_positions)
            active = np.arange(len(doc_positions))
            for offset in offsets:
                active = active[counts[active] < limits[active]]
                active = active[
                    words.hashes[doc_positions[active] + offset]
                    == self.hashes[item_positions[active] + offset]
                ]
                counts[active] += 1
            return counts

        right_limits = np.minimum(
            words.counts[doc_indices] - doc_offsets,
            self.counts[item_indices] - item_offsets,
        )
        left_counts = count_matching_words(
            range(-1, -self.window, -1), np.minimum(doc_offsets, item_offsets)
        )
        sizes = left_counts + count_matching_words(range(self.window), right_limits)
        covers_window = sizes >= np.minimum(self.counts[item_indices], self.window)
        return (
            (doc_positions - left_counts)[covers_window],
            sizes[covers_window],
            item_indices[covers_window],
        )


def _find_matching_windows(
    docs: DataFrame, items_df: DataFrame, window: int
) -> DataFrame:
    """Return the matching item ``windows`` per document, as an array of (``item_id``, ``text``) structs.

    Fingerprints only prefilter candidate positions. The join key between documents and items is the hash of
    a full window, so a short phrase that is frequent on both sides produces no join pairs.
    """
    texts_df = docs.select(*document_key(), utf8_bytes().alias("text"))
    with working_tables(docs.sparkSession) as materialize:
        windows_df = materialize(
            items_df.mapInArrow(
                partial(_generate_item_windows, window), _ITEM_WINDOWS_SCHEMA
            ).distinct()
        )
        sizes = [
            size for (size,) in windows_df.select("size").distinct().collect()
        ] or [window]

        fingerprints_df = texts_df.mapInArrow(
            partial(_generate_fingerprints, sizes, window),
            f"{_DOC_KEY_SCHEMA}, fingerprint bigint",
        )
        matched_df = fingerprints_df.join(
            materialize(windows_df.select("fingerprint").distinct()),
            "fingerprint",
            "semi",
        )
        hits_df = materialize(
            matched_df.groupBy(*DOC_KEY_COLUMNS).agg(
                collect_set("fingerprint").alias("hits")
            )
        )

        candidates_df = texts_df.join(hits_df.hint("shuffle_hash"), DOC_KEY_COLUMNS)
        window_hashes_df = candidates_df.mapInArrow(
            partial(_extend_hits, sizes, window), f"{_DOC_KEY_SCHEMA}, hash bigint"
        )
        windows_agg = collect_set(struct("item_id", "text")).alias("windows")
        return stored(
            window_hashes_df.join(windows_df, "hash")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(windows_agg)
        )


def _hash_windows(
    words: Words, size: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start position, guaranteed fingerprint and full hash of every window of ``size`` words."""
    starts = words.windows(size)
    _, fingerprints = _find_minimizers(
        words, int(_guarantee_thresholds(np.array(size), window)), starts
    )
    return starts, fingerprints, ngram_hashes(words.hashes, size)[starts].view(np.int64)


def _generate_item_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "text"):
        texts = chunk["text"].to_pylist()
        words = Words(texts, LOWER_CASE_WITHOUT_PUNCTUATION)
        sizes = np.minimum(words.counts, window)
        for size in np.unique(sizes[sizes > 0]).tolist():
            starts, fingerprints, hashes = _hash_windows(words, size, window)
            size_mask = sizes[words.texts[starts]] == size
            row_indices = words.texts[starts[size_mask]]
            spans = zip(
                row_indices,
                words.starts[starts[size_mask]],
                words.stops[starts[size_mask] + size - 1],
            )
            yield pa.record_batch(
                {
                    "size": np.full(len(row_indices), size),
                    "fingerprint": fingerprints[size_mask],
                    "hash": hashes[size_mask],
                    "item_id": chunk["item_id"].take(row_indices),
                    "text": [texts[row][start:stop] for row, start, stop in spans],
                }
            )


def _generate_fingerprints(
    sizes: list[int], window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "text"):
        words = Words(chunk["text"].to_pylist(), LOWER_CASE_WITHOUT_PUNCTUATION)
        for threshold in np.unique(
            _guarantee_thresholds(np.array(sizes), window)
        ).tolist():
            positions, hashes = _winnow(words, threshold)
            yield _build_keyed_batch(
                chunk, words.texts[positions], "fingerprint", hashes
            )


def _extend_hits(
    sizes: list[int], window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hashes of the windows whose fingerprint appears in the ``hits`` column."""
    for chunk in chunks(batches, "text"):
        words = Words(chunk["text"].to_pylist(), LOWER_CASE_WITHOUT_PUNCTUATION)
        for size in sizes:
            starts, fingerprints, hashes = _hash_windows(words, size, window)
            hit_mask = np.isin(fingerprints, flatten_lists(chunk["hits"]))
            yield _build_keyed_batch(
                chunk, words.texts[starts[hit_mask]], "hash", hashes[hit_mask]
            )


def _build_keyed_batch(
    chunk: pa.RecordBatch, row_indices: np.ndarray, column_name: str, values: np.ndarray
) -> pa.RecordBatch:
    """Build a batch that pairs each row's ``DOC_KEY_COLUMNS`` with each of its distinct values."""
    row_indices, values = np.unique([row_indices, values], axis=1)
    return (
        chunk.select(DOC_KEY_COLUMNS)
        .take(row_indices)
        .append_column(column_name, pa.array(values))
    )
