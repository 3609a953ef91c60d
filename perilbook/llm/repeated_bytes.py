"""Exact substring deduplication: remove long repeated byte sequences using distributed suffix arrays.

A single task cannot sort all suffixes of a corpus, so they are partitioned by content. A window's anchor
is its minimizer: the minimum hash of its byte n-grams, where n is a quarter of the window size. Identical
windows have the same anchor, and consecutive windows with the same anchor form a segment. For each anchor
that occurs more than once, the distinct segments are concatenated and a suffix array is built, in which
identical windows are adjacent.

A skewed anchor is split into parts that are sorted separately. An aggregation then merges their distinct
windows.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    first,
    flatten,
    pmod,
    struct,
)

from perilbook.llm.arrays import (
    uint64_windows,
    ngram_hashes,
    merge_spans,
    mix64,
    parent_indices,
    slices_by_size,
    concat_ranges,
    find_runs,
    sliding_extreme,
)
from perilbook.llm.columns import (
    DOC_KEY_COLUMNS,
    document_key,
    utf8_bytes,
    join_document_results,
)
from perilbook.llm.frames import chunks, chunked_udf_column, lengths
from perilbook.llm.suffix_arrays import build_suffix_arrays
from perilbook.sources.scratch import Materializer, stored, working_tables

WINDOW_BYTES = 200

# Approximate maximum input size of one suffix array, in bytes.
PART_BYTES = 2**14

# Texts are hashed in pieces of this many windows, which also caps the segment length.
_PIECE_WINDOWS = 2**13
_HASH_BATCH_SIZE = 2**16
_SORT_BATCH_SIZE = 2**19

_SEGMENT_SCHEMA = """doc bigint, variant bigint, start bigint, windows bigint, anchor bigint, digest bigint,
    salt bigint, repeated boolean"""
_SEGMENT_DATA_SCHEMA = "anchor bigint, part bigint, doc bigint, variant bigint, start bigint, copies bigint, data binary"
_OCCURRENCE_SCHEMA = "digest binary, copies bigint, doc bigint, variant bigint, start bigint, stop bigint"
_REMOVAL_SCHEMA = """n_bytes bigint, n_removed bigint, removed_spans array<struct<start: bigint, stop: bigint>>,
    kept_bytes binary"""


class _Segment(NamedTuple):
    """A ``_SEGMENT_DATA_SCHEMA`` row: a distinct segment and one of its locations.

    ``part`` is None unless the anchor was split.
    """

    anchor: int
    part: int | None
    doc: int
    variant: int
    start: int
    copies: int
    data: bytes


def with_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Mark every byte covered by a sequence of ``window`` UTF-8 bytes that occurs more than once.

    Occurrences may be in the same document and may overlap. All of them are marked, including the first.
    Windows never span documents and are matched against the original input. Adds or replaces these columns:

    - ``n_bytes`` and ``n_removed``, the total and marked byte counts
    - ``removed_spans``, the maximal marked runs as half-open ranges
    - ``kept_bytes``, the remaining bytes; binary, because a span boundary may split a character

    Null text is treated as empty, and a text shorter than the window is unchanged. Each row is a separate
    document regardless of its id, so duplicate rows match each other. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one byte")
    texts = docs.select(*document_key(), utf8_bytes().alias("text"))
    with working_tables(docs.sparkSession) as store:
        candidates = store(_find_candidate_segments(texts, window))
        unique_ranges = _find_unique_windows(
            _deduplicate_segments(texts, candidates, window, part_bytes, store), window
        )
        # Unique windows are gaps in the candidates, so pairing the sorted bounds of both gives the repeated ranges.
        candidate_ranges = candidates.select(
            *DOC_KEY_COLUMNS, "start", (col("start") + col("windows")).alias("stop")
        ).distinct()
        bounds = flatten(collect_list(array("start", "stop"))).alias("bounds")
        doc_bounds = stored(
            candidate_ranges.unionByName(unique_ranges)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(bounds)
        )

    def remove_repeats(result: Column) -> Column:
        return chunked_udf_column(
            partial(_remove_spans, window),
            _REMOVAL_SCHEMA,
            utf8_bytes(),
            result["bounds"],
        )

    return join_document_results(docs, doc_bounds, remove_repeats)


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    segments = texts.mapInArrow(partial(_generate_segments, window), _SEGMENT_SCHEMA)
    with_counts = segments.withColumn(
        "batches", count("*").over(Window.partitionBy("anchor", "salt"))
    )
    return with_counts.filter("repeated OR batches > 1").drop(
        "salt", "repeated", "batches"
    )


def _deduplicate_segments(
    texts: DataFrame,
    candidates: DataFrame,
    window: int,
    part_bytes: int,
    store: Materializer,
) -> DataFrame:
    """Count each distinct segment's occurrences, split skewed anchors into parts, and fetch the bytes once."""
    grouped = candidates.groupBy("anchor", "digest", "windows")
    distinct = store(
        grouped.agg(
            count("*").alias("copies"),
            F.min(struct(*DOC_KEY_COLUMNS, "start")).alias("place"),
        )
    )
    n_parts = ceil(F.sum(col("windows") + window - 1) / part_bytes).alias("parts")
    skewed_anchors = store(distinct.groupBy("anchor").agg(n_parts).filter("parts > 1"))
    partitioned = distinct.join(skewed_anchors, "anchor", "left").withColumn(
        "part", pmod("digest", "parts")
    )
    segment_specs = collect_list(
        struct("anchor", "part", "place.start", "copies", "windows")
    ).alias("wanted")
    specs_by_doc = partitioned.groupBy("place.doc", "place.variant").agg(segment_specs)
    return texts.join(store(specs_by_doc), DOC_KEY_COLUMNS).mapInArrow(
        partial(_extract_segment_bytes, window), _SEGMENT_DATA_SCHEMA
    )


def _find_unique_windows(segments: DataFrame, window: int) -> DataFrame:
    """Return the ranges of start offsets of the segments' windows that occur exactly once."""
    sorted_segments = segments.repartition("anchor", "part").sortWithinPartitions(
        "anchor", "part"
    )
    occurrences = sorted_segments.mapInArrow(
        partial(_sort_suffixes, window), _OCCURRENCE_SCHEMA
    )
    location_aggs = [
        first(name).alias(name) for name in (*DOC_KEY_COLUMNS, "start", "stop")
    ]
    merged = occurrences.groupBy("digest").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )
    return merged.filter("copies = 1").drop("digest", "copies")


def _generate_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split the texts into segments and yield them as ``_SEGMENT_SCHEMA`` batches.

    Segments whose anchor is ``repeated`` within the batch need no global count. Each gets a different
    ``salt`` to avoid skew: however frequent an anchor is, each salted key has at most one segment per batch.
    """
    for batch in batches:
        texts = batch["text"]
        n_windows = np.maximum(lengths(texts) - window + 1, 0)
        n_pieces = -(-n_windows // _PIECE_WINDOWS)
        rows = parent_indices(n_pieces)
        offsets = concat_ranges(0, n_pieces) * _PIECE_WINDOWS
        sizes = np.minimum(n_windows[rows] - offsets, _PIECE_WINDOWS) + window - 1
        results = []
        for chunk in slices_by_size(sizes, _HASH_BATCH_SIZE):
            spans = zip(
                rows[chunk].tolist(), offsets[chunk].tolist(), sizes[chunk].tolist()
            )
            data = b"".join(
                texts[row].as_buffer().slice(offset, size)
                for row, offset, size in spans
            )
            piece_ids, local_starts, *rest = _segment_by_anchor(
                data, sizes[chunk], window
            )
            results.append(
                (
                    rows[chunk][piece_ids],
                    offsets[chunk][piece_ids] + local_starts,
                    *rest,
                )
            )
        if not results:
            continue

        rows, starts, n_windows, anchors, digests, is_repeated = map(
            np.concatenate, zip(*results)
        )
        order = np.argsort(anchors)
        counts = find_runs(anchors[order])[1]
        salts = np.empty_like(order)
        salts[order] = concat_ranges(0, counts)
        is_repeated[order] |= np.repeat(counts > 1, counts)
        columns = [
            *batch.select(DOC_KEY_COLUMNS).take(rows).columns,
            starts,
            n_windows,
            anchors,
            digests,
            salts,
            is_repeated,
        ]
        yield pa.record_batch(
            columns,
            [
                *DOC_KEY_COLUMNS,
                "start",
                "windows",
                "anchor",
                "digest",
                "salt",
                "repeated",
            ],
        )


def _segment_by_anchor(
    data: bytes, sizes: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's piece index, offset, window count, anchor, digest and repeated-anchor flag."""
    ngram_size = -(-window // 4)
    word_size = min(ngram_size, 8)
    hashes = ngram_hashes(
        mix64(uint64_windows(data)[: len(data) - word_size + 1] << 8 * (8 - word_size)),
        ngram_size,
        word_size,
    )
    width = window - ngram_size + 1
    minimizers = sliding_extreme(np.minimum, hashes, width)
    piece_ids = parent_indices(sizes)
    within_piece = piece_ids[: len(minimizers)] == piece_ids[window - 1 :]
    minimizers = minimizers * within_piece

    # An n-gram is an anchor if its hash equals the largest minimizer among the windows that contain it.
    anchor_hashes = np.sort(
        hashes[
            sliding_extreme(np.maximum, np.pad(minimizers, width - 1), width) == hashes
        ]
    )
    starts, n_windows = find_runs(
        minimizers, within_piece, piece_ids[: len(minimizers)]
    )
    starts, n_windows = starts[within_piece[starts]], n_windows[within_piece[starts]]
    anchors = minimizers[starts]
    piece_ids = piece_ids[starts]
    is_repeated = (
        np.searchsorted(anchor_hashes, anchors, "right")
        - np.searchsorted(anchor_hashes, anchors)
        > 1
    )

    spans = zip(starts.tolist(), (starts + n_windows + window - 1).tolist())
    digests = np.array(
        [xxhash.xxh3_64_intdigest(data[start:stop]) for start, stop in spans], np.uint64
    )
    offsets = starts - (np.cumsum(sizes) - sizes)[piece_ids]
    return (
        piece_ids,
        offsets,
        n_windows,
        anchors.view(np.int64),
        digests.view(np.int64),
        is_repeated,
    )


def _extract_segment_bytes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the segments listed in each text's ``wanted`` column, skipping duplicate rows."""
    schema = pa.schema(
        [*((name, pa.int64()) for name in _Segment._fields[:-1]), ("data", pa.binary())]
    )
    seen_keys = set()
    for chunk in chunks(batches, "text"):
        segments = []
        for row in chunk.to_pylist():
            key = row["doc"], row["variant"]
            for spec in () if key in seen_keys else row["wanted"]:
                data = row["text"][
                    spec["start"] : spec["start"] + spec["windows"] + window - 1
                ]
                segments.append(spec | {"doc": key[0], "variant": key[1], "data": data})
            seen_keys.add(key)
        yield pa.RecordBatch.from_pylist(segments, schema)


def _sort_suffixes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a suffix array per anchor and part. Groups of similar size are buffered and sorted as a batch."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    buffers = defaultdict(list)
    for _, group in groupby(
        map(_Segment._make, rows), lambda segment: (segment.anchor, segment.part)
    ):
        segments = list(group)
        size_class = sum(len(segment.data) for segment in segments).bit_length()
        buffers[size_class].append(segments)
        if len(buffers[size_class]) << size_class >= _SORT_BATCH_SIZE:
            yield _find_occurrences(buffers.pop(size_class), window)
    for groups in buffers.values():
        yield _find_occurrences(groups, window)


def _find_occurrences(groups: list[list[_Segment]], window: int) -> pa.RecordBatch:
    """Count window occurrences with one suffix array per group and return ``_OCCURRENCE_SCHEMA`` rows.

    An unsplit anchor emits its ranges of unique windows, each keyed by the digest of its first window.
    Uniqueness cannot be determined within one part of a split anchor, so parts emit every distinct window.
    """
    segments = [segment for group in groups for segment in group]
    _, parts, docs, variants, starts, copies, texts = zip(*segments)
    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    segment_ids = parent_indices(sizes)
    offsets = concat_ranges(0, sizes)

    group_sizes = [sum(len(segment.data) for segment in group) for group in groups]
    suffixes = build_suffix_arrays(data, np.array(group_sizes))
    suffixes = suffixes[(offsets + window <= sizes[segment_ids])[suffixes]]
    boundaries = _find_prefix_boundaries(data, suffixes, window)
    counts = np.zeros(len(data), np.int64)
    counts[suffixes[boundaries]] = np.add.reduceat(
        np.array(copies)[segment_ids[suffixes]], boundaries
    )

    is_split = np.array([part is not None for part in parts])[segment_ids]
    should_emit = np.where(is_split, counts > 0, counts == 1)
    positions, n_windows = find_runs(should_emit, segment_ids, offsets * is_split)
    positions, n_windows = (
        positions[should_emit[positions]],
        n_windows[should_emit[positions]],
    )
    source_ids = segment_ids[positions]
    doc_offsets = np.array(starts)[source_ids] + offsets[positions]
    digests = [
        xxhash.xxh3_128_digest(data[position : position + window])
        for position in positions.tolist()
    ]
    return pa.record_batch(
        {
            "digest": pa.array(digests, pa.binary()),
            "copies": counts[positions],
            "doc": np.array(docs)[source_ids],
            "variant": np.array(variants)[source_ids],
            "start": doc_offsets,
            "stop": doc_offsets + n_windows,
        }
    )


def _find_prefix_boundaries(
    data: bytes, suffixes: np.ndarray, window: int
) -> np.ndarray:
    """Return the indices in ``suffixes`` where a new prefix of ``window`` bytes begins."""
    words = uint64_windows(data)
    matching = np.arange(1, len(suffixes))
    for offset in range(0, window, 8):
        difference = (
            words[suffixes[matching] + offset] ^ words[suffixes[matching - 1] + offset]
        )
        matching = matching[difference << 8 * max(offset + 8 - window, 0) == 0]
    return np.delete(np.arange(len(suffixes)), matching)


def _remove_spans(
    window: int, texts: list[bytes], bounds: Iterable[list | None]
) -> Iterator[tuple]:
    """Remove the repeated spans from each text and yield its ``_REMOVAL_SCHEMA`` fields."""
    for text, text_bounds in zip(texts, bounds):
        starts, stops = np.sort(text_bounds or []).reshape(-1, 2).T
        spans = merge_spans(starts[starts < stops], stops[starts < stops] + window - 1)
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        kept_bytes = b"".join(
            text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
        )
        yield len(text), len(text) - len(kept_bytes), spans, kept_bytes
