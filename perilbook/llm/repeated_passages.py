"""Deduplicate passages across documents by iteratively doubling the n-gram length.

Counting every word window in a corpus would shuffle many times the corpus size. Instead, each window is
first represented by a probe: its minimizer, the n-gram of a quarter of the window length with the lowest
hash. Neighbouring windows and all duplicates of the window share this probe. Only probes that occur in
multiple documents are doubled in length and counted again, until the probe covers the window or no
candidates remain. Each level reads only the passages whose windows passed the previous level.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    struct,
    transform,
    when,
)

from perilbook.llm.arrays import (
    ngram_hashes,
    minimizer_positions,
    merge_spans,
    mix64,
    parent_indices,
    slices_by_size,
    find_runs,
)
from perilbook.llm.columns import (
    DOC_KEY_COLUMNS,
    document_key,
    temp_column_name,
    utf8_bytes,
    join_document_results,
)
from perilbook.llm.frames import (
    CHUNK_BYTES,
    to_list_array,
    flatten_lists,
    chunked_udf_column,
    lengths,
)
from perilbook.llm.words import PRESERVE_CASE, Words
from perilbook.sources.scratch import stored, working_tables

WINDOW_WORDS = 50

# Per document, the passages in which every window is still a candidate, and their byte offsets.
_CANDIDATE_SCHEMA = (
    "doc bigint, variant bigint, offsets array<bigint>, passages array<binary>"
)
_PROBE_SCHEMA = "doc bigint, variant bigint, seed bigint, hash bigint"
_REMOVAL_SCHEMA = """n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, stop: bigint>>,
    kept_text binary"""


def with_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Flag every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against
    the original input. The following columns are added or replaced:

    - ``n_words`` and ``n_removed``: the total and flagged word counts
    - ``removed_spans``: the half-open UTF-8 byte ranges of the flagged words
    - ``kept_text``: the text without those spans and their trailing whitespace

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicates within a
    document, or between rows with the same id, are retained. Rows with a null id are excluded from
    matching, so they neither lose text nor cause removals. Empty input returns an empty DataFrame.
    """

    def build_removal_struct(spans: Column) -> Column:
        return chunked_udf_column(
            _remove_spans,
            _REMOVAL_SCHEMA,
            utf8_bytes(),
            spans["offsets"],
            spans["sizes"],
        )

    annotated_df = join_document_results(
        docs, _find_repeated_spans(docs, window), build_removal_struct
    )
    return annotated_df.withColumn("kept_text", col("kept_text").cast("string"))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Replace ``text`` with ``kept_text`` from ``with_repeated_passages``; drop rows that lose all words."""
    all_removed_col = temp_column_name()

    def deduplicate_text(spans: Column) -> Column:
        removal = chunked_udf_column(
            _remove_spans,
            _REMOVAL_SCHEMA,
            utf8_bytes(),
            spans["offsets"],
            spans["sizes"],
        )
        has_removals = removal["n_removed"] > 0
        text = when(has_removals, removal["kept_text"].cast("string")).otherwise(
            col("text")
        )
        all_removed = has_removals & (removal["n_removed"] == removal["n_words"])
        return struct(text.alias("text"), all_removed.alias(all_removed_col))

    return (
        join_document_results(
            docs, _find_repeated_spans(docs, window), deduplicate_text
        )
        .filter(~col(all_removed_col))
        .drop(all_removed_col)
    )


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the byte ``offsets`` and ``sizes`` of the spans to remove from each affected document."""
    if window < 1:
        raise ValueError("a window has at least one word")
    candidates_df = docs.filter(col("doc_id").isNotNull()).select(
        *document_key(),
        array(lit(0).cast("bigint")).alias("offsets"),
        array(utf8_bytes()).alias("passages")
    )
    level = _Level(window, lengths=(-(-window // 4),))
    has_duplicate_ids = (
        not candidates_df.groupBy("doc").count().filter("count > 1").isEmpty()
    )
    with working_tables(docs.sparkSession) as store:
        while True:
            with_probes_df = _with_unique_probes(
                candidates_df, level, has_duplicate_ids
            )
            candidates_df = store(
                with_probes_df.mapInArrow(level.survivors, _CANDIDATE_SCHEMA)
            )
            if level.is_last or candidates_df.isEmpty():
                break
            level = level.doubled()
        sizes = transform("passages", lambda passage: length(passage))
        return stored(
            candidates_df.select(
                *DOC_KEY_COLUMNS, "offsets", sizes.alias("sizes")
            ).distinct()
        )


def _with_unique_probes(
    candidates_df: DataFrame, level: "_Level", has_duplicate_ids: bool
) -> DataFrame:
    """Add ``own``: the probes unique to each document or, at the last level, those that first occur in it.

    Collecting these instead of the duplicate probes needs only aggregations, even for very frequent probes.
    """
    probes_df = candidates_df.select(*DOC_KEY_COLUMNS, "passages").mapInArrow(
        level.probes, _PROBE_SCHEMA
    )
    doc_ranges_df = probes_df.groupBy("hash", "seed").agg(
        F.min("doc").alias("doc"), F.max("doc").alias("last_doc")
    )
    unique_df = (
        doc_ranges_df if level.is_last else doc_ranges_df.filter("doc = last_doc")
    )
    join_keys = ["doc"]
    if has_duplicate_ids:
        # Any number of texts can share an id, so restrict each text's list to the probes it contains.
        unique_df = probes_df.distinct().join(
            unique_df, ["hash", "seed", "doc"], "left_semi"
        )
        join_keys = DOC_KEY_COLUMNS
    joined_df = candidates_df.join(
        unique_df.groupBy(*join_keys).agg(collect_list("hash").alias("own")),
        join_keys,
        "left",
    )
    return joined_df.withColumn("own", coalesce("own", array().cast("array<bigint>")))


@dataclass(frozen=True)
class _Probes:
    """Probes for a chunk, each representing ``windows`` consecutive windows starting at word ``first``.

    ``seeds`` holds the hashes of the initial probes, before extension. Two probes are considered equal
    if both their 64-bit seed and their 64-bit hash match.
    """

    words: Words
    rows: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    seeds: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class _Level:
    """Executor-side logic for one doubling level, where ``lengths`` lists the probe lengths so far."""

    window: int
    lengths: tuple[int, ...]

    @property
    def is_last(self) -> bool:
        return self.lengths[-1] == self.window

    def doubled(self) -> "_Level":
        return _Level(
            self.window, (*self.lengths, min(2 * self.lengths[-1], self.window))
        )

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per probe of the candidate windows."""
        for chunk in _split_batches(batches):
            probes = self._probe(chunk)
            keys = {name: chunk[name].take(probes.rows) for name in DOC_KEY_COLUMNS}
            yield pa.record_batch({**keys, "seed": probes.seeds, "hash": probes.hashes})

    def survivors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Trim passages to the windows whose probe is not in the document's ``own`` column."""
        for chunk in _split_batches(batches):
            probes = self._probe(chunk)
            row_salts = mix64(np.arange(len(chunk), dtype=np.uint64)).view(np.int64)
            unique_hashes = flatten_lists(chunk["own"]) ^ np.repeat(
                row_salts, lengths(chunk["own"])
            )
            is_candidate = ~np.isin(
                probes.hashes ^ row_salts[probes.rows], unique_hashes
            )

            passage_ids = probes.words.texts[probes.first]
            first_probes, run_lengths = find_runs(passage_ids, is_candidate)
            first_probes, last_probes = (
                first_probes[is_candidate[first_probes]],
                (first_probes + run_lengths - 1)[is_candidate[first_probes]],
            )
            starts = probes.words.starts[probes.first[first_probes]]
            stops = probes.words.stops[
                probes.first[last_probes]
                + probes.windows[last_probes]
                + self.window
                - 2
            ]
            texts = chunk["passages"].flatten().to_pylist()
            trimmed_passages = [
                texts[i][start:stop]
                for i, start, stop in zip(passage_ids[first_probes], starts, stops)
            ]

            row_indices, passage_counts = np.unique(
                probes.rows[first_probes], return_counts=True
            )
            offsets = to_list_array(
                flatten_lists(chunk["offsets"])[passage_ids[first_probes]] + starts,
                passage_counts,
            )
            candidates = (
                chunk.select(DOC_KEY_COLUMNS)
                .take(row_indices)
                .append_column("offsets", offsets)
            )
            yield candidates.append_column(
                "passages",
                to_list_array(pa.array(trimmed_passages, pa.binary()), passage_counts),
            )

    def _probe(self, chunk: pa.RecordBatch) -> _Probes:
        words = Words(chunk["passages"].flatten().to_pylist(), PRESERVE_CASE)
        window_starts = words.windows(self.window)
        seeds = hashes = ngram_hashes(words.hashes, self.lengths[0])
        seed_starts = starts = minimizer_positions(
            seeds, self.window - self.lengths[0] + 1
        )[window_starts]
        for old_length, new_length in zip(self.lengths, self.lengths[1:]):
            # Extend the probe to the right if it fits in the window, otherwise to the left.
            fits_window = starts + new_length <= window_starts + self.window
            starts = np.where(
                fits_window,
                starts,
                np.maximum(starts + old_length - new_length, window_starts),
            )
            hashes = ngram_hashes(hashes, new_length, old_length)

        run_starts, run_lengths = find_runs(seed_starts, starts)
        row_indices = parent_indices(lengths(chunk["passages"]))[
            words.texts[window_starts[run_starts]]
        ]
        probe_keys = seeds[seed_starts[run_starts]].view(np.int64), hashes[
            starts[run_starts]
        ].view(np.int64)
        return _Probes(
            words, row_indices, window_starts[run_starts], run_lengths, *probe_keys
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = batch["passages"]
        sizes = np.bincount(
            parent_indices(lengths(passages)),
            lengths(passages.flatten()) + 1,
            len(batch),
        )
        for row_slice in slices_by_size(sizes.astype(np.int64), CHUNK_BYTES):
            yield batch[row_slice]


def _remove_spans(
    texts: list[bytes], offsets: list[list | None], sizes: list[list | None]
) -> Iterator[tuple]:
    """Remove the given spans from each text and yield a tuple matching ``_REMOVAL_SCHEMA``."""
    for text, starts, span_sizes in zip(texts, offsets, sizes):
        num_words = len(text.split())
        if not starts:
            yield num_words, 0, [], text
            continue
        spans = merge_spans(np.array(starts), np.add(starts, span_sizes))
        spans_with_next = zip(spans, [start for start, _ in spans[1:]] + [len(text)])
        kept_text = text[: spans[0][0]] + b"".join(
            text[stop:next_start].lstrip() for (_, stop), next_start in spans_with_next
        )
        yield num_words, num_words - len(kept_text.split()), spans, kept_text
