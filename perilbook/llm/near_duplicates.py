"""Near-duplicate document clustering using weighted MinHash over TF-IDF shingles.

Exact duplicates are removed first. Each distinct text then gets a signature from consistent weighted
sampling, and texts that match on a signature band share an LSH bucket. Two texts in a bucket are joined by
an edge if their exact weighted Jaccard similarity meets the threshold. The duplicate classes are the
connected components of that graph.

Buckets are never expanded into all pairs. Members are first compared with a single pivot, which connects
most of them. An exact bound then prunes candidates with too much unique content to match any remaining
member. Members still outside the bucket's largest component are compared with all the others, one tile at
a time within tasks, so no edge is missed regardless of bucket size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from perilbook.llm.columns import temp_column_name, utf8_bytes
from perilbook.llm.frames import flatten_lists, lengths
from perilbook.llm.shingle_weights import Vector, map_vectors
from perilbook.llm.weighted_minhash import (
    band_keys,
    weighted_jaccard,
    weighted_minhash_signature,
)
from perilbook.operators.components import connected_components
from perilbook.operators.keyed import top_per_key
from perilbook.sources.scratch import Materializer, stored, working_tables

_SIGNATURE_SCHEMA = """digest binary, total double, shared double, size bigint, buckets array<bigint>,
    shingles array<bigint>, weights array<double>"""
_EDGE_SCHEMA = "a binary, b binary"

# Floating-point tolerance, so that a similarity exactly at the threshold still matches.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate for a pair exactly at the threshold is 1 in 14,000. A task
    compares two tiles at a time, each with about ``tile_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5
    tile_shingles: int = 2**18


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its class) and ``class_size``.

    Document frequencies are computed over distinct texts, so exact duplicates do not affect similarity.
    Null text is treated as empty, and a text without words matches only its exact duplicates. Null ids sort
    last; a class with only null ids has a null ``class_id``. Duplicate rows are each returned and counted,
    other columns are ignored, and empty input produces empty output.
    """
    members = docs.select("doc_id", _digest().alias("digest"))
    with working_tables(docs.sparkSession) as store:
        members = store(members)
        text_counts = members.groupBy("digest").agg(
            F.min("doc_id").alias("first"), count("*").alias("copies")
        )
        texts = store(
            _with_component(text_counts, _find_components(docs, similarity, store))
        )
        class_aggs = F.min("first").alias("class_id"), F.sum("copies").alias(
            "class_size"
        )
        labels = texts.join(
            store(texts.groupBy("component").agg(*class_aggs)), "component"
        )
        return stored(
            members.join(labels, "digest").select("doc_id", "class_id", "class_size")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, from each of the ``near_duplicate_classes``.

    Ties between different texts with the same id are broken by the smallest SHA-256.
    """
    digest = temp_column_name()
    with working_tables(docs.sparkSession) as store:
        min_ids = docs.groupBy(_digest().alias("digest")).agg(
            F.min("doc_id").alias("doc_id")
        )
        clustered = store(
            min_ids.join(_find_components(docs, similarity, store), "digest")
        )
        canonical = top_per_key(
            clustered, ["component"], [asc_nulls_last("doc_id"), "digest"], 1
        )
        duplicates = stored(
            clustered.join(canonical, "digest", "anti").select(
                col("digest").alias(digest)
            )
        )
    return (
        _deduplicate_texts(docs, digest).join(duplicates, digest, "anti").drop(digest)
    )


def _digest() -> Column:
    return substring(unhex(sha2(utf8_bytes(), 256)), 1, 16)


def _deduplicate_texts(docs: DataFrame, digest: str) -> DataFrame:
    """Return one row per distinct text, with its hash in the column named by ``digest``."""
    rank_col = temp_column_name()
    by_id = [asc_nulls_last("doc_id")]
    return top_per_key(
        docs.withColumn(digest, _digest()), [digest], by_id, 1, rank_col
    ).drop(rank_col)


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return the ``digest`` and connected ``component`` of each text that has a near duplicate."""
    texts = _deduplicate_texts(docs.select("doc_id", "text"), "digest").select(
        "digest", utf8_bytes().alias("text")
    )
    with working_tables(docs.sparkSession) as temp_store:
        signature_fn = partial(_compute_signatures, similarity)
        signatures = store(
            map_vectors(
                texts,
                similarity.shingle_words,
                signature_fn,
                _SIGNATURE_SCHEMA,
                temp_store,
            )
        )
    vectors = signatures.select(
        "digest", struct("total", "shingles", "weights").alias("vector")
    )
    non_pivots = store(_pair_with_pivots(signatures, similarity.threshold, store))
    pairs = non_pivots.select(
        col("digest").alias("a"), col("pivot").alias("b")
    ).distinct()
    for side in "ab":
        pairs = pairs.join(vectors.toDF(side, f"vector_{side}"), side)
    pivot_edges = pairs.mapInArrow(
        partial(_verify_candidate_pairs, similarity.threshold), _EDGE_SCHEMA
    )
    components = store(connected_components(pivot_edges).toDF("digest", "component"))

    # The remaining edges merge these components, and any unassigned texts, into larger components.
    candidates = store(
        _prune_by_surplus(store(_with_component(non_pivots, components)), store)
    )
    merged = connected_components(
        _remaining_links(candidates, vectors, similarity, store)
    )
    merged = store(merged.toDF("component", "merged"))
    relabeled = components.join(merged, "component", "left").select(
        "digest", coalesce("merged", "component")
    )
    newly_assigned = merged.toDF("digest", "component").join(
        components, "digest", "anti"
    )
    return newly_assigned.union(relabeled)


def _pair_with_pivots(
    signatures: DataFrame, threshold: float, store: Materializer
) -> DataFrame:
    """Pair each non-pivot member of a ``bucket`` with that bucket's ``pivot``.

    The pivot is the text with the smallest share of unique content, as it is the most likely to match the
    others.

    To reach similarity t, two texts must overlap by 2t / (1 + t) of their mean weight, and the overlap
    cannot exceed the weight either one shares with the rest of the corpus. The ``surplus`` values of a
    matching pair therefore sum to at least zero.
    """
    shared_ratio = (col("shared") / col("total")).alias("shared")
    min_overlap = 2 * (threshold - _EPSILON) / (1 + threshold) * col("total")
    surplus = (col("shared") - min_overlap).alias("surplus")
    entries = signatures.select(
        explode("buckets").alias("bucket"), "digest", "size", shared_ratio, surplus
    )
    pivots = top_per_key(entries, ["bucket"], [desc("shared"), "digest"], 1)
    pivots = store(pivots.select("bucket", col("digest").alias("pivot")))
    return entries.join(pivots, "bucket").filter("digest != pivot").drop("shared")


def _with_component(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` column, treating each text without edges as a singleton component."""
    return texts.join(components, "digest", "left").withColumn(
        "component", coalesce("component", "digest")
    )


def _prune_by_surplus(members: DataFrame, store: Materializer) -> DataFrame:
    """Keep members whose ``surplus`` plus the highest from another component in the bucket is at least zero."""
    component_surplus = members.groupBy("bucket", "component").agg(
        F.max("surplus").alias("surplus")
    )
    top_two = top_per_key(
        component_surplus, ["bucket"], [desc("surplus"), "component"], 2
    )
    top_component = F.max(struct("surplus", "component"))
    second_surplus = F.min("surplus")
    buckets = top_two.groupBy("bucket").agg(
        top_component.alias("leader"),
        when(count("*") == 2, second_surplus).alias("second"),
    )
    other_surplus = when(col("component") == col("leader.component"), col("second"))
    unresolved = members.join(store(buckets.filter("second IS NOT NULL")), "bucket")
    candidates = unresolved.filter(
        col("surplus") + other_surplus.otherwise(col("leader.surplus")) >= 0
    )
    return candidates.select("bucket", "digest", "component", "size")


def _remaining_links(
    members: DataFrame,
    vectors: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Find edges between distinct components that share a bucket.

    Each bucket is split into a grid of tiles. Members outside its largest component (the probes) are
    hash-partitioned across the rows, and all members across the columns.
    """
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("size").alias("size")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(struct("size", "component"))["component"].alias("largest"),
        ceil(F.sum("size") / similarity.tile_shingles).alias("columns"),
        ceil((F.sum("size") - F.max("size")) / similarity.tile_shingles).alias("rows"),
    )
    unresolved = store(members.join(store(buckets.filter("rows > 0")), "bucket")).join(
        vectors, "digest"
    )

    def group_by_tile(
        texts: DataFrame, hash_axis: str, replica_axis: str
    ) -> GroupedData:
        partitioned = texts.withColumn(
            hash_axis, pmod(xxhash64("digest"), col(hash_axis))
        )
        replicated = partitioned.withColumn(
            replica_axis, explode(sequence(lit(0), col(replica_axis) - 1))
        )
        tile_keys = ["bucket", "rows", "columns"]
        # Both cogroup sides derive from one DataFrame, so alias the columns to avoid ambiguous references.
        names = [*tile_keys, "component", "vector"]
        return replicated.select(*(col(name).alias(name) for name in names)).groupBy(
            *tile_keys
        )

    def find_edges(probe_tile: pa.Table, member_tile: pa.Table) -> pa.Table:
        return _verify_candidate_tiles(similarity.threshold, probe_tile, member_tile)

    probes = group_by_tile(unresolved.filter("component != largest"), "rows", "columns")
    return probes.cogroup(group_by_tile(unresolved, "columns", "rows")).applyInArrow(
        find_edges, _EDGE_SCHEMA
    )


def _compute_signatures(
    similarity: SimilarityConfig, vectors: Iterator[Vector]
) -> pa.Table:
    """Build ``_SIGNATURE_SCHEMA`` rows, listing only the shingles that also occur in other texts.

    Texts with too little weight in shared shingles cannot reach the threshold and are skipped.
    """
    rows = []
    for digest, shingles, weights, is_shared in vectors:
        total = weights.sum()
        shared = weights[is_shared].sum()
        if shared and shared / total >= similarity.threshold - _EPSILON:
            signature = weighted_minhash_signature(
                shingles, weights, similarity.bands * similarity.samples_per_band
            )
            stats = {
                "digest": digest,
                "total": total,
                "shared": shared,
                "size": is_shared.sum(),
            }
            shared_vector = {
                "shingles": shingles[is_shared],
                "weights": weights[is_shared],
            }
            rows.append(
                stats
                | shared_vector
                | {"buckets": band_keys(signature, similarity.bands)}
            )
    int_type, float_type = pa.int64(), pa.float64()
    scalar_fields = {
        "digest": pa.binary(),
        "total": float_type,
        "shared": float_type,
        "size": int_type,
    }
    list_fields = {
        "buckets": pa.list_(int_type),
        "shingles": pa.list_(int_type),
        "weights": pa.list_(float_type),
    }
    return pa.Table.from_pylist(rows, pa.schema(scalar_fields | list_fields))


def _unpack_vectors(
    vectors: pa.StructArray,
) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    return zip(*(field.to_numpy(False) for field in vectors.flatten()))


def _verify_candidate_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_similar(vector_a: tuple, vector_b: tuple) -> bool:
        (total_a, shingles_a, weights_a), (total_b, shingles_b, weights_b) = (
            vector_a,
            vector_b,
        )
        _, indices_a, indices_b = np.intersect1d(
            shingles_a, shingles_b, assume_unique=True, return_indices=True
        )
        overlap = np.minimum(weights_a[indices_a], weights_b[indices_b]).sum()
        return bool(weighted_jaccard(overlap, total_a, total_b) >= threshold - _EPSILON)

    for batch in batches:
        mask = map(
            is_similar,
            _unpack_vectors(batch["vector_a"]),
            _unpack_vectors(batch["vector_b"]),
        )
        yield batch.select(["a", "b"]).filter(pa.array(mask, pa.bool_()))


def _verify_candidate_tiles(
    threshold: float, probes: pa.Table, members: pa.Table
) -> pa.Table:
    """Compare each probe with all members at once, returning only edges that merge two components."""
    edges = []
    if len(probes) and len(members):
        components = pa.concat_arrays(
            members["component"].chunks + probes["component"].chunks
        ).dictionary_encode()
        labels = components.indices.to_numpy().copy()
        totals, shingles, weights = members["vector"].combine_chunks().flatten()
        totals = totals.to_numpy()
        weights = flatten_lists(weights)
        sizes = lengths(shingles)
        vocabulary, term_ids = np.unique(flatten_lists(shingles), return_inverse=True)

        for i, (total, probe_shingles, probe_weights) in enumerate(
            _unpack_vectors(probes["vector"].combine_chunks())
        ):
            indices = np.searchsorted(vocabulary, probe_shingles)
            in_vocabulary = vocabulary.take(indices, mode="clip") == probe_shingles
            dense = np.zeros(len(vocabulary))
            dense[indices[in_vocabulary]] = probe_weights[in_vocabulary]
            overlap = np.add.reduceat(
                np.minimum(dense[term_ids], weights), np.cumsum(sizes) - sizes
            )
            is_similar = (
                weighted_jaccard(overlap, total, totals) >= threshold - _EPSILON
            )

            label = labels[len(members) + i]
            matched_labels = np.setdiff1d(labels[: len(members)][is_similar], label)
            labels[np.isin(labels, matched_labels)] = label
            edges += [
                {"a": components.dictionary[label], "b": components.dictionary[other]}
                for other in matched_labels
            ]
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.binary(), "b": pa.binary()}))
