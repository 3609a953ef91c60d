"""Connected components by iterative randomized contraction.

Each iteration ranks the nodes randomly, relabels each with the lowest-ranked node it is known to be
connected to, and drops the resulting self-loops. At least a quarter of the nodes are expected to be
eliminated each time, so even a long chain takes O(log n) iterations over a shrinking edge set
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each task also runs
union-find on its local edges, which avoids most of those iterations.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from perilbook.sources.scratch import materialize

# Maximum number of edges a task processes at once, which bounds its memory use.
EDGE_CHUNK_SIZE = 2_000_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, chunk_size: int = EDGE_CHUNK_SIZE
) -> DataFrame:
    """Return ``(node, component)`` labels for a graph of undirected ``(a, b)`` edges.

    A component's ID is an arbitrary one of its nodes. Self-loops and edges with a null endpoint are
    ignored, so isolated nodes are omitted from the result.
    """
    edges = edges.filter(col("a") != col("b")).select("a", "b")
    label_history = []
    while True:
        edges = materialize(edges.distinct())
        # Coalesce to avoid near-empty partitions: a task with more edges can contract longer paths.
        coalesced_edges = edges.coalesce(8 * edges.count() // chunk_size + 1)
        contraction = materialize(
            _contract(coalesced_edges, len(label_history), chunk_size)
        )
        labels = contraction.drop("settled")
        if contraction.filter("NOT settled").isEmpty():
            break
        label_history.append(labels)
        edges = _relabel_edges(edges, labels)

    while label_history:
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        joined_df = label_history.pop().join(final_labels, "component", "left")
        labels = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node; an isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(labels, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def _contract(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Assign each node a new label, marked ``settled`` if all of its edges yield the same label.

    Edges stay evenly distributed across tasks, even for high-degree nodes.
    """

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rechunk_batches(batches, chunk_size):
            yield _label_chunk(chunk)

    node_type = edges.schema["a"].dataType.simpleString()
    ranked_edges = edges.select(
        "a",
        "b",
        *(xxhash64(lit(seed), endpoint).alias(f"{endpoint}_rank") for endpoint in "ab"),
    )
    labels = ranked_edges.mapInArrow(
        label_chunks, f"node {node_type}, component {node_type}, rank bigint"
    )
    return labels.groupBy("node").agg(
        min_by("component", "rank").alias("component"),
        (F.min("component") == F.max("component")).alias("settled"),
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = edges.join(labels.toDF(endpoint, f"new_{endpoint}"), endpoint)
    endpoints = (
        least("new_a", "new_b").alias("a"),
        greatest("new_a", "new_b").alias("b"),
    )
    return edges.filter(col("new_a") != col("new_b")).select(*endpoints)


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``chunk_size`` rows; the last table may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _label_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-ranked node reachable from it within the chunk."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    rank = np.empty(len(endpoints.dictionary), dtype=np.int64)
    rank[endpoints.indices] = pa.concat_arrays(
        edges["a_rank"].chunks + edges["b_rank"].chunks
    )
    rank_order = np.argsort(rank)
    a, b = np.split(np.argsort(rank_order)[endpoints.indices], 2)

    # Union-find on nodes indexed by rank: link each root to its lowest neighbour, then compress paths.
    root = np.arange(len(rank))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]

    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "component": nodes.take(root), "rank": rank[rank_order][root]}
    )
