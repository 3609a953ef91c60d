"""Test that shards have exact sizes and contiguous slots, and that the shuffle is uniform."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from perilbook.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.comparison import get_physical_plan, collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows, documents


@pytest.mark.parametrize(
    ("count", "shards", "options"),
    [
        (1003, 8, {}),
        (3, 8, {}),
        (500, 1, {}),
        (1003, 3, {"rows_per_cell": 10, "max_entries": 30}),
    ],
)
def test_every_slot_is_filled_once(spark, count, shards, options):
    rows = collect_tuples(
        shuffle_into_shards(spark.range(0, count, 1, 11), shards, **options),
        "shard",
        "slot",
        "id",
    )
    assert [row[:2] for row in rows] == sorted(
        (i % shards, i // shards) for i in range(count)
    )
    assert sorted(row[2] for row in rows) == list(range(count))


def test_preserves_edge_case_rows(spark):
    assert_rows(
        shuffle_into_shards(documents(spark, EDGE_CASE_ROWS), 4).drop("shard", "slot"),
        EDGE_CASE_ROWS,
    )


def test_output_position_is_independent_of_input_position(spark):
    sharded_df = shuffle_into_shards(
        spark.range(0, 40_000, 1, 5), 4, rows_per_cell=3000
    )
    input_position, shard, slot = np.array(
        collect_tuples(sharded_df, "id", "shard", "slot")
    ).T
    histogram = np.histogram2d(input_position, shard * 10_000 + slot, bins=20)[0]
    # Chi-squared with 361 degrees of freedom, within four standard deviations.
    assert 253 < ((histogram - 100) ** 2 / 100).sum() < 469


def test_shuffle_is_determined_by_seed(spark):
    baseline, same_seed, other_seed = (
        collect_tuples(shuffle_into_shards(spark.range(200), 3, seed))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


@pytest.mark.parametrize("scale", [1, 10**10])
def test_communication_matrix_has_exact_marginals_and_hypergeometric_moments(scale):
    rng = np.random.default_rng(1)
    sent = [6 * scale, 4 * scale]
    received = np.array([3, 7]) * scale
    samples = np.array([communication_matrix(sent, received, rng) for _ in range(2000)])
    assert (samples.sum(axis=2) == sent).all() and (
        samples.sum(axis=1) == received
    ).all()
    variance = 6 * scale * 0.3 * 0.7 * 4 * scale / (10 * scale - 1)
    assert samples[:, 0, 0].mean() == pytest.approx(
        1.8 * scale, abs=0.1 * variance**0.5
    )
    assert samples[:, 0, 0].var() == pytest.approx(variance, rel=0.12)


def test_plan_has_one_exchange_and_no_python_udfs(spark):
    plan = get_physical_plan(shuffle_into_shards(spark.range(100), 4))
    assert (
        plan.count(") Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    )


def test_shards_span_multiple_partitions(spark):
    sharded_df = shuffle_into_shards(spark.range(0, 6000, 1, 3), 2, rows_per_cell=200)
    partition_sizes = [
        row["count"]
        for row in sharded_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 30 and max(partition_sizes) < 270


def test_shard_files_store_rows_in_slot_order(spark, tmp_path):
    write_shards(documents(spark, EDGE_CASE_ROWS * 3), str(tmp_path / "shards"), 2)
    written_rows = []
    for shard, size in enumerate([20, 19]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(size))
        written_rows += [(row["doc_id"], row["text"]) for row in rows]
    assert_rows(documents(spark, written_rows), EDGE_CASE_ROWS * 3)
