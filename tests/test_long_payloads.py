"""Tests that jobs pass large payloads to Python workers in small Arrow batches. Payloads are synthetic."""

import pytest

from perilbook.jobs import queries
from perilbook.session import tuned
from perilbook.sources import landing
from perilbook.sources.inputs import SPREAD_POLLS_SETTING
from tests.builders import make_alert, make_poll, write_tables
from tests.comparison import collect_tuples

NUM_POLLS = 60
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def long_polls(spark, tmp_path, monkeypatch):
    """Write 18 MB of alerts spanning two days for a single task, and make landing fail on batches over 4 MB."""
    original_write_files = landing._write_files

    def write_with_size_limit(batches, root):
        for batch in batches:
            if batch.nbytes > 4_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_write_files([batch], root)

    monkeypatch.setattr(landing, "_write_files", write_with_size_limit)
    polls = [
        make_poll(n, n % 2 * 1440, [make_alert(f"a{n}", headline="x" * 300_000)])
        for n in range(NUM_POLLS)
    ]
    with tuned(spark, {SPREAD_POLLS_SETTING: "0"}):
        yield write_tables(tmp_path / "tables", {"alert_polls": polls})


@pytest.fixture
def large_batches(spark):
    """Configure the session for large Arrow batches, as cluster defaults might."""
    spark.conf.set(MAX_BATCH_BYTES_CONF, "256m")
    yield
    spark.conf.unset(MAX_BATCH_BYTES_CONF)


def test_full_run_reconciles_row_counts_for_large_payloads(spark, long_polls):
    counts_df = queries.full_run_reconciliation(spark, long_polls).filter(
        "source = 'alerts'"
    )
    assert collect_tuples(
        counts_df, "input_rows", "bronze_rows", "silver_rows", "gold_records"
    ) == [(NUM_POLLS,) * 4]
