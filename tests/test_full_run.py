"""Test row count reconciliation for a full pipeline run. All reports and payloads are synthetic."""

from perilbook.jobs.full_run import reconcile_row_counts, run_full_pipeline
from perilbook.plans.views import Views
from tests.builders import line, make_poll, make_quake, write_tables
from tests.comparison import collect_tuples


def test_reconciles_all_sources_with_single_rollup_scan(spark, warehouse, tmp_path):
    quakes = [
        make_quake("a"),
        make_quake("a"),
        make_quake("b", 1440, place="Town, EL"),
        make_quake("c", place=None),
        make_quake(None),
    ]
    tables = {
        "quake_polls": [make_poll(1, 1440, quakes), make_poll(2, 1440, None)],
        "storm_rows": [line(1, 1), line(2, 1), line(3, None)],
    }
    inputs = Views(spark, write_tables(tmp_path / "tables", tables))
    run_full_pipeline(warehouse, inputs)

    reconciliation_df = reconcile_row_counts(warehouse, inputs)
    scans = reconciliation_df._jdf.queryExecution().sparkPlan().collectLeaves()
    assert (
        sum("_count" in scans.apply(n).schema().json() for n in range(scans.size()))
        == 1
    )
    assert collect_tuples(reconciliation_df) == [
        ("alerts", 0, 0, 0, 0, 0, 0, 0),
        ("earthquakes", 2, 1, 5, 4, 3, 2, 2),
        ("storms", 3, 1, 1, 1, 1, 1, 1),
    ]
