"""End-to-end CLI tests, from input tables to reports and SQL queries on the stored tables."""

from pathlib import Path

import pytest

from perilbook.cli import main
from perilbook.jobs.catalog import publish_tables
from perilbook.sources.extracts import stage_state_list
from tests.builders import STATES, make_df, line, usage
from tests.comparison import collect_tuples


@pytest.fixture(scope="module", autouse=True)
def shared_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("perilbook.cli.build_session", lambda master: spark)
        yield


@pytest.fixture(scope="module")
def states_csv(spark):
    return stage_state_list(make_df(spark, "state_codes", STATES))


@pytest.fixture(scope="module")
def root(odd_dir, states_csv, tmp_path_factory):
    """Populate a warehouse by running the scheduled commands in order, and return its root path."""
    root = str(tmp_path_factory.mktemp("cli") / "team's data")
    main(["ingest", "--warehouse", root, "--data", odd_dir])
    main(["storms", "--warehouse", root, "--data", odd_dir, "--as-of", "2025-01-01"])
    main(["rollup", "--warehouse", root, "--states", states_csv])
    main(["rollup", "--warehouse", root, "--states", states_csv, "--full"])
    return root


def test_publish_does_not_drop_managed_table(spark, warehouse, states):
    warehouse.states().replace(states)
    spark.sql("CREATE SCHEMA taken_gold")
    spark.range(1).write.saveAsTable("taken_gold.states")
    with pytest.raises(ValueError, match="taken"):
        publish_tables(warehouse, "taken_")
    assert collect_tuples(spark.table("taken_gold.states")) == [(0,)]
