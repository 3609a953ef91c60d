"""Tests that the library respects and restores the caller's SparkSession configuration."""

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock

import pytest

from perilbook.session import tuned, use_stream_settings
from perilbook.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
    stored,
    working_tables,
)

OPEN_COST_CONF = "spark.sql.files.openCostInBytes"


def test_materialize_checkpoints_to_configured_folder(spark):
    folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    before = set(folder.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(folder.glob("*/rdd-*")) - before
    assert df.count() == 3


def test_working_tables_cleans_up_only_its_own_tables_on_exit(spark):
    folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    before = set(folder.glob("perilbook-*"))
    with working_tables(spark) as store:
        result_df = stored(store(spark.range(3)))
        assert len(set(folder.glob("perilbook-*")) - before) == 2
    assert len(set(folder.glob("perilbook-*")) ^ before) == 1
    assert result_df.count() == 3


def test_shared_folder_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_spark)


def test_tuning_applies_until_last_overlapping_context_exits(spark):
    with ExitStack() as first_context:
        first_context.enter_context(use_stream_settings(spark))
        with use_stream_settings(spark):
            first_context.close()
            assert spark.conf.get(OPEN_COST_CONF, None) == "65536"
    assert spark.conf.get(OPEN_COST_CONF, None) is None


def test_tuning_does_not_override_caller_config(spark, request):
    spark.conf.set(OPEN_COST_CONF, "1000")
    request.addfinalizer(lambda: spark.conf.unset(OPEN_COST_CONF))
    with use_stream_settings(spark):
        assert spark.conf.get(OPEN_COST_CONF) == "1000"
    assert spark.conf.get(OPEN_COST_CONF) == "1000"


def test_overridden_config_is_restored_when_last_context_exits(spark, request):
    spark.conf.set(OPEN_COST_CONF, "1000")
    request.addfinalizer(lambda: spark.conf.unset(OPEN_COST_CONF))
    with ExitStack() as first_context:
        first_context.enter_context(tuned(spark, {OPEN_COST_CONF: "5"}, overrule=True))
        with tuned(spark, {OPEN_COST_CONF: "5"}, overrule=True):
            first_context.close()
            assert spark.conf.get(OPEN_COST_CONF) == "5"
    assert spark.conf.get(OPEN_COST_CONF) == "1000"
