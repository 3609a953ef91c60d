"""Capture stage metrics from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each stage started in the block."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    stages = []

    def iter_stages_newest_first() -> Iterator:
        sc.listenerBus().waitUntilEmpty()
        quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stage_iterator = (
            sc.statusStore().stageList(None, False, False, quantiles, None).iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    yield stages
    for stage in iter_stages_newest_first():
        if stage.stageId() <= last_stage_id:
            break
        stages.append(stage)
