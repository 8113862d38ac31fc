"""Where stateful streams keep their state."""

from __future__ import annotations

from pyspark.sql import SparkSession


def keep_state_on_disk(spark: SparkSession) -> None:
    """New streaming queries of the session keep their state on disk, which keyed list, map and timer state needs."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
