"""Session settings the jobs are designed for, and the shared checkpoint folder.

Adaptive execution re-plans joins and partition counts from runtime sizes:
a side is broadcast only when its measured size is under the threshold, and a
skewed join partition (a click bot's leads) is split.  These are settings a
cluster would carry in its defaults: :func:`fill_recommended` sets on a
running session only the ones the cluster left unset, and :func:`tuned` puts
all of them on a builder for a session of one's own (tests, local runs).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    # Keeps streaming state on the executors' disks, not in their heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def tuned(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def fill_recommended(spark: SparkSession) -> SparkSession:
    """Set each of :data:`RECOMMENDED_CONF` the cluster's configuration does not name."""
    configured = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not configured.contains(key):
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write there, so that a lost
    executor never takes state with it.  On a cluster the folder must be set
    to storage every node sees, and the library refuses to run without it.
    Only in local mode, where every task runs in this one process, does an
    unset folder fall back to a fresh temporary folder of this machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        folder = tempfile.mkdtemp(prefix="clickcredit-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def stored(frame: DataFrame) -> DataFrame:
    """The rows of ``frame``, computed once and held as a compressed Parquet table in the shared checkpoint folder."""
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4()}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
