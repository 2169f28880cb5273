"""A SparkSession configured for these jobs at cluster scale."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  Adaptive execution re-plans shuffles
# at run time: it coalesces small partitions, splits skewed join partitions
# (a hot customer or product), and turns joins with a small measured side
# into broadcasts only when that side is below the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "tallyflow",
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
    master: str | None = None,
    extra: dict[str, str] | None = None,
    web_ui: bool = False,
) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF`.

    ``checkpoint_dir`` should name shared storage (HDFS, S3, ...) on a
    cluster; streaming checkpoints and cut lineages are written below it.
    Size ``shuffle_partitions`` so that a partition of the largest shuffle
    stays around 128-256 MB; adaptive execution coalesces from there.  The
    Spark web UI stays off unless ``web_ui`` is set, so batch runs open no
    port.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "true" if web_ui else "false"
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).  Only
    when neither is set in a local session, a new local folder is made and
    registered as the session's checkpoint directory; on a cluster that is an
    error, because executors would each write to their own disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tallyflow-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not spark.sparkContext.getCheckpointDir():
        # DataFrame.checkpoint writes below the SparkContext's directory.
        spark.sparkContext.setCheckpointDir(folder)
    return folder
