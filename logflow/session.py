"""Session settings and the shared work folder used by jobs that write files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry. Adaptive execution coalesces the
# many small shuffle partitions a 100 TB log produces and splits skewed ones;
# 256 MB splits and shuffle targets keep a task's text and sort buffers well
# inside executor memory; RocksDB keeps large streaming state (distinct
# messages, dedup groups) off heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "logflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` plus ``conf`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for an input of ``input_bytes``.

    Adaptive execution merges partitions that come out small, so erring high
    is cheap; 100 TB of logs gives about 400,000.
    """
    return max(200, -(-input_bytes // target_bytes))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session names none, a fresh folder is created and registered as
    the checkpoint directory, so later calls agree. On a cluster it has to be set, since
    executors do not see each other's local folders.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="logflow-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/logflow-work/{label}-{uuid.uuid4().hex[:12]}"

