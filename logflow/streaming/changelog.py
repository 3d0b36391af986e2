"""An exactly-once changelog sink for streaming aggregates.

Each micro-batch's updated rows are written to ``<table>/batch_id=<id>/`` in
overwrite mode, so a batch replayed after a failure replaces its own output
instead of adding to it. Every :data:`SNAPSHOT_EVERY` batches the current value of each
key goes to ``<table>-snapshots/before=<id>/``. Readers start from the last complete
snapshot and take, per key, the row of the latest batch since.

Batches before the last snapshot are not read any more; they may be archived or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.sinks.binary import filesystem_for
from logflow.tables import has_data

SNAPSHOT_EVERY = 100


def append_batch(table: str, keys: list[str], snapshot_every: int = SNAPSHOT_EVERY):
    """A ``foreachBatch`` function that stores each batch's updates, one row per key, under its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % snapshot_every == 0:
            values = [c for c in batch.columns if c not in keys]
            _current(batch.sparkSession, table, keys, values, batch_id) \
                .write.mode("overwrite").parquet(f"{table}-snapshots/before={batch_id}")
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def _snapshots(table: str) -> list[int]:
    """Batch ids of the complete snapshots of ``table``."""
    from pyarrow import fs

    filesystem, root = filesystem_for(f"{table}-snapshots")
    found = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True, recursive=True))
    return [int(info.path.split("/")[-2].removeprefix("before=")) for info in found if info.base_name == "_SUCCESS"]


def _current(spark: SparkSession, table: str, keys: list[str], values: list[str],
             before: int | None = None) -> DataFrame:
    """The latest row of each key, of all batches or those ``before`` one."""
    log = spark.read.parquet(table)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    start = max((s for s in _snapshots(table) if before is None or s < before), default=None)
    if start is not None:
        snapshot = spark.read.parquet(f"{table}-snapshots/before={start}")
        log = log.where(F.col("batch_id") >= start) \
            .unionByName(snapshot.withColumn("batch_id", F.lit(-1)))
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def latest(spark: SparkSession, table: str, keys: list[str], values: list[str],
           schema: str) -> DataFrame:
    """Current value per key: the row written by the highest batch id."""
    if not has_data(table):
        return spark.createDataFrame([], schema)
    return _current(spark, table, keys, values)
