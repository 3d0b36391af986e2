"""Access to the input tables, one Parquet dataset per name under a folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LOG_LINES = "rpc_log_lines"
MESSAGE_DUMP = "rpc_message_dump"
WEATHER_RECORDS = "weather_records"
WEATHER_STATIONS = "weather_stations"
BINARY_BLOBS = "binary_blobs"


_staged: list[str] = []


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; columns are pruned by the caller's plan."""
    return spark.read.parquet(table_path(tables_dir, name))


def has_data(path: str) -> bool:
    """True when ``path`` exists and holds at least one entry."""
    from pyarrow import fs

    from logflow.sinks.binary import filesystem_for

    filesystem, root = filesystem_for(path)
    info = filesystem.get_file_info(root)
    if info.type == fs.FileType.NotFound:
        return False
    if info.type == fs.FileType.File:
        return True
    return bool(filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True)))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` before it is first written."""
    if has_data(path):
        # The stated schema keeps partition keys such as 007 as they are written.
        return spark.read.schema(schema).parquet(path).select(*StructType.fromDDL(schema).names)
    return spark.createDataFrame([], schema)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared work folder and read it back.

    Later steps then read the table instead of recomputing the plan, and a lost
    executor costs a re-read rather than a re-run of the pipeline behind it.
    """
    from logflow.session import fresh_work_dir

    spark = df.sparkSession
    path = fresh_work_dir(spark, label)
    _staged.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def drop_staged(spark: SparkSession, keep: int = 0) -> None:
    """Remove the tables that :func:`stage` wrote in this run, but for the first ``keep``.

    Nothing may read them any more.
    """
    while len(_staged) > keep:
        drop_folder(spark, _staged.pop())


def drop_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Give a finished folder its final place, in one step, on the file system that holds both."""
    source, end = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (path, target))
    files = source.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(end.getParent())
    if not files.rename(source, end):
        raise OSError(f"cannot move {path} to {target}")


@contextmanager
def dropping_staged(spark: SparkSession) -> Iterator[None]:
    """Remove the tables staged inside the block when it ends."""
    before = len(_staged)
    try:
        yield
    finally:
        drop_staged(spark, keep=before)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large dataset already arrives in many splits and is returned unchanged; a
    few big files (or one row group) would otherwise leave most cores idle for
    CPU-heavy parsing, so those are redistributed round-robin.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


LOG_LINES_SCHEMA = ("line_id bigint, host string, log_file string, line_no bigint, "
                    "received_at timestamp_ntz, line string")
WEATHER_RECORDS_SCHEMA = "record_id bigint, source_file string, line string"
