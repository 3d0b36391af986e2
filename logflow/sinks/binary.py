"""Binary exports: one file per row, or one concatenated file per writing task.

Spark's built-in writers cannot store a binary column as raw file content, so
this is a Python data source whose writers run on the executors, fed Arrow
batches. Each task attempt writes into its own staging folder under
``<path>/_temporary/<job>/`` and moves every finished file into place with an
atomic rename, so a failed or retried attempt never leaves a partial file and
deterministic names make a retry replace, not add. The job commit removes the
staging folder; an abort also removes the files the job's tasks published.
"""

from __future__ import annotations

import sys
import uuid
from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

# Executors receive the writer classes by value, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "logflow_binary"
LAYOUTS = ("files", "parts")
CODECS = {"none": "", "gzip": ".gz", "bz2": ".bz2"}


def filesystem_for(path: str):
    """A pyarrow filesystem and the path inside it, for a local path or a URI.

    Accepts Spark's ``file:/a/b`` spelling as well as ``file:///a/b``,
    ``hdfs://...`` and plain paths. It runs on executors too, so it imports
    nothing from this package.
    """
    import os

    from pyarrow import fs

    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    elif "://" not in path:
        path = "file://" + os.path.abspath(path)
    return fs.FileSystem.from_uri(path)



@dataclass
class PublishedFiles(WriterCommitMessage):
    """What one task attempt published: final paths and bytes before compression."""

    files: list = field(default_factory=list)
    content_bytes: int = 0


class BinaryExport(DataSource):
    """Options: ``path``, ``layout`` (files or parts), ``codec``, ``subdir``, ``job``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite: bool):
        return _BinaryWriter(dict(self.options))


class _BinaryWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.root = options["path"].rstrip("/")
        self.layout = options.get("layout", "files")
        self.codec = options.get("codec", "none")
        self.subdir = options.get("subdir", "")
        self.job = options["job"]

    def _open(self, filesystem, path: str):
        import pyarrow as pa

        stream = filesystem.open_output_stream(path, compression=None)
        if self.codec != "none":
            return pa.CompressedOutputStream(stream, self.codec)
        return stream

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part, attempt = ctx.partitionId(), ctx.attemptNumber()
        filesystem, root = filesystem_for(self.root)
        target = f"{root}/{self.subdir}" if self.subdir else root
        staging = f"{root}/_temporary/{self.job}/task-{part:05d}-{attempt}"
        filesystem.create_dir(staging, recursive=True)
        filesystem.create_dir(target, recursive=True)
        extension = CODECS[self.codec]
        staged: list[tuple[str, str]] = []
        total = 0
        if self.layout == "parts":
            name = f"part-{part:05d}-{self.job}{extension}"
            out = self._open(filesystem, f"{staging}/{name}")
            for batch in iterator:
                for content in batch.column("content").to_pylist():
                    if content is not None:
                        out.write(content)
                        total += len(content)
            out.close()
            staged.append((f"{staging}/{name}", f"{target}/{name}"))
        else:
            for batch in iterator:
                names = batch.column("name").to_pylist()
                contents = batch.column("content").to_pylist()
                for name, content in zip(names, contents):
                    if content is None or len(content) == 0:
                        continue
                    if not name or "/" in name or "\\" in name or name.startswith((".", "_")):
                        raise ValueError(f"unusable file name: {name!r}")
                    out = self._open(filesystem, f"{staging}/{name}{extension}")
                    out.write(content)
                    out.close()
                    total += len(content)
                    staged.append((f"{staging}/{name}{extension}", f"{target}/{name}{extension}"))
        published = []
        for source, destination in staged:
            filesystem.move(source, destination)
            published.append(destination)
        filesystem.delete_dir(staging)
        return PublishedFiles(files=published, content_bytes=total)

    def _drop_staging(self) -> None:
        filesystem, root = filesystem_for(self.root)
        job_dir = f"{root}/_temporary/{self.job}"
        if filesystem.get_file_info(job_dir).type.name != "NotFound":
            filesystem.delete_dir(job_dir)
        parent = f"{root}/_temporary"
        info = filesystem.get_file_info(parent)
        if info.type.name == "Directory" and not filesystem.get_file_info(
                _selector(parent)):
            filesystem.delete_dir(parent)

    def commit(self, messages) -> None:
        self._drop_staging()

    def abort(self, messages) -> None:
        filesystem, _ = filesystem_for(self.root)
        for message in messages or []:
            for path in getattr(message, "files", []) or []:
                if filesystem.get_file_info(path).type.name == "File":
                    filesystem.delete_file(path)
        self._drop_staging()


def _selector(path: str):
    from pyarrow import fs

    return fs.FileSelector(path, allow_not_found=True)


def _register(spark: SparkSession) -> None:
    spark.dataSource.register(BinaryExport)


def _exists(path: str) -> bool:
    filesystem, root = filesystem_for(path)
    info = filesystem.get_file_info(root)
    if info.type.name == "NotFound":
        return False
    return info.type.name != "Directory" or bool(filesystem.get_file_info(_selector(root)))


def write_binary(df: DataFrame, path: str, layout: str = "files", codec: str = "none",
                 subdir: str = "", mode: str = "errorifexists") -> None:
    """Write binary column ``content`` (and ``name`` for the files layout) under ``path``.

    ``files`` writes each row with non-empty content to ``<subdir>/<name>`` (plus
    the codec's extension); ``parts`` concatenates each task's non-null content
    into one ``part-NNNNN-<job>`` file, so appended parts never meet. ``mode`` is ``errorifexists`` (the default:
    refuse a non-empty target), ``append``, or ``overwrite``. Overwriting writes to a new
    folder first. Once that is complete it takes the place of ``path``, and the earlier
    output is kept beside it as ``<path>.replaced-<job>``; a failed job changes nothing.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    if codec not in CODECS:
        raise ValueError(f"codec must be one of {tuple(CODECS)}")
    if mode in ("error", "errorifexists") and _exists(path):
        raise FileExistsError(f"output path already exists: {path}")
    if mode not in ("error", "errorifexists", "append", "overwrite"):
        raise ValueError(f"unsupported save mode: {mode}")
    _register(df.sparkSession)
    columns = ["content"] if layout == "parts" else ["name", "content"]
    job, path = uuid.uuid4().hex, path.rstrip("/")
    replaces = mode == "overwrite" and _exists(path)
    target = f"{path}.new-{job}" if replaces else path
    df.select(*columns).write.format(FORMAT).mode("append") \
        .option("path", target).option("layout", layout).option("codec", codec) \
        .option("subdir", subdir).option("job", job).save()
    if replaces:
        filesystem, old = filesystem_for(path)
        _, new = filesystem_for(target)
        filesystem.create_dir(new, recursive=True)
        filesystem.move(old, f"{old}.replaced-{job}")
        filesystem.move(new, old)


def write_binary_parts(df: DataFrame, path: str, codec: str = "none",
                       mode: str = "errorifexists") -> None:
    """One file per writing task holding its rows' content back to back."""
    write_binary(df, path, layout="parts", codec=codec, mode=mode)


def write_binary_files(df: DataFrame, path: str, subdir: str = "images", codec: str = "none",
                       mode: str = "errorifexists") -> None:
    """One file per row with non-empty content, named by column ``name``."""
    write_binary(df, path, layout="files", codec=codec, subdir=subdir, mode=mode)


def write_binary_compressed(df: DataFrame, path: str, layout: str = "files",
                            codec: str = "gzip", subdir: str = "images",
                            mode: str = "errorifexists") -> None:
    """Either layout through a codec (gzip by default); names get the codec's extension."""
    write_binary(df, path, layout=layout, codec=codec,
                 subdir=subdir if layout == "files" else "", mode=mode)


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, name, content`` of every file under ``path`` (empty files are skipped)."""
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", F.element_at(F.split("path", "/"), -1).alias("name"), "content")


def _gunzip_batch(contents):
    import gzip

    return contents.map(gzip.decompress, na_action="ignore")


def gunzip(content):
    """Decompress a gzip-compressed binary column (Arrow-batched on the executors)."""
    from pyspark.sql.functions import pandas_udf
    from pyspark.sql.types import BinaryType

    return pandas_udf(_gunzip_batch, BinaryType())(content)
