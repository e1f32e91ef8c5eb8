"""Shared storage helpers: small file I/O, directory listings and scratch space that survives executor loss.

Paths are resolved through the Hadoop FileSystem API, so they may be local, HDFS or object store URIs.
These helpers never overwrite existing data, and only a :class:`ScratchFolder` can be deleted.
"""

import tempfile
import uuid
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession


def work_folder(spark: SparkSession, name: str) -> str:
    """The path of the folder ``name`` under the shared folder named by ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/landfall/{name}"


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused :func:`work_folder` path."""
    return work_folder(spark, f"{purpose}-{uuid.uuid4().hex}")


class ScratchFolder:
    """A deletable :func:`new_work_folder` for an intermediate result. It only ever refers to its own generated path."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.path = new_work_folder(spark, purpose)
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self.uri = (
            self._file_system.makeQualified(self._location).toUri().toASCIIString()
        )

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


def materialize(
    df: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a work directory and read it back.

    This truncates the lineage, lets multiple consumers reuse the result, and gives the optimizer accurate size
    statistics. Unlike a cache, the result survives executor loss.
    """
    return write_and_reread(df, new_work_folder(df.sparkSession, purpose), partition_by)


def materialize_and_measure(
    df: DataFrame, purpose: str, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect the named aggregate ``metrics`` in the same pass."""
    observation = Observation()
    return materialize(df.observe(observation, *metrics), purpose), observation.get


def write_and_reread(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist, and read it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if ``path`` exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if ``path`` exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents. Does nothing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, destinations: Mapping[str, str]) -> None:
    """Move files or directories within one file system, in order, skipping any that were already moved."""
    fs, _ = _get_fs_and_path(spark, next(iter(destinations)))
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    for old_path, new_path in destinations.items():
        source = path_class(old_path)
        target = path_class(new_path)
        cause = None
        try:
            if fs.mkdirs(target.getParent()) and not fs.exists(target):
                fs.rename(source, target)
        except Py4JJavaError as error:
            cause = error
        if fs.exists(source):
            raise OSError(f"Could not move {old_path} to {new_path}") from cause


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total recursive size of a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return sc.getCheckpointDir()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
