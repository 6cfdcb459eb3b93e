"""Hadoop file system helpers for directory listings, appends and small text files."""

import secrets
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrameWriter, SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(
    spark: SparkSession, directory: str, column: str
) -> list[str]:
    """List the values of the ``column=value`` partitions directly under ``directory``."""
    prefix = f"{column}="
    names = list_names(spark, directory)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create ``directory`` and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


@contextmanager
def own_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique temporary directory under ``parent``, deleting only that directory on exit."""
    temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def append(writer: DataFrameWriter, directory: str) -> None:
    """Append to ``directory`` without committing files left behind by a killed write.

    Hadoop stages files under an attempt ID and commits everything it finds there. Spark leaves
    that ID at 0, so a plain append would also commit the orphaned files and duplicate their rows.
    """
    staging_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    writer.options(**staging_options).mode("append").save(directory)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. ``path`` must not already exist."""
    staging_path = new_staging_path(path.rpartition("/")[0])
    write_text(spark, staging_path, text)
    publish(spark, staging_path, path)


def new_staging_path(directory: str) -> str:
    """Return a unique staging path under ``directory`` that is hidden from readers."""
    return f"{directory}/_draft-{uuid.uuid4().hex}"


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or directory to its final ``path``, which must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by someone else")
