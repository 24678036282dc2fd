"""Small-file I/O and listing on any file system accessible to the Spark session.

PySpark has no API for these operations, so all access to Hadoop's ``FileSystem`` goes through this
module. Python workers can't access it and use Arrow file systems instead.
"""

import re
import uuid
from collections.abc import Iterable
from itertools import islice
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

_CHUNKS_PER_WRITE = 10_000


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as Spark's file sources report it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a ``qualify_path`` result to an Arrow file system and path.

    Supports local, HDFS, S3, GCS and Azure paths.
    """
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@")
    )


def modified_at(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in milliseconds since the Unix epoch."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def takes_unicode_names(spark: SparkSession, path: str) -> bool:
    """Return whether non-ASCII file names are supported. Local disks require a UTF-8 locale."""
    if spark._jvm.java.lang.System.getProperty("sun.jnu.encoding") == "UTF-8":
        return True
    return not qualify_path(spark, path).startswith("file:")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. New files are created atomically."""
    write_text_chunks(spark, path, [text])


def write_text_chunks(spark: SparkSession, path: str, pieces: Iterable[str]) -> None:
    """Write a file like ``write_text``, streaming chunks so the text needn't fit in memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    is_new = not file_system.exists(hadoop_path)
    write_path = (
        hadoop_path.suffix(f".{uuid.uuid4().hex}.draft") if is_new else hadoop_path
    )
    stream = file_system.create(write_path, True)
    try:
        chunks = iter(pieces)
        while batch := list(islice(chunks, _CHUNKS_PER_WRITE)):
            stream.write("".join(batch).encode())
    finally:
        stream.close()
    if is_new and not file_system.rename(write_path, hadoop_path):
        raise OSError(f"could not write {path}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def check_writable(spark: SparkSession, folder: str) -> None:
    """Create the folder if needed and verify write access with a probe file."""
    file_system, probe_path = _resolve_hadoop_path(
        spark, f"{folder}/_probe_{uuid.uuid4().hex}"
    )
    try:
        file_system.create(probe_path, False).close()
    except Exception as error:
        raise PermissionError(f"{folder} is not writable") from error
    file_system.delete(probe_path, False)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
