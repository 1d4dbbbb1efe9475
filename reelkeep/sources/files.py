"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Expected output folder entries: data files, partition folders, and Spark or data lake metadata.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-|\w+=|_SUCCESS$|_DELIVERIES$|_temporary$|__magic|\.spark-staging"
)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_modification_time(spark: SparkSession, folder: str, name: str) -> int | None:
    """Return the file's modification time in epoch milliseconds, or None if it does not exist."""
    return next(
        (status.getModificationTime() for status in _glob(spark, folder, name)), None
    )


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under a path or glob, or 0 if nothing matches."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in matches)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Check whether `path` resolves to the local file system (the `file` scheme)."""
    fs, _ = _get_filesystem_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subfolder names, or an empty list if `folder` does not exist."""
    return sorted(
        status.getPath().getName()
        for status in _glob(spark, folder, "*")
        if status.isDirectory()
    )


def data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size of each file Spark would read under `folder`, keyed by relative path."""
    sizes = {}
    for status in _glob(spark, folder, "[^_.]*"):
        name = status.getPath().getName()
        if status.isDirectory():
            nested_sizes = data_files(spark, f"{folder}/{name}")
            sizes |= {f"{name}/{file}": size for file, size in nested_sizes.items()}
        else:
            sizes[name] = status.getLen()
    return sizes


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not exist, creating missing parent folders."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    target_path = _to_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if overwriting `path` would delete anything but Spark output."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.isFile(hadoop_path):
        raise FileExistsError(f"{path} is a file, not an output folder")
    for status in _glob(spark, path, "*"):
        if not _SPARK_OUTPUT_PATTERN.match(name := status.getPath().getName()):
            raise FileExistsError(f"{path} holds {name}, which is not earlier output")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, renewed: bool = False
) -> None:
    """Write a small UTF-8 file. If it exists, overwrite when `renewed` is set, otherwise fail."""
    write_bytes(spark, path, text.encode(), renewed)


def write_bytes(
    spark: SparkSession, path: str, contents: bytes, renewed: bool = False
) -> None:
    """Write a small binary file. If it exists, overwrite when `renewed` is set, otherwise fail."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, renewed)
    try:
        stream.write(contents)
    finally:
        stream.close()


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named temporary folder that the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _glob(spark: SparkSession, folder: str, pattern: str) -> list[JavaObject]:
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    return list(fs.globStatus(hadoop_path) or [])


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _to_hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
