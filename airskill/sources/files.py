"""Hadoop FileSystem helpers for listing, creating and moving files on any storage that Spark can access."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_statuses(spark: SparkSession, folder: str):
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a non-empty folder."""
    return len(_list_statuses(spark, path)) > 0


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return when a file or a folder's listing last changed, in epoch milliseconds, or None if the path is missing."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def get_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    return sorted(
        status.getPath().getName() for status in _list_statuses(spark, folder)
    )


def iter_file_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively yield the file names under a path, or its own name if it is a file. Subfolders are listed lazily."""
    for status in _list_statuses(spark, path):
        name = status.getPath().getName()
        yield from (
            iter_file_names(spark, f"{path}/{name}") if status.isDirectory() else [name]
        )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Intended for working folders that the caller has just created."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. Raise ``OSError`` if the target exists or the rename fails."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a new UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
