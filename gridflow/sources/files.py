"""File utilities for any Hadoop-compatible file system, and a commit log that makes multi-file writes atomic."""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class Listing(Sequence[str]):
    """Sorted names in a folder that match a glob (by default, all non-hidden names). Empty if the folder is missing.

    Names are fetched lazily from the JVM, so counting a large folder or getting its last name is cheap.
    """

    def __init__(self, spark: SparkSession, folder: str, pattern: str = "[!_.]*"):
        fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
        self._entries = fs.globStatus(hadoop_path) or ()

    def __len__(self) -> int:
        return len(self._entries)

    def __getitem__(self, index: int) -> str:
        return self._entries[index].getPath().getName()


def list_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the non-hidden names in a folder using a paginated listing. Yields nothing if the folder is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            if not (name := statuses.next().getPath().getName()).startswith(("_", ".")):
                yield name


def validate_safe_to_overwrite(
    spark: SparkSession, folder: str, prefixes: tuple[str, ...]
) -> None:
    """Raise `FileExistsError` if `folder` is a file or has a non-hidden entry that starts with none of `prefixes`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.isFile(hadoop_path):
        raise FileExistsError(f"{folder} is a file, not earlier output")
    for name in list_visible_names(spark, folder):
        if not name.startswith(prefixes):
            raise FileExistsError(f"{folder} holds {name}, which is not earlier output")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or an empty folder. Hidden entries count as content."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        not fs.exists(hadoop_path) or not fs.listStatusIterator(hadoop_path).hasNext()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme and without a trailing slash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {folder}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(spark._jvm.org.apache.hadoop.fs.Path(source), target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_bytes(spark: SparkSession, path: str, max_bytes: int | None = None) -> bytes:
    """Read a small file into memory. Raises `ValueError` if it is larger than `max_bytes`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if max_bytes is not None and fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} has more than {max_bytes} bytes")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a small file atomically by writing to a hidden temporary path and renaming it."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, text.encode())
    move(spark, temp_path, f"{folder}/{name}")


class CommitLog:
    """A single-writer commit log, stored as numbered JSON entries under `<folder>/_log`.

    Writers write their data first and commit a log entry last. Readers only read data referenced by an entry, so a
    partial write is never visible and can safely be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/_log"

    def numbers(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in Listing(self._spark, self._folder)
        ]

    def last_number(self) -> int:
        """Return the latest commit number, or -1 if the log is empty.

        Writers record the number in `_head` before committing. Falls back to listing the log only if `_head` is
        unreadable or points to a missing commit.
        """
        with suppress(Py4JJavaError, ValueError):
            head = int(read_text(self._spark, f"{self._folder}/_head"))
            if exists(self._spark, self.path(head)):
                return head
        names = Listing(self._spark, self._folder)
        return int(names[-1].removesuffix(".json")) if names else -1

    def path(self, number: int) -> str:
        return f"{self._folder}/{number:012d}.json"

    def read(self, number: int) -> dict[str, Any]:
        return json.loads(read_text(self._spark, self.path(number)))

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the log is empty."""
        number = self.last_number()
        return self.read(number) if number >= 0 else {}

    def add(self, entry: dict[str, Any], number: int | None = None) -> None:
        """Commit an entry as `number`, which defaults to the next commit number."""
        last_number = self.last_number()
        number = last_number + 1 if number is None else number
        write_bytes(
            self._spark,
            f"{self._folder}/_head",
            str(max(number, last_number)).encode(),
            overwrite=True,
        )
        write_text_atomically(
            self._spark, self._folder, f"{number:012d}.json", json.dumps(entry)
        )


class CreatedPathTracker:
    """Tracks the paths a writer creates in the current run, so that cleanup deletes only those paths."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def claim(self, path: str) -> None:
        """Track a path that is about to be created. Existing paths belong to earlier runs and are not tracked."""
        if not exists(self._spark, path):
            self._made.add(path)

    def keep_only(self, retained_paths: Collection[str]) -> None:
        for path in self._made.difference(retained_paths):
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._made.remove(path)


class TemporaryFolder:
    """Context manager that creates a uniquely named folder and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self._spark = spark
        self._path = f"{parent}/{purpose}-{uuid.uuid4().hex}"

    def __enter__(self) -> str:
        make_folder(self._spark, self._path)
        return self._path

    def __exit__(self, *exc_info) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)
