"""Lightweight file operations on any file system that Spark is configured for."""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

# Marker file added to a directory once all its other files are in place.
COMMIT_MARKER = "_COMMITTED"

_IN_PROGRESS_DIR = "_under_way"
_MAX_CONCURRENT_CALLS = 8


def parallel_for_each[T](fn: Callable[[T], object], items: Iterable[T]) -> None:
    """Run independent file system calls concurrently, since each one blocks on I/O."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        list(pool.map(fn, items))


@dataclass(frozen=True)
class FileEntry:
    """File or directory metadata. ``modified`` is in seconds since the epoch."""

    name: str
    path: str
    is_folder: bool
    modified: float


class FileSystemClient:
    """Hadoop file system wrapper for listings, moves and small metadata files.

    It never handles row data or deletes anything.
    """

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._new_path = self._jvm.org.apache.hadoop.fs.Path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def entries(self, directory: str) -> list[FileEntry]:
        """List ``directory`` non-recursively, sorted by name. Empty if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        entries = []
        for status in fs.listStatus(hadoop_path):
            name = status.getPath().getName()
            modified = status.getModificationTime() / 1000
            entries.append(
                FileEntry(name, f"{directory}/{name}", status.isDirectory(), modified)
            )
        return sorted(entries, key=lambda entry: entry.name)

    def matching(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match the glob ``pattern``."""
        return sorted(status.getPath().toString() for status in self._glob(pattern))

    def any_matches(self, pattern: str) -> bool:
        return len(self._glob(pattern)) > 0

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._new_path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}.")

    def move_into(self, source: str, target: str) -> None:
        """Move the contents of the ``source`` directory into ``target``, merging subdirectories.

        Calling this again resumes an interrupted move. Object stores move files by copying them,
        so files that already exist in ``target`` are skipped.
        """
        for entry in self.entries(source):
            if entry.name.startswith("."):
                continue
            if not self.exists(f"{target}/{entry.name}"):
                self.move(entry.path, f"{target}/{entry.name}")
            elif entry.is_folder:
                self.move_into(entry.path, f"{target}/{entry.name}")

    def build_once(self, directory: str, write_fn: Callable[[str], object]) -> bool:
        """Stage output with ``write_fn`` and commit it as ``directory``, unless already committed.

        The rename need not be atomic. An in-progress marker tracks the move and becomes the commit
        marker when it completes. A later call that finds the in-progress marker resumes the move.
        Returns whether ``write_fn`` was called.
        """
        self.finish_building(directory)
        if self.is_built(directory):
            return False
        if self.exists(directory):
            raise FileExistsError(f"{directory} was not written by this job.")
        staging_name = f"_staging-{uuid.uuid4().hex}"
        write_fn(posixpath.join(posixpath.dirname(directory), staging_name))
        self.write_json(_in_progress_marker_path(directory), staging_name)
        self.finish_building(directory)
        return True

    def finish_building(self, directory: str) -> None:
        """If ``directory`` is staged but uncommitted, move its remaining files and commit it."""
        marker_path = _in_progress_marker_path(directory)
        if self.exists(marker_path) and not self.is_built(directory):
            staging_dir = posixpath.join(
                posixpath.dirname(directory), self.read_json(marker_path)
            )
            (self.move_into if self.exists(directory) else self.move)(
                staging_dir, directory
            )
            self.move(marker_path, f"{directory}/{COMMIT_MARKER}")

    def is_built(self, directory: str) -> bool:
        return self.exists(f"{directory}/{COMMIT_MARKER}")

    def built_folders(self, parent: str) -> list[str]:
        """Return the names of the directories in ``parent`` committed by :meth:`build_once`."""
        names = [
            entry.name
            for entry in self.entries(parent)
            if not entry.name.startswith("_")
        ]
        in_progress = {
            entry.name for entry in self.entries(f"{parent}/{_IN_PROGRESS_DIR}")
        }
        return [
            name
            for name in names
            if name not in in_progress or self.is_built(f"{parent}/{name}")
        ]

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, overwriting any existing one."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def write_json(self, path: str, document: Any) -> None:
        """Atomically write a new JSON file."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        self.write_text(temp_path, json.dumps(document, indent=2) + "\n")
        self.move(temp_path, path)

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def remember(self, path: str, initial_value: Any) -> Any:
        """Return the JSON value at ``path``, first writing ``initial_value`` if it is absent."""
        if not self.exists(path):
            self.write_json(path, initial_value)
        return self.read_json(path)

    def _glob(self, pattern: str):
        fs, hadoop_path = self._locate(pattern)
        return fs.globStatus(hadoop_path) or []

    def _locate(self, path: str):
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


def _in_progress_marker_path(directory: str) -> str:
    parent, name = posixpath.split(directory)
    return posixpath.join(parent, _IN_PROGRESS_DIR, name)
