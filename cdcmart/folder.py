"""Access to directories and small metadata files on any file system Spark is configured for."""

from __future__ import annotations

from contextlib import closing
from pathlib import PurePosixPath
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

# URLs generated by `Folder.new_name` in this run. Only these are eligible for deletion.
_made_in_this_run: set[str] = set()


class FileInfo(NamedTuple):
    name: str
    size: int


class Folder:
    """A directory on HDFS, an object store or a local disk. All names are relative to it."""

    def __init__(self, spark: SparkSession, url: str):
        self.spark = spark
        self._url = str(url).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self._url).getFileSystem(hadoop_conf)

    def url(self, name: str = "") -> str:
        return f"{self._url}/{name}" if name else self._url

    def _path(self, name: str):
        return self._hadoop_path(self.url(name))

    def create(self, name: str, text: str) -> None:
        """Atomically write `text` to a new file. Raise `FileExistsError` if it already exists."""
        target_path = self._path(name)
        temp_path = self._hadoop_path(target_path.getParent(), f"_{uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self.url(name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        if self.exists(new_name) or not self._fs.rename(
            self._path(name), self._path(new_name)
        ):
            raise OSError(f"cannot rename {self.url(name)} to {new_name}")

    def files(self, pattern: str) -> list[FileInfo]:
        """List the files and directories matching a glob pattern, sorted by name."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return [
            FileInfo(match.getPath().getName(), match.getLen()) for match in matches
        ]

    def new_name(self, prefix: str) -> str:
        """Generate a unique name for a directory that this run can write to and `discard`."""
        name = prefix + uuid4().hex
        _made_in_this_run.add(self.url(name))
        return name

    def discard(self, name: str) -> None:
        """Recursively delete a path at or under a `new_name` from this run; ignore other paths."""
        path = PurePosixPath(name)
        is_owned = any(
            self.url(str(p)) in _made_in_this_run for p in (path, *path.parents)
        )
        if is_owned and ".." not in path.parts:
            self._fs.delete(self._path(name), True)

    def glob(self, pattern: str) -> list[str]:
        matches = self._fs.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches]

    def read_last(self, pattern: str) -> str | None:
        """Read the last file, by name, matching a glob pattern. Return None if none match."""
        matches = self._fs.globStatus(self._path(pattern))
        if not matches:
            return None
        with closing(self._fs.open(matches[len(matches) - 1].getPath())) as stream:
            return bytes(stream.readAllBytes()).decode()

    def ensure_child(self, name: str) -> str:
        """Create a subdirectory if it does not exist and return its URL."""
        self._fs.mkdirs(self._path(name))
        return self.url(name)

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        url = self.ensure_child(f"{prefix}-{uuid4().hex}")
        self._fs.deleteOnExit(self._hadoop_path(url))
        return url
