"""Minimal file system helpers for any Hadoop-compatible storage."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wattvault.runtime import unique_name


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on shared storage. Names and patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.path = path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._store = self._hadoop_path(path).getFileSystem(hadoop_conf)

    @property
    def location(self) -> str:
        """The fully qualified path. Spark SQL resolves relative paths against its warehouse."""
        return self._store.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the entry ``name`` (this directory by default) exists."""
        return self._store.exists(self._hadoop_path(self.path, name))

    def create(self, name: str = ".") -> None:
        """Create the subdirectory ``name`` (this directory by default) if it does not exist."""
        if not self._store.mkdirs(self._hadoop_path(self.path, name)):
            raise OSError(f"cannot make the folder {self.path}/{name}")

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths of all entries matching a glob pattern."""
        return [self._name(status, pattern) for status in self._glob(pattern)]

    def any_match(self, pattern: str) -> str | None:
        """Return the relative path of one entry matching a glob pattern, or None."""
        statuses = self._glob(pattern)
        return self._name(statuses[0], pattern) if statuses else None

    @contextmanager
    def new_subfolder(self, label: str) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete it on exit, unless the block raises."""
        name = unique_name(label)
        self.create(name)
        yield name
        self._store.delete(self._hadoop_path(self.path, name), True)

    def _glob(self, pattern: str):
        return (
            self._store.globStatus(self._hadoop_path(escape_glob(self.path), pattern))
            or []
        )

    @staticmethod
    def _name(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])
