"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import posixpath
import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters in ``path`` that Spark and Hadoop treat as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._hadoop("Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def resolved(self) -> str:
        """Return the absolute path on the underlying file system, resolving any mount table. It need not exist yet."""
        ancestor = self._fs.makeQualified(self._path)
        missing_parts = []
        while not (ancestor.isRoot() or self._fs.exists(ancestor)):
            ancestor, missing_parts = ancestor.getParent(), [
                ancestor.getName(),
                *missing_parts,
            ]
        return posixpath.join(self._fs.resolvePath(ancestor).toString(), *missing_parts)

    def mounted_path(self) -> str | None:
        """Return a path usable with ``open``, or None if this is not on a local or mounted drive."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match ``pattern`` under this directory."""
        statuses = self._fs.globStatus(
            self._hadoop("Path")(f"{escape_glob(self._path.toString())}/{pattern}")
        )
        if not statuses:
            return []
        # Join the paths in the JVM to avoid one Py4J round trip per path.
        to_scala_seq = getattr(
            self._spark._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray
        return sorted(
            to_scala_seq(self._hadoop("FileUtil").stat2Paths(statuses))
            .mkString("\0")
            .split("\0")
        )

    def create(self, content: str | bytes = "") -> None:
        """Create a small file at this path. Fails if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def can_concatenate(self) -> bool:
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def concatenate(self, sources: Sequence["Location"]) -> None:
        """Move ``sources`` to the end of this file with native concat. They must be non-empty sibling files."""
        paths = self._spark.sparkContext._gateway.new_array(
            self._hadoop("Path"), len(sources)
        )
        for index, source in enumerate(sources):
            paths[index] = source._path
        self._fs.concat(self._path, paths)

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)

    def move_to(self, path: str) -> None:
        """Rename this file or directory to ``path``, which must not exist yet."""
        target = self._hadoop("Path")(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"Cannot move {self._path.toString()} to {path}")

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")
