"""Small-file I/O and directory listings on the file system Spark is configured to use."""

import fnmatch
import hashlib
import json
import uuid
from contextlib import suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._hadoop("Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds_data(self) -> bool:
        """Return whether this is a file, or a directory that directly contains files or partition directories."""
        if not self.exists():
            return False
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            if entry.isFile() or "=" in entry.getPath().getName():
                return True
        return False

    def encloses(self, qualified_path: str) -> bool:
        """Return whether a fully qualified path is a descendant of this one."""
        return qualified_path.startswith(
            self._files.makeQualified(self._path).toString().rstrip("/") + "/"
        )

    def children(self, pattern: str) -> list[str]:
        """Return the sorted child names matching a glob pattern, or an empty list if the directory is missing.

        Names containing commas are not supported.
        """
        if not self.exists():
            return []
        statuses = self._files.listStatus(
            self._path, self._hadoop("GlobFilter")(pattern)
        )
        # Fetch all paths as one string, since a Py4J call costs more than listing an entry.
        array_to_string = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        paths = array_to_string(self._hadoop("FileUtil").stat2Paths(statuses))[
            1:-1
        ].split(",")
        return sorted(
            fnmatch.filter((path.rsplit("/", 1)[-1] for path in paths), pattern)
        )

    def listing_digest(self) -> str:
        """Return a hash of the names, sizes and modification times of this directory's direct children."""
        entries = self._files.listStatus(self._path)
        listing = sorted(
            (entry.getPath().getName(), entry.getLen(), entry.getModificationTime())
            for entry in entries
        )
        return hashlib.sha256(json.dumps(listing).encode()).hexdigest()

    def write_json(self, value: Any) -> None:
        """Atomically create a single-line JSON file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        self._write(temp_path, value)
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def read_json(self) -> Any:
        """Read the value written by ``write_json``."""
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readLine())
        finally:
            stream.close()

    def write_hint(self, value: Any) -> None:
        """Write JSON in place. The write is not atomic, so readers must treat the value as optional."""
        self._write(self._path, value)

    def read_hint(self) -> Any:
        """Read the value written by ``write_hint``, or return None if it is missing or partially written."""
        with suppress(Py4JJavaError, TypeError, ValueError):
            return self.read_json() if self.exists() else None

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _write(self, path: Any, value: Any) -> None:
        stream = self._files.create(path, True)
        try:
            stream.write(f"{json.dumps(value, default=str)}\n".encode("ascii"))
        finally:
            stream.close()
