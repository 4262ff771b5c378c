"""File and directory utilities for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class Files:
    """Thin wrapper around the subset of the Hadoop FileSystem API used by the jobs."""

    def __init__(self, spark: SparkSession):
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def overlap(self, first_path: str, second_path: str) -> bool:
        """Return whether two paths are equal or one is nested under the other."""
        first_uri, second_uri = (
            fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
            for fs, hadoop_path in map(self._locate, (first_path, second_path))
        )
        return first_uri.startswith(second_uri) or second_uri.startswith(first_uri)

    def names(self, directory: str) -> list[str]:
        """List sorted entry names, excluding markers and hidden files; empty for a missing path."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_start(self, path: str, n_bytes: int) -> bytes:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(text.encode())

    def publish_text(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        self.move(temp_path, path)

    def concatenate(self, sources: Iterable[tuple[str, int]], target: str) -> None:
        """Concatenate files into ``target``. Each source is a ``(path, byte offset)`` pair."""
        fs, hadoop_path = self._locate(target)
        with closing(fs.create(hadoop_path, True)) as output:
            for path, offset in sources:
                source_fs, source_path = self._locate(path)
                with closing(source_fs.open(source_path)) as stream:
                    self._streams.skipFully(stream, offset)
                    self._streams.copyBytes(stream, output, _COPY_BUFFER_BYTES)
