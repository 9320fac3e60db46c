"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFiles:
    """Lists folders and reads and writes small files using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def sizes(self, folder: str) -> dict[str, int]:
        """Map each non-hidden entry name in `folder` to its size in bytes; empty if the folder does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return {}
        sizes = {
            entry.getPath().getName(): entry.getLen()
            for entry in fs.listStatus(hadoop_path)
        }
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith((".", "_"))
        }

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(content)
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)

    def folder_until_exit(self, parent: str) -> str:
        """Create a temporary folder under `parent` that is deleted when the Spark application exits."""
        path = self._new_folder(parent)
        fs, hadoop_path = self._locate(path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder under `parent` that is deleted when the context exits."""
        path = self._new_folder(parent)
        try:
            yield path
        finally:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)

    def _new_folder(self, parent: str) -> str:
        path = f"{parent.rstrip('/')}/tillhouse-{uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        return path
