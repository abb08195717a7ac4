"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    def __init__(self, spark: SparkSession):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._config = spark._jsparkSession.sessionState().newHadoopConf()

    def _open(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._config), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and authority, so it resolves the same on every node."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def names_in(self, folder: str) -> list[str]:
        fs, hadoop_path = self._open(folder)
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        fs, hadoop_path = self._open(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or folder. The destination must not exist."""
        fs, hadoop_path = self._open(dst)
        if fs.exists(hadoop_path) or not fs.rename(self._path_class(src), hadoop_path):
            raise FileExistsError(dst)

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a folder under ``parent`` that is deleted when the application exits."""
        path = f"{parent}/{prefix}-{uuid4().hex}"
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    def remove(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        fs.delete(hadoop_path, True)
