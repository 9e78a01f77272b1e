"""Lightweight file operations on the Hadoop file system that Spark resolves for a path."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def child(self, relative_path: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{relative_path}"

    def exists(self, relative_path: str = "") -> bool:
        return self._files.exists(self._resolve(relative_path))

    def names(self, relative_path: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._resolve(relative_path))
        )

    def visible(self, relative_path: str) -> list[str]:
        """Return the relative paths of a subfolder's entries, excluding the marker and checksum files Spark hides."""
        return [
            f"{relative_path}/{name}"
            for name in self.names(relative_path)
            if not name.startswith((".", "_"))
        ]

    def make(self, relative_path: str = "") -> None:
        """Create the folder, or a subfolder, including any missing parents."""
        self._files.mkdirs(self._resolve(relative_path))

    def read_text(self, relative_path: str) -> str:
        stream = self._files.open(self._resolve(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, relative_path: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = f"{relative_path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._resolve(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, relative_path)

    def rename(self, source: str, target: str) -> None:
        """Rename an entry, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(self.child(target))
        if not self._files.rename(self._resolve(source), self._resolve(target)):
            raise OSError(f"could not rename {self.child(source)} to {target}")

    def _resolve(self, relative_path: str):
        return self._new_path(self.child(relative_path))
