"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape a path so that Spark readers don't interpret it as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def encode_folder_name(value: str) -> str:
    """Encode a data value as a single folder name. Distinct values get distinct names."""
    return re.sub(r"\W", lambda match: f"-{ord(match[0]):x}-", value, flags=re.ASCII)


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._fs.makeQualified(path).toString()

    def path(self, name: str = "") -> str:
        return f"{self.location}/{name}" if name else self.location

    def _at(self, name: str):
        return self._path_class(self.path(name))

    def has(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the entry names in a subfolder, or an empty list if it doesn't exist."""
        if not self.has(name):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        ]

    def matching(self, pattern: str) -> dict[str, bool]:
        """Map each path matching a glob under this folder to whether it is a directory."""
        statuses = self._fs.globStatus(
            self._path_class(f"{escape_glob(self.location)}/{pattern}")
        )
        return {
            status.getPath().toString(): status.isDirectory()
            for status in statuses or ()
        }

    def bytes_in(self, name: str) -> int:
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(self.path(name))

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._at(name))

    def make_temporary(self, prefix: str) -> "TemporaryFolder":
        """Create a temporary subfolder that is deleted on ``discard`` or application exit."""
        name = f"{prefix}_{uuid4().hex}"
        self.make_folder(name)
        return TemporaryFolder(self._fs, self._at(name))


class TemporaryFolder:
    """A temporary folder owned by this application, which never deletes any other folders."""

    def __init__(self, fs, path):
        self._fs = fs
        self._path = path
        self.location: str = path.toString()
        fs.deleteOnExit(path)

    def discard(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
