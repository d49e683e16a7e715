"""Helpers for folders and small metadata files on any Hadoop-compatible file system."""

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Generate a random name that is unique across runs."""
    return uuid4().hex[:16]


def is_uri(path: str) -> bool:
    """Return whether a path is a full URI, such as 'hdfs://host/data'."""
    return ":/" in path


def uri_to_read_path(uri: str) -> str:
    """Decode a URI listed by Spark and escape glob characters so it matches exactly that file."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


class Folder:
    """A local, HDFS or object store folder, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(root).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry. Full URIs are returned unchanged."""
        return name if is_uri(name) else f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._entry(name))

    def is_file(self, name: str) -> bool:
        """Return whether the entry is a file rather than a folder."""
        return self._fs.getFileStatus(self._entry(name)).isFile()

    def version(self, name: str) -> tuple[int, int]:
        """Return the entry's modification time and size, for change detection."""
        status = self._fs.getFileStatus(self._entry(name))
        return status.getModificationTime(), status.getLen()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. If it already exists, leave it intact and return False."""
        if self.exists(name):
            return False
        temp_path = self._entry(f"{name}.{generate_unique_name()}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists(name) and self._fs.rename(temp_path, self._entry(name)):
            return True
        self._fs.delete(temp_path, False)
        return False

    def delete(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path_class(self.path), True)

    def _entry(self, name: str):
        return self._path_class(self.child(name))
