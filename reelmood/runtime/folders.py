"""Folder operations on any Hadoop-compatible file system."""

import uuid
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


class Folder:
    """A folder accessed using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that do not read the Hadoop configuration."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def holds(self, name: str) -> bool:
        """Return whether a file or folder exists at the relative path ``name``."""
        return self._files.exists(self._location.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._location):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def publish_text(self, name: str, text: str) -> None:
        """Create or overwrite a small file by writing a temp file and renaming it into place."""
        temp_path = self._location.suffix(f"/_{name}-{uuid.uuid4().hex}")
        target_path = self._location.suffix(f"/{name}")
        with closing(self._files.create(temp_path, False)) as file:
            file.write(text.encode())
        if not self._files.rename(temp_path, target_path):
            # Some file systems only support overwriting on rename through the FileContext API.
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            context.rename(temp_path, target_path, options)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, _HADOOP_PATH)(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted by ``remove`` or on application exit."""

    def __init__(self, parent: Folder) -> None:
        super().__init__(parent.spark, f"{parent.path}/reelmood-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)
