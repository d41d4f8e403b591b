"""Folder operations on the cluster's configured Hadoop file system."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def unique_name(label: str) -> str:
    """Return a name prefixed with ``label`` that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:20]}"


class Folder:
    """A folder that may not exist yet. Supports reading and creating files, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(path)
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(raw_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The percent-encoded path."""
        return quote(self.path, safe="/:@")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._location)

    def make(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._location)
        return self

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        entries = self._fs.listStatus(self._location) if self.exists() else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._location).getLength()

    def count_entries(self) -> int:
        """Count the files and folders directly under this folder."""
        return len(self._fs.listStatus(self._location))

    def read_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        stream = self._fs.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Returns False if it already exists."""
        return self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> bool:
        """Atomically create a small file. Returns False if it already exists."""
        target_path = self._hadoop_path(self._location, name)
        temp_path = self._hadoop_path(
            self._location.getParent(), unique_name("_pending")
        )
        stream = self._fs.create(temp_path, False)
        try:
            try:
                stream.write(content)
            finally:
                stream.close()
            return self._claim(temp_path, target_path)
        finally:
            self._fs.delete(temp_path, False)

    def _claim(self, temp_path, target_path) -> bool:
        if self.path.startswith("file:"):
            # A POSIX rename would overwrite a concurrent writer's file; a hard link fails instead.
            try:
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            except FileExistsError:
                return False
            return True
        if self._fs.rename(temp_path, target_path):
            return True
        if self._fs.exists(target_path):
            return False
        raise OSError(f"could not create {target_path.toString()}")


class OwnedFolder(Folder):
    """A folder created by this run. These are the only folders the library ever deletes."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent._spark, f"{parent.path}/{unique_name(label)}")

    @classmethod
    def claim(cls, folder: Folder, marker: str, text: str) -> OwnedFolder | None:
        """Create a folder and take ownership with a marker file. Returns None if it existed."""
        was_absent = not folder.exists()
        if not (folder.make().publish_text(marker, text) and was_absent):
            return None
        owned_folder = cls.__new__(cls)
        Folder.__init__(owned_folder, folder._spark, folder.path)
        return owned_folder

    def __enter__(self) -> OwnedFolder:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()

    def move_inside(self, source: str, destination: str) -> None:
        """Rename a file or subfolder. Both paths are relative to this folder."""
        if not self._fs.rename(
            (self / source)._location, (self / destination)._location
        ):
            raise OSError(f"could not move {source} to {destination} in {self.path}")

    def remove(self) -> None:
        """Recursively delete the folder if it exists."""
        self._fs.delete(self._location, True)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(f"file:{tempfile.mkdtemp(prefix='quayside-')}")
        path = sc.getCheckpointDir()
    return Folder(spark, path)
