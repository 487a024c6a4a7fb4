"""Hadoop FileSystem helpers for listing directories and reading and writing small text files."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

from tallyhouse.errors import WarehouseError


class Folder:
    """A file system path accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        fs, path = self._locate()
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def stamp(self) -> list[int]:
        """Return the file count, total size and modification time, used to detect new files."""
        fs, path = self._locate()
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        return [
            summary.getFileCount(),
            summary.getLength(),
            status.getModificationTime(),
        ]

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        fs, target_path = (self / name)._locate()
        _, temp_path = (self / f".{uuid4().hex}.pending")._locate()
        if fs.exists(target_path):
            raise FileExistsError(f"{self.path}/{name}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def new_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid4().hex}"
        fs, path = folder._locate()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return folder

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A fresh folder below ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise WarehouseError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).new_temporary(prefix)
