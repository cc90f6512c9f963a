"""Directory listings and small metadata files on any file system that Spark can access."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._temporary = False

    def __truediv__(self, name: str) -> HadoopDirectory:
        return HadoopDirectory(self._spark, f"{self.path}/{name}")

    def _locate(self, name: str = ""):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path

    def address(self) -> str:
        """Return the fully qualified path, which resolves to the same location for every reader."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def has(self, name: str) -> bool:
        fs, path = self._locate(name)
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        fs, path = self._locate()
        names = (
            [entry.getPath().getName() for entry in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self, name: str) -> dict:
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Write a new single-line JSON file, renaming it into place so readers never see a partial write."""
        fs, temp_path = self._locate(f"_{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        _, target_path = self._locate(name)
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"Another job has already written {self.path}/{name}."
            )

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on application exit. It must not already exist."""
        fs, path = self._locate()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        self._temporary = True

    def discard(self) -> None:
        """Delete the temporary directory immediately. Only the instance that created it may do so."""
        if not self._temporary:
            raise PermissionError(f"{self.path} was not created by this run.")
        fs, path = self._locate()
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)
