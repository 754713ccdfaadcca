"""Read and write small text files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, pattern: str, last: int | None = None) -> list[str]:
        """List the names matching a glob in sorted order, limited to the final `last` entries if given."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return [
            matches[index].getPath().getName()
            for index in range(len(matches))[-(last or 0) :]
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())
