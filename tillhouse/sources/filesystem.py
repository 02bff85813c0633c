"""Lightweight file operations using the Hadoop FileSystem API."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, object storage or local disk, accessed with the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._jvm = spark._jvm
        self._root = self._path_of(self.path)
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._root.getFileSystem(self._settings)
        self._temporaries: dict[str, str] = {}

    @property
    def absolute_path(self) -> str:
        """The fully qualified path, including its scheme, independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        return [self._relative(status, pattern) for status in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last :meth:`glob` match, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return self._relative(matches[-1], pattern) if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_bounds(self, name: str, column: str) -> list[str]:
        """Return ``[min, max]`` for a Parquet string column, or ``[]`` if it is empty or all null.

        Only the footer is read, so the file must have been written with column statistics.
        """
        parquet = self._jvm.org.apache.parquet
        file = parquet.hadoop.util.HadoopInputFile.fromPath(
            self._child(name), self._settings
        )
        options = parquet.HadoopReadOptions.builder(self._settings).build()
        with closing(parquet.hadoop.ParquetFileReader.open(file, options)) as reader:
            index = reader.getFileMetaData().getSchema().getFieldIndex(column)
            row_group_stats = [
                group.getColumns()[index].getStatistics()
                for group in reader.getRowGroups()
            ]
        non_null_stats = [stats for stats in row_group_stats if stats.hasNonNullValue()]
        bounds = [
            bound
            for stats in non_null_stats
            for bound in (stats.minAsString(), stats.maxAsString())
        ]
        return [min(bounds), max(bounds)] if bounds else []

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file; fail if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def create_folder(self, name: str) -> str:
        """Create a subfolder if it does not exist and return its path."""
        self._files.mkdirs(self._child(name))
        return f"{self.path}/{name}"

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder; fail if the target already exists."""
        target = self._child(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the Spark application exits."""
        name = f"{prefix}-{uuid4().hex}"
        path = self.create_folder(name)
        self._files.deleteOnExit(self._child(name))
        self._temporaries[path] = name
        return path

    def remove_temporary(self, path: str) -> None:
        """Delete a temporary subfolder created by this instance; other paths raise ``KeyError``."""
        child = self._child(self._temporaries.pop(path))
        self._files.delete(child, True)
        self._files.cancelDeleteOnExit(child)

    def _child(self, name: str):
        return self._path_of(self._root, name)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []

    @staticmethod
    def _relative(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])
