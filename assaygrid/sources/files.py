"""Whole-file reads and folder operations on any Hadoop-compatible file system."""

from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit, timestamp_seconds

from assaygrid.operators.skew import repartition_for_fan_out
from assaygrid.sources.tables import create_local_df
from assaygrid.sources.task_files import list_directory
from assaygrid.workspace import checkpoint_with_metrics

_ASCII_ENCODINGS = ("ANSI_X3.4-1968", "US-ASCII")
_LISTING_SCHEMA = "path string, is_folder boolean"


def read_files(spark: SparkSession, folder: str, *patterns: str) -> DataFrame:
    """Recursively read files matching any glob as ``path``, ``modificationTime`` and ``content``.

    Spark's scan skips zero-byte files. A distributed breadth-first listing adds them back so that
    they are reported like any other corrupt input. Names starting with a dot or an underscore are
    treated as hidden, following Spark's convention.
    """
    root = Folder(spark, folder)
    root.require_unicode_names()
    glob = "{" + ",".join(patterns) + "}"
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=glob, recursiveFileLookup=True
    )
    files_df = files_df.drop("length")
    listing_df = create_local_df(spark, [(root.qualified(), True)], _LISTING_SCHEMA)
    while True:
        folders_df = repartition_for_fan_out(listing_df.filter("is_folder"), "path")
        listing_df, metrics = checkpoint_with_metrics(
            folders_df.mapInArrow(
                partial(_list_folders_and_empty_files, patterns), _LISTING_SCHEMA
            ),
            folders=count_if("is_folder"),
        )
        empty_files_df = listing_df.filter("not is_folder")
        files_df = files_df.union(
            empty_files_df.select("path", timestamp_seconds(lit(0)), lit(b""))
        )
        if not metrics["folders"]:
            return files_df


def _list_folders_and_empty_files(
    patterns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        records = []
        for entry in list_directory(folder):
            name, is_folder = entry.base_name, entry.type == FileType.Directory
            is_empty_match = entry.size == 0 and any(
                fnmatchcase(name, pattern) for pattern in patterns
            )
            if (is_folder or is_empty_match) and not name.startswith((".", "_")):
                records.append({"path": f"{folder}/{name}", "is_folder": is_folder})
        if records:
            yield pa.RecordBatch.from_pylist(records)


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._name_encoding = spark._jvm.System.getProperty("sun.jnu.encoding")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def require_unicode_names(self) -> None:
        """Raise for a local folder in an ASCII locale, where Java silently skips non-ASCII names."""
        if (
            self._system.getScheme() == "file"
            and self._name_encoding in _ASCII_ENCODINGS
        ):
            raise RuntimeError(
                "Set LANG=C.UTF-8, or files with non-ASCII names would be missed"
            )

    def require_empty(self) -> "Folder":
        """Raise if the folder is not empty, to avoid mixing new files with existing ones."""
        if self.names():
            raise FileExistsError(f"{self.path} is not empty")
        return self

    def qualified(self) -> str:
        """Return the fully qualified path (with scheme and authority) for use on any node."""
        return self._system.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._system.exists(self._root):
            return []
        # Join the paths in the JVM to avoid a Py4J round trip per entry. Paths never contain NUL.
        statuses = self._system.listStatus(self._root)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._system.exists(self._hadoop_path(self._root, name))

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.draft"
        stream = self._system.create(self._hadoop_path(self._root, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising if the target already exists."""
        source, target = (
            self._hadoop_path(self._root, child) for child in (name, new_name)
        )
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")
