"""Folder listing and small JSON file I/O through Spark's configured Hadoop file systems."""

import json
from copy import deepcopy
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Glob pattern for the file names that Spark's readers skip.
_HIDDEN_GLOB = "{_*,.*,*._COPYING_}"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``. The file list stays in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def list_hidden_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names in a folder that Spark's readers may skip."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{folder}/{_HIDDEN_GLOB}")
    return sorted(
        {status.getPath().getName() for status in fs.globStatus(glob_path) or ()}
    )


def contains_only(spark: SparkSession, folder: str, *patterns: str) -> bool:
    """Return True if every entry matches one of the glob patterns or the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return True
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
        f"{{{','.join(patterns)}}}"
    )
    return len(fs.listStatus(hadoop_path, glob_filter)) == len(
        fs.listStatus(hadoop_path)
    )


def fingerprint(spark: SparkSession, path: str) -> list:
    """Return a path's URI, total size and latest modification time, for change detection."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = (fs.getFileStatus(hadoop_path), *fs.listStatus(hadoop_path))
    last_modified = max(status.getModificationTime() for status in statuses)
    size = fs.getContentSummary(hadoop_path).getLength()
    return [fs.makeQualified(hadoop_path).toString(), size, last_modified]


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. The path must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json_atomic(
    spark: SparkSession, folder: str, name: str, document: Any
) -> None:
    """Write a JSON file atomically by renaming a temporary file. The target must not exist."""
    fs, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    temp_path = f"{folder}/draft-{uuid4().hex}"
    write_bytes(spark, temp_path, json.dumps(document).encode())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], target_path
    ):
        raise FileExistsError(f"{folder}/{name} was written by another job")


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return get_qualified_uri(spark, path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique subfolder of ``parent``. Only the subfolder is deleted on exit."""
    path = make_folder(spark, f"{parent.rstrip('/')}/airloom-{uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


class Journal:
    """A single-writer log of versioned JSON documents. The latest version is the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        entries = [name for name in list_names(spark, folder) if name.endswith(".json")]
        self._number = int(entries[-1].removesuffix(".json")) if entries else 0
        self._cached: dict[int, dict] = {0: {}}

    def latest(self) -> dict:
        """Return the latest document, or an empty dict if the journal is empty."""
        self._catch_up()
        if self._number not in self._cached:
            path = f"{self._folder}/{self._name(self._number)}"
            self._cached = {self._number: read_json(self._spark, path)}
        return deepcopy(self._cached[self._number])

    def add(self, document: dict) -> None:
        """Commit a document as the next version."""
        self._catch_up()
        write_json_atomic(
            self._spark, self._folder, self._name(self._number + 1), document
        )

    def _catch_up(self) -> None:
        while exists(self._spark, f"{self._folder}/{self._name(self._number + 1)}"):
            self._number += 1

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
