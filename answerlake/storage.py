"""Shared storage utilities and staging tables that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

# Map Hadoop object store URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LOCATION = re.compile(r"([^:/]+):(?://([^/]*))?(/.*)", re.DOTALL)

_CONNECTIONS: dict[str, tuple[arrow_fs.FileSystem, str]] = {}
_STAGING_SCOPE: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


@dataclass(frozen=True)
class TaskFolder:
    """A fully qualified folder URI that Python tasks can open."""

    scheme: str
    authority: str
    path: str

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> "TaskFolder":
        """Resolve ``location`` through Hadoop so that Python tasks and Spark use the same URI."""
        filesystem, path = _hadoop_fs_and_path(spark, location)
        uri = filesystem.makeQualified(path).toUri()
        return cls(uri.getScheme(), uri.getAuthority() or "", uri.getPath().rstrip("/"))

    def open(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return the Arrow file system and the folder's path within it."""
        if self.scheme == "file":
            return arrow_fs.LocalFileSystem(), self.path
        root_uri = f"{_ARROW_SCHEMES.get(self.scheme, self.scheme)}://{self.authority}/"
        if root_uri not in _CONNECTIONS:
            _CONNECTIONS[root_uri] = arrow_fs.FileSystem.from_uri(root_uri)
        filesystem, root_path = _CONNECTIONS[root_uri]
        return filesystem, root_path.rstrip("/") + self.path

    def location_of(self, path: str) -> str:
        """Return the full URI of a file in this folder, for use with :func:`open_file`."""
        return f"{self.scheme}://{self.authority}{self.path}/{path}"


def open_file(location: str) -> pa.NativeFile:
    """Open a file by its fully qualified URI for random-access reads within a task."""
    filesystem, path = TaskFolder(*_LOCATION.fullmatch(location).groups("")).open()
    return filesystem.open_input_file(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists; file system errors propagate."""
    filesystem, path = _hadoop_fs_and_path(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    filesystem, path = _hadoop_fs_and_path(spark, location)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def folder_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    filesystem, path = _hadoop_fs_and_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _hadoop_fs_and_path(spark, location)
    filesystem.mkdirs(path)


def make_file(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not exist."""
    filesystem, path = _hadoop_fs_and_path(spark, location)
    filesystem.createNewFile(path)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset. A temporary folder is used then, and the session
    stays as it is.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_temp_folder()


def new_folder_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique location under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet staging table in the shared folder and read it back.

    This truncates the lineage, survives executor loss, and lets downstream readers prune columns
    and skip row groups. The table is deleted when the enclosing :func:`staging_scope` exits, or
    on application exit if there is no active scope.
    """
    spark = df.sparkSession
    staging_location = new_folder_location(spark, "stage")
    df.write.parquet(staging_location)
    _register_cleanup(spark, staging_location)
    return spark.read.schema(df.schema).parquet(staging_location)


def staging_folder(spark: SparkSession) -> TaskFolder:
    """Create a staging folder with the same lifetime as a :func:`materialize` table."""
    staging_location = new_folder_location(spark, "stage")
    make_folder(spark, staging_location)
    _register_cleanup(spark, staging_location)
    return TaskFolder.of(spark, staging_location)


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete the staging tables created by :func:`materialize` within this context."""
    with ExitStack() as scope:
        scope.callback(_STAGING_SCOPE.reset, _STAGING_SCOPE.set(scope))
        yield


def _register_cleanup(spark: SparkSession, staging_location: str) -> None:
    filesystem, staging_path = _hadoop_fs_and_path(spark, staging_location)
    if (scope := _STAGING_SCOPE.get()) is None:
        filesystem.deleteOnExit(staging_path)
    else:
        scope.callback(filesystem.delete, staging_path, True)


@cache
def _local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='answerlake-')}"


def _hadoop_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
