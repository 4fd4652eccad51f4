"""List files in landing folders and directory trees, and load the ones a job selects.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, all of which occur
in exports, so tasks list the folders directly. A listing is a materialized DataFrame with each
file's ``location`` and ``n_bytes``; building it does not open any files.
"""

from collections.abc import Iterator

from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    split,
    substring_index,
    unix_millis,
)

from answerlake.file_tasks import column_ddl, map_files, repartition_by_file_size
from answerlake.storage import TaskFolder, materialize, open_file

BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

_ENTRY_SCHEMA = "path STRING, is_folder BOOLEAN, location STRING, modified_at TIMESTAMP, n_bytes BIGINT"


def with_landing_id(files: DataFrame, id_column: str) -> DataFrame:
    """Assign IDs to a batch or stream of files with ``location``, ``modified_at`` and ``n_bytes``.

    ``id_column`` is a string that sorts by modification time and then by name, so it reflects
    arrival order and is stable across runs without requiring sequence numbers.
    """
    file_name = substring_index("location", "/", -1)
    return files.select(
        format_string("%013d-%s", unix_millis("modified_at"), file_name).alias(
            id_column
        ),
        file_name.alias("file_name"),
        col("modified_at").cast("timestamp_ntz").alias("landed_at"),
        "location",
        "n_bytes",
    )


def is_hidden_from_streams() -> Column:
    """Return whether Spark's file stream source skips a file from :func:`list_landed_files`."""
    # Spark does not skip names like ``_a=b``, which could be partition directories.
    return (col("n_bytes") == 0) | col("file_name").rlike(r"^(\.|_[^=]*$)")


def list_landed_files(
    spark: SparkSession, folder: str, ending: str, id_column: str
) -> DataFrame:
    """List the files with the suffix ``ending`` in a landing folder, non-recursively.

    In-progress downloads should therefore use a different suffix.
    """
    entries = _expand_folders(
        _root_entry(spark), TaskFolder.of(spark, folder), recursive=False
    )
    files = entries.filter(~col("is_folder") & col("path").endswith(ending))
    return materialize(with_landing_id(files, id_column))


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` with its relative ``path`` and ``modified_at``.

    The first two levels (exports and their projects) are repartitioned across the cluster so that
    their contents are listed in parallel.
    """
    folder = TaskFolder.of(spark, root)
    entries = _expand_folders(_root_entry(spark), folder, recursive=False)
    for recursive in (False, True):
        partitioned_df = entries.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        entries = _expand_folders(partitioned_df, folder, recursive)
    return materialize(entries.drop("is_folder"))


def list_export_folders(spark: SparkSession, root: str) -> DataFrame:
    """List the files of extracted exports by ``folder_id`` and export-relative ``path``.

    Each subfolder of ``root`` is one export, so files directly in ``root`` are excluded.
    """
    path_parts = split("path", "/", 2)
    files = list_tree(spark, root).filter(col("path").contains("/"))
    return files.select(path_parts[0].alias("folder_id"), "*").withColumn(
        "path", path_parts[1]
    )


def load_bytes(files: DataFrame) -> DataFrame:
    """Read the listed files, replacing ``location`` and ``n_bytes`` with binary ``content``."""

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with open_file(row["location"]) as file:
                yield {**row, "content": file.read()}

    metadata_fields = [
        column_ddl(files, name) for name in files.drop("location", "n_bytes").columns
    ]
    return map_files(
        repartition_by_file_size(files, "location"),
        read_partition,
        ", ".join([*metadata_fields, "content BINARY"]),
    )


def load_text(files: DataFrame) -> DataFrame:
    """Like :func:`load_bytes`, but as text. An existing ``content`` column is left unchanged."""
    if "content" in files.columns:
        return files.drop("n_bytes")
    return load_bytes(files).withColumn("content", col("content").cast("string"))


def read_files_recursively(
    spark: SparkSession, root: str, ending: str = ""
) -> DataFrame:
    """Read the bytes of every file under ``root`` whose path has the suffix ``ending``."""
    return load_bytes(list_tree(spark, root).filter(col("path").endswith(ending)))


def read_export_folders(spark: SparkSession, root: str, ending: str = "") -> DataFrame:
    """Read extracted export files whose paths have the suffix ``ending``, as raw text."""
    return load_text(
        list_export_folders(spark, root).filter(col("path").endswith(ending))
    )


def _root_entry(spark: SparkSession) -> DataFrame:
    return spark.sql("SELECT '' AS path, true AS is_folder")


def _expand_folders(
    entries: DataFrame, folder: TaskFolder, recursive: bool
) -> DataFrame:
    def list_folders(rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, base_path = folder.open()
        for row in rows:
            if not row["is_folder"]:
                yield row
                continue
            selector = arrow_fs.FileSelector(
                f"{base_path}/{row['path']}", recursive=recursive
            )
            for info in filesystem.get_file_info(selector):
                is_folder = info.type == arrow_fs.FileType.Directory
                if info.is_file or (is_folder and not recursive):
                    path = info.path[len(base_path) + 1 :]
                    yield {
                        "path": path,
                        "is_folder": is_folder,
                        "location": folder.location_of(path),
                        "modified_at": info.mtime,
                        "n_bytes": info.size,
                    }

    return map_files(entries, list_folders, _ENTRY_SCHEMA)
