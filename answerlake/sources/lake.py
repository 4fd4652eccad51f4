"""Locate and read job inputs.

Each input in ``INPUT_SCHEMAS`` is a Parquet table, ``<name>.parquet``, stored as a single file or a
folder. Document inputs may instead be stored as raw files in a landing folder, ``<name>``:

* ``export_archives/``: one ZIP archive per export;
* ``export_files/``: one subfolder per extracted export;
* ``snapshot_files/``, ``firm_listings/`` and ``product_listings/``: one JSON file per document.

Documents in landing folders have string IDs rather than numeric IDs. Jobs only compare and sort
these IDs, so they accept either type.
"""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from answerlake.functions.paths import PROJECT_LIST_FILE
from answerlake.model import INPUT_SCHEMAS
from answerlake.sources.folders import (
    BINARY_FILE_SCHEMA,
    with_landing_id,
    list_export_folders,
    list_landed_files,
    load_text,
)
from answerlake.storage import exists

# Maximum input size per micro-batch, exceeded only if a single file is larger.
MAX_BATCH_BYTES = 256 << 30

# ID, timestamp and content column names for inputs stored as folders of JSON documents.
_DOCUMENT_COLUMNS = {
    "snapshot_files": ("snapshot_id", "saved_at", "content"),
    "firm_listings": ("listing_id", "fetched_at", "body"),
    "product_listings": ("listing_id", "fetched_at", "body"),
}
_LANDING_INPUTS = {"export_archives", "export_files", *_DOCUMENT_COLUMNS}


def read_input(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read the input ``name`` from a ``.parquet`` table or a landing folder.

    Archives and extracted files in landing folders are listed but not loaded, so their rows have
    ``location`` instead of ``content``.
    """
    if _is_table(name, location):
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(location)
    if name == "export_archives":
        return list_landed_files(spark, location, ".zip", "archive_id")
    if name == "export_files":
        return list_export_folders(spark, location)
    documents = load_text(list_landed_files(spark, location, ".json", "id"))
    return documents.select("id", "landed_at", "content").toDF(*_DOCUMENT_COLUMNS[name])


def stream_input(
    spark: SparkSession,
    name: str,
    location: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream files from a ``.parquet`` table, or ZIP archives from a landing folder.

    Spark's file source skips empty files and files whose names start with ``_`` or ``.``.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    # Include late files; by default Spark ignores files a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    if _is_table(name, location):
        # Streaming a single file requires a glob pattern; this one also matches a folder.
        pattern = re.sub(r"parquet/?$", "{parquet}", location)
        return reader.schema(INPUT_SCHEMAS[name]).parquet(pattern)
    if name != "export_archives":
        raise ValueError(f"{name} can be streamed only from a Parquet table")
    zip_reader = (
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.zip")
    )
    files = (
        zip_reader.load(location)
        .drop("content")
        .toDF("location", "modified_at", "n_bytes")
    )
    return with_landing_id(files, "archive_id")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has at most half that many partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


@dataclass(frozen=True)
class Lake:
    """Reader for the input datasets under ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def locate(self, name: str) -> str:
        """Return an input's landing folder if it exists, otherwise its Parquet table location."""
        folder = f"{str(self.data_dir).rstrip('/')}/{name}"
        has_landing_folder = name in _LANDING_INPUTS and exists(self.spark, folder)
        return folder if has_landing_folder else f"{folder}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an input as a batch DataFrame."""
        return read_input(self.spark, name, self.locate(name))

    def read_if_present(self, name: str) -> DataFrame | None:
        """Read an input, or return ``None`` if it does not exist; any other error is raised."""
        return self.read(name) if exists(self.spark, self.locate(name)) else None

    def archives(self) -> DataFrame:
        """Read the export archives, repartitioning for parallelism if needed."""
        return ensure_parallelism(self.read("export_archives"))

    @cached_property
    def listed_files(self) -> DataFrame:
        """Listing of extracted files (``folder_id``, ``path``, ``n_bytes``) for ``load_text``.

        The folder tree is traversed once, and files are not opened until they are loaded.
        """
        files = self.read("export_files").drop("modified_at")
        if "content" not in files.columns:
            return files
        return ensure_parallelism(files).withColumn(
            "n_bytes", octet_length("content").cast("bigint")
        )

    def files(self, suffix: str = "") -> DataFrame:
        """Read ``folder_id``, ``path`` and ``content`` of extracted files ending in ``suffix``."""
        return load_text(self.listed_files.filter(col("path").endswith(suffix)))

    def project_lists(self) -> DataFrame:
        """Read the project list of each extracted export, like :meth:`files`."""
        return load_text(self.listed_files.filter(col("path") == PROJECT_LIST_FILE))

    def stream(self, name: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Read an input as a stream."""
        return stream_input(self.spark, name, self.locate(name), max_batch_bytes)


def _is_table(name: str, location: str) -> bool:
    return name not in _LANDING_INPUTS or location.rstrip("/").endswith(".parquet")
