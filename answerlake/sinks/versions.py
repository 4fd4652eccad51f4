"""A versioned table stored as immutable, numbered folders.

A version is *committed* once Spark has written its ``_SUCCESS`` marker. Readers see only committed
versions, so a partial write has no effect, and a DataFrame over an old version stays valid while
newer ones are added. Concurrent writers are not supported. Cleanup of old versions is left to the
owner's retention policy.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from answerlake.storage import exists, list_names, make_file

_FOLDER_NAME = re.compile(r"v(?P<number>[0-9]{8})(-(?P<label>.+))?")

# Override session settings: always write _SUCCESS, keep null fields and never skip data on read.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "ignoreNullFields": False,
}
_READ_OPTIONS = {
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
    "mode": "FAILFAST",
}


def version_number() -> Column:
    """Return the source version number of each row read by :meth:`VersionedTable.read`."""
    return regexp_extract("_metadata.file_path", r"/v([0-9]{8})[^/]*/[^/]+$", 1).cast(
        "int"
    )


@dataclass(frozen=True)
class Version:
    """One folder of a versioned table."""

    number: int
    label: str | None
    location: str


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``location``, which need not exist yet."""

    spark: SparkSession
    location: str
    file_format: str = "parquet"

    def complete(self) -> list[Version]:
        """List the committed versions, oldest first."""
        return list(self.newest_first())[::-1]

    def newest_first(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first, checking their markers lazily."""
        return filter(self.is_complete, reversed(self.begun()))

    def read(self, versions: Sequence[Version], schema: StructType | str) -> DataFrame:
        """Read ``versions`` as one DataFrame with ``schema``, which is empty if none are given."""
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self._reader()
            .schema(schema)
            .load([version.location for version in versions])
        )

    def latest(self) -> DataFrame | None:
        """Read the latest committed version, returning ``None`` only if there is none.

        The schema is inferred from the files, so a corrupt version raises an error instead of
        being treated as empty.
        """
        latest_version = next(self.newest_first(), None)
        return (
            None
            if latest_version is None
            else self._reader().load(latest_version.location)
        )

    def write(
        self, rows: DataFrame, label: str | None = None, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``rows`` as the next version and return a DataFrame over the written data.

        Writes with a ``label`` are idempotent. If a committed version already has the label, it is
        returned and ``rows`` is not evaluated, so replaying a micro-batch is safe.
        """
        versions = self.begun()
        label_matches = (
            version for version in versions if label and version.label == label
        )
        target_version = next(filter(self.is_complete, label_matches), None)
        if target_version is None:
            target_version = self._following(versions, label)
            writer = rows.write.options(**_WRITE_OPTIONS)
            writer.save(
                target_version.location, self.file_format, partitionBy=partition_by
            )
        return self.read([target_version], rows.schema)

    @contextmanager
    def add_files(self) -> Iterator[str]:
        """Yield the next version's folder for direct file writes and commit it on success."""
        version = self._following(self.begun(), None)
        yield version.location
        make_file(self.spark, f"{version.location}/_SUCCESS")

    def begun(self) -> list[Version]:
        """List all versions, including uncommitted ones, oldest first."""
        versions = []
        for name in list_names(self.spark, self.location):
            if match := _FOLDER_NAME.fullmatch(name):
                location = f"{self.location}/{name}"
                versions.append(Version(int(match["number"]), match["label"], location))
            elif not name.startswith(("_", ".")):
                raise ValueError(
                    f"{self.location} is no versioned table: it holds {name!r}"
                )
        return versions

    def is_complete(self, version: Version) -> bool:
        """Return whether a version has its ``_SUCCESS`` marker."""
        return exists(self.spark, f"{version.location}/_SUCCESS")

    def _following(self, versions: Sequence[Version], label: str | None) -> Version:
        number = versions[-1].number + 1 if versions else 1
        name = f"v{number:08d}-{label}" if label else f"v{number:08d}"
        return Version(number, label, f"{self.location}/{name}")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format).options(**_READ_OPTIONS)
