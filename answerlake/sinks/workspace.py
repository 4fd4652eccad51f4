"""The working directory that holds all of a job's output."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from answerlake.sinks.keyed_table import KeyedTable, MergeFunction
from answerlake.sinks.quarantine import Quarantine
from answerlake.sinks.versions import VersionedTable
from answerlake.storage import new_folder_location

_LOG = logging.getLogger(__name__)


class Workspace:
    """A job's tables, objects, streaming checkpoints and quarantine.

    Without a ``location``, the job starts from scratch in a new folder under
    ``spark.checkpoint.dir``, and the folder's path is logged. Given the location of a previous
    run, the job resumes from that state.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, strict: bool = False
    ):
        self.spark = spark
        self.location = (
            new_folder_location(spark, "job") if location is None else str(location)
        )
        self.quarantine = Quarantine(spark, self.path("quarantine"), strict)
        _LOG.info("work folder: %s", self.location)

    def path(self, name: str) -> str:
        """Return the location of one of the job's outputs."""
        return f"{self.location.rstrip('/')}/{name}"

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write ``df`` as the next version of table ``name`` and return the written data."""
        return self.versions(name, file_format).write(df)

    def versions(self, name: str, file_format: str = "parquet") -> VersionedTable:
        """Open the versioned table ``name``."""
        return VersionedTable(self.spark, self.path(name), file_format)

    def keyed_table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge: MergeFunction | None = None,
    ) -> KeyedTable:
        """Open the keyed table ``name``."""
        return KeyedTable(self.spark, self.path(name), schema, keys, merge)
