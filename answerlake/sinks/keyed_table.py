"""A merge-on-read Parquet table that supports upserts by key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from answerlake.operators.latest import keep_last_group
from answerlake.operators.skew import skew_join
from answerlake.sinks.versions import Version, VersionedTable, version_number
from answerlake.storage import folder_size_bytes

MergeFunction = Callable[[DataFrame], DataFrame]

_COMPACTED_LABEL = "compacted"

# Never compact below the lower upsert count; always compact once the upper count is reached.
_FEW_UPSERTS, _MANY_UPSERTS = 4, 128


@dataclass(frozen=True)
class KeyedTable:
    """A table with non-null ``keys``, stored as a base version plus subsequent upserts.

    An upsert writes only its own rows, as one atomic version, so its cost is independent of table
    size. Reads pass unchanged base rows through and merge the rest. The table is compacted into a
    new base once the upserts reach half the base size or become too numerous. This keeps reads
    cheap and compaction cost proportional to the upserted data.

    A key may have several rows. By default, the latest upsert containing a key replaces them all.
    ``merge`` overrides this: it receives the rows that multiple upserts wrote for a set of keys
    and returns the rows to keep, so upsert order no longer matters. Conflicts within a single
    upsert must already be resolved.
    """

    spark: SparkSession
    location: str
    schema: StructType | str
    keys: Sequence[str]
    merge: MergeFunction | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._live())

    def read(self, condition: Column | str | None = None) -> DataFrame:
        """Read the rows matching ``condition``, or all rows if it is ``None`` or blank.

        A missing table is read as an empty DataFrame.
        """
        active_versions = self._live()
        df = self._versions.read(active_versions[:1], self.schema)
        if len(active_versions) > 1:
            df = self._overlay(df, active_versions[1:])
        is_blank = condition is None or (
            isinstance(condition, str) and not condition.strip()
        )
        return df if is_blank else df.filter(condition)

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Insert or fully replace rows by key and return the written rows. Keys are never deleted.

        Columns outside the schema are stored with the upsert but are not part of the table.
        An upsert with a ``label`` is applied at most once.
        """
        written = self._versions.write(df, label)
        if self._is_due_for_compaction():
            self.compact()
        return written

    def compact(self) -> None:
        """Rewrite the table as one base version, sorted so that key filters can skip most files."""
        active_versions = self._live()
        if len(active_versions) > 1:
            df = self.read()
            # Also sort by a row hash so that a skewed key can be split across multiple files.
            hashable_columns = (
                name for name, data_type in df.dtypes if "map<" not in data_type
            )
            sorted_df = df.orderBy(*self.keys, xxhash64(*hashable_columns))
            self._versions.write(
                sorted_df, f"{_COMPACTED_LABEL}-{active_versions[-1].number}"
            )

    @property
    def _versions(self) -> VersionedTable:
        return VersionedTable(self.spark, self.location)

    def _live(self) -> list[Version]:
        active_versions = []
        for version in self._versions.newest_first():
            active_versions.insert(0, version)
            if (version.label or "").startswith(_COMPACTED_LABEL):
                break
        return active_versions

    def _is_due_for_compaction(self) -> bool:
        base, *upserts = self._live()
        if len(upserts) < _FEW_UPSERTS:
            return False
        upsert_bytes = sum(
            folder_size_bytes(self.spark, version.location) for version in upserts
        )
        return len(upserts) >= _MANY_UPSERTS or 2 * upsert_bytes >= folder_size_bytes(
            self.spark, base.location
        )

    def _overlay(self, base: DataFrame, upserts: Sequence[Version]) -> DataFrame:
        changes = self._versions.read(upserts, self.schema)
        changed_keys = changes.select(*self.keys).distinct()
        if self.merge is not None:
            matched_base = skew_join(base, changed_keys, self.keys, "left_semi")
            changes = self.merge(matched_base.unionByName(changes))
        elif len(upserts) > 1:
            versioned = changes.withColumn("_version", version_number())
            changes = keep_last_group(versioned, self.keys, ["_version"]).drop(
                "_version"
            )
        return skew_join(base, changed_keys, self.keys, "left_anti").unionByName(
            changes
        )
