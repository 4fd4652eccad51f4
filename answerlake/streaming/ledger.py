"""Store stream history in buckets so that each batch reads only the partitions it affects."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, pmod
from pyspark.sql.types import StructType

from answerlake.sinks.versions import Version, VersionedTable
from answerlake.storage import list_names

_N_BUCKETS = 1024
_BUCKET_COLUMN = "bucket"
_MERGED_LABEL = "merged"
_FAN_IN = 4


def bucket_of(value: Column, width: int) -> Column:
    """Bucket values by ranges of size ``width``, since a batch tends to contain adjacent values."""
    return pmod(floor(value / width), lit(_N_BUCKETS))


@dataclass(frozen=True)
class Ledger:
    """Deduplicated stream history, partitioned by version and ``bucket``.

    Rows are deduplicated on ``keys`` using null-safe equality. A batch reads only the buckets it
    has rows in. Compaction merges four versions of one tier into one version of the next, so at
    most about 3 log4(*n*) versions are live after *n* batches. ``settle`` may drop superseded rows
    during compaction. A version labeled ``merged-<tier>-<number>`` replaces all earlier versions
    starting at that number.
    """

    versions: VersionedTable
    keys: Sequence[str]
    bucket: Column
    settle: Callable[[DataFrame], DataFrame] | None = None

    def admit(self, batch_df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
        """Append the batch's new rows; return the existing rows in its buckets and the new rows."""
        live_versions = self._live()
        is_replay = bool(live_versions) and live_versions[-1].label == label
        prior_versions = (
            live_versions[:-1]
            if is_replay
            else self._compact(live_versions, batch_df.schema)
        )
        affected_buckets = (
            batch_df.select(self.bucket).distinct().take(_N_BUCKETS)
            if prior_versions
            else []
        )
        existing_rows = self._read(
            prior_versions,
            batch_df.schema,
            {bucket_id for (bucket_id,) in affected_buckets},
        )
        deduplicated = batch_df.dropDuplicates(list(self.keys))
        join_conditions = [
            deduplicated[key].eqNullSafe(existing_rows[key]) for key in self.keys
        ]
        self._write(
            deduplicated.join(existing_rows, join_conditions, "left_anti"), label
        )
        return existing_rows, self._read(self._live()[-1:], batch_df.schema)

    def _live(self) -> list[Version]:
        live_versions, superseded_from = [], float("inf")
        for version in reversed(self.versions.begun()):
            if version.number < superseded_from and self.versions.is_complete(version):
                live_versions.insert(0, version)
                _, superseded_from = _tier_and_start(version)
        return live_versions

    def _compact(
        self, live_versions: list[Version], schema: StructType
    ) -> list[Version]:
        while len(live_versions) >= _FAN_IN:
            tiers, start_numbers = zip(*map(_tier_and_start, live_versions[-_FAN_IN:]))
            if len(set(tiers)) > 1:
                break
            df = self._read(live_versions[-_FAN_IN:], schema)
            label = f"{_MERGED_LABEL}-{tiers[0] + 1}-{start_numbers[0]}"
            self._write(self.settle(df) if self.settle else df, label)
            live_versions = self._live()
        return live_versions

    def _read(
        self,
        versions: Sequence[Version],
        schema: StructType,
        buckets: Collection[int] = range(_N_BUCKETS),
    ) -> DataFrame:
        partition_names = {f"{_BUCKET_COLUMN}={bucket_id}" for bucket_id in buckets}
        partitions = [
            Version(version.number, version.label, f"{version.location}/{name}")
            for version in versions
            for name in list_names(self.versions.spark, version.location)
            if name in partition_names
        ]
        return self.versions.read(partitions, schema)

    def _write(self, df: DataFrame, label: str) -> None:
        # Rebalance to limit files per bucket while still splitting large buckets across tasks.
        bucketed = df.withColumn(_BUCKET_COLUMN, self.bucket).hint(
            "rebalance", _BUCKET_COLUMN
        )
        self.versions.write(bucketed, label, partition_by=_BUCKET_COLUMN)


def _tier_and_start(version: Version) -> tuple[int, int]:
    prefix, *label_parts = version.label.split("-")
    return (
        tuple(map(int, label_parts)) if prefix == _MERGED_LABEL else (0, version.number)
    )
