"""Quarantine invalid input, with enough detail to locate and fix it."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from answerlake.operators.problems import lineage_as_json, filter_valid_rows
from answerlake.sinks.versions import VersionedTable
from answerlake.storage import materialize

SCHEMA = "problem STRING, origin STRING, evidence STRING"

_MAX_ERROR_EXAMPLES = 5


class RejectedInputError(ValueError):
    """Raised in strict mode, after the offending input has been quarantined."""


@dataclass(frozen=True)
class Quarantine:
    """A table of rejected input with columns ``problem``, ``origin`` (JSON) and ``evidence``.

    In ``strict`` mode, any problem also fails the job.
    """

    spark: SparkSession
    location: str
    strict: bool = False

    def add(self, *marked: DataFrame, label: str | None = None) -> None:
        """Quarantine the invalid rows of ``marked``. Each ``label`` is written at most once."""
        rejected = reduce(DataFrame.union, map(_to_quarantine_rows, marked))
        written = VersionedTable(self.spark, self.location).write(
            rejected.hint("rebalance"), label
        )
        if self.strict:
            examples = written.select("problem", "origin").take(_MAX_ERROR_EXAMPLES)
            if examples:
                summary = "; ".join(
                    f"{row.problem} at {row.origin}" for row in examples
                )
                raise RejectedInputError(
                    f"{summary}. The full report is in {self.location}"
                )

    def sift(self, marked: DataFrame) -> DataFrame:
        """Materialize ``marked`` once, quarantine its invalid rows and return the valid ones."""
        staged = materialize(marked)
        self.add(staged)
        return filter_valid_rows(staged)

    def read(self) -> DataFrame:
        """Read all quarantined rows."""
        table = VersionedTable(self.spark, self.location)
        return table.read(table.complete(), SCHEMA)


def _to_quarantine_rows(marked: DataFrame) -> DataFrame:
    invalid = marked.filter("problem IS NOT NULL")
    return invalid.select(
        "problem", lineage_as_json(marked).alias("origin"), "evidence"
    )
