"""Filter projects by date, status and template."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from answerlake.functions.dates import DateRange, DateLike
from answerlake.operators.skew import skew_join

Statuses = str | Iterable[str]

# Columns that a date range can filter on. updated_at is on responses; the rest are on projects.
DATE_TYPES = ("created_at", "started_at", "completed_at", "updated_at")


def parse_statuses(status: Statuses) -> tuple[str, ...]:
    """Parse a comma-separated string or iterable of statuses into trimmed, lowercase names."""
    names = status.split(",") if isinstance(status, str) else status
    return tuple(name.strip().lower() for name in names)


def has_status(status: Statuses) -> Column:
    """Match any of the given statuses, ignoring case. The project's status is not trimmed."""
    return lower("status").isin(list(parse_statuses(status)))


def has_template(template: str | None) -> Column:
    """Match a project's template exactly; ``None`` matches the projects without one."""
    template_name = col("template_name")
    return template_name.isNull() if template is None else template_name == template


@dataclass(frozen=True)
class ProjectFilter:
    """Project filter criteria, each applied only if it is set."""

    period: DateRange = DateRange()
    statuses: tuple[str, ...] | None = None
    date_type: str = "created_at"

    def __post_init__(self) -> None:
        if self.date_type not in DATE_TYPES:
            raise ValueError(
                f"date_type must be one of {DATE_TYPES}, not {self.date_type!r}"
            )

    @classmethod
    def of(
        cls,
        start_date: DateLike | None = None,
        end_date: DateLike | None = None,
        status: Statuses | None = None,
        date_type: str | None = None,
    ) -> "ProjectFilter":
        """Build a filter, validating the arguments before any data is read."""
        return cls(
            DateRange.between(start_date, end_date),
            None if status is None else parse_statuses(status),
            "created_at" if date_type is None else date_type,
        )

    @property
    def needs_responses(self) -> bool:
        """Whether the filter depends on the responses' ``updated_at`` timestamps."""
        return self.date_type == "updated_at" and not self.period.is_open

    def apply(
        self,
        projects: DataFrame,
        responses: DataFrame | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Return the matching rows of ``projects``.

        For ``updated_at``, a project matches if any of its ``responses`` was updated in the
        period. ``within`` lists additional join keys, such as the export id.
        """
        if self.statuses is not None:
            projects = projects.filter(has_status(self.statuses))
        if self.period.is_open:
            return projects
        in_period = self.period.contains(col(self.date_type))
        if not self.needs_responses:
            return projects.filter(in_period)
        if responses is None:
            raise ValueError("selecting projects by updated_at needs their responses")
        updated_keys = responses.filter(in_period).select(
            *within, col("project_id").alias("id")
        )
        return skew_join(
            projects, updated_keys.distinct(), [*within, "id"], "left_semi"
        )
