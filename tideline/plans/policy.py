"""Retention policy for a table family."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Row

from tideline.functions.periods import Unit

# If the latest boundary is further in the future than this, it is treated as a placeholder.
PLACEHOLDER_OFFSET = timedelta(days=1000)

# A new partition's initial size is that of the last completed partition plus this headroom.
HEADROOM_MB = 64

# Maps policy table columns to ``Policy`` fields.
POLICY_COLUMNS = {
    "db_name": "db_name",
    "function_name": "function_name",
    "boundary_unit": "unit",
    "days_to_keep_data": "days_to_keep",
    "num_future_partitions": "partitions_ahead",
    "is_merge": "merge",
    "is_split": "split",
    "is_archive": "archive",
    "create_staging": "create_staging",
    "archive_path": "archive_path",
}


def start_of_day(now: datetime) -> datetime:
    return Unit.DAY.start(now)


def retention_cutoff(now: datetime, days_to_keep: int) -> datetime:
    """Return the cutoff ``days_to_keep`` days before the start of today, regardless of the boundary unit."""
    return start_of_day(now) - timedelta(
        days=min(days_to_keep, (now - datetime.min).days)
    )


@dataclass(frozen=True)
class Policy:
    """A family's retention period and the number of future partitions to create in advance.

    The purge always runs. ``merge`` and ``split`` can be disabled to defer boundary changes to
    off-peak hours. ``via_staging`` switches expired partitions out to a staging table before they are
    archived and deleted; that table is created for the run, or reused if ``create_staging`` is false.
    ``supplement`` writes late-arriving rows to a supplemental archive next to their partition's archive
    instead of failing the run. ``unit`` also accepts a case-insensitive name. ``archive_path`` is the
    key the warehouse uses to look up the archive location.
    """

    db_name: str
    function_name: str
    unit: Unit
    days_to_keep: int
    partitions_ahead: int
    merge: bool = True
    split: bool = True
    archive: bool = False
    supplement: bool = False
    via_staging: bool = False
    create_staging: bool = True
    archive_path: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "unit", Unit.parse(self.unit))

    @classmethod
    def of_row(cls, row: Row) -> "Policy":
        """Build a policy from a row of ``retention_policies``."""
        return cls(**{name: row[column] for column, name in POLICY_COLUMNS.items()})

    def as_row(self) -> Row:
        """Convert the policy to a row of ``retention_policies``. Inverse of ``of_row``."""
        fields = vars(self) | {"unit": self.unit.name}
        return Row(**{column: fields[name] for column, name in POLICY_COLUMNS.items()})

    def cutoff(self, now: datetime) -> datetime:
        """Return the retention cutoff. Partitions that end strictly before it are expired."""
        return retention_cutoff(now, self.days_to_keep)

    def target(self, now: datetime) -> datetime:
        """Return the time up to which future boundaries should exist."""
        return self.unit.start(now, self.partitions_ahead)
