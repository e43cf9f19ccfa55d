"""Exceptions raised by the library.

``number`` is a stable error code that identifies the error type in the audit log's XML events.
"""


class TidelineError(Exception):
    number = 70000


class InvalidSetup(TidelineError, ValueError):
    """A policy, function, key or unit is invalid. Nothing has been changed."""

    number = 70001


class TooManyBoundaries(InvalidSetup):
    """A table's keys require more partitions than the caller allows, e.g. due to a single outlier."""


class SchemaMismatch(TidelineError):
    """The schema of input rows, a staging table or an archive does not match the target table."""

    number = 70002


class ConstraintViolated(TidelineError):
    """A unique key has duplicates, or rows fall outside their partition's range."""

    number = 70003


class PartitionNotEmpty(TidelineError):
    """The target partition of a switch or restore already contains rows."""

    number = 70004


class VerificationFailed(TidelineError):
    """A copy does not match its source rows when read back."""

    number = 70005


class ExportFailed(TidelineError):
    """A partition could not be archived. ``archived`` lists the older partitions that succeeded."""

    number = 70006

    def __init__(
        self,
        table: str,
        partition: int,
        boundary: object,
        cause: Exception,
        archived: list[int],
    ):
        super().__init__(
            f"export of {table} failed at partition {partition}, boundary {boundary}: {cause}"
        )
        self.table = table
        self.partition = partition
        self.archived = archived


class ArchiveConflict(TidelineError):
    """Partitions contain rows missing from their existing archives, so they were not purged."""

    number = 70007

    def __init__(self, conflicts: list[tuple[str, int]]):
        details = ", ".join(
            f"{table} partition {number}" for table, number in conflicts
        )
        super().__init__(f"existing archives lack rows of {details}")
        self.conflicts = conflicts


class ConcurrentChange(TidelineError):
    """Another job modified state that this job depends on. Nothing was committed; retry."""

    number = 70008


class PoliciesFailed(TidelineError):
    """Reported at the end of a scheduled run, listing the functions whose maintenance failed."""

    number = 70009

    def __init__(self, functions: list[str]):
        super().__init__(f"maintenance failed for {', '.join(functions)}")
        self.functions = functions


class RunStopped(Exception):
    """A run stopped gracefully on request. Rerunning it completes the remaining work."""
