"""Storage locations used by the scheduled job: each partition function's tables and archives, and the audit log."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import SparkSession

from tideline.errors import InvalidSetup
from tideline.sources.archive import Archive
from tideline.sources.audit_log import AuditLog
from tideline.sources.family import Family


@dataclass(frozen=True)
class Warehouse:
    """A warehouse whose ``root`` contains ``tables/<db>/<function>``, ``archives/<db>/<function>`` and ``audit``.

    ``archive_roots`` maps each policy's ``archive_path`` to a folder to use instead of ``archives``. If the
    mapping is non-empty, unmapped paths are rejected. A policy's ``archive_path`` is never written to directly,
    because it may refer to another machine.
    """

    spark: SparkSession
    root: str
    archive_roots: Mapping[str, str] = field(default_factory=dict)

    @property
    def log(self) -> AuditLog:
        return AuditLog(self.spark, f"{self.root}/audit")

    @property
    def control_path(self) -> str:
        return f"{self.root}/control"

    @property
    def families_path(self) -> str:
        return f"{self.root}/tables"

    def family_path(self, db_name: str, function_name: str) -> str:
        return f"{self.families_path}/{_to_path_segment(db_name)}/{_to_path_segment(function_name)}"

    def family(self, db_name: str, function_name: str) -> Family:
        return Family(self.spark, self.family_path(db_name, function_name))

    def archive(
        self, db_name: str, function_name: str, archive_path: str | None = None
    ) -> Archive:
        if self.archive_roots and archive_path not in self.archive_roots:
            raise InvalidSetup(
                f"no folder is given for the archive path {archive_path!r} of {function_name}"
            )
        root = self.archive_roots.get(archive_path, f"{self.root}/archives")
        return Archive(
            self.spark,
            f"{root}/{_to_path_segment(db_name)}/{_to_path_segment(function_name)}",
        )


def _to_path_segment(name: str) -> str:
    """Lowercase and percent-encode a name as a single path segment that cannot be hidden or escape the root."""
    return re.sub(
        r"^[._]", lambda match: f"%{ord(match[0]):X}", quote(name.lower(), safe="")
    )
