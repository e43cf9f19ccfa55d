"""Naming conventions for staging and side tables, storage groups and archives."""

import re
from collections.abc import Collection
from datetime import datetime
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``X_Empty`` is the staging table of ``X``; storage groups are named ``FG_<table>_<label>``.
STAGING_SUFFIX = "_Empty"
FILE_GROUP_PREFIX = "FG_"


def quoted(column: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"


def staging_name(table: str) -> str:
    return table + STAGING_SUFFIX


def is_staging_name(table: str) -> bool:
    return table.lower().endswith(STAGING_SUFFIX.lower())


def quarantine_table_name(table: str) -> str:
    """Return the name of the side table for invalid rows rejected from ``table``."""
    return f"{table}_quarantine"


def late_table_name(table: str) -> str:
    """Return the name of the side table for rows that arrive after their partition has expired."""
    return f"{table}_late"


def storage_names(table: Column, label: Column) -> list[Column]:
    """Return the ``group_name`` and ``file_stem`` columns for one period of a table."""
    stem = F.replace(F.concat(table, F.lit("_"), label), F.lit(" "), F.lit(""))
    return [
        F.concat(F.lit(FILE_GROUP_PREFIX), stem).alias("group_name"),
        stem.alias("file_stem"),
    ]


def sanitize_folder_name(name: str) -> str:
    return re.sub(r"\W", "_", name)


def archive_name(table: str, boundary: datetime | int) -> str:
    """Build an archive name from the table and upper bound: ``bets_20240105_000000000``, ``ads_202401``."""
    if isinstance(boundary, datetime):
        suffix = (
            f"{boundary.year:04}{boundary:%m%d_%H%M%S}{boundary.microsecond // 1000:03}"
        )
        return f"{sanitize_folder_name(table)}_{suffix}"
    return f"{sanitize_folder_name(table)}_{boundary}"


def supplement_name(archive: str, existing_names: Collection[str]) -> str:
    """Return the first unused name for an archive's late-arriving rows: ``<archive>_late1``, ..."""
    return next(
        name
        for number in count(1)
        if (name := f"{archive}_late{number}") not in existing_names
    )


def supplemented(name: str) -> str:
    """Return the base archive name, stripping any supplement suffix."""
    return re.sub(r"_late\d+$", "", name)


def is_archive_of(name: str, table: str, is_integer_key: bool) -> bool:
    suffix_pattern = r"-?\d+" if is_integer_key else r"\d{8}_\d{9}"
    return (
        re.fullmatch(
            f"{sanitize_folder_name(table)}_{suffix_pattern}", supplemented(name)
        )
        is not None
    )
