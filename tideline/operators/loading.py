"""Load rows into a stored table: plain append, schema-conforming load, insert of new keys only, or upsert.

A load may carry a ``load_id``, which is committed together with the rows. This makes the load idempotent:
repeating it with the same id, however much later, is a no-op.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.errors import SchemaMismatch
from tideline.functions.boundaries import PARTITION
from tideline.functions.names import quarantine_table_name, quoted
from tideline.operators.conform import DeclaredColumn, conform, declared_columns
from tideline.operators.groups import skew_safe_join
from tideline.operators.sifting import split_by_bloom_filter
from tideline.operators.unique_keys import keep_first_stable, keep_last, require_unique
from tideline.sources.change import Change, changing, retried
from tideline.sources.family import Family
from tideline.sources.layout import Table
from tideline.sources.load_ids import record_load
from tideline.sources.scratch import materialize
from tideline.sources.tally import Tally


class LoadResult(NamedTuple):
    """The folders a load created, and the number of rows it wrote to the table and to its quarantine table."""

    folders: Sequence[str] = ()
    rows: int = 0
    rejected: int = 0


@retried
def declare_unique_key(
    family: Family,
    table: str,
    keys: Sequence[str],
    ignore_duplicates: bool = False,
    first_by: Sequence[str] = (),
) -> None:
    """Reject any future load, switch or restore that would duplicate a key. Existing rows must already be unique.

    With ``ignore_duplicates``, appends, raw loads and switches instead insert the first row of each new key, ordered
    by the ``first_by`` columns (nulls lowest) and then by input order. The key also applies to the staging table.
    """
    with changing(family) as change:
        for name in change.base.layout.with_staging(table):
            dedup_options = {
                "ignore_duplicates": ignore_duplicates,
                "first_by": tuple(first_by),
            }
            change.alter_table(name, unique_key=tuple(keys), **dedup_options)
        require_unique(change.base.placed(table), keys)


def _load(
    change: Change,
    name: str,
    rows: DataFrame,
    rejects: DataFrame | None,
    metrics: Tally,
) -> LoadResult:
    table = change.table(name)
    quarantined = prepare_quarantine(change, name, rejects)
    reject_metrics = Tally()
    if table.ignore_duplicates:
        rows = deduplicate_new_rows(
            change, name, rows, table.unique_key, table.first_by
        )
    written = change.add_all(
        {name: rows} | quarantined,
        {name: metrics} | dict.fromkeys(quarantined, reject_metrics),
    )
    return LoadResult(
        written[name], metrics["rows"], reject_metrics["rows"] if quarantined else 0
    )


def prepare_quarantine(
    change: Change, table: str, rejects: DataFrame | None
) -> dict[str, DataFrame]:
    """Create the quarantine table if needed and return ``rejects`` keyed by its name, for use with ``add_all``.

    Rejected rows are stored unchanged, so each additional schema gets its own numbered quarantine table.
    """
    if rejects is None:
        return {}
    base_name = quarantine_table_name(table)
    tables = change.base.layout.tables
    candidates = chain([base_name], (f"{base_name}_{suffix}" for suffix in count(2)))
    name = next(
        name
        for name in candidates
        if name not in tables or tables[name].has_structure(rejects.schema)
    )
    change.ensure_table(Table(name, rejects.schema.toNullable()))
    return {name: rejects}


@retried
def append(
    family: Family,
    table: str,
    rows: DataFrame,
    rejects: DataFrame | None = None,
    load_id: str | None = None,
) -> LoadResult:
    """Append rows without rewriting existing data, and quarantine ``rejects``."""
    with changing(family) as change:
        return (
            _load(change, table, rows, rejects, Tally())
            if record_load(change, table, load_id)
            else LoadResult()
        )


@retried
def load_raw(
    family: Family,
    table: str,
    raw: DataFrame,
    order: Sequence[str] = (),
    load_id: str | None = None,
) -> LoadResult:
    """Conform raw rows to the table's declared schema, append the valid rows and quarantine the rest.

    Identity values are assigned in ``order``. The last value is persisted, so ids are never reused after a purge.
    """
    with changing(family) as change:
        if not record_load(change, table, load_id):
            return LoadResult()
        base = change.base
        counter_key = f"identity/{table}"
        columns = _columns_to_load(base.layout.table(table), raw)
        identity_col = next(
            (column.name for column in columns if column.identity), None
        )
        last_id = base.layout.marks.get(counter_key)
        if identity_col and last_id is None:
            (last_id,) = base.placed(table).agg(F.max(identity_col)).first()
        valid_df, rejects = conform(raw, columns, order, first_id=(last_id or 0) + 1)
        metrics = (
            Tally(last_id=F.max(quoted(identity_col))) if identity_col else Tally()
        )
        result = _load(change, table, valid_df, rejects, metrics)
        if identity_col:
            change.mark(counter_key, metrics["last_id"] if result.rows else last_id)
        return result


def _columns_to_load(table: Table, raw: DataFrame) -> list[DeclaredColumn]:
    """Return the declared columns. Raise if the input lacks the partition key, as the next run would purge its rows."""
    columns = declared_columns(table.schema)
    for column in columns:
        is_populated = (
            (column.source or column.name) in raw.columns
            or column.default
            or column.computed
        )
        if column.name == table.key and not is_populated:
            raise SchemaMismatch(
                f"the input lacks {table.key}, by which {table.name} is partitioned"
            )
    return columns


def deduplicate_new_rows(
    change: Change,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the first row, by ``order`` and then input order, for each key that is not yet in the table.

    If the unique key includes the partition key, only the key columns of the partitions that ``rows``
    fall into are read. Existing keys are shuffled only if a Bloom filter shows they may occur in ``rows``.
    """
    base, affected_partitions = change.base, None
    partition_key = base.layout.table(table).key
    if partition_key in keys and base.layout.folders(table):
        partitions_df = (
            base.boundaries.place(rows, partition_key).select(PARTITION).distinct()
        )
        affected_partitions = [number for (number,) in partitions_df.collect()]
    change.rely_on(table, affected_partitions)
    existing_keys = split_by_bloom_filter(
        base.placed(table, affected_partitions).select(*keys), rows, keys
    ).suspects
    return skew_safe_join(
        keep_first_stable(rows, keys, order), existing_keys, keys, "left_anti"
    )


class UpsertResult(NamedTuple):
    """The number of rows removed from each partition, and the rows that were inserted."""

    removed: dict[int, int]
    added: DataFrame


def upsert(
    family: Family,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rejects: DataFrame | None = None,
    load_id: str | None = None,
) -> UpsertResult:
    """Upsert the latest row per key, by ``order``, replacing all existing rows with that key.

    The key columns are scanned to find the folders with matching rows; only those folders are rewritten.
    """
    columns = family.layout().table(table).schema.names
    latest_df = materialize(
        keep_last(rows, keys, order).select(*columns), "latest_rows"
    )
    upsert_keys = latest_df.select(*keys)

    @retried
    def merge() -> UpsertResult:
        with changing(family) as change:
            if not record_load(change, table, load_id):
                return UpsertResult({}, latest_df.filter(F.lit(False)))
            change.rely_on(table)
            base = change.base
            folders = change.base.layout.folders(table)
            matched_df = skew_safe_join(
                base.scan(table, folders), upsert_keys, keys, "left_semi"
            )
            match_counts = base.per_folder(matched_df, folders, F.count("*"))
            unchanged_df = skew_safe_join(
                base.scan(table, list(match_counts)), upsert_keys, keys, "left_anti"
            ).select(*columns)
            change.add_all(
                {
                    table: unchanged_df.union(latest_df),
                    **prepare_quarantine(change, table, rejects),
                }
            )
            change.drop(table, match_counts)
        removed_counts = Counter()
        for folder, (row_count,) in match_counts.items():
            removed_counts[base.layout.partition_of(folder)] += row_count
        return UpsertResult(dict(removed_counts), latest_df)

    return merge()
