"""Stream raw messages into a stored table, quarantining those that fail schema validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.functions.names import late_table_name
from tideline.operators.conform import DeclaredColumn, conform, conformed_once
from tideline.operators.keys import assign_partitions
from tideline.operators.loading import deduplicate_new_rows, prepare_quarantine
from tideline.operators.retention import key_to_timestamp
from tideline.sources.change import Change, changing
from tideline.sources.family import Family
from tideline.sources.layout import Table
from tideline.streaming.batches import StreamSettings, start_exactly_once_query


def ingest_unique(
    stream: DataFrame,
    settings: StreamSettings,
    *,
    family: Family,
    table: str,
    columns: Sequence[DeclaredColumn],
    keys: Sequence[str],
    order: Sequence[str],
) -> StreamingQuery:
    """Ingest the first message for each unique key and drop duplicates, however late they arrive.

    Rows are deduplicated against the target table, so there is no streaming state to grow or expire.
    """

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        with conformed_once(batch_df, columns) as (valid_df, rejected_df):
            new_df = deduplicate_new_rows(change, table, valid_df, keys, order)
            change.add_all(
                {table: new_df, **prepare_quarantine(change, table, rejected_df)}
            )

    return start_exactly_once_query(stream, family, settings, write_batch)


def divert_late_rows(
    stream: DataFrame,
    settings: StreamSettings,
    *,
    family: Family,
    table: str,
    columns: Sequence[DeclaredColumn],
    arrival: str,
    days_to_keep: int,
) -> StreamingQuery:
    """Ingest messages, routing those whose partition had expired by their ``arrival`` date to the late-rows table.

    Otherwise the next purge would silently drop them. The late-rows table records each row's intended
    partition, the retention ``cutoff`` on its arrival date and its ``age_days``.
    """
    key = family.layout().table(table).key

    def add_retention_columns(change: Change, df: DataFrame) -> DataFrame:
        boundaries = change.base.boundaries
        return assign_partitions(df, key, boundaries).withColumns(
            {
                "cutoff": F.date_sub(arrival, days_to_keep).cast("timestamp_ntz"),
                "age_days": F.datediff(arrival, key_to_timestamp(key, boundaries)),
            }
        )

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        with conformed_once(batch_df, columns) as (valid_df, rejected_df):
            df = add_retention_columns(change, valid_df)
            is_late = F.coalesce(
                key_to_timestamp("hi", change.base.boundaries) < F.col("cutoff"),
                F.lit(False),
            )
            dfs_by_table = {
                table: df.filter(~is_late),
                late_table_name(table): df.filter(is_late),
            }
            change.add_all(
                dfs_by_table | prepare_quarantine(change, table, rejected_df)
            )

    with changing(family) as setup_change:
        schema = add_retention_columns(
            setup_change, conform(stream, columns).rows
        ).schema
        setup_change.ensure_table(Table(late_table_name(table), schema.toNullable()))
    return start_exactly_once_query(stream, family, settings, write_batch)
