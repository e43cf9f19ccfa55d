"""Maintain per-partition counters from a stream, so that planning does not need to scan the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tideline.operators.census import partition_stats
from tideline.session import setting
from tideline.sources.change import Change, changing, unshuffled
from tideline.sources.family import Family
from tideline.sources.layout import Table
from tideline.sources.tables import KeyedTable
from tideline.streaming.batches import StreamSettings, start_exactly_once_query

# The state has one row per table partition and each task pre-aggregates its input, so a few state store
# partitions are enough regardless of stream volume.
STATE_PARTITIONS = 2


def count_stream(
    stream: DataFrame,
    settings: StreamSettings,
    *,
    family: Family,
    counters: str,
    key: str,
    measures: Sequence[Column] = (),
) -> StreamingQuery:
    """Maintain cumulative ``partition_stats`` for the stream in the side table ``counters``.

    No watermark is used, so every row is counted regardless of its event time.
    """
    with changing(family) as setup_change:
        table = KeyedTable(counters, stream, key)
        stats_df = partition_stats(
            table, setup_change.base.boundaries, *measures, with_empty=False
        )
        setup_change.ensure_table(Table(counters, stats_df.schema.toNullable()))

    def overwrite_counters(change: Change, batch_df: DataFrame) -> None:
        change.drop(counters, change.base.layout.folders(counters))
        change.add(counters, batch_df, unshuffled)

    with setting(family.spark, "spark.sql.shuffle.partitions", STATE_PARTITIONS):
        return start_exactly_once_query(
            stats_df, family, settings, overwrite_counters, output_mode="complete"
        )
