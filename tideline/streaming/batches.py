"""Apply each micro-batch to a stored table family exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tideline.operators.rewriting import compact_partitions
from tideline.sources.change import Change, changing, retried
from tideline.sources.family import Family

# Spark local property that holds the query ID of the current batch. The ID is stable across restarts.
QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location, trigger options and compaction interval for a streaming query.

    By default the query processes the available data and stops; pass ``{"processingTime": "1 minute"}`` to keep
    it running. Each batch adds small files, which are compacted every ``compact_every`` batches.
    """

    checkpoint: str
    trigger: Mapping[str, Any] = field(default_factory=lambda: {"availableNow": True})
    compact_every: int = 50


def start_exactly_once_query(
    stream: DataFrame,
    family: Family,
    settings: StreamSettings,
    apply_batch: Callable[[Change, DataFrame], None],
    prepare: Callable[[DataFrame], None] | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``apply_batch`` within a transaction on the family.

    Spark replays any batch that it has not recorded as complete. The batch ID is committed atomically with
    the batch's writes, so replays are detected and skipped. ``prepare`` runs before the transaction and must
    be idempotent.
    """

    @retried
    def commit_batch(batch_df: DataFrame, marker_key: str, batch_id: int) -> None:
        with changing(family) as change:
            if change.base.layout.marks.get(marker_key, -1) < batch_id:
                change.mark(marker_key, batch_id)
                apply_batch(change, batch_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker_key = (
            f"stream/{family.spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)}"
        )
        if family.layout().marks.get(marker_key, -1) >= batch_id:
            # Evaluate the replayed batch anyway: a stateful query commits its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        if prepare is not None:
            prepare(batch_df)
        commit_batch(batch_df, marker_key, batch_id)
        if (batch_id + 1) % settings.compact_every == 0:
            _compact(family)

    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", settings.checkpoint)
        .trigger(**settings.trigger)
        .start()
    )


def _compact(family: Family) -> None:
    layout = family.layout()
    for table in layout.tables:
        compact_partitions(family, table, layout.reloaded(table))
