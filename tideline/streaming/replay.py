"""Replay a stored table through a streaming job, e.g. for a backfill."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tideline.functions.boundaries import PARTITION, Boundaries
from tideline.operators.estimates import balanced_boundaries
from tideline.sources.folders import open_folder
from tideline.sources.tables import KeyedTable
from tideline.streaming.batches import StreamSettings


def compute_batch_boundaries(
    df: DataFrame, arrival: str, deliveries: int
) -> Boundaries:
    """Return the arrival times that split ``df`` into ``deliveries`` batches of roughly equal size."""
    boundaries_df = balanced_boundaries(KeyedTable("arrivals", df, arrival), deliveries)
    return Boundaries(row.boundary for row in boundaries_df.collect())


def replay(
    df: DataFrame,
    arrival: str,
    path: str,
    start_query: Callable[[DataFrame, StreamSettings], StreamingQuery],
    deliveries: int | Boundaries = 3,
) -> None:
    """Replay all rows of ``df`` through a file stream in micro-batches ordered by ``arrival``.

    ``deliveries`` is either the number of batches or the arrival-time boundaries between them. The query
    stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    boundaries = (
        deliveries
        if isinstance(deliveries, Boundaries)
        else compute_batch_boundaries(df, arrival, deliveries)
    )
    folder = open_folder(spark, path)
    staging_dir, input_dir, checkpoint_dir = map(
        folder.claim, ("waiting-", "inbox-", "progress-")
    )
    folder.write_rows(boundaries.place(df, arrival), staging_dir, [PARTITION])

    stream = spark.readStream.schema(df.schema).parquet(folder.uri_of(f"{input_dir}/*"))
    staged_dirs = folder.claim_children(staging_dir, f"{PARTITION}=")
    for partition_number in boundaries.numbers:
        if (
            batch_dir := f"{staging_dir}/{PARTITION}={partition_number}"
        ) in staged_dirs:
            folder.publish(batch_dir, f"{input_dir}/{partition_number}")
        start_query(
            stream, StreamSettings(folder.uri_of(checkpoint_dir))
        ).awaitTermination()
