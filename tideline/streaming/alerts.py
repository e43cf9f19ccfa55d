"""Monitor the audit log for runs that miss their deadline."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tideline.audit.deadlines import extract_run_signals, find_unfinished_runs
from tideline.functions.boundaries import PARTITION, Boundaries
from tideline.functions.periods import Unit, time_literal
from tideline.sources.change import Change, changing, retried, unshuffled
from tideline.sources.family import Family
from tideline.sources.layout import Table
from tideline.streaming.batches import StreamSettings, start_exactly_once_query

HEARTBEATS_TABLE = "signs_of_life"
HEARTBEATS_SCHEMA = """
    log_id bigint, db_name string, function_name string, insert_time timestamp_ntz,
    is_start boolean, ends int, errors int"""

ALERTS_TABLE = "alerts"
ALERTS_SCHEMA = """
    log_id bigint, db_name string, function_name string, started_at timestamp_ntz,
    error_count bigint, last_seen timestamp_ntz"""

# Marker key for the watermark. Every run that started before the watermark has been evaluated.
WATERMARK_MARKER = "alerts/horizon"


class RunMonitor:
    """Maintains an alerts table at ``path`` with one row per run that did not end within ``deadline`` of its start.

    A run is evaluated once the log's event time passes its deadline. Late rows are never dropped; they cause
    the affected runs to be re-evaluated. Heartbeats are stored in ``family``, partitioned by day, and can be
    put under a retention policy like any other table family.
    """

    def __init__(self, spark: SparkSession, path: str, deadline: timedelta):
        self.deadline = deadline
        self.family = Family(spark, path)
        if not self.family.exists():
            heartbeats_table = Table(
                HEARTBEATS_TABLE, StructType.fromDDL(HEARTBEATS_SCHEMA), "insert_time"
            )
            alerts_table = Table(ALERTS_TABLE, StructType.fromDDL(ALERTS_SCHEMA))
            Family.create(spark, path, Boundaries(), [heartbeats_table, alerts_table])

    def alerts(self) -> DataFrame:
        return self.family.read(ALERTS_TABLE)

    def start(self, log: DataFrame, settings: StreamSettings) -> StreamingQuery:
        return start_exactly_once_query(
            extract_run_signals(log), self.family, settings, self._take
        )

    @retried
    def finish(self) -> None:
        """Evaluate all pending runs. Call this once the log has ended."""
        with changing(self.family) as change:
            self._decide(change, [], _get_watermark(change), datetime.max)

    def _take(self, change: Change, batch_df: DataFrame) -> None:
        min_time, max_time = batch_df.agg(
            F.min("insert_time"), F.max("insert_time")
        ).first()
        if min_time is None:
            return
        watermark = _get_watermark(change)
        boundaries = change.base.boundaries
        since = min(watermark, min_time - self.deadline)
        until = max(watermark, max_time - self.deadline)
        self._decide(
            change, change.add(HEARTBEATS_TABLE, batch_df, unshuffled), since, until
        )
        if boundaries.upper(boundaries.number_of(max_time)) is None:
            # No row is later than max_time, so a boundary at the next midnight does not split any folder.
            change.rely_on(HEARTBEATS_TABLE)
            change.set_boundaries(
                boundaries.changed(add=[Unit.DAY.start(max_time, ahead=1)])
            )

    def _decide(
        self, change: Change, new_folders: list[str], since: datetime, until: datetime
    ) -> None:
        """Write alerts for runs that started in ``[since, until)``, replacing any existing alerts for those runs."""
        base = change.base
        started_at = F.col("started_at")
        partitions = range(
            base.boundaries.number_of(since), base.boundaries.numbers.stop
        )
        heartbeats_df = base.scan(
            HEARTBEATS_TABLE,
            base.layout.folders(HEARTBEATS_TABLE, partitions) + new_folders,
        )
        recent_df = heartbeats_df.filter(F.col("insert_time") >= time_literal(since))
        alerts_df = find_unfinished_runs(recent_df, self.deadline).filter(
            started_at < time_literal(until)
        )
        if since < _get_watermark(change):
            retained_df = (
                base.placed(ALERTS_TABLE)
                .drop(PARTITION)
                .filter(started_at < time_literal(since))
            )
            alerts_df = alerts_df.unionByName(retained_df)
            change.drop(ALERTS_TABLE, base.layout.folders(ALERTS_TABLE))
        change.add(ALERTS_TABLE, alerts_df)
        change.mark(WATERMARK_MARKER, str(until))


def _get_watermark(change: Change) -> datetime:
    return datetime.fromisoformat(
        change.base.layout.marks.get(WATERMARK_MARKER, str(datetime.min))
    )
