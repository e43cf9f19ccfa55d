"""Streaming ingestion with a sliding partition window driven by event time."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.functions.names import late_table_name
from tideline.jobs.maintenance import is_maintenance_due, maintain
from tideline.operators.retention import is_expired, key_to_timestamp
from tideline.plans.policy import Policy
from tideline.sources.archive import Archive
from tideline.sources.audit_log import AuditLog
from tideline.sources.change import Change, changing
from tideline.sources.family import Family
from tideline.sources.layout import Layout, Table
from tideline.streaming.batches import StreamSettings, start_exactly_once_query


class EventClock(NamedTuple):
    """Event-time progress of a table's stream. ``now`` is None until a key has been seen."""

    newest_key: datetime | None = None
    newest_arrival: datetime | None = None
    now: datetime | None = None

    @classmethod
    def load(cls, layout: Layout, table: str) -> "EventClock":
        return cls(
            *(
                value and datetime.fromisoformat(value)
                for value in layout.marks.get(f"clock/{table}", [])
            )
        )

    def save(self, change: Change, table: str) -> None:
        change.mark(f"clock/{table}", [ts and str(ts) for ts in self])

    def advanced(
        self, key: datetime | None, arrival: datetime | None, wall_clock: datetime
    ) -> "EventClock":
        """Return a clock advanced to the latest key, capped by the latest arrival time and the wall clock.

        The clock never moves backwards. Without the cap, a single far-future row would purge the table.
        """
        key = _max_timestamp(self.newest_key, key)
        arrival = _max_timestamp(self.newest_arrival, arrival)
        capped_time = min(key, arrival, wall_clock) if key and arrival else None
        return EventClock(key, arrival, _max_timestamp(self.now, capped_time))


def _max_timestamp(*timestamps: datetime | None) -> datetime | None:
    return max(filter(None, timestamps), default=None)


def maintain_stream(
    stream: DataFrame,
    settings: StreamSettings,
    *,
    family: Family,
    table: str,
    policy: Policy,
    arrival: str,
    wall_clock: Callable[[], datetime],
    log: AuditLog,
    archive: Archive | None = None,
) -> StreamingQuery:
    """Start a query that advances the event clock and partition window before writing each micro-batch.

    Rows for partitions that have expired by then are routed to the table's late-rows table. If no maintenance
    is due, no run is started and nothing is logged. The window always advances from its previous boundaries,
    so a clock that jumps past all of them leaves a gap that smaller batches would have filled.
    """
    table_def = family.layout().table(table)

    def advance_window(batch_df: DataFrame) -> None:
        with changing(family) as change:
            latest = batch_df.agg(
                F.max(key_to_timestamp(table_def.key, change.base.boundaries)),
                F.max(arrival),
            ).first()
            clock = EventClock.load(change.base.layout, table).advanced(
                *latest, wall_clock()
            )
            clock.save(change, table)
        if clock.now is not None and is_maintenance_due(
            change.result.layout, policy, clock.now
        ):
            maintain(family, policy, clock.now, log=log, archive=archive, dry_run=False)

    def write_batch(change: Change, batch_df: DataFrame) -> None:
        clock = EventClock.load(change.base.layout, table)
        cutoff = policy.cutoff(clock.now) if clock.now else datetime.min
        is_late = is_expired(table_def.key, change.base.boundaries, cutoff)
        change.ensure_table(Table(late_table_name(table), table_def.schema))
        change.add_diverting(table, batch_df, is_late, late_table_name(table))

    return start_exactly_once_query(
        stream, family, settings, write_batch, prepare=advance_window
    )
