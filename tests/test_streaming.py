import random
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tests.support import (
    BETS_SCHEMA,
    DAILY_BOUNDARIES,
    NOW,
    POLICY,
    ROWS,
    bag,
    make_bets_df,
    column,
    day,
    store_test_family,
    make_input_table,
)
from tideline import Boundaries, Family
from tideline.operators.conform import DeclaredColumn, declared_schema
from tideline.plans.slide import Slide
from tideline.session import create_small_df
from tideline.sources.change import Change
from tideline.sources.layout import Table
from tideline.streaming.alerts import RunMonitor
from tideline.streaming.batches import StreamSettings, start_exactly_once_query
from tideline.streaming.counters import count_stream
from tideline.streaming.ingest import divert_late_rows, ingest_unique
from tideline.streaming.replay import replay
from tideline.streaming.sliding_window import EventClock, maintain_stream

MESSAGE_SCHEMA = "id bigint, at string, note string, arrived timestamp_ntz"
COLUMNS = [
    DeclaredColumn("id", LongType(), required=True),
    DeclaredColumn("at", TimestampNTZType()),
    DeclaredColumn("note", StringType()),
    DeclaredColumn("arrived", TimestampNTZType()),
]


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Deliver a micro-batch twice: crash the job right after it commits, then restart it so Spark replays the batch."""
    input_dir, batch_ids = tmp_path / "inbox", count()
    settings = StreamSettings(str(tmp_path / "progress"))
    original_commit = Change.commit

    def commit_then_crash(change):
        original_commit(change)
        if any(marker.startswith("stream/") for marker in change._marks):
            raise OSError("killed")

    def deliver_batch(job, batch_df):
        batch_df.coalesce(1).write.parquet(str(input_dir / str(next(batch_ids))))
        stream_df = spark.readStream.schema(batch_df.schema).parquet(f"{input_dir}/*")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(Change, "commit", commit_then_crash)
            job(stream_df, settings).awaitTermination()
        job(stream_df, settings).awaitTermination()

    return deliver_batch


def test_window_advances_with_event_time_capped_by_arrival_time(
    spark, warehouse, deliver
):
    family = store_test_family(warehouse, {"bets": []})
    expected_boundaries = Slide(family.layout().boundaries, POLICY, NOW).outcome
    job = partial(
        maintain_stream,
        family=family,
        table="bets",
        policy=POLICY,
        arrival="arrived",
        wall_clock=lambda: NOW,
        log=warehouse.log,
    )
    batches = [
        ([(1, None, "no clock yet", day(1))], None),
        (
            [(2, day(2), "purged later", day(2)), (3, day(900), "far future", day(3))],
            day(3),
        ),
        (
            [
                (4, day(2), "late", day(11)),
                (5, None, "late", day(11)),
                (6, day(4), "kept", day(11)),
            ],
            NOW,
        ),
    ]
    for rows, expected_event_time in batches:
        deliver(job, create_small_df(spark, rows, declared_schema(COLUMNS)))
        assert EventClock.load(family.layout(), "bets").now == expected_event_time

    assert family.layout().boundaries == expected_boundaries
    assert sorted(column(family.read("bets"), "id")) == [3, 6]
    assert sorted(column(family.read("bets_late"), "id")) == [4, 5]
    assert (
        sum(
            column(
                warehouse.log.read().filter("step_name = 'TRUNCATE PARTITION'"),
                "row_total",
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "batches, opened",
    [([[9, 16]], [18, 19, 20]), ([[9], [9], [12], [15], [16]], range(13, 21))],
)
def test_slide_resumes_from_previous_slide_and_runs_only_when_due(
    spark, warehouse, tmp_path, batches, opened
):
    family = store_test_family(warehouse, {"bets": []})
    policy = replace(POLICY, days_to_keep=99)
    for batch_id, days in enumerate(batches):
        make_bets_df(spark, [(0, day(n), "") for n in days]).coalesce(1).write.parquet(
            f"{tmp_path}/inbox/{batch_id}"
        )
    stream_df = (
        spark.readStream.schema(BETS_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/inbox/*")
    )
    options = {
        "family": family,
        "table": "bets",
        "policy": policy,
        "arrival": "at",
        "log": warehouse.log,
    }
    settings = StreamSettings(f"{tmp_path}/progress")
    maintain_stream(
        stream_df, settings, wall_clock=lambda: day(99), **options
    ).awaitTermination()
    assert family.layout().boundaries == DAILY_BOUNDARIES.changed(add=map(day, opened))
    assert warehouse.log.read().filter("step_name = 'Start'").count() == len(
        {max(days) for days in batches}
    )


def test_ingest_deduplicates_keys_across_timestamp_formats_and_batches(
    spark, warehouse, deliver
):
    family = store_test_family(warehouse, {"bets": [(9, day(5), "stored")]})
    job = partial(
        ingest_unique,
        family=family,
        table="bets",
        columns=COLUMNS,
        keys=["id", "at"],
        order=["arrived"],
    )
    first_batch = [
        (1, "2024-01-02 00:00:00", "second", day(3)),
        (1, "2024-01-02T00:00:00", "first", day(2)),
    ]
    second_batch = [
        (1, " 2024-01-02 00:00:00.0", "third", day(1)),
        (9, "2024-01-05 00:00:00", "again", day(1)),
    ]
    for rows in (first_batch, second_batch):
        deliver(
            job,
            create_small_df(
                spark,
                [*rows, (2, "soon", "", day(1)), (3, None, "", day(1))],
                MESSAGE_SCHEMA,
            ),
        )
    assert bag(family.read("bets")) == bag(
        [(9, day(5), "stored"), (1, day(2), "first"), (3, None, "")]
    )
    assert column(family.read("bets_quarantine"), "at") == ["soon", "soon"]


def test_message_is_late_only_if_its_whole_partition_expired_before_arrival(
    spark, tmp_path, deliver
):
    table = Table("bets", declared_schema(COLUMNS), "at")
    family = Family.create(
        spark, str(tmp_path / "family"), Boundaries([day(2), day(5)]), [table]
    )
    job = partial(
        divert_late_rows,
        family=family,
        table="bets",
        columns=COLUMNS,
        arrival="arrived",
        days_to_keep=5,
    )
    timestamps = [
        (day(1), day(10, hours=23)),
        (day(2), day(10, hours=23)),
        (day(2), day(11)),
        (day(5), day(99)),
    ]
    deliver(
        job,
        create_small_df(
            spark,
            [
                (n, str(event_time), "", arrival_time)
                for n, (event_time, arrival_time) in enumerate(timestamps)
            ],
            MESSAGE_SCHEMA,
        ),
    )
    late_df = family.read("bets_late").select(
        "id", "partition_number", "cutoff", "age_days"
    )
    assert bag(late_df) == bag([(0, 1, day(5), 9), (2, 2, day(6), 9)])
    assert sorted(column(family.read("bets"), "id")) == [1, 3]


def test_batches_from_new_checkpoint_are_not_skipped_as_duplicates(
    spark, warehouse, tmp_path
):
    family = store_test_family(warehouse, {"bets": []})

    def start_query(stream_df, settings):
        return start_exactly_once_query(
            stream_df,
            family,
            settings,
            lambda change, batch_df: change.add("bets", batch_df),
        )

    for rows in ROWS.values():
        replay(
            make_bets_df(spark, rows), "at", str(tmp_path), start_query, deliveries=2
        )
    assert bag(family.read("bets")) == bag(ROWS["bets"] + ROWS["visits"])


def test_stream_compacts_small_files_periodically(spark, warehouse, tmp_path):
    family = store_test_family(warehouse, {"bets": []}, Boundaries())

    def start_query(stream_df, settings):
        return start_exactly_once_query(
            stream_df,
            family,
            replace(settings, compact_every=3),
            lambda change, batch_df: change.add("bets", batch_df),
        )

    replay(
        make_bets_df(spark, [(n, day(n), "") for n in range(40)]),
        "at",
        str(tmp_path),
        start_query,
        deliveries=4,
    )
    assert sorted(column(family.read("bets"), "id")) == list(range(40))
    assert len(family.layout().folders("bets")) == 2


def test_counters_are_updated_after_each_batch(spark, warehouse, deliver):
    family = store_test_family(warehouse, {"bets": []})
    job = partial(count_stream, family=family, counters="counters", key="at")
    for keys, expected in [
        ([day(1), None], [(1, 1), (2, 1)]),
        ([day(1, 5), day(99)], [(1, 1), (2, 2), (13, 1)]),
    ]:
        deliver(job, create_small_df(spark, zip(keys), "at timestamp_ntz"))
        assert bag(
            family.read("counters").select("partition_number", "row_count")
        ) == bag(expected)
    assert len(family.data.names()) == 1


@pytest.mark.parametrize("in_order", [True, False])
def test_alerts_are_independent_of_log_arrival_order(
    spark, tmp_path, deliver, in_order
):
    rng = random.Random(5)
    log_rows = [
        {
            "log_id": n,
            "insert_time": day(1) + timedelta(minutes=15 * rng.randrange(80)),
            "function_name": rng.choice(["a", "b", None]),
            "step_name": rng.choice(["Start", "Start", "End", "MERGE", None]),
            "error_xml": rng.choice([None, None, None, "<Event/>"]),
        }
        for n in range(240)
    ]
    if in_order:
        log_rows.sort(key=lambda row: row["insert_time"])
    for offset in range(0, len(log_rows), 80):
        monitor = RunMonitor(
            spark, str(tmp_path / "watch"), deadline=timedelta(hours=1)
        )
        deliver(
            monitor.start,
            make_input_table(spark, "maintenance_log", log_rows[offset : offset + 80]),
        )
        assert monitor.alerts().count()
    monitor.finish()

    def is_successful_step(row, step_name):
        return row["step_name"] == step_name and row["error_xml"] is None

    expected = []
    for start_row in (row for row in log_rows if is_successful_step(row, "Start")):
        function_name, start_time = start_row["function_name"], start_row["insert_time"]
        deadline = start_time + timedelta(hours=1)
        window_rows = [
            row
            for row in log_rows
            if row["function_name"] == function_name
            and start_time <= row["insert_time"] <= deadline
        ]
        if not any(is_successful_step(row, "End") for row in window_rows):
            error_count = sum(bool(row["error_xml"]) for row in window_rows)
            last_log_time = max(row["insert_time"] for row in window_rows)
            expected.append(
                (
                    start_row["log_id"],
                    None,
                    function_name,
                    start_time,
                    error_count,
                    last_log_time,
                )
            )
    assert bag(monitor.alerts()) == bag(expected)
