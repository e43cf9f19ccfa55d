"""Snapshot tables that are not registered in the catalog, and their proposed sliding windows."""

from datetime import datetime

from pyspark.sql import SparkSession

from tideline.functions.boundaries import Boundaries
from tideline.functions.periods import Unit
from tideline.plans.policy import Policy
from tideline.plans.slide import Slide
from tideline.sources.tables import KeyedTable, read_table

PARTITIONING_KEYS = {"orders": "o_orderdate", "lineitem": "l_shipdate", "events": "ts"}

ORDERS_NOW = datetime(2001, 8, 15, 12)
EVENTS_NOW = datetime(2024, 1, 30, 12, 30)


def _build_order_slide(unit: Unit, last_boundary: datetime, ahead: int) -> Slide:
    policy = Policy(
        "shop", "pf_orders", unit, days_to_keep=1700, partitions_ahead=ahead
    )
    return Slide(
        Boundaries(unit.series(datetime(1995, 1, 1), last_boundary)), policy, ORDERS_NOW
    )


def _build_event_slide(
    unit: Unit, first_boundary: datetime, last_boundary: datetime, days: int, ahead: int
) -> Slide:
    policy = Policy(
        "shop", "pf_events", unit, days_to_keep=days, partitions_ahead=ahead
    )
    return Slide(
        Boundaries(unit.series(first_boundary, last_boundary)), policy, EVENTS_NOW
    )


MONTHLY_ORDER_SLIDE = _build_order_slide(Unit.MONTH, datetime(2001, 9, 1), ahead=3)

ALTERNATIVE_SLIDES = {
    "orders": [
        _build_order_slide(Unit.YEAR, datetime(2002, 1, 1), ahead=2),
        _build_order_slide(Unit.QUARTER, datetime(2001, 10, 1), ahead=3),
    ],
    "events": [
        _build_event_slide(
            Unit.WEEK, datetime(2023, 12, 31), datetime(2024, 2, 4), days=14, ahead=3
        ),
        _build_event_slide(
            Unit.DAY, datetime(2024, 1, 1), datetime(2024, 2, 1), days=14, ahead=5
        ),
        _build_event_slide(
            Unit.HOUR, datetime(2024, 1, 28), datetime(2024, 1, 30, 14), days=1, ahead=6
        ),
    ],
}


def keyed(spark: SparkSession, sf_dir: str, name: str) -> KeyedTable:
    return KeyedTable(name, read_table(spark, sf_dir, name), PARTITIONING_KEYS[name])
