"""Tests for column pruning, predicate pushdown and shuffles in physical plans."""

import re

import pytest

from tests.support import get_executed_plan
from tideline.operators.retention import is_expired
from tideline.queries import arcade
from tideline.queries.index import all_queries
from tideline.session import LOCAL_SPARK_CONF, setting


@pytest.fixture
def folder(spark, data_dir):
    with setting(spark, "spark.sql.maxMetadataStringLength", 1000):
        yield str(data_dir / "sf0.001")


@pytest.fixture
def plan(spark, folder):
    return lambda name: get_executed_plan(all_queries()[name](spark, folder))


@pytest.mark.parametrize(
    "name, shuffles, columns",
    [
        ("apply_retention", 0, {"wager_id", "placed_at", "stake"}),
        ("period_spine", 0, {"session_id", "started_at", "ended_at"}),
        ("expiring_order_partitions", 1, {"o_orderdate"}),
        ("approx_balanced_boundaries", 2, {"placed_at"}),
        ("retention_what_if", 2, {"placed_at", "started_at"}),
    ],
)
def test_prunes_columns_and_limits_shuffles(plan, name, shuffles, columns):
    plan_text = plan(name)
    assert plan_text.count("Exchange") == shuffles
    assert (
        set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (\S+)", plan_text))))
        == columns
    )
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    "name, columns",
    [
        ("assign_partitions", "wager_id:bigint,placed_at:timestamp_ntz"),
        ("assign_integer_partitions", "impression_id:bigint,time_key:bigint"),
    ],
)
def test_partition_assignment_uses_broadcast_hash_join_without_shuffle(
    plan, name, columns
):
    plan_text = plan(name)
    assert re.findall(r"\w*(?:Exchange|Join|Python)\w*", plan_text) == [
        "BroadcastHashJoin",
        "BroadcastExchange",
    ]
    assert f"ReadSchema: struct<{columns}>" in plan_text


def test_partition_stats_scans_key_once_and_shuffles_only_aggregates(plan):
    plan_text = plan("partition_stats")
    assert re.findall(r"\w*(?:Exchange|Join|Python)\w*", plan_text) == [
        "Exchange",
        "BroadcastHashJoin",
        "BroadcastExchange",
    ]
    assert re.findall(r"ReadSchema: (\S*time_key\S*)", plan_text) == [
        "struct<time_key:bigint>"
    ]


def test_expiry_predicate_is_pushed_down(spark, folder):
    predicate = is_expired(
        "placed_at", arcade.play_boundaries(spark, folder), arcade.PLAY_CUTOFF
    )
    plan_text = get_executed_plan(
        arcade.keyed(spark, folder, "wagers").rows.filter(predicate)
    )
    assert (
        "PushedFilters: [Or(IsNull(placed_at),LessThan(placed_at,2024-01-11T00:00))]"
        in plan_text
    )


def test_time_range_bounds_are_pushed_down(plan):
    assert (
        "GreaterThanOrEqual(placed_at,2024-02-28T06:00), LessThan(placed_at,"
        in plan("read_time_range")
    )


@pytest.mark.parametrize(
    "name",
    [
        "keep_first_per_key",
        "duplicate_keys",
        "expired_partitions",
        "reclaimable_storage",
    ],
)
def test_unbounded_groups_use_aggregation_instead_of_windows(plan, name):
    assert "Window" not in plan(name)


def test_only_rows_with_duplicate_keys_are_grouped_by_all_columns(plan):
    plan_text = plan("duplicate_keys")
    assert re.search(r"keys=\[[^]]*remark", plan_text).start() < plan_text.index(
        "LeftSemi"
    )
    assert not re.search(
        r"keys=\[[^]]*remark", plan_text[plan_text.index("LeftSemi") :]
    )
    assert "ReadSchema: struct<wager_id:bigint,placed_at:timestamp_ntz>" in plan_text


@pytest.mark.parametrize("name", ["approx_balanced_boundaries", "approx_arrival_delay"])
def test_approximate_queries_do_not_reduce_scan_parallelism(plan, name):
    assert "Coalesce" not in plan(name)


def test_query_does_not_modify_session_config(spark, folder):
    session = spark.newSession()
    for key in LOCAL_SPARK_CONF:
        session.conf.unset(key)
    conf_before = session.conf.getAll
    all_queries()["register_policies"](session, folder).collect()
    assert session.conf.getAll == conf_before
