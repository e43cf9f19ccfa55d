from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from tests.support import (
    BETS_SCHEMA,
    DAILY_BOUNDARIES,
    ROWS,
    at,
    bag,
    make_bets_df,
    day,
    get_file_mtimes,
    get_executed_plan,
    store_test_family,
)
from tideline import (
    Boundaries,
    Family,
    KeyedTable,
    append,
    load_raw,
    onboard,
    read_range,
    store_family,
    upsert,
)
from tideline.errors import (
    ConcurrentChange,
    ConstraintViolated,
    InvalidSetup,
    SchemaMismatch,
)
from tideline.functions.boundaries import PARTITION
from tideline.operators.conform import DeclaredColumn, declared_schema
from tideline.operators.loading import declare_unique_key
from tideline.operators.reshaping import merge_boundaries, split_boundaries
from tideline.operators.storing import read_consistently, rekey
from tideline.operators.switching import create_staging, switch_in, truncate_partitions
from tideline.session import run_in_parallel, setting, create_small_df
from tideline.sources.change import changing
from tideline.sources.layout import Table


def test_data_types_round_trip_unchanged(spark, tmp_path):
    schema = "`the key` date, m map<string, int>, s struct<a: array<int>>, b binary, d decimal(19,4), `a.b` int"
    rows = [
        (
            date(2024, 1, 2),
            [("a", None)],
            {"a": [None, 1]},
            b"\x00\xff",
            Decimal("-0.0001"),
            1,
        ),
        (None, None, {"a": None}, b"", None, None),
    ]
    input_df = create_small_df(spark, rows, schema)
    boundaries = Boundaries([at("2024-01-01 12:00:00.000010")])
    store_family(
        str(tmp_path), boundaries, [KeyedTable("odd name", input_df, "the key")]
    )
    reopened = Family(spark, str(tmp_path))
    assert reopened.layout().boundaries == boundaries
    assert sorted(reopened.layout().partitions("odd name")) == [1, 2]
    assert (
        reopened.read("odd name").orderBy(F.desc("`the key`")).collect()
        == input_df.collect()
    )


def test_family_cannot_be_created_twice_or_read_when_missing(spark, warehouse):
    store_test_family(warehouse)
    with pytest.raises(InvalidSetup, match="already"):
        store_test_family(warehouse)
    with pytest.raises(InvalidSetup, match="unknown function"):
        warehouse.family("db", "other").layout()
    assert bag(warehouse.family("DB", "Pf").read("bets")) == bag(ROWS["bets"])


def test_family_path_prevents_path_traversal(warehouse):
    assert warehouse.family_path("..", "a/b") == f"{warehouse.families_path}/%2E./a%2Fb"


@pytest.mark.parametrize(
    "name, value", [("advisoryPartitionSizeInBytes", "100k"), ("enabled", "false")]
)
def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, name, value):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) AS k", "md5(string(id)) AS v"
    )
    with setting(spark, f"spark.sql.adaptive.{name}", value), setting(
        spark, "spark.sql.shuffle.partitions", 16
    ):
        family = store_family(
            str(tmp_path),
            Boundaries(range(1, 50), True),
            [KeyedTable("t", skewed_df, "k")],
        )
    snapshot = family.snapshot()
    assert len(snapshot.placed("t", [1]).inputFiles()) >= 4
    assert snapshot.placed("t").count() == 60_000


def test_read_range_prunes_non_overlapping_partitions(warehouse):
    result_df = read_range(
        store_test_family(warehouse).snapshot(), "bets", day(3, hours=6), day(9)
    )
    assert bag(result_df.select("id", PARTITION)) == bag([(3, 4), (4, 5)])
    assert len(result_df.inputFiles()) == 2


def test_onboarding_derives_boundaries_from_partition_keys(spark, tmp_path):
    def onboard_and_get_boundaries(name, keys, key_type, unit):
        table = KeyedTable(
            "t",
            create_small_df(spark, [(1, key) for key in keys], f"id int, k {key_type}"),
            "k",
        )
        return (
            onboard(str(tmp_path / name), table, unit, ahead=1)
            .layout()
            .boundaries.values
        )

    assert onboard_and_get_boundaries(
        "weeks", [day(6), day(7), None], "timestamp_ntz", "week"
    ) == (day(0), day(7), day(14))
    assert onboard_and_get_boundaries(
        "keys", [20240131, 20240130, 202402, 7], "int", "month"
    ) == (20240101, 20240201, 20240301)
    assert onboard_and_get_boundaries("no keys", [None], "timestamp_ntz", "day") == ()
    for key_type, unit in [("string", "day"), ("date", "fortnight")]:
        with pytest.raises(InvalidSetup):
            onboard_and_get_boundaries("refused", [], key_type, unit)
    assert not (tmp_path / "refused").exists()


def test_rekey_quarantines_invalid_date_keys(spark, tmp_path):
    keys = [202402, 2024020113, 202402291345, 20240230, None]
    family = rekey(
        str(tmp_path),
        KeyedTable("t", create_small_df(spark, zip(keys), "k bigint"), "k"),
        "day",
        8,
    )
    assert bag(family.read("t")) == bag(zip(keys, [20240201, 20240201, 20240229]))
    assert bag(family.read("t_quarantine")) == bag(zip(keys[3:]))
    assert family.layout().members == ["t"]


def test_append_is_idempotent_per_load_id_and_does_not_rewrite_files(spark, warehouse):
    family = store_test_family(warehouse)
    new_rows = [(20, day(9), "new")]
    mtimes_before = get_file_mtimes(family.path)
    for _ in range(2):
        append(
            family,
            "bets",
            make_bets_df(spark, new_rows),
            rejects=spark.range(1),
            load_id="monday",
        )
    assert bag(family.read("bets")) == bag(ROWS["bets"] + new_rows)
    assert family.read("bets_quarantine").count() == 1
    assert mtimes_before.items() <= get_file_mtimes(family.path).items()


def test_load_raw_applies_declared_schema_and_never_reuses_identity_values(
    spark, tmp_path
):
    columns = [
        DeclaredColumn("id", LongType(), required=True, identity=True),
        DeclaredColumn("at", TimestampNTZType(), required=True),
        DeclaredColumn("note", StringType(), max_length=4, default="'none'"),
    ]
    family = Family.create(
        spark,
        str(tmp_path),
        DAILY_BOUNDARIES,
        [Table("bets", declared_schema(columns), "at")],
    )
    append(family, "bets", make_bets_df(spark, [(7, day(9), "old")]))
    load_raw(
        family,
        "bets",
        create_small_df(spark, [(str(day(2)),), ("soon",)], "at string"),
        ["at"],
    )
    assert bag(family.read("bets")) == bag([(7, day(9), "old"), (8, day(2), "none")])

    truncate_partitions(family, DAILY_BOUNDARIES.numbers)
    load_raw(
        family,
        "bets",
        make_bets_df(spark, [(0, day(3), "new"), (0, day(3), "too long")]).drop("id"),
        ["at"],
    )
    assert bag(family.read("bets")) == bag([(9, day(3), "new")])
    assert (
        family.read("bets_quarantine").count()
        == family.read("bets_quarantine_2").count()
        == 1
    )


def test_failed_load_is_rolled_back(spark, tmp_path):
    schema = StructType.fromDDL(BETS_SCHEMA.replace("id bigint", "id bigint NOT NULL"))
    family = Family.create(
        spark, str(tmp_path), DAILY_BOUNDARIES, [Table("bets", schema, "at")]
    )
    bets_df = make_bets_df(spark, [(1, day(1), ""), (None, day(2), "")])
    with pytest.raises(SparkRuntimeException, match="id must not be null"):
        append(family, "bets", bets_df, rejects=spark.range(1), load_id="monday")
    for mismatched_df in (bets_df.drop("note"), bets_df.withColumn("id", F.lit(1))):
        with pytest.raises(SchemaMismatch):
            append(family, "bets", mismatched_df)
    with pytest.raises(SchemaMismatch, match="partitioned"):
        load_raw(family, "bets", bets_df.drop("at"))
    assert family.layout().version == 1
    assert not get_file_mtimes(family.path)


def test_upsert_moves_rows_and_rewrites_only_matched_partitions(spark, warehouse):
    family = store_test_family(warehouse)
    files_before = set(get_file_mtimes(family.path))
    updates_df = make_bets_df(
        spark, [(2, day(5), "first"), (2, day(9), "second"), (30, day(9), "new")]
    )
    for expected_removed in ({2: 2}, {10: 2}):
        assert (
            upsert(family, "bets", updates_df, ["id"], ["note"]).removed
            == expected_removed
        )
        unchanged_rows = [row for row in ROWS["bets"] if row[0] != 2]
        assert bag(family.read("bets")) == bag(
            [*unchanged_rows, (2, day(9), "second"), (30, day(9), "new")]
        )
    assert 2 not in family.layout().partitions("bets")
    assert len(files_before - set(get_file_mtimes(family.path))) == 1


def test_concurrent_appends_each_commit_exactly_once(spark, warehouse):
    family = store_test_family(warehouse)
    new_rows = [(100 + n, day(9), "new") for n in range(6)]
    run_in_parallel(
        spark,
        lambda row: append(
            family, "bets", make_bets_df(spark, [row]), load_id=str(row[0])
        ),
        new_rows + new_rows,
    )
    assert bag(family.read("bets")) == bag(ROWS["bets"] + new_rows)
    assert family.leftovers() == []


def test_load_tolerates_concurrent_merge_but_conflicts_with_split_of_its_range(
    spark, warehouse
):
    family = store_test_family(warehouse)
    with changing(family) as change:
        change.add("bets", make_bets_df(spark, [(20, day(2), "merged")]))
        merge_boundaries(family, [day(1), day(2)])
    assert family.snapshot().placed("bets", [1]).filter("id = 20").count() == 1

    with pytest.raises(ConcurrentChange), changing(family) as change:
        change.add("bets", make_bets_df(spark, [(21, day(20), "cut off")]))
        split_boundaries(family, [day(15)])
    assert family.read("bets").filter("id = 21").count() == 0
    assert family.leftovers() == []


def test_rewrite_cannot_reinsert_concurrently_purged_rows(warehouse):
    family = store_test_family(warehouse)
    with pytest.raises(ConcurrentChange), changing(family) as change:
        change.add("bets", change.base.placed("bets", [2]))
        truncate_partitions(family, [2])
        change.drop("bets", change.base.layout.folders("bets", [2]))
    assert family.read("bets").filter("id = 2").count() == 0


@pytest.mark.parametrize(
    "is_listed",
    [False, True],
    ids=["purged before the listing", "purged after the count"],
)
def test_read_consistently_retries_when_files_are_purged(warehouse, is_listed):
    family = store_test_family(warehouse)
    versions = []

    def count_during_purge(snapshot):
        versions.append(snapshot.layout.version)
        row_count = snapshot.placed("bets").count() if is_listed else None
        truncate_partitions(family, [1, 2])
        return row_count or snapshot.placed("bets").count()

    assert (
        read_consistently(family, count_during_purge) == 5
        and len(set(versions)) == len(versions) == 2
    )
    with pytest.raises(InvalidSetup, match="no table"):
        read_consistently(family, lambda snapshot: snapshot.placed("unknown"))


def test_unpartitioned_table_is_written_with_round_robin_partitioning(
    spark, warehouse, monkeypatch
):
    family = store_test_family(warehouse, {"bets": []})
    plans = []
    monkeypatch.setattr(
        family.data, "write_rows", lambda df, *_: plans.append(get_executed_plan(df))
    )
    with changing(family) as change:
        change.create_table(Table("notes", spark.range(9).schema))
        change.add("notes", spark.range(9))
    assert "RoundRobinPartitioning" in plans[0] and "hashpartitioning" not in plans[0]


def test_unique_key_is_enforced_on_loads_and_partition_switches(spark, warehouse):
    family = store_test_family(warehouse)
    new_row = (20, day(2), "new")
    with pytest.raises(InvalidSetup, match="must include at"):
        declare_unique_key(family, "visits", ["id"])
    with pytest.raises(ConstraintViolated):
        declare_unique_key(family, "bets", ["id", "at"])
    append(
        family,
        create_staging(family, "visits"),
        make_bets_df(spark, [(30, day(5), "staged twice")] * 2),
    )
    declare_unique_key(family, "visits", ["id", "at"])

    state_before = family.layout(), get_file_mtimes(family.path)
    for write_duplicate_key in (
        lambda: append(
            family,
            "visits",
            make_bets_df(spark, [new_row, (8, day(2), "stored already")]),
        ),
        lambda: load_raw(family, "visits", make_bets_df(spark, [new_row, new_row])),
        lambda: switch_in(family, "visits"),
    ):
        with pytest.raises(ConstraintViolated):
            write_duplicate_key()
    assert (family.layout(), get_file_mtimes(family.path)) == state_before

    declare_unique_key(family, "visits", ["id", "at"], ignore_duplicates=True)
    append(
        Family(spark, family.path),
        "visits",
        make_bets_df(spark, [new_row, new_row, (8, day(2), "stored already")]),
    )
    assert bag(family.read("visits")) == bag([*ROWS["visits"], new_row])
