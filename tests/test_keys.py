import random
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    at,
    bag,
    make_catalog,
    column,
    day,
    get_executed_plan,
    make_input_table,
)
from tideline import Boundaries, KeyedTable, Unit
from tideline.errors import InvalidSetup
from tideline.functions.time_keys import (
    decode_key,
    encode_key,
    time_to_key,
    key_to_time,
)
from tideline.operators import keys
from tideline.session import create_small_df

TICK = timedelta(microseconds=1)

DECODE_CASES = [
    (202402, at("2024-02-01"), "ok"),
    (20240229, at("2024-02-29"), "ok"),
    (2024031002, at("2024-03-10 02:00"), "ok"),
    (202402291345, at("2024-02-29 13:45"), "ok"),
    (175301, at("1753-01-01"), "ok"),
    (999912312359, at("9999-12-31 23:59"), "ok"),
    *[(key, None, "empty") for key in (None, 0, -1, 2024, 2024022, -202402)],
    *[
        (key, None, "invalid")
        for key in (
            20240230,
            2024022924,
            202402291,
            175212,
            -20240,
            2**63 - 1,
            -(2**63),
        )
    ],
]


def test_decoding_flags_empty_and_invalid_keys(spark):
    df = create_small_df(spark, [row[:1] for row in DECODE_CASES], "k bigint")
    assert bag(keys.decode_keys(df, "k")) == bag(DECODE_CASES)
    assert [key_to_time(key) for key, *_ in DECODE_CASES] == [
        timestamp for _, timestamp, _ in DECODE_CASES
    ]


def test_strict_decoding_fails_on_invalid_keys_only(spark):
    df = create_small_df(spark, [(None,), (2024,), (202402,), (20240230,)], "k int")
    assert (
        keys.decode_keys(
            df.filter("k IS DISTINCT FROM 20240230"), "k", strict=True
        ).count()
        == 3
    )
    with pytest.raises(SparkRuntimeException, match="invalid time key 20240230"):
        keys.decode_keys(df, "k", strict=True).count()


def test_decode_expression_matches_python_implementation(spark):
    rng = random.Random(2)
    field_ranges = [(1700, 2100), (0, 13), (0, 32), (0, 25), (0, 61), (0, 9)]
    digit_strings = [
        "".join(f"{rng.randint(*bounds):02}" for bounds in field_ranges)
        for _ in range(200)
    ]
    candidates = [
        int(digits[:width]) for digits in digit_strings for width in range(4, 15)
    ]
    df = create_small_df(spark, [(key,) for key in candidates], "k bigint")
    assert bag(df.select("k", decode_key("k"))) == bag(
        (key, key_to_time(key)) for key in candidates
    )


@given(
    st.datetimes(datetime(1753, 1, 1)),
    st.sampled_from([(6, Unit.MONTH), (8, Unit.DAY), (10, Unit.HOUR)]),
)
def test_encode_decode_round_trip_returns_period_start(timestamp, granularity):
    width, unit = granularity
    assert key_to_time(time_to_key(timestamp, width)) == unit.start(timestamp)


def test_encoding_truncates_to_key_width(spark):
    df = create_small_df(spark, [(at("2024-02-29 13:45:59.9"),)], "t timestamp_ntz")
    encoded_df = df.select(
        *(encode_key(F.col("t"), width) for width in (6, 8, 10, 12, 7))
    )
    assert tuple(encoded_df.first()) == (
        202402,
        20240229,
        2024022913,
        202402291345,
        None,
    )


@pytest.mark.parametrize("kind", ["string", "double", "timestamp", "decimal(8,0)"])
def test_rejects_unsupported_key_types(spark, kind):
    with pytest.raises(InvalidSetup):
        keys.profile_keys(
            [KeyedTable("t", create_small_df(spark, [], f"k {kind}"), "k")]
        )


def test_key_type_must_match_boundary_type(spark):
    with pytest.raises(InvalidSetup, match="does not fit"):
        Boundaries([day(1)]).place(create_small_df(spark, [], "k int"), "k")
    with pytest.raises(InvalidSetup, match="not a zone-less"):
        Boundaries([20240101])


def random_timestamps(count):
    rng = random.Random(count)
    return [day(1) + rng.randrange(10**14) * TICK for _ in range(count)]


PARTITION_FUNCTIONS = {
    "none": Boundaries(),
    "one": Boundaries([day(1)]),
    "days with gaps": Boundaries(
        [*map(day, range(1, 90)), day(7, hours=12), day(95), at("2100-01-01")]
    ),
    "months": Boundaries(Unit.MONTH.series(at("1968-05-01"), at("1975-01-01"))),
    "quarters, then years": Boundaries(
        Unit.QUARTER.series(at("2001-02-01"), at("2004-01-01"))
        + Unit.YEAR.series(at("2005-01-01"), at("2012-01-01"))
    ),
    "month ends": Boundaries(Unit.MONTH.series(at("2020-01-31"), at("2026-01-01"))),
    "hours over a clock change": Boundaries(
        Unit.HOUR.series(at("2024-03-09"), at("2024-03-11"))
    ),
    "hours around 1970": Boundaries(
        Unit.HOUR.series(at("1969-12-31"), at("1970-01-02"))
    ),
    "days off the second": Boundaries(
        Unit.DAY.series(at("2024-01-01 00:00:00.003"), at("2024-04-01"))
    ),
    "scattered": Boundaries(random_timestamps(256)),
    "integer hours": Boundaries(
        [time_to_key(day(30, hours), 10) for hours in range(80)], is_integer=True
    ),
    "any integers": Boundaries([n**3 for n in range(-40, 40)], is_integer=True),
}


def make_probe_keys(boundaries):
    """Return keys on, just before and between all boundaries, plus null and the type's min and max values."""
    step, extremes = (
        (1, [-(2**63), 2**63 - 1])
        if boundaries.is_integer
        else (TICK, [datetime.min, datetime.max])
    )
    values = boundaries.values
    midpoints = [lo + (hi - lo) // 2 for lo, hi in zip(values, values[1:])]
    return [None, *extremes, *values, *(value - step for value in values), *midpoints]


def brute_force_partition(boundaries, key):
    lower_bounds = (
        [] if key is None else [value for value in boundaries.values if value <= key]
    )
    upper_bounds = boundaries.values[len(lower_bounds) :]
    return (
        key,
        len(lower_bounds) + 1,
        max(lower_bounds, default=None),
        min(upper_bounds, default=None),
    )


def collect_tuples(df):
    return bag(row.values() for row in df.toArrow().to_pylist())


@pytest.mark.parametrize(
    "boundaries", PARTITION_FUNCTIONS.values(), ids=PARTITION_FUNCTIONS
)
def test_every_key_is_routed_to_correct_partition(spark, boundaries):
    rows = [(key,) for key in make_probe_keys(boundaries)]
    df = create_small_df(
        spark, rows, f"k {boundaries.data_type.simpleString()}"
    ).repartition(2)
    expected = [brute_force_partition(boundaries, key) for (key,) in rows]
    assert collect_tuples(keys.assign_partitions(df, "k", boundaries)) == bag(expected)

    selected_partitions = {
        number for number in boundaries.numbers if number % 5 < 2
    } | {boundaries.numbers[-1]}
    membership_df = df.select(
        "k", boundaries.holds("k", selected_partitions).alias("is_held")
    )
    assert collect_tuples(membership_df) == bag(
        (key, number in selected_partitions) for key, number, *_ in expected
    )


@pytest.mark.parametrize("name", ["integer hours", "any integers"])
def test_routing_uses_codegen_without_join_or_shuffle(spark, name):
    plan = get_executed_plan(
        keys.assign_partitions(spark.range(9), "id", PARTITION_FUNCTIONS[name])
    )
    assert (
        plan.startswith("*(1) Project")
        and "Exchange" not in plan
        and "lambda" not in plan
    )


def test_date_key_is_treated_as_midnight(spark):
    df = create_small_df(spark, [(date(2024, 1, 1),), (date(2024, 1, 2),)], "k date")
    routed_df = keys.assign_partitions(df, "k", Boundaries([day(1, hours=12), day(2)]))
    assert column(routed_df, "partition_number") == [1, 3]


def test_partition_function_supports_over_a_million_boundaries(spark):
    slots_df = spark.range(1_000_002).selectExpr(
        "1L AS function_id", "NULL AS boundary_time", "2 * id AS boundary_int"
    )
    boundaries = make_catalog(spark, partition_slots=slots_df).boundaries_of(
        1, "bigint"
    )
    routed_df = boundaries.place(
        create_small_df(spark, [(-1,), (7,), (2_000_001,), (2_000_002,)], "k bigint"),
        "k",
    )
    assert bag(routed_df) == bag(
        [(-1, 1), (7, 5), (2_000_001, 1_000_002), (2_000_002, 1_000_003)]
    )


def test_boundary_table_uses_sort_based_routing(spark):
    boundaries = PARTITION_FUNCTIONS["days with gaps"]
    slot_rows = [
        {"boundary_time": value} for value in (*boundaries.values, day(1), None)
    ]
    function_row = {
        "function_id": 1,
        "db_name": "DB",
        "function_name": "PF",
        "key_type": "DateTime",
    }
    catalog = make_catalog(
        spark,
        partition_functions=make_input_table(
            spark, "partition_functions", [function_row]
        ),
        partition_slots=make_input_table(
            spark, "partition_slots", slot_rows, function_id=1
        ),
    )
    assert catalog.boundaries("db", "pf") == boundaries
    with pytest.raises(InvalidSetup, match="unknown function"):
        catalog.boundaries("db", "other")

    rows = [(key,) for key in make_probe_keys(boundaries) * 2]
    df = create_small_df(spark, rows, "k timestamp_ntz")
    routed_df = keys.assign_partitions(df, "k", catalog.boundary_table("db", "pf"))
    assert "Join" in get_executed_plan(routed_df)
    assert collect_tuples(routed_df) == bag(
        brute_force_partition(boundaries, key) for (key,) in rows
    )


def test_routing_audit_flags_keys_with_wrong_width(spark):
    boundaries_df = create_small_df(
        spark, zip([2024010100, 2024010200, 2024010300]), "boundary bigint"
    )
    rows = [
        (2024010205, 3, 3, False, False),
        (20240102, 1, 3, True, True),
        (202401020500, 4, 3, True, False),
        (7, 1, None, False, False),
        (None, 1, None, False, False),
    ]
    df = create_small_df(spark, [row[:1] for row in rows], "k bigint")
    assert bag(
        keys.audit_integer_routing(df, "k", boundaries_df, cutoff=day(2))
    ) == bag(rows)
