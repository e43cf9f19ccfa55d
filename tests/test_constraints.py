from decimal import Decimal

import pytest
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tests.support import at, bag, day
from tideline.errors import ConstraintViolated, SchemaMismatch
from tideline.operators.conform import DeclaredColumn, conform, explode_reject_reasons
from tideline.operators.unique_keys import (
    duplicate_keys,
    keep_first,
    keep_last,
    require_unique,
)
from tideline.session import create_small_df

# The malformed values are synthetic.
PARSE_CASES = {
    "time": (
        TimestampNTZType(),
        {
            " 2024-03-10T02:30:00.5 ": at("2024-03-10 02:30:00.5"),
            "2024-02-29 00:00:00": at("2024-02-29"),
        },
        [
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01",
            "2024-01-01 00:00:00.1234567",
            "now",
        ]
        + [
            "2024-01-01 00:00:00\n",
            "2024-01-01 00:00:00Z",
            "0000-01-01 00:00:00",
            "2024-1-1 0:0:0",
        ],
    ),
    "amount": (
        DecimalType(19, 4),
        {
            "-0": Decimal(0),
            " 1.5 ": Decimal("1.5"),
            "9" * 15 + ".9999": Decimal("9" * 15 + ".9999"),
        },
        ["1.23456", "9" * 16, "1e3", "+1", "1.", ".5", "1,5", "\t1", "٣"],
    ),
    "integer": (IntegerType(), {"-7": -7}, ["2147483648", "1.0"]),
}


@pytest.mark.parametrize("data_type, good, bad", PARSE_CASES.values(), ids=PARSE_CASES)
def test_conform_parses_strings_strictly(spark, data_type, good, bad):
    raw_df = create_small_df(
        spark, [(text,) for text in (*good, *bad, None, "  ")], "text string"
    )
    columns = [
        DeclaredColumn("text", StringType()),
        DeclaredColumn("v", data_type, "text", required=True),
    ]
    valid_df, rejected_df = conform(raw_df, columns)
    assert bag(valid_df) == bag(good.items())
    expected_reasons = {
        **dict.fromkeys(bad, "bad_value"),
        None: "missing",
        "  ": "missing",
    }
    assert bag(
        explode_reject_reasons(rejected_df, "text").select("raw_value", "reason")
    ) == bag(expected_reasons.items())


def test_conform_populates_default_computed_and_identity_columns(spark):
    columns = [
        DeclaredColumn("no", LongType(), identity=True),
        DeclaredColumn("doubled", LongType(), computed="n * 2"),
        DeclaredColumn("n", IntegerType(), required=True),
        DeclaredColumn("code", StringType(), max_length=2),
        DeclaredColumn("channel", StringType(), required=True, default="'online'"),
    ]
    raw_rows = [(3, 1.0, "🎲🎲"), (1, 5.0, None), (2, 1.5, "ab "), (0, None, "")]
    valid_df, rejected_df = conform(
        create_small_df(spark, raw_rows, "id int, n double, code string"),
        columns,
        ["id"],
        100,
    )
    assert bag(valid_df) == bag(
        [(100, 10, 5, None, "online"), (101, 2, 1, "🎲🎲", "online")]
    )
    assert bag(rejected_df.drop("reasons")) == bag(raw_rows[2:])
    assert bag(explode_reject_reasons(rejected_df, "id")) == bag(
        [
            (2, "n", "bad_value", "1.5"),
            (2, "code", "too_long", "ab "),
            (0, "n", "missing", None),
        ]
    )


def test_conform_rejects_missing_required_column_without_default(spark):
    with pytest.raises(SchemaMismatch):
        conform(spark.range(1), [DeclaredColumn("n", IntegerType(), required=True)])


DUPLICATE_ROWS = [
    (1, None, 2, "b"),
    (1, None, 2, "b"),
    (1, None, 2, None),
    (1, day(1), 9, "x"),
    (2, None, 1, "y"),
]


@pytest.fixture
def copies(spark):
    return create_small_df(
        spark, DUPLICATE_ROWS, "id int, t timestamp_ntz, loaded int, note string"
    )


def test_duplicate_detection_treats_null_keys_as_equal(copies):
    assert bag(duplicate_keys(copies, ["id", "t"], "loaded")) == bag(
        [(1, None, 3, 2, 2, 2)]
    )
    with pytest.raises(ConstraintViolated):
        require_unique(copies, ["id", "t"])


def test_deduplication_keeps_one_whole_row_per_key(copies):
    deduplicated_df = keep_first(copies, ["id", "t"], ["loaded", "note"])
    assert bag(deduplicated_df) == bag(
        [(*DUPLICATE_ROWS[2], 2), (*DUPLICATE_ROWS[3], 0), (*DUPLICATE_ROWS[4], 0)]
    )
    require_unique(deduplicated_df, ["id", "t"])
    assert bag(keep_last(copies, ["id"], ["loaded"])) == bag(
        [(*DUPLICATE_ROWS[3], 3), (*DUPLICATE_ROWS[4], 0)]
    )
