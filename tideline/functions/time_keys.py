"""Encoding and decoding of integer time keys: yyyyMM, yyyyMMdd, yyyyMMddHH and yyyyMMddHHmm."""

from datetime import datetime
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from tideline.errors import InvalidSetup
from tideline.functions.names import quoted
from tideline.functions.periods import integer_div

KEY_WIDTHS = (6, 8, 10, 12)
FULL_WIDTH = 12

# The earliest and latest minute that a key can represent.
EARLIEST_KEY = 1753_01_01_00_00
LATEST_KEY = 9999_12_31_23_59

# Defaults (year through second) for the datetime fields that a shorter key omits.
PERIOD_START_DEFAULTS = (None, 1, 1, 0, 0, 0)


class KeyClass(IntEnum):
    """The type category of a table's partition key column."""

    TIME = 0
    INT = 1
    BIGINT = 2

    @classmethod
    def of(cls, data_type: DataType) -> "KeyClass":
        match data_type:
            case TimestampNTZType() | DateType():
                return cls.TIME
            case IntegerType():
                return cls.INT
            case LongType():
                return cls.BIGINT
        raise InvalidSetup(
            f"a key must be timestamp_ntz, date, int or bigint, not {data_type.simpleString()}"
        )


# The key types that a catalog may declare for a partition function.
DECLARED_KEY_CLASSES = {
    "datetime": KeyClass.TIME,
    "datetime2": KeyClass.TIME,
    "smalldatetime": KeyClass.TIME,
    "date": KeyClass.TIME,
    "int": KeyClass.INT,
    "bigint": KeyClass.BIGINT,
}


def _key_divisor(width: int) -> int:
    return 10 ** (FULL_WIDTH - width)


def key_to_time(key: int | None) -> datetime | None:
    """Decode ``key`` to the start of its period, or return None if it is not a valid time key."""
    digits = str(key)
    if (
        key is None
        or len(digits) not in KEY_WIDTHS
        or key < EARLIEST_KEY // _key_divisor(len(digits))
    ):
        return None
    fields = [
        int(digits[:4]),
        *(int(digits[i : i + 2]) for i in range(4, len(digits), 2)),
    ]
    try:
        return datetime(*fields, *PERIOD_START_DEFAULTS[len(fields) :])
    except ValueError:
        return None


def time_to_key(timestamp: datetime, width: int) -> int:
    return int(f"{timestamp:%Y%m%d%H%M}") // _key_divisor(width)


def key_width(key: Column) -> Column:
    """Return the length of a key as a decimal string, including any minus sign."""
    return F.length(key.cast("string"))


def decode_key(column: str) -> Column:
    """Column equivalent of ``key_to_time``."""
    key, branches = quoted(column), []
    for width in KEY_WIDTHS:
        year, *rest = (
            f"{key} div {10**power}" if power else key
            for power in range(width - 4, -1, -2)
        )
        fields = [f"int({year})", *(f"int({digits} % 100)" for digits in rest)]
        fields += PERIOD_START_DEFAULTS[len(fields) :]
        branches.append(
            f"WHEN {key} >= {EARLIEST_KEY // _key_divisor(width)} AND {key} <= {LATEST_KEY // _key_divisor(width)} "
            f"THEN try_make_timestamp_ntz({', '.join(map(str, fields))})"
        )
    return F.expr(f"CASE {' '.join(branches)} END")


def encode_key(timestamp: Column, width: Column | int) -> Column:
    """Encode ``timestamp`` as a key truncated to ``width`` digits; null for an unsupported width."""
    timestamp = timestamp.cast("timestamp_ntz")
    width = F.lit(width)
    full_key = F.year(timestamp).cast("long")
    for extract_field in (F.month, F.day, F.hour, F.minute):
        full_key = full_key * 100 + extract_field(timestamp)
    divisor_entries = ", ".join(
        f"{num_digits}, {_key_divisor(num_digits)}" for num_digits in KEY_WIDTHS
    )
    return integer_div(
        full_key, F.try_element_at(F.expr(f"map({divisor_entries})"), width)
    )
