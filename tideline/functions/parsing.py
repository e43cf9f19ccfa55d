"""Strict string parsing. A plain cast would round 1.23456 to fit and accept '2024' as a timestamp."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
)

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def text_pattern(data_type: DataType) -> str:
    """Return a regex for strings that represent a ``data_type`` value exactly."""
    match data_type:
        case TimestampNTZType():
            return rf"{DATE_PATTERN}[ T]{TIME_PATTERN}(\.[0-9]{{1,6}})?"
        case DateType():
            return DATE_PATTERN
        case DecimalType(precision=precision, scale=scale):
            integer_part = (
                f"[0-9]{{1,{precision - scale}}}" if precision > scale else "0"
            )
            return f"-?{integer_part}" + (rf"(\.[0-9]{{1,{scale}}})?" if scale else "")
        case IntegralType():
            return "[+-]?[0-9]+"
    return "(?s).+"


def parse_text(text: Column, data_type: DataType, pattern: str | None = None) -> Column:
    """Cast ``text`` to ``data_type``; null unless it fully matches the pattern and the cast succeeds."""
    is_match = text.rlike(rf"\A(?:{pattern or text_pattern(data_type)})\z")
    return F.when(is_match, text.try_cast(data_type))
