"""Partition function boundaries and the expressions that assign rows to partitions.

k boundaries define partitions 1 to k + 1, each with an inclusive lower bound and an exclusive upper
bound. Null keys belong to partition 1. Routing is a projection, so it needs no join or shuffle.
Boundaries are embedded in the query plan at 8 bytes each, so 100 years of hourly ones take 7 MB.
"""

from bisect import bisect_right
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.types import DataType, LongType, StructType, TimestampNTZType

from tideline.errors import InvalidSetup
from tideline.functions.names import quoted
from tideline.functions.periods import UNIX_EPOCH, Unit
from tideline.functions.time_keys import KeyClass, key_to_time

Boundary = datetime | int

# Name of the partition number column added by ``Boundaries.place``.
PARTITION = "_partition"

# With more segments than this, the generated method grows too large for the JVM to compile.
MAX_INLINE_SEGMENTS = 32


@dataclass(frozen=True, init=False)
class Boundaries:
    """Distinct boundaries in ascending order: naive datetimes, or integer keys compared numerically."""

    values: tuple[Boundary, ...]
    is_integer: bool

    def __init__(self, values: Iterable[Boundary] = (), is_integer: bool = False):
        distinct_values = set(values)
        for value in distinct_values:
            is_naive_datetime = isinstance(value, datetime) and value.tzinfo is None
            if not (isinstance(value, int) if is_integer else is_naive_datetime):
                expected = "an integer" if is_integer else "a zone-less datetime"
                raise InvalidSetup(f"boundary {value!r} is not {expected}")
        object.__setattr__(self, "values", tuple(sorted(distinct_values)))
        object.__setattr__(self, "is_integer", is_integer)

    @property
    def data_type(self) -> DataType:
        return LongType() if self.is_integer else TimestampNTZType()

    @property
    def numbers(self) -> range:
        return range(1, len(self.values) + 2)

    @property
    def times(self) -> dict[int, datetime]:
        """Upper bounds as datetimes by partition number, omitting missing or undecodable bounds."""
        decoded = {
            partition: self.time_of(value)
            for partition, value in enumerate(self.values, 1)
        }
        return {
            partition: timestamp
            for partition, timestamp in decoded.items()
            if timestamp is not None
        }

    def time_of(self, value: Boundary) -> datetime | None:
        return key_to_time(value) if self.is_integer else value

    def number_of(self, key: Boundary | None) -> int:
        return 1 if key is None else bisect_right(self.values, key) + 1

    def lower(self, partition: int) -> Boundary | None:
        return self.values[partition - 2] if partition > 1 else None

    def upper(self, partition: int) -> Boundary | None:
        return self.values[partition - 1] if partition <= len(self.values) else None

    def expired(self, cutoff: datetime) -> list[int]:
        """Return the partitions that end strictly before ``cutoff``. The last partition never expires."""
        return [partition for partition, end in self.times.items() if end < cutoff]

    def closed(self, as_of: datetime) -> list[int]:
        """Return the partitions that end at or before ``as_of``."""
        return [partition for partition, end in self.times.items() if end <= as_of]

    def changed(
        self, add: Iterable[Boundary] = (), drop: Iterable[Boundary] = ()
    ) -> "Boundaries":
        return Boundaries(set(self.values).difference(drop).union(add), self.is_integer)

    def cut_by(self, other: "Boundaries") -> set[int]:
        """Return the partitions that a boundary of ``other`` would split."""
        return {
            self.number_of(value) for value in set(other.values).difference(self.values)
        }

    def check_key(self, schema: StructType, key: str) -> None:
        """Raise ``InvalidSetup`` if the key column is missing or not comparable with these boundaries."""
        if key not in schema.names:
            raise InvalidSetup(f"there is no key column {key!r}")
        if (KeyClass.of(schema[key].dataType) is not KeyClass.TIME) != self.is_integer:
            kind = "integer" if self.is_integer else "time"
            raise InvalidSetup(f"key column {key!r} does not fit {kind} boundaries")

    def place(self, df: DataFrame, key: str) -> DataFrame:
        """Add each row's partition number to ``df`` as the ``PARTITION`` column."""
        self.check_key(df.schema, key)
        return df.withColumn(PARTITION, self.route(key))

    def route(self, key: str) -> Column:
        """Return an expression for the partition number of each value in column ``key``.

        Boundaries usually form a few evenly spaced segments, so a few comparisons find the segment
        and one division finds the partition. Irregular boundaries fall back to binary search. Both
        paths support code generation.
        """
        key = self._key_sql(key)
        segments = self._stretches(key)
        if len(segments) <= MAX_INLINE_SEGMENTS:
            return F.expr(f"coalesce({_decide(key, segments)}, 1)")
        # The search returns p for an exact match at index p, or -p - 1 for insertion point p.
        index = InternalFunction.array_binary_search(
            F.expr(self._array_sql()), F.expr(key)
        )
        return F.coalesce(F.shiftright(F.abs(2 * index + 2), 1) + 1, F.lit(1))

    def lo(self, partition: Column) -> Column:
        """Return the lower bound of the given partition, or null for the first partition."""
        return F.get(F.expr(self._array_sql()), partition - 2)

    def hi(self, partition: Column) -> Column:
        """Return the upper bound of the given partition, or null for the last partition."""
        return F.get(F.expr(self._array_sql()), partition - 1)

    def count_of(self, counts: Mapping[int, int], partition: Column) -> Column:
        """Look up the given partition in ``counts``, defaulting to 0."""
        counts_csv = ",".join(str(counts.get(number, 0)) for number in self.numbers)
        return F.get(
            F.expr(f"CAST(split('{counts_csv}', ',') AS array<bigint>)"), partition - 1
        )

    def holds(self, key: str, partitions: Iterable[int]) -> Column:
        """Return a predicate that ``key`` is in one of ``partitions``. It is never null and supports pushdown."""
        key, predicates = self._key_sql(key), []
        for _, group in groupby(
            enumerate(sorted(partitions)), lambda pair: pair[1] - pair[0]
        ):
            consecutive = [partition for _, partition in group]
            lo = self.lower(consecutive[0])
            hi = self.upper(consecutive[-1])
            upper_predicate = "true" if hi is None else f"{key} < {literal_sql(hi)}"
            if lo is None:
                predicates.append(f"({key} IS NULL OR {upper_predicate})")
            else:
                predicates.append(
                    f"({key} IS NOT NULL AND {key} >= {literal_sql(lo)} AND {upper_predicate})"
                )
        return F.expr(" OR ".join(predicates) or "false")

    def _key_sql(self, key: str) -> str:
        return f"CAST({quoted(key)} AS {self.data_type.simpleString()})"

    def _array_sql(self) -> str:
        strings_sql = (
            f"split('{','.join(map(str, self.values))}', ',')"
            if self.values
            else "array()"
        )
        return f"CAST({strings_sql} AS array<{self.data_type.simpleString()}>)"

    def _stretches(self, key: str) -> list[tuple[Boundary | None, str]]:
        """Return the start and the partition number SQL for each segment of equal-width partitions."""
        segments, partition = [(None, "1")], 2
        for width, group in groupby(
            pairwise(self.values), lambda bounds: _partition_width(*bounds)
        ):
            start = self.lower(partition)
            count = len(list(group))
            offset = f" + int({_offset_sql(key, start, width)})" if count > 1 else ""
            segments.append((start, f"{partition}{offset}"))
            partition += count
        return segments + [(last, str(partition)) for last in self.values[-1:]]


def literal_sql(value: Boundary) -> str:
    return f"TIMESTAMP_NTZ '{value}'" if isinstance(value, datetime) else f"({value}L)"


def _partition_width(lo: Boundary, hi: Boundary) -> tuple[str, int]:
    """Return a partition's width as ``(unit, size)``, using the unit that is cheapest to compute."""
    if isinstance(lo, int):
        return "numbers", hi - lo
    if Unit.MONTH.start(lo) == lo and Unit.MONTH.start(hi) == hi:
        return "months", Unit.MONTH.ordinal(hi) - Unit.MONTH.ordinal(lo)
    if lo >= UNIX_EPOCH and lo.microsecond == hi.microsecond == 0:
        return "seconds", (hi - lo) // timedelta(seconds=1)
    return "microseconds", (hi - lo) // timedelta(microseconds=1)


def _offset_sql(key: str, start: Boundary, width: tuple[str, int]) -> str:
    """Build SQL for the number of whole partition widths between ``start`` and ``key``."""
    match width:
        case "months", size:
            return f"(year({key}) * 12 + month({key}) - {start.year * 12 + start.month}) div {size}"
        case "seconds", size:
            # On timestamp_ntz, unix_timestamp returns the whole seconds with no calendar conversion.
            return f"(unix_timestamp({key}) - {(start - UNIX_EPOCH) // timedelta(seconds=1)}) div {size}"
        case "microseconds", size:
            return f"({key} - {literal_sql(start)}) div INTERVAL {size} MICROSECONDS"
        case _, size:
            return f"({key} - {literal_sql(start)}) div {size}"


def _decide(key: str, segments: list[tuple[Boundary | None, str]]) -> str:
    """Build a balanced tree of SQL comparisons. Null keys fall through to the first segment."""
    if len(segments) == 1:
        return segments[0][1]
    mid = len(segments) // 2
    left_sql = _decide(key, segments[:mid])
    right_sql = _decide(key, segments[mid:])
    return f"IF({key} >= {literal_sql(segments[mid][0])}, {right_sql}, {left_sql})"
