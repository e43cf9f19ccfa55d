"""Joins, totals and ordered scans for groups of any size.

A plain window or join sends each group to one task. One function, table or key may hold a large
share of all rows, so these helpers never do.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tideline.functions.names import quoted
from tideline.sources.scratch import materialize

# ``monotonically_increasing_id`` keeps a row's place within its task in this many low bits.
ROW_BITS = 33


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All frames as one, by column name. A column that a frame lacks is null in its rows."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_with_label(
    frames: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """``union_all`` with a first column that says which frame each row came from."""
    return union_all(
        rows.select(F.lit(name).alias(label), "*") for name, rows in frames.items()
    )


def skew_safe_join(
    rows: DataFrame, entries: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be hot, to ``entries``, which has few rows per key.

    Nulls match each other. Adaptive execution splits a hot key only when both sides come straight
    from a shuffle, and a side that was just grouped by the key does not; the null-safe comparison
    also brings that shuffle back.
    """
    renamed = {name: f"_entry_{position}" for position, name in enumerate(on)}
    matches = F.expr(
        " AND ".join(f"{quoted(name)} <=> {other}" for name, other in renamed.items())
    )
    return rows.join(entries.withColumnsRenamed(renamed), matches, how).drop(
        *renamed.values()
    )


def with_group_totals(rows: DataFrame, by: Sequence[str], *totals: Column) -> DataFrame:
    """``rows`` with aggregates of their whole group, combined before the shuffle."""
    return skew_safe_join(rows, rows.groupBy(*by).agg(*totals), by)


class WindowMeasure(NamedTuple):
    """A window function of ``value``, in three parts, so that a group can be worked on in chunks.

    ``of_chunk`` sums a chunk up. ``to_carry`` turns a group's summaries into what each chunk needs
    to know of the others. ``of_row`` runs over a chunk whose first row holds that carried value.
    """

    value: Column
    of_chunk: Callable[[Column, Column], Column]
    to_carry: Callable[[Column, WindowSpec], Column]
    of_row: Callable[[Column, WindowSpec], Column]


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _max_preceding(value: Column, window: WindowSpec) -> Column:
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _sum_over_partition(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _first_in_window(value: Column, window: WindowSpec) -> Column:
    return F.first(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def sum_before(value: Column) -> WindowMeasure:
    """The sum over the group's earlier rows; 0 without any."""
    return WindowMeasure(
        value, lambda each, position: F.sum(each), _sum_preceding, _sum_preceding
    )


def max_before(value: Column) -> WindowMeasure:
    """The maximum over the group's earlier rows; null without any."""
    return WindowMeasure(
        value, lambda each, position: F.max(each), _max_preceding, _max_preceding
    )


def group_sum(value: Column) -> WindowMeasure:
    """The sum over the whole group."""
    return WindowMeasure(
        value, lambda each, position: F.sum(each), _sum_over_partition, _first_in_window
    )


def next_row(*columns: Column | str) -> WindowMeasure:
    """A struct of those columns of the group's next row; null on its last."""
    return WindowMeasure(
        F.struct(*columns),
        F.min_by,
        lambda first, chunks: F.lead(first).over(chunks),
        lambda row, rows: F.coalesce(
            F.lead(row).over(rows), _first_in_window(row, rows)
        ),
    )


def with_window_measures(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    **measures: WindowMeasure,
) -> DataFrame:
    """``rows`` with window measures over each ``by`` group in ``order``.

    ``chunk`` cuts a group into stretches, such as hours, and must not fall as ``order`` rises.
    Chunks are sorted apart from each other; only one summary row per chunk meets the rest of its
    group, to work out what is carried from chunk to chunk.
    """
    chunked = rows.withColumns(
        {"_chunk": chunk, "_is_row": F.lit(True)}
        | {name: each.value for name, each in measures.items()}
    )
    summaries = chunked.groupBy("_chunk", *by).agg(
        *(
            each.of_chunk(F.col(name), F.struct(*order)).alias(name)
            for name, each in measures.items()
        )
    )
    chunks = Window.partitionBy(*by).orderBy("_chunk")
    carried = summaries.withColumns(
        {name: each.to_carry(F.col(name), chunks) for name, each in measures.items()}
    )
    within = Window.partitionBy("_chunk", *by).orderBy(
        F.asc_nulls_first("_is_row"), *order
    )
    return (
        chunked.unionByName(carried, allowMissingColumns=True)
        .withColumns(
            {name: each.of_row(F.col(name), within) for name, each in measures.items()}
        )
        .filter("_is_row")
        .drop("_chunk", "_is_row")
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[str], name: str, first: int = 1
) -> DataFrame:
    """``rows`` with gapless numbers in ``order``, from a distributed sort.

    The sorted rows are fixed in shared storage first: a task that ran again after a new sampling
    of the sort ranges would number other rows.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    fixed = materialize(
        ordered.withColumn(name, F.monotonically_increasing_id()), "sorted_rows"
    )
    task = F.shiftright(name, ROW_BITS).cast("int")
    sizes = dict(fixed.groupBy(task).count().collect())
    starts = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=first
    )
    offsets = F.expr(f"array({', '.join(f'{start}L' for start in starts)})")
    return fixed.withColumn(
        name, offsets[task] + F.col(name).bitwiseAND(2**ROW_BITS - 1)
    )
