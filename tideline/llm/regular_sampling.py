"""Exact global ranking using parallel sorting by regular sampling (Shi and Schaeffer, 1992).

Each task sorts its partition into a run. The runs are sampled at regular intervals, and evenly spaced splitters
from the sorted sample range-partition all runs into segments. Each segment is merged in one task, and its row
numbers are offset by the total size of the preceding segments to produce global ranks.

The algorithm is deterministic, and no segment exceeds about twice the average size, regardless of key skew.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tideline.llm.workspace import Workspace, shuffle_partitions
from tideline.operators.groups import ROW_BITS

# Target average number of rows merged per task.
SEGMENT_ROWS = 4_000_000

# Maximum sample size to collect to the driver. Larger samples are ranked recursively on the cluster.
FETCHED_SAMPLES = 100_000


def rank_rows(
    rows: DataFrame, order: Sequence[str], segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Add a 1-based ``rank`` to ``rows``, in ascending order of the non-null integer columns in ``order``.

    Tied rows get consecutive ranks in run order, so even a hot key is split across segments.
    """
    runs, segment_id, num_segments = partition_into_segments(rows, order, segment_rows)
    sizes = dict(runs.groupBy(segment_id).count().collect())
    offsets = _array_literal(
        list(accumulate((sizes.get(i, 0) for i in range(num_segments)), initial=0)),
        "array<long>",
    )
    window = Window.partitionBy("_segment").orderBy(*order, "_place")
    repartitioned = runs.withColumn("_segment", segment_id).repartitionById(
        num_segments, "_segment"
    )
    return repartitioned.select(
        *rows.columns,
        (offsets[F.col("_segment")] + F.row_number().over(window)).alias("rank"),
    )


def partition_into_segments(
    rows: DataFrame, order: Sequence[str], segment_rows: int
) -> tuple[DataFrame, Column, int]:
    """Return the sorted runs, an expression for each row's segment id, and the number of segments.

    ``_place`` encodes a row's run and its position within that run. The runs are materialized to shared storage
    so that these values are stable across task retries.
    """
    sorted_rows = rows.sortWithinPartitions(*order).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    runs = Workspace(rows.sparkSession).keep(sorted_rows, "runs")
    position = F.col("_place").bitwiseAND(2**ROW_BITS - 1)
    num_rows, num_runs = runs.agg(F.count("*"), F.count_if(position == 0)).first()
    num_segments = max(
        shuffle_partitions(rows.sparkSession), math.ceil(num_rows / segment_rows)
    )
    stride = max(2, num_rows // (max(num_runs, 1) * num_segments))

    sort_keys = [
        F.col(name).alias(f"key_{i}") for i, name in enumerate([*order, "_place"])
    ]
    sample = runs.filter(position % stride == stride // 2).select(*sort_keys)
    splitters = _select_splitters(sample, num_segments, segment_rows)
    return (
        runs,
        _count_splitters_below(F.struct(*sort_keys), splitters, sample.schema),
        len(splitters) + 1,
    )


def _select_splitters(
    sample: DataFrame, num_segments: int, segment_rows: int
) -> list[Row]:
    """Return the sorted boundary rows that split the sample into at most ``num_segments`` equal ranges."""
    sample_size = sample.count()
    step = max(1, math.ceil(sample_size / num_segments))
    if sample_size <= FETCHED_SAMPLES:
        return sorted(sample.collect())[step - 1 : -1 : step]
    ranked = rank_rows(sample, sample.columns, segment_rows)
    return sorted(
        ranked.filter((F.col("rank") % step == 0) & (F.col("rank") < sample_size))
        .drop("rank")
        .collect()
    )


def _count_splitters_below(
    key: Column, splitters: list[Row], schema: StructType
) -> Column:
    """Count the sorted splitters that are less than ``key``, using binary search."""
    splitter_array = _array_literal(
        [splitter.asDict() for splitter in splitters], ArrayType(schema)
    )
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "array<int>"
    )

    def advance(low: Column, step: Column) -> Column:
        return F.when(
            F.get(splitter_array, low + step - 1) < key, low + step
        ).otherwise(low)

    return F.aggregate(steps, F.lit(0), advance)


def _array_literal(values: list, data_type: ArrayType | str) -> Column:
    """Encode a list as a single literal to keep the query plan small; ``lit`` would add a node per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
