import contextlib
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import bag, get_executed_plan
from tideline.operators.groups import (
    group_sum,
    next_row,
    add_row_numbers,
    with_window_measures,
    sum_before,
    with_group_totals,
)
from tideline.session import setting, create_small_df


@pytest.mark.parametrize("chunk_size", [1, 7, 1000])
def test_chunked_window_measures_match_native_window_functions(spark, chunk_size):
    rng = random.Random(chunk_size)
    names = ["a", "a", "a", "b", None]
    rows = [
        (rng.choice(names), rng.randrange(60), n, rng.choice([None, 1, 5]))
        for n in range(300)
    ]
    df = create_small_df(spark, rows, "name string, t int, id int, value int")
    value_col = F.col("value")
    window = Window.partitionBy("name").orderBy("t", "id")
    expected_df = df.select(
        "*",
        F.coalesce(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
        F.sum(value_col).over(Window.partitionBy("name")),
        F.lead(F.struct("value")).over(window),
    )
    measures = {
        "before": sum_before(value_col),
        "total": group_sum(value_col),
        "next": next_row("value"),
    }
    chunk_col = F.floor(F.col("t") / chunk_size)
    assert bag(
        with_window_measures(df, ["name"], ["t", "id"], chunk_col, **measures)
    ) == bag(expected_df)


def test_group_totals_use_skew_join_for_hot_key(spark):
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS k", "md5(string(id))"
    )
    with contextlib.ExitStack() as stack:
        for name, value in cluster_conf.items():
            stack.enter_context(setting(spark, name, value))
        totals_df = with_group_totals(skewed_df, ["k"], F.count("*").alias("n"))
        assert (
            totals_df.toArrow()["n"]
            .value_counts()
            .to_pylist()
            .count({"values": 20_000, "counts": 20_000})
        )
        assert "skew=true" in get_executed_plan(totals_df)


@pytest.mark.parametrize("count", [0, 1, 20_000])
def test_row_numbers_are_consecutive_with_skewed_sort_key(spark, count):
    df = (
        spark.range(count)
        .selectExpr("IF(id < 15000, 0, id) AS t", "id")
        .orderBy(F.xxhash64("id"))
    )
    numbered_df = add_row_numbers(df, ["t", "id"], "n", first=10)
    assert bag(numbered_df.select("id", "n")) == bag((n, n + 10) for n in range(count))
    assert (
        count < 2 or numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    )
