import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df
from tests.support import bag
from tideline.llm import exchange
from tideline.llm.columns import prepare_corpus
from tideline.llm.exchange import (
    BLOCK_SCHEMA,
    pack_for_shuffle,
    apply_per_shard,
    repeated_keys,
)


def test_small_key_values_and_hot_key_do_not_skew_shards(spark):
    def extract_keys(texts):
        positions = np.tile(np.arange(3000), len(texts))
        return (
            np.minimum(positions, 2000),
            np.repeat(np.arange(len(texts)), 3000),
            positions,
        )

    occurrences = repeated_keys(
        prepare_corpus(make_documents_df(spark, ["a", "b"])), extract_keys, [], shards=8
    )
    partition_sizes = [
        count
        for _, count in occurrences.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 900


def test_multi_stage_shuffle_routes_records_with_bounded_fan_out(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    monkeypatch.setattr(exchange, "SHARD_RECORDS", 100)

    def partition_batches(batches):
        for batch in batches:
            yield pack_for_shuffle(
                20, batch["id"].to_numpy() % 20, batch["id"].to_numpy()
            )

    def aggregate_shard(records):
        return pa.record_batch(
            {"least": [records[0].min()], "total": [records[0].sum()]}
        )

    blocks = spark.range(0, 2000, numPartitions=2).mapInArrow(
        partition_batches, BLOCK_SCHEMA
    )
    assert blocks.count() == 2 * 3
    totals = apply_per_shard(blocks, 20, 1, aggregate_shard, "least long, total long")
    assert bag(totals) == bag(
        (shard, sum(range(shard, 2000, 20))) for shard in range(20)
    )
