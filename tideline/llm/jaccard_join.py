"""Exact Jaccard similarity self-join of documents on their word shingle sets.

1. Compute each shingle's document frequency over the corpus and assign it a *leader*, a document containing it.
2. Apply prefix filtering: with shingles ordered from rare to common, two similar sets share a prefix shingle.
   A set is assigned to the *neighbourhood* of the leader of each shared shingle in its prefix. Most sets have
   none and are pruned here. Near-duplicates have the same few leaders, so they are replicated only a few times.
3. Split neighbourhoods into tiles of bounded size and join each tile with ``skipping_join``.

Words are split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hash, so the
collision probability for two sets of a thousand shingles is about 1 in 10 ** 13.
"""

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    counts_to_segment_ids,
    find_runs,
    mix64,
)
from tideline.llm.columns import null_to_empty, threshold_to_fraction
from tideline.llm.components import connected_components
from tideline.llm.exchange import (
    BLOCK_SCHEMA,
    pack_for_shuffle,
    apply_per_shard,
    hash_to_shard,
    shard_count_for_records,
)
from tideline.llm.skipping_join import find_similar_sets
from tideline.llm.words import RaggedArray, hash_shingles, text_batches
from tideline.llm.workspace import Workspace
from tideline.operators.groups import skew_safe_join, with_group_totals

# Shingles that occur in at least this many documents of one batch are pre-aggregated. The most frequent
# are broadcast to avoid skewing a single task; all others are counted after the shuffle.
MIN_LOCAL_FREQUENCY = 3
MAX_COMMON_SHINGLES = 100_000

# Average block size in a large neighbourhood. A tile consists of one or two blocks.
BLOCK_SETS = 128
BLOCK_SHINGLES = 500_000


class JaccardJoin(NamedTuple):
    """``members`` has ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same shingle set.

    ``pairs`` has ``left_id < right_id`` and ``jaccard`` for every pair of matching classes.
    """

    members: DataFrame
    pairs: DataFrame


def _shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, offsets = hash_shingles(texts, width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_idx, _ = find_runs(hashes, counts_to_segment_ids(np.diff(offsets)))
    return RaggedArray(
        hashes[distinct_idx].view(np.int64), np.searchsorted(distinct_idx, offsets)
    )


def _summarize_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size and digest. Shingles common within a batch are reported on their first document's row."""
    for batch in text_batches(batches):
        sets = _shingle_sets(batch["text"], width)
        order = np.argsort(sets.values)
        starts, counts = find_runs(sets.values[order])
        is_common = counts >= MIN_LOCAL_FREQUENCY
        first_positions = np.minimum.reduceat(order, starts)[is_common]
        position_order = np.argsort(first_positions)
        frequencies = pa.StructArray.from_arrays(
            [
                sets.values[first_positions[position_order]],
                counts[is_common][position_order],
            ],
            ["shingle", "holders"],
        )
        digests = [
            hashlib.sha256(sets.values[start:end]).digest()[:16]
            for start, end in pairwise(sets.offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.counts,
                "digest": pa.array(digests, pa.binary()),
                "common": pa.ListArray.from_arrays(
                    np.searchsorted(first_positions[position_order], sets.offsets),
                    frequencies,
                ),
            }
        )


def _shard_shingles(
    batches: Iterator[pa.RecordBatch], width: int, common: Broadcast, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield sharded ``(token, doc_id, size)`` records. Common shingles get negative tokens and may go to any shard.

    Other shingles are truncated to 32 bits within their shard. Colliding shingles are counted as one, which
    can add false candidates but never drops a true one.
    """
    common_shingles = common.value["shingle"]
    might_be_common = np.zeros(1 << 22, bool)
    might_be_common[common_shingles % len(might_be_common)] = True
    for batch in text_batches(batches):
        sets = _shingle_sets(batch["text"], width)
        tokens = sets.values & 0xFFFFFFFF
        shard_ids = hash_to_shard(sets.values, shards)
        candidates = np.flatnonzero(
            might_be_common[sets.values & (len(might_be_common) - 1)]
        )
        common_idx = np.minimum(
            np.searchsorted(common_shingles, sets.values[candidates]),
            len(common_shingles) - 1,
        )
        is_common = common_shingles[common_idx] == sets.values[candidates]
        ids = np.repeat(batch["doc_id"].to_numpy(), sets.counts)
        tokens[candidates[is_common]] = ~common_idx[is_common]
        shard_ids[candidates[is_common]] = hash_to_shard(
            mix64(ids[candidates[is_common]].view(np.uint64)), shards
        )
        yield pack_for_shuffle(
            shards, shard_ids, tokens, ids, np.repeat(sets.counts, sets.counts)
        )


def _count_document_frequencies(
    records: np.ndarray, common: Broadcast, shards: int
) -> pa.RecordBatch:
    """Return ``(doc_id, size, frequency, leader, shingle_count)`` records for shingles in multiple documents."""
    order = np.argsort(records[0])
    starts, counts = find_runs(records[0][order])
    is_shared = (counts > 1) | (records[0][order[starts]] < 0)
    tokens, ids, sizes = records[:, order[np.repeat(is_shared, counts)]]
    starts, counts = find_runs(tokens)
    frequencies = np.repeat(counts, counts)
    leaders = np.repeat(np.minimum.reduceat(ids, starts), counts)
    is_common = tokens < 0
    frequencies[is_common], leaders[is_common] = (
        common.value[name][~tokens[is_common]] for name in ("holders", "leader")
    )
    table = np.stack([ids, sizes, frequencies, leaders])
    table = table[:, np.lexsort(table[::-1])]
    starts, counts = find_runs(*table)
    return pack_for_shuffle(
        shards,
        hash_to_shard(mix64(table[0, starts].view(np.uint64)), shards),
        *table[:, starts],
        counts,
    )


def _prefix_leaders(records: np.ndarray, threshold: Fraction) -> pa.RecordBatch:
    """Return the leaders in each set's prefix. ``reach`` is the suffix length from that leader's first shingle."""
    ids, sizes, _, leaders, shingle_counts = records[:, np.lexsort(records[3::-1])]
    starts, counts = find_runs(ids, sizes)
    offsets = counts_to_offsets(shingle_counts)
    suffix_lengths = np.minimum(
        np.repeat(offsets[starts + counts], counts) - offsets[:-1], sizes
    )
    leader_starts, _ = find_runs(ids, sizes, leaders)
    prefix_idx = leader_starts[
        suffix_lengths[leader_starts] * threshold.denominator
        >= sizes[leader_starts] * threshold.numerator
    ]
    return pa.record_batch(
        {"doc_id": ids, "n_shingles": sizes, "leader": leaders, "reach": suffix_lengths}
    ).take(prefix_idx)


def _add_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        yield batch.drop_columns("text").append_column(
            "shingles", to_binary_array(*_shingle_sets(batch["text"], width))
        )


def _decode_shingle_sets(tile: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(encoded, np.int64) for encoded in tile["shingles"].to_pylist()
    ]


def _spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return one edge per set, linking it to the smallest id in its connected component within the tile."""
    roots = np.arange(len(tile))
    for idx, matches, _ in find_similar_sets(_decode_shingle_sets(tile), threshold):
        is_merged = np.zeros(len(tile), bool)
        is_merged[roots[matches]] = is_merged[roots[idx]] = True
        roots[is_merged[roots]] = np.argmax(is_merged)
    ids = tile["doc_id"].to_numpy()
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.table({"left_id": min_ids[roots], "right_id": ids}).filter(
        min_ids[roots] < ids
    )


def _all_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    ids = tile["doc_id"].to_pylist()
    sets = _decode_shingle_sets(tile)
    edges = [
        {
            "left_id": min(ids[idx], ids[match_idx]),
            "right_id": max(ids[idx], ids[match_idx]),
            "jaccard": overlap / (len(sets[idx]) + len(sets[match_idx]) - overlap),
        }
        for idx, matches, overlaps in find_similar_sets(sets, threshold)
        for match_idx, overlap in zip(matches.tolist(), overlaps.tolist())
    ]
    return pa.Table.from_pylist(
        edges, pa.schema({"left_id": "int64", "right_id": "int64", "jaccard": "double"})
    )


def _block_id(num_blocks: Column | str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", "leader", F.lit(seed)), num_blocks)


def _tile_key(low: Column, high: Column) -> Column:
    return F.struct(low.cast("long").alias("low"), high.alias("high"))


def _required_tiles(
    is_unresolved: Column, unresolved_blocks: Column, resolved_blocks: Column
) -> Column:
    """Return a set's tile keys. Unresolved sets are compared with all sets, resolved sets only with unresolved ones."""
    block = F.when(is_unresolved, _block_id(unresolved_blocks)).otherwise(
        unresolved_blocks + _block_id(F.greatest(resolved_blocks, F.lit(1)))
    )
    paired_blocks = F.sequence(
        F.lit(0),
        unresolved_blocks + F.when(is_unresolved, resolved_blocks).otherwise(0) - 1,
    )
    return F.transform(
        paired_blocks,
        lambda other: _tile_key(F.least(block, other), F.greatest(block, other)),
    )


class _JoinStages:
    """Stages shared by ``jaccard_join`` and ``jaccard_components``."""

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, block_sets: int
    ):
        self.width = shingle_words
        self.threshold = threshold_to_fraction(threshold)
        self.block_sets = block_sets
        self.workspace = Workspace(docs.sparkSession)
        self.corpus = docs.select(
            F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
        )
        schema = "doc_id long, n_shingles long, digest binary, common array<struct<shingle: long, holders: long>>"
        summaries = self.workspace.keep(
            self.corpus.mapInArrow(partial(_summarize_sets, width=self.width), schema),
            "sets",
        )
        is_matchable = (F.col("n_shingles") > 0) & F.isnotnull("doc_id")
        classes = with_group_totals(
            summaries.drop("common"), ["digest"], F.min("doc_id").alias("least")
        ).select(
            "doc_id",
            "n_shingles",
            F.when(is_matchable, F.col("least"))
            .otherwise(F.col("doc_id"))
            .alias("class_id"),
        )
        self.members = self.workspace.keep(classes, "classes")
        self.neighbours = self._gather(self._prefixes(summaries))
        self.workspace.release(summaries)

    def _prefixes(self, summaries: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``leader`` and ``reach`` for the first document of each class."""
        by_shingle = (
            summaries.filter("doc_id IS NOT NULL")
            .select("doc_id", F.inline("common"))
            .groupBy("shingle")
        )
        totals = by_shingle.agg(
            F.sum("holders").alias("holders"), F.min("doc_id").alias("leader")
        )
        top = (
            totals.orderBy(F.desc("holders"), "shingle")
            .limit(MAX_COMMON_SHINGLES)
            .toArrow()
            .sort_by("shingle")
        )
        common = summaries.sparkSession.sparkContext.broadcast(
            {name: top[name].to_numpy() for name in top.column_names}
        )
        shards = shard_count_for_records(
            summaries, summaries.agg(F.sum("n_shingles")).first()[0] or 0
        )

        shard_fn = partial(
            _shard_shingles, width=self.width, common=common, shards=shards
        )
        shingles = self.corpus.filter("doc_id IS NOT NULL").mapInArrow(
            shard_fn, BLOCK_SCHEMA
        )
        frequencies = apply_per_shard(
            shingles,
            shards,
            3,
            partial(_count_document_frequencies, common=common, shards=shards),
            BLOCK_SCHEMA,
        )
        schema = "doc_id long, n_shingles long, leader long, reach long"
        leaders = apply_per_shard(
            frequencies,
            shards,
            5,
            partial(_prefix_leaders, threshold=self.threshold),
            schema,
        )
        representatives = leaders.join(
            self.members.filter("doc_id = class_id"),
            ["doc_id", "n_shingles"],
            "left_semi",
        )
        return self.workspace.keep(
            representatives.groupBy("doc_id", "n_shingles", "leader").agg(
                F.max("reach").alias("reach")
            ),
            "prefixes",
        )

    def _gather(self, prefixes: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``shingles`` and the ``(leader, blocks)`` neighbourhoods of each candidate set."""

        def can_reach_threshold(other_size: Column) -> Column:
            numerator, denominator = self.threshold.as_integer_ratio()
            return (
                F.col("reach") * (numerator + denominator)
                >= (F.col("n_shingles") + other_size) * numerator
            )

        size = F.col("n_shingles")
        min_size = F.min(F.when(can_reach_threshold(size), size)).alias("smallest")
        candidates = with_group_totals(prefixes, ["leader"], min_size).filter(
            can_reach_threshold(F.col("smallest"))
        )
        num_blocks = F.ceil(
            F.greatest(F.count("*") / self.block_sets, F.sum(size) / BLOCK_SHINGLES)
        )
        with_counts = with_group_totals(
            candidates,
            ["leader"],
            F.count("*").alias("sets"),
            num_blocks.alias("blocks"),
        )
        assignments = (
            with_counts.filter("sets > 1")
            .groupBy("doc_id")
            .agg(F.expr("collect_set(struct(leader, blocks)) AS homes"))
        )
        schema = "doc_id long, homes array<struct<leader: long, blocks: long>>, shingles binary"
        sets = self.corpus.join(assignments, "doc_id").mapInArrow(
            partial(_add_shingle_sets, width=self.width), schema
        )
        neighbours = self.workspace.keep(sets.distinct(), "neighbours")
        self.workspace.release(prefixes)
        return neighbours

    def by_leader(self) -> DataFrame:
        return self.neighbours.select("doc_id", "shingles", F.inline("homes"))

    def join_tiles(
        self, sets: DataFrame, tiles: Column, edge_fn: Callable, schema: str
    ) -> DataFrame:
        threshold = self.threshold
        tiled_sets = sets.select("leader", "doc_id", "shingles", F.inline(tiles))
        return tiled_sets.groupBy("leader", "low", "high").applyInArrow(
            lambda tile: edge_fn(tile, threshold), schema
        )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    block_sets: int = BLOCK_SETS,
) -> JaccardJoin:
    """Return all matching pairs of distinct shingle sets, and the documents that have each set.

    The number of pairs is quadratic in the size of a near-duplicate cluster. ``jaccard_components`` finds
    the clusters without enumerating the pairs, and documents how edge cases are handled.
    """
    stages = _JoinStages(docs, shingle_words, threshold, block_sets)
    tiles = _required_tiles(F.lit(True), F.col("blocks"), F.lit(0))
    pairs = stages.join_tiles(
        stages.by_leader(),
        tiles,
        _all_edges,
        "left_id long, right_id long, jaccard double",
    )
    return JaccardJoin(stages.members, pairs.filter("left_id < right_id").distinct())


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for each input row.

    Two documents share an edge when the Jaccard similarity of their shingles is at least ``threshold``. A text
    shorter than a shingle has one shingle of all its words. A null text or one without words has no shingles
    and no edges. Rows with the same id form one node with the union of their edges. A row with a null id has
    no edges and a null component. Empty input gives empty output.

    A large neighbourhood is first joined within the blocks of two random partitionings, which connects a cluster
    of near-duplicates in linear time. Only the sets outside its largest component are then compared with all others.
    ``block_sets`` bounds the work per task and does not affect the result.

    Other columns are ignored, regardless of name. Texts are never truncated; a task needs roughly 30 times
    a text's size in memory.
    """
    stages = _JoinStages(docs, shingle_words, threshold, block_sets)
    workspace = stages.workspace
    schema = "left_id long, right_id long"

    def with_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
        joined = skew_safe_join(
            df, roots.withColumnRenamed("node", node_col), [node_col], "left"
        )
        return joined.withColumn("root", F.coalesce("root", node_col))

    seeded_tiles = [
        _tile_key(F.lit(seed), _block_id("blocks", seed)) for seed in range(2)
    ]
    initial_tiles = F.when(F.col("blocks") > 1, F.array(*seeded_tiles)).otherwise(
        F.array(seeded_tiles[0])
    )
    roots = connected_components(
        stages.join_tiles(stages.by_leader(), initial_tiles, _spanning_edges, schema),
        workspace,
    )

    large_neighbourhoods = with_root(
        stages.by_leader().filter("blocks > 1"), "doc_id", roots
    )
    component_sizes = (
        large_neighbourhoods.groupBy("leader", "blocks", "root")
        .count()
        .groupBy("leader", "blocks")
    )
    unresolved_fraction = 1 - F.max("count") / F.sum("count")
    unresolved = component_sizes.agg(
        F.max(F.struct("count", "root"))["root"].alias("main"),
        F.ceil(F.col("blocks") * unresolved_fraction).alias("open_blocks"),
    )
    unresolved, num_unresolved = workspace.keep_counting(
        unresolved.filter("open_blocks > 0").drop("blocks"), "unsettled"
    )
    if num_unresolved:
        tiles = _required_tiles(
            F.col("root") != F.col("main"), F.col("open_blocks"), F.col("blocks")
        )
        edges = stages.join_tiles(
            large_neighbourhoods.join(unresolved, "leader"),
            tiles,
            _spanning_edges,
            schema,
        )
        roots = connected_components(roots.union(edges), workspace)
    workspace.release(stages.neighbours, unresolved)
    return with_root(stages.members, "class_id", roots).selectExpr(
        "doc_id", "n_shingles", "root AS component_id"
    )
