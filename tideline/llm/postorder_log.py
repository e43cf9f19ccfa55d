"""Merkle trees stored as post-order append logs: each node follows its children, at a computable position.

Each level's nodes are hashed in pairs, with an unpaired last node hashed alone, until only the root remains.
Digests are lowercase hex SHA-256, and a parent hashes its children's concatenated hex strings. Multiple trees
share one log, keyed by ``tree``.

Leaves have the columns ``tree``, ``size`` (the tree's leaf count), ``index`` (contiguous from 0) and ``digest``.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.columns import null_to_empty
from tideline.llm.workspace import Workspace
from tideline.operators.groups import skew_safe_join, union_all

# Nodes are processed in aligned blocks of 2 ** BLOCK_LEVELS, each producing the next BLOCK_LEVELS tree levels.
BLOCK_LEVELS = 10

NODE_ARROW_SCHEMA = pa.schema(
    {
        "tree": pa.int64(),
        "size": pa.int64(),
        "level": pa.int32(),
        "index": pa.int64(),
        "digest": pa.string(),
    }
)
NODE_SCHEMA = "tree long, size long, level int, index long, digest string"

NODES_PER_BATCH = 10_000


def _leaves_per_node(level: Column) -> Column:
    """Return the number of leaves in a full subtree rooted at ``level``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), level)


def _last_leaf_index(level: Column, index: Column) -> Column:
    return F.least((index + 1) * _leaves_per_node(level), F.col("size")) - 1


def postorder_position(level: Column, index: Column) -> Column:
    """Return a node's zero-based position in the log of a tree with ``size`` leaves.

    The k leaves before the node's last leaf form one full subtree per set bit of k, and a full subtree with n
    leaves has 2n - 1 nodes. They are followed by that last leaf and its ancestors, level by level.
    """
    preceding_leaves = _last_leaf_index(level, index)
    return 2 * preceding_leaves - F.bit_count(preceding_leaves) + level


def _tree_height() -> Column:
    return F.when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1)))


def is_root() -> Column:
    return F.col("level") == _tree_height()


def _hash_children(*children: str) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _iter_completed_nodes(
    nodes: Iterable[tuple[int, str]], base_level: int, top_level: int, size: int
) -> Iterator[tuple[int, int, str]]:
    """Consume a block's ``(index, digest)`` pairs at ``base_level``, yielding completed nodes up to ``top_level``."""
    stack = []
    for index, digest in nodes:
        if base_level == 0:
            yield 0, index, digest
        for level in range(base_level, min(top_level, (size - 1).bit_length())):
            if index % 2:
                digest = _hash_children(stack.pop(), digest)
            elif (index + 1) << level >= size:
                digest = _hash_children(digest)
            else:
                stack.append(digest)
                break
            index //= 2
            yield level + 1, index, digest


def _build_tier(nodes: DataFrame, base_level: int, block_levels: int) -> DataFrame:
    """Build one tier of log entries from the nodes at ``base_level``, in post-order within each block."""

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (tree, size, _), block in groupby(rows, itemgetter(0, 1, 2)):
            for node in _iter_completed_nodes(
                map(itemgetter(3, 4), block),
                base_level,
                base_level + block_levels,
                size,
            ):
                yield tree, size, *node

    def build_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = iter_entries(batches)
        while batch_rows := list(islice(entries, NODES_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), NODE_ARROW_SCHEMA)

    blocks = nodes.select(
        "tree",
        "size",
        F.shiftright("index", block_levels).alias("block"),
        "index",
        "digest",
    )
    tier = (
        blocks.repartition("tree", "block")
        .sortWithinPartitions("tree", "index")
        .mapInArrow(build_batches, NODE_SCHEMA)
    )
    return tier.withColumn(
        "position", postorder_position(F.col("level"), F.col("index"))
    )


def write_log(
    workspace: Workspace, leaves: DataFrame, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Build every tree's nodes, with ``tree``, ``size``, ``level``, ``index``, ``digest`` and ``position`` columns.

    Each tier's block roots are the input to the next tier, so no task holds more than a few pending digests.
    """
    tiers, nodes = [], leaves
    while not tiers or not nodes.isEmpty():
        base_level = len(tiers) * block_levels
        tiers.append(
            workspace.keep(_build_tier(nodes, base_level, block_levels), "nodes")
        )
        nodes = tiers[-1].filter(
            (F.col("level") == base_level + block_levels) & ~is_root()
        )
    return union_all(tiers)


def _locate_sibling(level: Column, leaf_index: Column) -> tuple[Column, Column]:
    """Return ``(position, is_left)`` for the sibling of a leaf's ancestor at ``level``; position is null if absent."""
    index = F.call_function("shiftright", leaf_index, level).bitwiseXOR(1)
    return (
        F.when(
            index * _leaves_per_node(level) < F.col("size"),
            postorder_position(level, index),
        ),
        index % 2 == 0,
    )


def _proof_step(digest: Column, is_left: Column) -> Column:
    return F.struct(null_to_empty(digest).alias("digest"), is_left.alias("is_left"))


def _collect_sorted(order: str, value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(order, value.alias("value"))))["value"]


def _build_log_pages(log: DataFrame, block_levels: int) -> DataFrame:
    """Return one row per ``tree`` and leaf ``block``, with its slice of the log and the proof steps above its root."""
    block_roots = log.filter((F.col("level") == block_levels) & ~is_root()).select(
        "tree", "size", F.col("index").alias("block")
    )
    position, is_left = _locate_sibling(
        F.col("level"), F.shiftleft("block", block_levels)
    )
    ancestors = block_roots.withColumn(
        "level", F.explode(F.sequence(F.lit(block_levels), _tree_height() - 1))
    )
    sibling_positions = ancestors.select(
        "tree", "block", "level", position.alias("position"), is_left.alias("is_left")
    )
    upper_nodes = log.filter(F.col("level") >= block_levels).select(
        "tree", "position", "digest"
    )
    siblings_by_block = skew_safe_join(
        sibling_positions, upper_nodes, ["tree", "position"], "left"
    ).groupBy("tree", "block")
    block = F.shiftright(
        _last_leaf_index(F.col("level"), F.col("index")), block_levels
    ).alias("block")
    pages = log.groupBy("tree", block).agg(
        _collect_sorted("position", F.col("digest")).alias("page")
    )
    upper_steps = siblings_by_block.agg(
        _collect_sorted("level", _proof_step(F.col("digest"), F.col("is_left"))).alias(
            "upper"
        )
    )
    return pages.join(upper_steps, ["tree", "block"], "left")


def with_inclusion_proofs(
    leaves: DataFrame, log: DataFrame, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Add a ``path`` of siblings up to the root to each leaf, identified by ``tree``, ``size`` and ``index``.

    Each level's step holds the sibling's ``digest`` (empty if the node was hashed alone) and ``is_left``.
    Lower-level siblings are read from the block's own slice of the log. Upper-level siblings are shared by the
    whole block, so they are fetched once per block rather than once per leaf.
    """
    page_start = postorder_position(F.lit(0), F.shiftleft("block", block_levels))
    lower_steps = []
    for level in range(block_levels):
        position, is_left = _locate_sibling(F.lit(level), F.col("index"))
        lower_steps.append(
            _proof_step(F.get("page", (position - page_start).cast("int")), is_left)
        )
    with_blocks = leaves.withColumn("block", F.shiftright("index", block_levels))
    # Force a sort-merge join: pages grow with the leaf count, but compress so well that Spark would broadcast them.
    with_pages = skew_safe_join(
        with_blocks,
        _build_log_pages(log, block_levels).hint("merge"),
        ["tree", "block"],
        "left",
    )
    # Exploding a single-element array acts as a codegen barrier, so rows do not carry a copy of their page downstream.
    with_steps = with_pages.select(
        *leaves.columns,
        "upper",
        F.explode(F.array(F.array(*lower_steps))).alias("near"),
    )
    path = F.concat(F.slice("near", 1, _tree_height()), F.coalesce("upper", F.array()))
    return with_steps.select(*leaves.columns, path.alias("path"))


def root_from_proof(leaf_digest: Column, path: Column) -> Column:
    """Compute the Merkle root from a leaf's digest and its inclusion proof."""

    def hash_parent(digest: Column, step: Column) -> Column:
        pair = F.when(step["is_left"], F.concat(step["digest"], digest)).otherwise(
            F.concat(digest, step["digest"])
        )
        return F.sha2(pair, 256)

    return F.aggregate(path, leaf_digest, hash_parent)
