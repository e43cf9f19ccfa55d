"""An exact set-similarity join that finds sets similar to an earlier one, using only built-in Spark functions.

With tokens ordered by ascending frequency, two similar sets must share a token in their prefixes. Candidate
pairs then pass through three filters, none of which can drop a true match: the sizes must be close enough
(length filter), enough tokens must follow the shared one in both sets (positional filter), and the bitmaps
must differ in few enough bits (bitmap filter).
"""

import contextlib
import math
import uuid
from collections.abc import Callable, Iterator
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.columns import threshold_to_fraction
from tideline.llm.crowded_lists import match_skewed_lists
from tideline.llm.postings import (
    POSTING_COLUMNS,
    SET_COLUMNS,
    add_other_prefix,
    token_bitmaps,
    meets_overlap_threshold,
    passes_candidate_filters,
    max_missing_tokens,
    join_earliest_posting,
)
from tideline.llm.workspace import Workspace
from tideline.operators.groups import union_all
from tideline.session import setting

# Tokens are counted in 2 ** SLOT_BITS hash slots, which bounds the size of the frequency table.
# Any token order gives the same matches; collisions only overestimate a token's frequency.
SLOT_BITS = 20

# Number of low bits of a token's code that come from its hash. The high bits encode its frequency.
HASH_BITS = 56

# A token in at least this many prefixes is treated as skewed: its postings are never gathered in one task.
CROWDED_HOLDERS = 4096

# Skewed tokens are detected by counting postings in one bin per this many sets, so bins stay small at any scale.
SETS_PER_BIN = 16

# A task aggregates up to 2 ** capacityBit groups in the fast hash map and the rest in the regular one.
FAST_HASH_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"

ColumnTransform = Callable[[Column], Column]


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket set sizes so that a set can only match sets in the same or an adjacent bucket."""
    return F.floor(F.log(size) / math.log(1.01 / threshold))


def coalesce_splits(rows: DataFrame) -> DataFrame:
    """Coalesce several input splits into each task, so that most aggregation happens before the shuffle.

    Apply this before exploding ``rows`` into token occurrences, so that those are counted without being copied.
    """
    return rows.coalesce(
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            len(rows.inputFiles()) // 4,
        )
    )


def find_earlier_matches(
    rows: DataFrame,
    members_of: ColumnTransform,
    uses: DataFrame,
    with_content: Callable[[DataFrame], DataFrame],
    threshold: float,
    workspace: Workspace,
) -> DataFrame:
    """Return each distinct set's earliest ``place``, with the ``place`` of an earlier similar set as ``match``.

    Each row has a ``place`` and a ``content``. ``members_of`` maps the content to its set, which must have at least
    one member; empty strings are ignored. Two sets match if their Jaccard similarity is at least ``threshold``, and
    ``match`` is null if no earlier set does. Token frequencies come from ``uses``, which has one row per occurrence
    of a ``member``. They affect performance, never the result.

    Contents are not shuffled: ``with_content`` looks them up by ``place`` for the sets that pass the filters. Each
    of these sets is first compared with the earliest posting of each of its prefix tokens, which resolves large
    clusters of near-duplicates in linear time. Unmatched sets are then compared with all earlier postings, or go
    through ``match_skewed_lists`` if the posting list is skewed.
    """
    ratio = threshold_to_fraction(threshold)
    with _frequency_ordered_codes(uses, members_of) as codes:
        sets = workspace.keep(
            _distinct_sets(rows.select("place", codes), ratio), "sets"
        )
        candidate_sets = _candidate_sets(sets, ratio, workspace).join(
            sets.select("place", *SET_COLUMNS), "id"
        )
        suspects = workspace.keep(with_content(candidate_sets), "suspects")
        skewed_sets = suspects.filter(F.array_contains("postings.is_crowded", True))
        skewed_set_codes = workspace.keep(skewed_sets.select("id", codes), "crowd")

    def verify(candidates: DataFrame) -> DataFrame:
        return workspace.keep(
            _verify(candidates, suspects, members_of, ratio), "matches"
        )

    partition = length_partition(F.col("size"), threshold).alias("partition")
    postings = suspects.select("place", *SET_COLUMNS, partition, F.inline("postings"))
    join_keys = ["code", "partition"]
    matches = [verify(join_earliest_posting(postings, postings, join_keys))]

    unskewed = postings.filter("NOT is_crowded")
    nearby_partitions = F.expr("explode(sequence(partition - 1, partition + 1))")
    probes = unskewed.join(matches[0], "id", "left_anti").withColumn(
        "partition", nearby_partitions
    )
    matches.append(verify(probes.join(add_other_prefix(unskewed), join_keys)))
    if not skewed_set_codes.isEmpty():
        skewed = postings.filter("is_crowded").join(union_all(matches), "id", "left")
        skewed_lists = skewed.selectExpr(
            "place", *POSTING_COLUMNS, "code AS chain", "match IS NULL AS is_open"
        )
        matches += match_skewed_lists(
            workspace.keep(skewed_lists, "chains"),
            skewed_set_codes,
            verify,
            ratio,
            workspace,
        )
    return sets.join(
        union_all(matches).groupBy("id").agg(F.min("match").alias("match")),
        "id",
        "left",
    )["place", "match"]


@contextlib.contextmanager
def _frequency_ordered_codes(
    uses: DataFrame, members_of: ColumnTransform
) -> Iterator[Column]:
    """Yield a ``codes`` column that encodes the distinct members of ``content``, sorted by ascending frequency.

    A code is a member's hash with the top bits replaced by ``2 * log2(count)`` of its slot. The lookup table of XOR
    masks is stored in a session variable, which a lambda can index and which stays out of the query plan string.
    """
    spark = uses.sparkSession
    variable_name = f"rarity_{uuid.uuid4().hex}"
    members = members_of(F.col("content"))

    def to_slot(token_hash: Column) -> Column:
        return F.shiftrightunsigned(token_hash, 64 - SLOT_BITS)

    def to_code(token_hash: Column) -> Column:
        # Make the elements non-nullable so that Spark sorts the array without boxing them.
        return F.coalesce(
            F.col(variable_name)[to_slot(token_hash)], F.lit(0)
        ).bitwiseXOR(token_hash)

    counts = uses.groupBy(to_slot(F.xxhash64("member")).alias("slot")).count()
    all_slot_counts = counts.union(
        spark.range(1 << SLOT_BITS).withColumn("count", F.lit(1))
    )
    entries = all_slot_counts.groupBy("slot").agg(
        F.expr("shiftleft(slot, 8) + floor(2 * log2(sum(count))) AS entry")
    )
    pages = entries.groupBy(F.shiftright("slot", 14)).agg(
        F.expr("sort_array(collect_list(entry)) AS page")
    )
    mask_sql = f"shiftleft((entry & 255) ^ shiftright(entry, {SLOT_BITS}), {HASH_BITS})"
    lookup_sql = (
        f"transform(flatten(sort_array(collect_list(page))), entry -> {mask_sql})"
    )
    spark.sql(f"DECLARE VARIABLE {variable_name} ARRAY<BIGINT>")
    try:
        with setting(spark, FAST_HASH_MAP_BITS_CONF, SLOT_BITS):
            spark.sql(
                f"SET VARIABLE ({variable_name}) = (SELECT {lookup_sql} FROM {{pages}})",
                pages=pages,
            )
        codes = F.transform(
            F.transform(members, lambda member: F.xxhash64(member)), to_code
        )
        # Inputs to higher-order functions are interpreted; expressions after the last one use codegen on primitives.
        yield F.sort_array(
            F.array_distinct(F.array_remove(codes, to_code(F.xxhash64(F.lit("")))))
        ).alias("codes")
    finally:
        spark.sql(f"DROP TEMPORARY VARIABLE {variable_name}")


def _distinct_sets(encoded: DataFrame, threshold: Fraction) -> DataFrame:
    """Deduplicate sets, returning ``SET_COLUMNS``, the earliest ``place`` and the ``prefix`` of each.

    Two sets are duplicates if they have the same size, bitmaps, prefix and 64-bit hash of all their codes.
    """
    signatures = encoded.withColumns(
        {"size": F.size("codes").cast("long"), **token_bitmaps("codes")}
    ).select(
        F.xxhash64("codes").alias("digest"),
        *SET_COLUMNS[1:],
        F.slice("codes", 1, max_missing_tokens(threshold) + 1).alias("prefix"),
        "place",
    )
    deduplicated = signatures.groupBy(signatures.columns[:-1]).agg(
        F.min("place").alias("place")
    )
    return deduplicated.withColumn("id", F.monotonically_increasing_id()).drop("digest")


def _candidate_sets(
    sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the ``id`` of each set that may match another, with the ``postings`` that could produce the match.

    A semi-join stops at the first match, so no pairs are materialised. Postings of skewed tokens bypass the join.
    """
    num_bins = max(sets.count() // SETS_PER_BIN, CROWDED_HOLDERS)
    postings = sets.select(
        *SET_COLUMNS, F.posexplode("prefix").alias("position", "code")
    )
    postings = postings.selectExpr(*SET_COLUMNS, "size - position AS rest", "code")
    bin_counts = postings.groupBy((F.col("code") % num_bins).alias("bin")).count()
    skewed_bins = workspace.keep(
        bin_counts.filter(F.col("count") >= CROWDED_HOLDERS).select("bin"), "bins"
    )
    in_skewed_bin = F.col("code") % num_bins == F.col("bin")
    unskewed, skewed = (
        postings.join(skewed_bins, in_skewed_bin, how)
        for how in ("left_anti", "left_semi")
    )

    join_condition = (
        F.expr("own.code = other.code")
        & passes_candidate_filters(threshold, "own.", "other.")
        & F.expr("own.id != other.id")
    )
    filtered = unskewed.alias("own").join(
        unskewed.hint("merge").alias("other"), join_condition, "left_semi"
    )
    candidate_postings = filtered.withColumn("is_crowded", F.lit(False)).union(
        skewed.withColumn("is_crowded", F.lit(True))
    )
    postings_by_set = candidate_postings.groupBy("id").agg(
        F.collect_list(F.struct("code", "rest", "is_crowded")).alias("postings")
    )
    return workspace.keep(postings_by_set, "postings")


def _verify(
    candidates: DataFrame,
    suspects: DataFrame,
    members_of: ColumnTransform,
    threshold: Fraction,
) -> DataFrame:
    pairs = candidates.filter(
        passes_candidate_filters(threshold) & (F.col("other_place") < F.col("place"))
    )
    contents = suspects.select("id", "place", "size", "content")
    content_pairs = (
        pairs.select("id", "other_id")
        .distinct()
        .join(contents, "id")
        .join(add_other_prefix(contents), "other_id")
    )
    intersection = F.array_intersect(
        members_of(F.col("content")), members_of(F.col("other_content"))
    )
    overlap = F.size(F.array_remove(intersection.cast("array<string>"), "")).cast(
        "long"
    )
    similar_pairs = content_pairs.filter(
        meets_overlap_threshold(overlap, F.col("size") + F.col("other_size"), threshold)
    )
    return similar_pairs.groupBy("id").agg(F.min("other_place").alias("match"))
