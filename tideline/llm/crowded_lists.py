"""The exact search of posting lists that are too long to compare all their pairs. Built-in functions only.

Two similar sets meet in the list of the first token that they share. The second that they share follows soon after
in both, so they meet again in the far shorter list of that *chain* of two tokens, and so on. A list is replaced by
those of its longer chains for as long as that saves work. What is left is compared in tiles of bounded size.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.postings import (
    POSTING_COLUMNS,
    SET_COLUMNS,
    add_other_prefix,
    meets_overlap_threshold,
    max_missing_tokens,
    join_earliest_posting,
)
from tideline.llm.workspace import Workspace, shuffle_partitions
from tideline.operators.groups import skew_safe_join

# Shuffling a posting takes about as long as filtering this many pairs.
PAIRS_PER_POSTING = 16

# A task compares about this many postings with as many others at a time.
TILE = 2048

POSTING_LIST_KEY = ["parent", "chain", "side"]


def match_skewed_lists(
    postings: DataFrame,
    codes: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    workspace: Workspace,
) -> Iterator[DataFrame]:
    """Tables that together hold a match for every set that ``is_open`` and has one in these lists.

    ``postings`` has ``place``, ``POSTING``, ``is_open`` and its token as ``chain``. ``codes`` has each set's ``id``
    and its tokens from rare to common. ``verify`` takes pairs of postings and writes the ``id`` of those that match.
    """
    postings = postings.withColumn("parent", F.col("chain"))
    for length in count(1):
        lists = workspace.keep(_posting_list_sizes(postings, threshold), "lists")
        costly = (
            _work(lists, "chain")
            .filter(F.col("pairs") > F.col("moves"))
            .select("chain")
        )
        if costly.isEmpty():
            yield verify(_tiled_pairs(postings, lists, threshold))
            return
        longer = workspace.keep(
            _extend_chains(
                skew_safe_join(postings, costly, ["chain"]), codes, length, threshold
            ),
            "chains",
        )
        settled = verify(
            join_earliest_posting(longer.filter("is_open"), longer, ["chain"])
        )
        yield settled
        postings = _mark_matched(postings, settled)
        longer = _mark_matched(longer, settled)

        lists = workspace.keep(_posting_list_sizes(postings, threshold), "lists")
        instead = _work(_posting_list_sizes(longer, threshold), "parent").selectExpr(
            "parent AS chain", "pairs + moves AS instead"
        )
        cheaper = (
            _work(lists, "chain")
            .join(instead, "chain")
            .filter("instead < pairs + moves")
        )
        replaced = workspace.keep(cheaper.select("chain"), "replaced")
        yield verify(
            _tiled_pairs(
                postings, lists.join(replaced, "chain", "left_anti"), threshold
            )
        )
        postings = workspace.keep(
            skew_safe_join(longer, replaced.toDF("parent"), ["parent"]), "chains"
        )


def _mark_matched(postings: DataFrame, settled: DataFrame) -> DataFrame:
    """Sets with a match look for no other, but later ones may still match them."""
    marked = postings.join(
        settled.select("id", F.lit(True).alias("is_settled")), "id", "left"
    )
    return marked.withColumn("is_open", F.expr("is_open AND is_settled IS NULL")).drop(
        "is_settled"
    )


def _extend_chains(
    postings: DataFrame, codes: DataFrame, length: int, threshold: Fraction
) -> DataFrame:
    """A posting for each token that may be the next shared one after a chain of ``length``.

    The position after a set's last token stands for sharing no more, where the chain alone is enough.
    """
    first = F.col("size") - F.col("rest") + length
    last = F.least("size", max_missing_tokens(threshold) + length)

    def step(position: Column) -> Column:
        chain = F.xxhash64("chain", F.get("codes", position.cast("int")))
        return F.struct(
            chain.alias("chain"), (F.col("size") - position + length).alias("rest")
        )

    steps = F.inline(F.transform(F.sequence(first, last), step))
    unfinished = postings.filter(first <= last).join(codes, "id")
    return unfinished.select(
        "place", *SET_COLUMNS, "is_open", F.col("chain").alias("parent"), steps
    )


def _assign_join_sides(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """The postings on the two sides of their list, where those that are ``is_probe`` meet those that ``is_holder``.

    The smaller set of a pair has a rest that would do for a partner of its own size. Postings without such a rest
    never meet each other, so lines that differ only in a rare word or two cost nothing, however many there are.
    """
    is_ample = meets_overlap_threshold(F.col("rest"), 2 * F.col("size"), threshold)
    side = F.col("side")
    roles = {
        "is_probe": F.col("is_open") & (side == is_ample),
        "is_holder": side | is_ample,
    }
    return postings.withColumn("side", F.explode(F.lit([True, False]))).withColumns(
        roles
    )


def _posting_list_sizes(postings: DataFrame, threshold: Fraction) -> DataFrame:
    sizes = F.count_if("is_probe").alias("probes"), F.count_if("is_holder").alias(
        "holders"
    )
    return _assign_join_sides(postings, threshold).groupBy(POSTING_LIST_KEY).agg(*sizes)


def _work(lists: DataFrame, by: str) -> DataFrame:
    """What searching the lists takes: ``pairs`` to filter, and ``moves`` of their postings counted as pairs."""
    moves = F.expr(
        f"sum(IF(least(probes, holders) > 0, probes + holders, 0)) * {PAIRS_PER_POSTING} AS moves"
    )
    return lists.groupBy(by).agg(
        F.expr("sum(double(probes) * holders) AS pairs"), moves
    )


def _tiled_pairs(
    postings: DataFrame, lists: DataFrame, threshold: Fraction
) -> DataFrame:
    """Each probe of those lists beside each holder of its side. Every tile of that grid is a join key of its own."""
    sided = skew_safe_join(
        _assign_join_sides(postings, threshold),
        lists.filter("probes > 0 AND holders > 0"),
        POSTING_LIST_KEY,
    )
    tile = [*POSTING_LIST_KEY, "probes", "holders"]

    def dealt(role: str, own: str, other: str) -> DataFrame:
        return (
            sided.filter(role)
            .withColumn(own, F.pmod(F.xxhash64("id"), F.ceil(F.col(own) / TILE)))
            .withColumn(
                other, F.explode(F.sequence(F.lit(0), F.ceil(F.col(other) / TILE) - 1))
            )
            .select(*tile, "place", *POSTING_COLUMNS)
            .repartition(shuffle_partitions(postings.sparkSession), *tile)
        )

    return dealt("is_probe", "probes", "holders").join(
        add_other_prefix(dealt("is_holder", "holders", "probes")), tile
    )
