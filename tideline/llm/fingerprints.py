"""Document fingerprints after Theobald et al., "SpotSigs" (2008). Built-in functions only.

A *spot signature* is an anchor, one of a few very common words, with the chain of content words that follows
it. Running text is full of anchors while menus, lists and advertisements have few, so two pages with one
article in different surroundings have nearly the same signatures.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.columns import DOCUMENT_KEY, prepare_corpus, let, null_to_empty
from tideline.llm.prefix_join import (
    find_earlier_matches,
    coalesce_splits,
    length_partition,
)
from tideline.llm.workspace import Workspace
from tideline.operators.groups import skew_safe_join

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = tuple("""
    a an the am is are was were be been has have had do does did can will
    der die das den dem ein eine einen ist sind war wird werden hat haben
    le la les un une des est sont ont été
    el los las una es son fue ha han
    """.split())

# Conjunctions, prepositions and pronouns of those languages, which chains skip as they skip anchors.
STOP_WORDS = tuple("""
    and or but of to in on at by for from with as it this that not
    und oder von zu mit im auf für als sich nicht
    et ou de du en dans sur par pour que qui pas
    y o del por para con se su no
    """.split())


@dataclass(frozen=True)
class SpotSigs:
    """A chain has ``chain_length`` content words, taking every ``spot_distance``-th after its anchor.

    Anchors leave little of a short text, so a content word acts as one if it is among both the first and the last
    ``sparse_words`` of its text. They leave nothing of a table or another language, so it also does once that many
    content words have gone by without an anchor. Either way, one more word changes this for one word at most.
    """

    anchors: tuple[str, ...] = ANCHORS
    stop_words: tuple[str, ...] = STOP_WORDS
    chain_length: int = 3
    spot_distance: int = 1
    sparse_words: int = 32

    def _chains(self, words: Column, content: Column) -> Column:
        def signature(anchor: Column, content_before: Column) -> Column:
            places = (
                content_before + self.spot_distance * link - 1
                for link in range(1, self.chain_length + 1)
            )
            return F.hash(anchor, *(F.get(content, place) for place in places))

        def at_stop(place: Column, stops_before: Column) -> Column:
            spot = F.struct(
                words[place].alias("anchor"),
                (place - stops_before).alias("content_before"),
            )
            return F.when(words[place].isin(*self.anchors), spot)

        def from_each(start: Column, end: Column) -> Column:
            each = F.transform(
                F.sequence(start, end - 1),
                lambda place: signature(content[place], place + 1),
            )
            return F.when(start < end, each)

        def of_spots(spots: Column) -> Column:
            cuts = spots["content_before"]
            count = F.size(content)
            sparse = F.lit(self.sparse_words)
            starts = F.array_prepend(cuts, 0)
            ends = F.array_append(cuts, count)
            bare = F.zip_with(
                starts, ends, lambda start, end: from_each(start + sparse, end)
            )
            short = from_each(
                F.greatest(count - sparse, F.lit(0)), F.least(count, sparse)
            )
            fallbacks = F.flatten(F.array_compact(F.array_append(bare, short)))
            return F.concat(F.zip_with(spots["anchor"], cuts, signature), fallbacks)

        stops = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda place: self._is_skipped(words[place]),
        )
        return let(F.array_compact(F.transform(stops, at_stop)), of_spots)

    def _is_skipped(self, word: Column) -> Column:
        return word.isin(*self.anchors, *self.stop_words)

    def signatures(self, text: Column | str) -> Column:
        """The sorted set of a text's signatures, as 32-bit hashes. It is never empty.

        Words are runs of letters and digits, in lower case. A text without anchors or content words is its
        own one signature, and null counts as empty.
        """

        def of_words(words: Column) -> Column:
            content = F.filter(words, lambda word: ~self._is_skipped(word))
            return F.when(
                F.size(words) > 0,
                let(content, lambda bound: self._chains(words, bound)),
            )

        def or_whole_text(chains: Column) -> Column:
            return F.when(F.size(chains) > 0, chains).otherwise(
                F.array(F.hash(null_to_empty(text)))
            )

        words = F.regexp_extract_all(
            F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
        return F.sort_array(F.array_distinct(let(let(words, of_words), or_whole_text)))


def fingerprint(signatures: Column | str) -> Column:
    """A set of signatures as text: eight hexadecimal digits for each."""
    digits = F.transform(
        signatures, lambda each: F.lpad(F.hex(each.cast("long") + 2**31), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def signature_similarity(
    left: Column | str, right: Column | str, floor: float
) -> Column:
    """The Jaccard similarity of two sets of signatures, or 0 if it is below ``floor``.

    Sets whose length partitions are too far apart to reach ``floor`` are not compared at all.
    """
    sizes = F.size(left), F.size(right)
    apart = F.abs(length_partition(sizes[0], floor) - length_partition(sizes[1], floor))

    def pruned(shared: Column) -> Column:
        jaccard = shared / (sizes[0] + sizes[1] - shared)
        return F.when(jaccard >= floor, jaccard).otherwise(0.0)

    return F.when(apart > 1, 0.0).otherwise(
        let(F.size(F.array_intersect(left, right)), pruned)
    )


def compare_texts(
    rows: DataFrame,
    others: Mapping[str, str],
    floor: float = 0.02,
    spots: SpotSigs = SpotSigs(),
) -> DataFrame:
    """``rows`` with the ``fingerprint`` of their ``text``, compared with those of other text columns.

    For each name and column in ``others`` it adds ``<name>_fingerprint`` and the ``likeness`` ``near_<name>``.
    Columns of these names are replaced. Equal texts, null and empty ones too, have equal fingerprints and a
    likeness of 1. Each row is worked on alone, so repeated rows and null ids do not matter. A text of any
    length is read whole, by a task that needs some thirty times its size in memory.
    """
    texts = {"fingerprint": "text"} | {
        f"{name}_fingerprint": column for name, column in others.items()
    }
    signed = rows.withColumns(
        {name: spots.signatures(column) for name, column in texts.items()}
    )
    nearness = {
        f"near_{name}": signature_similarity(
            "fingerprint", f"{name}_fingerprint", floor
        )
        for name in others
    }
    return signed.withColumns(nearness).withColumns(
        {name: fingerprint(name) for name in texts}
    )


def match_documents(
    docs: DataFrame, threshold: float = 0.75, spots: SpotSigs = SpotSigs()
) -> DataFrame:
    """Per input row: ``doc_id``, ``is_copy`` and ``match_id``, an earlier document with like signatures.

    Like means a Jaccard similarity of ``threshold`` or more. The search is exact: an inverted index,
    partitioned by set length, is pruned by rarity and position. Repeats of a row are one document, rows
    without an id come last, and no rows give no rows. Other columns are ignored, whatever their names.
    Null and empty texts are copies of each other. A text of any length is read whole, as in ``compare_texts``.
    """
    workspace = Workspace(docs.sparkSession)
    place = F.struct(*DOCUMENT_KEY, "doc_id").alias("place")
    signed = workspace.keep(
        prepare_corpus(docs).select(place, spots.signatures("text").alias("content")),
        "signatures",
    )
    firsts = workspace.keep(
        signed.groupBy("content").agg(F.min("place").alias("place")), "firsts"
    )
    uses = coalesce_splits(firsts).select(F.explode("content").alias("member"))
    sets = find_earlier_matches(
        firsts,
        lambda own: own,
        uses,
        lambda some: some.join(firsts, "place"),
        threshold,
        workspace,
    )
    known = sets.join(firsts, "place").withColumnRenamed("place", "first")
    match = F.when(F.col("first") < F.col("place"), F.col("first")).otherwise(
        F.col("match")
    )
    return skew_safe_join(signed, known, ["content"]).select(
        "place.doc_id",
        match.isNotNull().alias("is_copy"),
        match["doc_id"].alias("match_id"),
    )
