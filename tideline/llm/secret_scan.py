"""Finding credentials in texts through an inverted index of trigrams. Built-in functions only.

Each rule's pattern gives a Boolean query over trigrams. Postings are bitmaps of documents, so the query is
answered with bitwise and and or, and the pattern then runs on the candidates alone. A rule without mandatory
trigrams runs on every text.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.columns import prepare_corpus, let
from tideline.llm.trigram_query import MATCH_ALL, Query, trigram_query

# A posting covers the 64 documents whose ids differ only in these last bits.
BLOCK_BITS = 6


class Rule(NamedTuple):
    """A Java pattern that never matches the empty text. A match counts if its ``group`` is long enough."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to telling names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials that their published formats give away.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bbearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_login", r"://[^\s:/@]+:[^\s/@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def _block_id() -> Column:
    return F.shiftright("doc", BLOCK_BITS).alias("block")


def _doc_bitmask() -> Column:
    return F.expr(f"shiftleft(1L, int(doc & {2**BLOCK_BITS - 1}))")


def _trigram_hash(trigram: str) -> Column:
    return F.hash(F.lit(trigram.encode()))


def trigram_postings(docs: DataFrame) -> DataFrame:
    """The index: for the hash of each ``trigram`` and each ``block`` of ids, a bitmap of the ``holders``.

    It is lazy, so a scan builds only the lists that its rules ask for. Write it out to try many rules in turn.
    """
    lowered = prepare_corpus(docs).filter(F.octet_length("text") >= 3)
    lowered = lowered.select(
        _block_id(),
        _doc_bitmask().alias("bit"),
        F.lower("text").cast("binary").alias("bytes"),
    )
    places = lowered.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length("bytes") - 2))
    )
    trigram = F.hash(F.substring("bytes", F.col("at"), 3)).alias("trigram")
    return (
        places.select(trigram, "block", "bit")
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("holders"))
    )


def _matching_docs_bitmap(query: Query | str) -> Column:
    """The bitmap of a block's documents that satisfy a query, given its map of ``lists``."""
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("lists", _trigram_hash(query)), F.lit(0))
    return reduce(
        Column.bitwiseAND if query.needs_all else Column.bitwiseOR,
        map(_matching_docs_bitmap, query.parts),
    )


def _prefix_sums(values: Column) -> Column:
    """The sums of an array's prefixes, by doubling, so that a text of nothing but matches is not quadratic."""

    def double(sums: Column, step: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums,
            lambda value, place: value
            + F.coalesce(F.get(sums, place - reach), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, double
    )


def _match_spans(rule: Rule) -> Column:
    """The rule's leftmost non-overlapping matches in ``text``, placed by their lengths and those of the gaps."""

    def lengths(texts: Column) -> Column:
        return F.transform(texts, lambda each: F.length(each))

    def span(end: Column, length: Column) -> Column:
        return F.struct(
            F.lit(rule.kind).alias("kind"),
            (end - length).alias("start"),
            end.alias("end"),
        )

    def place(matches: Column) -> Column:
        gaps = lengths(F.slice(F.split("text", rule.pattern), 1, F.size(matches)))
        spans = F.zip_with(
            let(
                F.zip_with(gaps, matches, lambda gap, match: gap + match), _prefix_sums
            ),
            matches,
            span,
        )
        judged = (
            lengths(F.regexp_extract_all("text", F.lit(rule.pattern), rule.group))
            if rule.group
            else matches
        )
        return F.array_compact(
            F.zip_with(
                spans,
                judged,
                lambda each, length: F.when(length >= rule.min_length, each),
            )
        )

    found = lengths(F.regexp_extract_all("text", F.lit(rule.pattern), 0))
    return let(found, lambda matches: F.when(F.size(matches) > 0, place(matches)))


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Per input row: ``doc_id`` and its ``spans``, each a ``kind``, a ``start`` and an exclusive ``end``.

    Places count code points from 0. Spans are ordered by start, then as their rules are; those of different
    rules may overlap. Null and empty texts have none. Each row gets the spans of its own text, also a repeated
    one or one without an id, and no rows give no rows. ``index`` is a stored ``trigram_postings`` of ``docs``.

    Other columns are ignored, whatever their names. A text of any length is read whole, by a task that needs
    a few times its size in memory.
    """
    queries = {
        f"candidates_{number}": trigram_query(rule.pattern)
        for number, rule in enumerate(rules)
    }
    indexed = {name: query for name, query in queries.items() if query != MATCH_ALL}
    wanted = sorted(set().union(*(query.trigrams() for query in indexed.values())))
    postings = (trigram_postings(docs) if index is None else index).filter(
        F.col("trigram").isin(*map(_trigram_hash, wanted))
    )
    lists = postings.groupBy("block").agg(
        F.expr("map_from_entries(collect_list(struct(trigram, holders))) AS lists")
    )
    candidates = lists.select(
        "block",
        *(_matching_docs_bitmap(query).alias(name) for name, query in indexed.items()),
    )

    found = [
        (
            F.when(F.col(name).bitwiseAND(_doc_bitmask()) != 0, _match_spans(rule))
            if name in indexed
            else _match_spans(rule)
        )
        for name, rule in zip(queries, rules)
    ]
    by_rule = F.flatten(F.array_compact(F.array(*found)))
    keyed = F.transform(
        by_rule, lambda span, place: F.struct(span["start"], place, span.alias("span"))
    )
    texts = prepare_corpus(docs).select("*", _block_id())
    return texts.join(candidates, "block", "left").select(
        "doc_id", F.sort_array(keyed)["span"].alias("spans")
    )
