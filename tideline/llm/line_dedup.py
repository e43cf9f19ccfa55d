"""Removing the lines that an earlier line of the corpus repeats, word for word or nearly. Built-in functions only."""

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.columns import DOCUMENT_KEY, WORD_PATTERN, prepare_corpus, let
from tideline.llm.prefix_join import find_earlier_matches, coalesce_splits
from tideline.llm.workspace import Workspace


def _has_words(line: Column) -> Column:
    return (F.ascii(line) > ord(" ")) | line.rlike(WORD_PATTERN)


def _split_words(line: Column) -> Column:
    """The words of a line, and perhaps empty texts. A line with no white space but spaces needs no pattern."""
    is_plain = reduce(operator.and_, (~line.contains(space) for space in "\t\v\f\r"))
    return F.when(is_plain, F.split(line, " ")).otherwise(
        F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)
    )


def _line_with_position(line: Column, number: Column) -> Column:
    return F.struct(
        F.struct(*DOCUMENT_KEY, number.alias("number")).alias("place"),
        line.alias("content"),
    )


def _explode_nonblank_lines(corpus: DataFrame) -> DataFrame:
    """The ``place`` and ``content`` of each line that has words.

    Places are made before the lines become rows; afterwards, generated code would hash a text anew for each line.
    """
    return corpus.select(
        F.inline(F.transform(F.split("text", "\n"), _line_with_position))
    ).filter(_has_words(F.col("content")))


def _join_line_content(sets: DataFrame, corpus: DataFrame) -> DataFrame:
    """``sets`` with the line at their ``place`` as ``content``.

    The sets go to their documents. A merge join leaves repeats of a row side by side, so no line is shuffled again.
    """
    document = [F.col("place")[name].alias(name) for name in DOCUMENT_KEY]
    wanted = sets.groupBy(*document).agg(
        F.collect_list(F.struct(*sets.columns)).alias("sets")
    )
    texts = corpus.drop("doc_id").join(wanted.hint("merge"), DOCUMENT_KEY)

    def fetch(lines: Column) -> Column:
        return F.transform(
            "sets", lambda own: own.withField("content", lines[own["place"]["number"]])
        )

    fetched = texts.select(
        *DOCUMENT_KEY, let(F.split("text", "\n"), fetch).alias("sets")
    )
    return fetched.dropDuplicates(DOCUMENT_KEY).select(F.inline("sets"))


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per input row: ``doc_id``, ``n_lines``, ``n_removed`` and the ``text`` without those lines.

    A line goes if its set of words has a Jaccard similarity of ``threshold`` or more to that of any earlier
    line, whether that one stays or not. Earlier means a smaller ``doc_id``, or further up in one text.
    Lines end at line feeds, words at ASCII white space, and letter case counts.

    Lines without words always stay. A null text becomes an empty one, which is one such line. Repeats of
    a row are one document and get the same result; rows without an id come last; different texts under one
    id are taken in a fixed order. No rows give no rows.

    Other columns are ignored, whatever their names. A text of any length is read whole, by a task that needs
    some thirty times its size in memory.
    """
    workspace = Workspace(docs.sparkSession)
    corpus = prepare_corpus(docs)
    with_lines = partial(_join_line_content, corpus=corpus)
    uses = coalesce_splits(corpus).select(
        F.explode(F.split("text", "\n")).alias("line")
    )
    uses = uses.select(F.explode(F.split("line", " ")).alias("member"))
    sets = find_earlier_matches(
        _explode_nonblank_lines(corpus),
        _split_words,
        uses,
        with_lines,
        threshold,
        workspace,
    )
    originals = sets.filter("match IS NULL").select("place.*")
    staying = workspace.keep(
        originals.groupBy(DOCUMENT_KEY).agg(F.collect_list("number").alias("staying")),
        "staying",
    )
    workspace.release_all_but(staying)

    lines = F.col("lines")
    blank = F.filter(
        F.sequence(F.lit(0), F.size(lines) - 1),
        lambda number: ~_has_words(lines[number]),
    )
    return (
        corpus.join(staying, DOCUMENT_KEY, "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn(
            "staying", F.sort_array(F.concat(F.coalesce("staying", F.array()), blank))
        )
        .select(
            "doc_id",
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size("staying")).cast("long").alias("n_removed"),
            F.array_join(
                F.transform("staying", lambda number: lines[number]), "\n"
            ).alias("text"),
        )
    )
