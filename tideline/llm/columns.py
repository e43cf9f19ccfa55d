"""Column expressions and small DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.groups import with_window_measures, sum_before

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies and orders documents; see ``prepare_corpus``.
DOCUMENT_KEY = ["doc", "version"]

MAX_DOC_ID = 2**63 - 1


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def prepare_corpus(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and the non-null ``DOCUMENT_KEY`` columns.

    ``doc`` is the id, or ``MAX_DOC_ID`` if the id is null. ``version`` is a hash of the text, so
    different texts with the same id stay distinct while duplicate rows count as one document.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("doc"),
        F.hash(null_to_empty("text")).cast("long").alias("version"),
        null_to_empty("text").alias("text"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, avoiding rounding errors for sets exactly at the threshold."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and at most at 1, not at {threshold}"
        )
    return ratio


def rank_in_class(
    df: DataFrame, by: Sequence[str], class_size: Column, sort_hash: Column
) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` within each class, in an order determined by ``sort_hash``.

    Each class is ranked in chunks. The chunk count grows with the square root of ``class_size``, which
    keeps both the size and the number of chunks small.
    """
    chunk = F.pmod("lot", F.ceil(F.sqrt(class_size) / 4))
    return with_window_measures(
        df.withColumn("lot", sort_hash), by, ["lot"], chunk, rank=sum_before(F.lit(1))
    ).drop("lot")
