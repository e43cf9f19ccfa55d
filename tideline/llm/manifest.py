"""Merkle manifest of a dataset: a root hash that commits to every row, with a short inclusion proof per row.

Each row is a leaf. The rows of one group, such as a language, form a subtree ordered by id, and the subtree
roots form the top tree. Both are stored as postorder logs; see ``postorder_log``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.names import quoted
from tideline.llm.postorder_log import (
    BLOCK_LEVELS,
    root_from_proof,
    is_root,
    with_inclusion_proofs,
    write_log,
)
from tideline.llm.workspace import Workspace
from tideline.operators.groups import skew_safe_join, add_row_numbers
from tideline.session import create_small_df

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

HEADER_SCHEMA = "root string, fields array<string>"
TABLES = ("entries", "log", "top_log")


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of the concatenated fields, encoded unambiguously as ``<bytes>:<text>`` or ``-`` for null."""
    values = [F.col(quoted(name)).cast("string") for name in fields]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    ]
    return F.sha2(F.concat(*encoded), 256)


@dataclass(frozen=True)
class Manifest:
    """``entries`` has each row's ``doc_id``, ``leaf`` and position: its ``tree``, the tree's ``size`` and its ``index``.

    Trees are numbered in group order, so a tree's number is its index in the top tree.
    """

    root: str | None
    fields: Sequence[str]
    entries: DataFrame
    log: DataFrame
    top_log: DataFrame
    block_levels: int = BLOCK_LEVELS

    def save(self, path: str) -> None:
        """Write the manifest to a new directory, to be shipped with the dataset. The header is written last."""
        for name in TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        create_small_df(
            self.log.sparkSession, [(self.root, self.fields)], HEADER_SCHEMA
        ).write.parquet(f"{path}/header")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        root, fields = spark.read.parquet(f"{path}/header").first()
        return cls(
            root, fields, *(spark.read.parquet(f"{path}/{name}") for name in TABLES)
        )

    def proofs(self) -> DataFrame:
        """Return each row's inclusion proof: ``doc_id``, ``leaf``, its group's ``subroot`` and its ``path`` to the root."""
        return self._with_proofs(self.entries).select(
            "doc_id", "leaf", "subroot", "path"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of ``docs``, returning its ``proofs`` entry, ``folded_root`` and a ``verified`` flag.

        ``folded_root`` is recomputed from the row's current values and the recorded path. If several entries share
        an id, the one with a matching digest is used, or else the first. An unknown id has no entry and is not verified.
        """
        digests = docs.select("doc_id", leaf_digest(self.fields).alias("presented"))
        first_entry = F.min(F.struct("tree", "index", "size", "leaf"))
        entries_by_digest = self.entries.groupBy(F.col("leaf").alias("presented")).agg(
            first_entry.alias("equal")
        )
        entries_by_id = self.entries.groupBy("doc_id").agg(
            first_entry.alias("namesake")
        )
        joined = skew_safe_join(
            skew_safe_join(digests, entries_by_digest, ["presented"], "left"),
            entries_by_id,
            ["doc_id"],
            "left",
        )
        matched_entries = joined.select(
            "doc_id", "presented", F.inline(F.array(F.coalesce("equal", "namesake")))
        )
        computed_root = root_from_proof(F.col("presented"), F.col("path")).alias(
            "folded_root"
        )
        is_verified = F.coalesce(F.col("folded_root") == self.root, F.lit(False))
        proofs_df = self._with_proofs(matched_entries).select(
            "doc_id", "leaf", "subroot", "path", computed_root
        )
        return proofs_df.withColumn("verified", is_verified)

    def missing_from(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of entries with no matching row in ``docs``: deleted or modified rows."""
        digests = docs.select(leaf_digest(self.fields).alias("leaf")).distinct()
        return skew_safe_join(self.entries, digests, ["leaf"], "left_anti").select(
            "doc_id", "leaf"
        )

    def _with_proofs(self, entries: DataFrame) -> DataFrame:
        subroots = with_inclusion_proofs(
            self.top_log.filter("level = 0"), self.top_log, self.block_levels
        )
        subroots = subroots.selectExpr(
            "index AS tree", "digest AS subroot", "path AS top_path"
        )
        proofs_df = with_inclusion_proofs(
            skew_safe_join(entries, subroots, ["tree"], "left"),
            self.log,
            self.block_levels,
        )
        return proofs_df.withColumn("path", F.concat("path", "top_path"))


def build_manifest(
    docs: DataFrame,
    by: str = "lang",
    fields: Sequence[str] = FIELDS,
    block_levels: int = BLOCK_LEVELS,
) -> Manifest:
    """Build a manifest over ``fields`` of ``docs``, with one subtree per value of ``by`` (null first, then byte order).

    Texts of any length are hashed in full on the map side; only digests are shuffled. Null and empty strings hash
    differently. Null ids sort first in their tree, ties on id are broken by digest, and each duplicate row gets
    its own leaf. Other columns are ignored, regardless of name. For empty input the root is ``None``.
    """
    workspace = Workspace(docs.sparkSession)
    leaves = docs.select(
        F.col(quoted(by)).alias("group"), "doc_id", leaf_digest(fields).alias("leaf")
    )
    leaves = workspace.keep(leaves, "leaves")
    numbered_leaves = add_row_numbers(
        leaves, ["group", "doc_id", "leaf"], "place", first=0
    )
    workspace.release(leaves)
    groups = numbered_leaves.groupBy("group").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    groups = add_row_numbers(groups, ["first"], "tree", first=0)
    entries = skew_safe_join(numbered_leaves, groups, ["group"]).selectExpr(
        "doc_id", "leaf", "tree", "size", "place - first AS index"
    )

    log = write_log(
        workspace, entries.withColumnRenamed("leaf", "digest"), block_levels
    )
    subroots = log.filter(is_root()).selectExpr(
        "0L AS tree", f"{groups.count()}L AS size", "tree AS index", "digest"
    )
    top_log = write_log(workspace, subroots, block_levels)
    (root,) = top_log.filter(is_root()).agg(F.min("digest")).first()
    return Manifest(root, list(fields), entries, log, top_log, block_levels)
