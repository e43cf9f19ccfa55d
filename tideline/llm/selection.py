"""Filter documents using an operator's results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.hashing import row_hash


def keep_group_representatives(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one unmodified row per group, keeping the row whose id equals the group id.

    ``groups`` must have ``doc_id`` and ``component_id``. Rows with a null id belong to no group and are all kept.
    """
    representative_ids = groups.filter("doc_id = component_id").select("doc_id")
    hashed_rows = docs.select(
        "doc_id", row_hash(docs.schema).alias("hash"), F.struct("*").alias("row")
    )
    ranked = hashed_rows.join(representative_ids, "doc_id", "left_semi").withColumn(
        "repeat", F.row_number().over(Window.partitionBy("doc_id").orderBy("hash"))
    )
    return (
        ranked.filter("repeat = 1")
        .select("row.*")
        .union(docs.filter(F.isnull("doc_id")))
    )
