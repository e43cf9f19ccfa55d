"""Tokenized rows, decoded through a broadcast join with the vocabulary's id-to-bytes lookup table."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from tideline.llm.arrays import frugal, counts_to_offsets, slice_by_weight
from tideline.llm.vocabulary import Vocabulary
from tideline.session import create_small_df

# Token ids per batch, unless a single row has more. Much larger rows become humongous allocations in the JVM,
# and a steady stream of those makes the garbage collector grow the heap to its limit.
IDS_PER_BATCH = 50_000


def batch_to_single_row(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {"rows": pa.ListArray.from_arrays([0, len(batch)], batch.to_struct_array())}
    )


def _decode_token_ids(ids: pa.ListArray, pieces: pa.RecordBatch) -> pa.Array:
    """Look up and concatenate the byte pieces for each list of token ids."""
    piece_indices = pc.index_in(ids.flatten(), pieces["id"])
    if piece_indices.null_count:
        raise RuntimeError("a batch of ids was parted from its pieces")
    lists = pa.ListArray.from_arrays(
        counts_to_offsets(ids.value_lengths()),
        pieces["piece"].fill_null(b"").take(piece_indices),
    )
    return pc.binary_join(lists, pa.scalar(b"", lists.values.type))


@dataclass(frozen=True)
class Tokens:
    """Rows with an ``ids`` array, packed into ``batches`` so a join handles each distinct id once per batch."""

    batches: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Tokens":
        """Batch any DataFrame with an ``ids`` column. Null arrays become empty, and ``decoded`` is dropped."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in slice_by_weight(
                    batch["ids"].value_lengths().to_numpy(), IDS_PER_BATCH
                ):
                    yield batch_to_single_row(batch[row_slice])

        df = df.drop("decoded").withColumn(
            "ids", F.coalesce("ids", F.array()).cast("array<int>")
        )
        return cls(
            df.mapInArrow(pack_batches, StructType().add("rows", ArrayType(df.schema)))
        )

    def rows(self) -> DataFrame:
        return self.batches.select(F.inline("rows"))

    def decode(self, vocabulary: Vocabulary) -> DataFrame:
        """Return the rows with a ``decoded`` text column, preserving all input columns regardless of name.

        Special tokens are included in the text. Null and out-of-vocabulary ids are skipped, an empty array decodes
        to an empty string, and invalid UTF-8 becomes U+FFFD. The lookup table is bounded by the vocabulary size and
        is broadcast, so there is no shuffle and each batch arrives directly after the pieces joined to its ids.
        """

        @frugal
        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffered_pieces = []
            for batch in batches:
                while (
                    packed_index := batch["rows"].is_valid().index(True).as_py()
                ) >= 0:
                    rows = pa.RecordBatch.from_struct_array(
                        batch["rows"][packed_index].values
                    )
                    pieces = pa.concat_batches(
                        [
                            *buffered_pieces,
                            batch[: packed_index + 1].drop_columns("rows"),
                        ]
                    )
                    yield rows.append_column(
                        "decoded", _decode_token_ids(rows["ids"], pieces)
                    )
                    buffered_pieces = []
                    batch = batch[packed_index + 1 :]
                buffered_pieces.append(batch.drop_columns("rows"))

        pieces_df = create_small_df(
            self.batches.sparkSession,
            vocabulary.pieces().items(),
            "id int, piece binary",
        )
        null_id = F.lit(None).cast("int")
        null_rows = F.lit(None).cast(self.batches.schema["rows"].dataType)
        distinct_ids = F.array_except(F.flatten("rows.ids"), F.array(null_id))
        lookups = F.transform(
            distinct_ids,
            lambda token_id: F.struct(token_id.alias("id"), null_rows.alias("rows")),
        )
        probe_df = self.batches.select(
            F.inline(F.array_append(lookups, F.struct(null_id.alias("id"), "rows")))
        )
        joined_df = probe_df.join(F.broadcast(pieces_df), "id", "left")
        decoded_df = joined_df.mapInArrow(
            decode_batches, self.rows().schema.toNullable().add("decoded", BinaryType())
        )
        return decoded_df.withColumn(
            "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
        )
