"""Per-partition compression codec selection based on measured size and read cost."""

import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.functions.boundaries import PARTITION
from tideline.functions.names import quoted
from tideline.operators.rewriting import MB, copy_folders
from tideline.session import create_small_df
from tideline.sources.change import Change, changing, retried, unshuffled
from tideline.sources.family import Family, Snapshot
from tideline.sources.layout import FILE

# Spark codec name -> (Arrow codec name, Arrow compression level, file name suffix).
CODECS = {
    "lz4_raw": ("lz4", None, ".lz4raw.parquet"),
    "snappy": ("snappy", None, ".snappy.parquet"),
    "zstd": ("zstd", 3, ".zstd.parquet"),
    "gzip": ("gzip", 6, ".gz.parquet"),
}

# Gzip is benchmarked only if requested or already in use: zstd compresses about as well and is much faster.
DEFAULT_CODECS = ("lz4_raw", "snappy", "zstd")

TRIAL_SCHEMA = "partition_number int, codec string, row_count long, rows_using long, bytes long, seconds double"
CHOICE_SCHEMA = """partition_number int, row_count long, codec_before string, codec_after string,
    size_saving double, read_cost_ratio double, is_rewritten boolean"""


@dataclass(frozen=True)
class CompressionGoals:
    """Thresholds for a rewrite: the minimum fraction of bytes saved and the maximum read slowdown.

    Read cost is the time to open the partition, transfer its bytes and decode them.
    """

    min_saving: float = 0.1
    max_slowdown: float = 1.1
    seconds_to_open: float = 0.005
    bytes_per_second: int = 50 * MB

    def read_cost(
        self, size_bytes: Column | int, decoding_seconds: Column | float
    ) -> Column | float:
        return (
            self.seconds_to_open + size_bytes / self.bytes_per_second + decoding_seconds
        )


def measure_codecs(
    snapshot: Snapshot,
    table: str,
    partitions: Sequence[int],
    codecs: Sequence[str] = DEFAULT_CODECS,
) -> DataFrame:
    """Measure the encoded size (``bytes``) and decoding time (``seconds``) per partition and codec.

    Every row is benchmarked in memory by the task that reads it; no table data is shuffled or written.
    ``rows_using`` counts the rows currently stored with that codec.
    """
    folders = snapshot.layout.folders(table, partitions)
    columns = snapshot.layout.table(table).schema.names
    current_codecs = [
        codec
        for (codec,) in snapshot.files(folders)
        .select(_codec_from_path("path"))
        .distinct()
        .collect()
    ]
    candidates = {
        codec: settings
        for codec, settings in CODECS.items()
        if codec in (*codecs, *current_codecs)
    }
    return (
        snapshot.scan(table, folders, positions=True)
        .select(
            PARTITION, _codec_from_path(FILE).alias("_codec"), *map(quoted, columns)
        )
        .mapInArrow(_make_codec_benchmark(candidates), TRIAL_SCHEMA)
        .groupBy("partition_number", "codec")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "rows_using", "bytes", "seconds")
            )
        )
    )


def _codec_from_path(path_col: str) -> Column:
    return F.coalesce(
        *(
            F.when(F.col(path_col).endswith(suffix), codec)
            for codec, (*_, suffix) in CODECS.items()
        )
    )


def _make_codec_benchmark(
    codecs: dict[str, tuple],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a function that maps batches of (partition, current codec, table columns) to ``TRIAL_SCHEMA`` rows."""
    schema = to_arrow_schema(StructType.fromDDL(TRIAL_SCHEMA))

    def benchmark_codec(
        data: pa.Table, codec: str, level: int | None
    ) -> tuple[int, float]:
        sink = pa.BufferOutputStream()
        pq.write_table(
            data, sink, compression=codec, compression_level=level, store_schema=False
        )
        encoded = sink.getvalue()
        start_time = time.thread_time()
        pq.ParquetFile(pa.BufferReader(encoded)).read(use_threads=False)
        return encoded.size, time.thread_time() - start_time

    def benchmark_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for partition in pc.unique(batch[0]).to_pylist():
                rows = pa.table(batch.filter(pc.equal(batch[0], partition)))
                data = rows.select(range(2, rows.num_columns))
                for codec, (arrow_name, level, _) in codecs.items():
                    rows_using = pc.sum(pc.equal(rows[1], codec), min_count=0).as_py()
                    results.append(
                        (
                            partition,
                            codec,
                            len(rows),
                            rows_using,
                            *benchmark_codec(data, arrow_name, level),
                        )
                    )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, result)) for result in results], schema
            )

    return benchmark_batches


def choose_codecs(
    benchmarks_df: DataFrame, goals: CompressionGoals = CompressionGoals()
) -> DataFrame:
    """Return each partition's current benchmark as ``old`` and the smallest meeting ``goals``, if any, as ``new``.

    Decoding speed is averaged over all partitions because timings of small partitions are noisy. The
    window functions process only one row per partition and codec.
    """
    by_codec = Window.partitionBy("codec")
    by_partition = Window.partitionBy("partition_number")
    seconds = (
        F.col("row_count")
        * F.sum("seconds").over(by_codec)
        / F.sum("row_count").over(by_codec)
    )
    candidates_df = benchmarks_df.withColumn(
        "trial", F.struct("bytes", "codec", seconds.alias("seconds"))
    )
    new_cost, old_cost = (
        goals.read_cost(F.col(f"{name}.bytes"), F.col(f"{name}.seconds"))
        for name in ("trial", "old")
    )
    saves_enough = F.col("trial.bytes") <= F.col("old.bytes") * (1 - goals.min_saving)
    return (
        candidates_df.withColumn(
            "old", F.max_by("trial", F.struct("rows_using", "trial")).over(by_partition)
        )
        .groupBy("partition_number", "row_count", "old")
        .agg(
            F.min(
                F.when(
                    saves_enough & (new_cost <= old_cost * goals.max_slowdown),
                    F.col("trial"),
                )
            ).alias("new")
        )
    )


def _bytes_by_partition(snapshot: Snapshot, folders: list[str]) -> dict[int, int]:
    return dict(snapshot.files(folders).groupBy(PARTITION).sum("length").collect())


def _recompress_if_beneficial(
    change: Change, table: str, choices: list[Row], goals: CompressionGoals
) -> dict[int, tuple]:
    """Rewrite partitions that share a new codec, keeping only the rewrites whose output files meet the goals."""
    base = change.base
    layout = change.base.layout
    codec = choices[0].new.codec
    folders = layout.folders(table, (choice.partition_number for choice in choices))
    new_folders = copy_folders(
        change, table, folders, None if layout.table(table).order else unshuffled, codec
    )
    old_bytes = _bytes_by_partition(base, folders)
    new_bytes = _bytes_by_partition(base, new_folders)
    accepted = {}
    for partition, _, old, new in choices:
        saving = 1 - new_bytes[partition] / old_bytes[partition]
        slowdown = goals.read_cost(new_bytes[partition], new.seconds) / goals.read_cost(
            old_bytes[partition], old.seconds
        )
        if saving >= goals.min_saving and slowdown <= goals.max_slowdown:
            accepted[partition] = codec, saving, slowdown
    change.take_back(
        table,
        (
            folder
            for folder in new_folders
            if layout.partition_of(folder) not in accepted
        ),
    )
    change.drop(table, layout.folders(table, accepted))
    return accepted


@retried
def recompress(
    family: Family,
    table: str,
    partitions: Sequence[int],
    goals: CompressionGoals = CompressionGoals(),
) -> DataFrame:
    """Rewrite the partitions that benefit from another codec, and return a ``CHOICE_SCHEMA`` row per partition.

    In-memory benchmarks select a candidate codec. The files actually written determine whether the
    rewrite is kept and what saving is reported.
    """
    with changing(family) as change:
        choices = choose_codecs(
            measure_codecs(change.base, table, partitions), goals
        ).collect()
        choices_by_codec, accepted = defaultdict(list), {}
        for choice in choices:
            if choice.new is not None:
                choices_by_codec[choice.new.codec].append(choice)
        for codec_choices in choices_by_codec.values():
            accepted |= _recompress_if_beneficial(change, table, codec_choices, goals)
    results = [
        (
            partition,
            row_count,
            old.codec,
            *accepted.get(partition, (old.codec, 0.0, 1.0)),
            partition in accepted,
        )
        for partition, row_count, old, _ in choices
    ]
    return create_small_df(family.spark, results, CHOICE_SCHEMA)
