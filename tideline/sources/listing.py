"""List the files under a folder as DataFrames, on local disk, HDFS or an object store.

If Arrow can open the filesystem by URI, tasks list their assigned folders and read only those files' footers. Any
other filesystem is listed once by Spark's own readers, and that listing is joined with the requested names.
Neither approach collects file names, although Spark keeps its listing in the file index, as it does for any table.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyarrow.parquet import read_metadata
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.session import create_small_df
from tideline.sources.folders import open_folder

# Maps Hadoop URI schemes to their Arrow equivalents, for filesystems that tasks can open without Hadoop.
ARROW_SCHEMES = {
    "file": "file",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

# Captures the scheme and authority of a URI.
URI_PREFIX_PATTERN = r"([^:]+):(?://([^/]*))?+"

FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FOOTER_SCHEMA = "name string, length bigint, row_count bigint, codec string"

# Listing is I/O-bound rather than CPU-bound, so keep tasks small.
FILES_PER_TASK = 1000


class FileListing:
    """Lists files under ``root`` in folders matching the glob ``pattern``. File names are relative to the root."""

    def __init__(self, spark: SparkSession, root: str, pattern: str = ""):
        self._spark = spark
        self._root = open_folder(spark, root).uri
        self._pattern = pattern
        self._scheme, self._authority, self._path = re.fullmatch(
            f"{URI_PREFIX_PATTERN}(.*)", self._root
        ).groups("")

    def name_of(self, uri: Column | str) -> Column:
        """Extract the relative file name from a percent-encoded URI as reported by Spark."""
        encoded = F.regexp_extract(
            uri,
            f"{URI_PREFIX_PATTERN}(?:/[^/]*){{{self._path.rstrip('/').count('/')}}}/(.*)",
            3,
        )
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    def files(self) -> DataFrame:
        """Return the ``name``, ``folder`` and ``length`` of every non-hidden file, without opening any."""
        num_tasks = self._spark.sparkContext.defaultParallelism
        # Without coalescing, Spark would plan as many tasks as it needs to read the file contents.
        return (
            self._scan("binaryFile", FILE_LISTING_SCHEMA)
            .select("name", "folder", "length")
            .coalesce(num_tasks)
        )

    def texts(self, names_df: DataFrame) -> DataFrame:
        """Return the ``name`` and ``text`` of the small files listed in a single-column DataFrame."""
        if self._arrow_uri is None:
            files_df = self._scan("binaryFile", FILE_LISTING_SCHEMA).join(
                names_df.toDF("name"), "name", "left_semi"
            )
            return files_df.selectExpr("name", "string(content) AS text")

        def read_text(
            filesystem: fs.FileSystem, root: str, name: str
        ) -> Iterator[tuple]:
            with filesystem.open_input_stream(f"{root}/{name}") as stream:
                yield name, stream.read().decode()

        return self._in_tasks(names_df, read_text, "name string, text string")

    def footers(self, folders_df: DataFrame) -> DataFrame:
        """Return the ``FOOTER_SCHEMA`` columns and ``folder`` for each Parquet file in the given folders.

        ``folders_df`` must have a single column containing the folder names.
        """
        if self._arrow_uri is None:
            return self._scanned_footers(folders_df.toDF("folder"))

        def read_footers(
            filesystem: fs.FileSystem, root: str, folder: str
        ) -> Iterator[tuple]:
            for file in filesystem.get_file_info(fs.FileSelector(f"{root}/{folder}")):
                if file.is_file and not file.base_name.startswith(("_", ".")):
                    footer = read_metadata(file.path, filesystem=filesystem)
                    codec = (
                        footer.row_group(0).column(0).compression.lower()
                        if footer.num_row_groups
                        else None
                    )
                    yield f"{folder}/{file.base_name}", file.size, footer.num_rows, codec

        return _with_folder_column(
            self._in_tasks(folders_df, read_footers, FOOTER_SCHEMA)
        )

    def _scanned_footers(self, folders_df: DataFrame) -> DataFrame:
        """Collect footer statistics with a Spark scan.

        Requesting a column that no file has makes Spark read only footers. Only the requested files must be readable.
        """
        counts_df = (
            self._scan("parquet", "_none int", ignoreCorruptFiles=True)
            .groupBy("name")
            .count()
        )
        unreadable_error = F.raise_error(
            F.concat(F.lit("no rows can be read from "), "name")
        )
        suffix = F.regexp_extract("name", r"\.([a-z0-9]+)\.parquet$", 1)
        codec = (
            F.when(suffix == "gz", "gzip")
            .when(suffix.rlike(r"^(c\d+)?$"), "uncompressed")
            .otherwise(suffix)
        )
        files_df = (
            self.files()
            .join(folders_df, "folder", "left_semi")
            .join(counts_df, "name", "left")
        )
        row_count = F.coalesce("count", unreadable_error).alias("row_count")
        return files_df.select(
            "name", "length", row_count, codec.alias("codec"), "folder"
        )

    @cached_property
    def _arrow_uri(self) -> str | None:
        """The root's Arrow URI, or None if Arrow lacks the scheme or cannot find the root with its own credentials."""
        if self._scheme not in ARROW_SCHEMES:
            return None
        uri = f"{ARROW_SCHEMES[self._scheme]}://{self._authority}{quote(self._path)}"
        try:
            filesystem, root = fs.FileSystem.from_uri(uri)
            return (
                uri
                if filesystem.get_file_info(root).type == fs.FileType.Directory
                else None
            )
        except (OSError, pa.ArrowException):
            return None

    def _scan(self, file_format: str, schema: str, **options: bool) -> DataFrame:
        """Read all matching files with Spark, adding ``name`` and ``folder`` columns."""
        path = f"{self._root}/{self._pattern}"
        try:
            df = self._spark.read.load(
                path,
                file_format,
                schema,
                recursiveFileLookup=True,
                ignoreMissingFiles=True,
                **options,
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return create_small_df(
                self._spark, [], f"{schema}, name string, folder string"
            )
        return _with_folder_column(
            df.withColumn("name", self.name_of("_metadata.file_path"))
        )

    def _in_tasks(
        self, names_df: DataFrame, read_fn: Callable[..., Iterable[tuple]], schema: str
    ) -> DataFrame:
        uri = self._arrow_uri
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(uri)
            for batch in batches:
                if rows := [
                    row
                    for name in batch[0].to_pylist()
                    for row in read_fn(filesystem, root, name)
                ]:
                    yield pa.record_batch(list(zip(*rows)), arrow_schema)

        num_tasks = max(
            self._spark.sparkContext.defaultParallelism,
            names_df.count() // FILES_PER_TASK,
        )
        return (
            names_df.toDF("name")
            .repartition(num_tasks, "name")
            .mapInArrow(read_partition, schema)
        )


def _with_folder_column(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("folder", F.regexp_extract("name", "(.*)/", 1))
