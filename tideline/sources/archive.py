"""Archive storage: one self-contained Parquet dataset per table and partition."""

import contextlib
import json
from collections.abc import Iterator

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.errors import InvalidSetup
from tideline.functions.boundaries import PARTITION
from tideline.functions.names import is_archive_of
from tideline.functions.time_keys import KeyClass
from tideline.session import create_small_df
from tideline.sources.folders import open_folder
from tideline.sources.layout import Table

# Column holding the name of each row's source archive.
ARCHIVE_NAME = "_archive"

SCHEMA_FILE = "_schema.json"


class Archive:
    """A directory of immutable archives, each written to a hidden path and renamed once verified."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = open_folder(spark, path)

    def check_usable(self, apart_from: str | None = None) -> None:
        """Raise ``InvalidSetup`` if the directory is inside ``apart_from`` or fails a write/read probe."""
        if apart_from and f"{self.folder.uri}/".startswith(
            f"{open_folder(self.spark, apart_from).uri}/"
        ):
            raise InvalidSetup(
                f"the archives at {self.folder.uri} would lie inside their tables' storage"
            )
        probe_file = self.folder.claim(".probe-")
        try:
            self.folder.write_new(probe_file, probe_file.encode())
            self.folder.read(probe_file)
            self.folder.discard(probe_file)
        except (OSError, Py4JError) as error:
            raise InvalidSetup(
                f"archives cannot be written to {self.folder.uri}: {error}"
            ) from error

    def names(self, table: Table | None = None) -> list[str]:
        """List the names of published archives, optionally filtered to one table."""
        names = [name for name in self.folder.names() if not name.startswith(".")]
        if table is None:
            return names
        has_integer_key = (
            KeyClass.of(table.schema[table.key].dataType) is not KeyClass.TIME
        )
        return [
            name for name in names if is_archive_of(name, table.name, has_integer_key)
        ]

    def read(self, table: Table, names: list[str] | None = None) -> DataFrame:
        """Read the table's archived rows using its current schema, adding an ``ARCHIVE_NAME`` column.

        Raises an error if an archive's schema matches no current or previous schema of the table.
        """
        names = self.names(table) if names is None else names
        if not names:
            return create_small_df(
                self.spark, [], table.schema.toNullable().add(ARCHIVE_NAME, "string")
            )
        for name in names:
            if not table.has_had_structure(schema := self._schema_of(name)):
                table.check_structure(schema, f"archive {name}")
        archived_df = self.spark.read.schema(table.schema).parquet(
            *map(self.folder.uri_of, names)
        )
        parent_dir_expr = (
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
        )
        return archived_df.withColumn(ARCHIVE_NAME, F.expr(parent_dir_expr))

    @contextlib.contextmanager
    def drafts_of(
        self, partitioned_df: DataFrame
    ) -> Iterator[tuple[dict[int, str], DataFrame]]:
        """Write rows by partition to a hidden directory; yield the draft paths by partition and the rows read back.

        Unpublished drafts are deleted on exit.
        """
        temp_dir = self.folder.claim(".draft-")
        try:
            self.folder.write_rows(partitioned_df, temp_dir, [PARTITION])
            draft_paths = self.folder.claim_children(temp_dir, f"{PARTITION}=")
            reader = self.spark.read.schema(partitioned_df.schema).option(
                "basePath", self.folder.uri_of(temp_dir)
            )
            written_df = reader.parquet(
                *map(self.folder.uri_of, draft_paths or [temp_dir])
            )
            yield {
                int(draft_path.rpartition("=")[2]): draft_path
                for draft_path in draft_paths
            }, written_df
        finally:
            self.folder.discard(temp_dir)

    def publish(self, draft_path: str, name: str, table: Table) -> None:
        """Write the table's schema to a verified draft and publish it as the archive ``name``."""
        self.folder.write_new(
            f"{draft_path}/{SCHEMA_FILE}", table.schema.json().encode()
        )
        self.folder.publish(draft_path, name)

    def stamp(self, name: str) -> str:
        """Return a location-independent fingerprint of the archive, based on the unique ID in Spark's file names."""
        return max(self.folder.names(name), default="")

    def _schema_of(self, name: str) -> StructType:
        if self.folder.exists(f"{name}/{SCHEMA_FILE}"):
            return StructType.fromJson(
                json.loads(self.folder.read(f"{name}/{SCHEMA_FILE}"))
            )
        return self.spark.read.parquet(self.folder.uri_of(name)).schema
