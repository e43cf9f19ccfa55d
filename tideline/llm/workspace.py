"""An operator's intermediate tables, stored in a scratch folder shared by all executors."""

from pyspark.sql import Column, DataFrame, SparkSession

from tideline.session import setting
from tideline.sources.folders import MountedFolder, open_folder
from tideline.sources.scratch import create_scratch_path

# Once a table is written, its upstream shuffle files are never read again, so Spark can clean them up.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class Workspace:
    """Truncates lineage by materializing tables, which survive executor loss and last until the process exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = open_folder(spark, create_scratch_path(spark))
        self._names: dict[DataFrame, str] = {}

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        name = self._folder.claim(f"{label}-")
        with setting(self._spark, SHUFFLE_CLEANUP_CONF, "true"):
            self._folder.write_rows(df, name, [], "zstd")
        table = self._spark.read.schema(df.schema).parquet(self._folder.uri_of(name))
        self._names[table] = name
        return table

    def keep_counting(
        self, df: DataFrame, label: str, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like ``keep``, but also return the row count, counting only rows that match ``where`` if given."""
        table = self.keep(df, label)
        return table, (table if where is None else table.filter(where)).count()

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``keep``. They must not be read again."""
        for table in tables:
            self._folder.discard(self._names.pop(table))

    def release_all_but(self, table: DataFrame) -> None:
        self.release(*(other for other in self._names if other is not table))

    @property
    def mounted_path(self) -> str | None:
        """The local path that tasks can open without Hadoop, or ``None`` if the folder is not on a shared mount."""
        return (
            self._folder.uri.removeprefix("file:")
            if isinstance(self._folder, MountedFolder)
            else None
        )
