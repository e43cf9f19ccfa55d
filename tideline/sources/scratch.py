"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import contextlib
import logging
import tempfile

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tideline.errors import InvalidSetup
from tideline.session import is_local
from tideline.sources.folders import open_folder

logger = logging.getLogger(__name__)


def get_shared_path(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``. Only a single-machine session may lack it; it gets a temporary folder."""
    sc = spark.sparkContext
    if path := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return path
    if not is_local(spark):
        raise InvalidSetup(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tideline-"))
    return sc.getCheckpointDir()


def create_scratch_path(spark: SparkSession) -> str:
    """Return the path of a new folder in shared storage that is deleted when this process exits."""
    shared_folder = open_folder(spark, get_shared_path(spark))
    name = shared_folder.claim("tideline-")

    @atexit.register
    def clean_up() -> None:
        with contextlib.suppress(OSError, Py4JError):
            shared_folder.discard(name)

    return shared_folder.uri_of(name)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once by writing it as table ``name`` in a new scratch folder, then read it back."""
    spark = df.sparkSession
    folder = open_folder(spark, create_scratch_path(spark))
    folder.write_rows(df, name, [])
    logger.info("wrote %s", folder.uri_of(name))
    return spark.read.schema(df.schema).parquet(folder.uri_of(name))
