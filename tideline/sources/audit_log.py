"""Append-only audit log: a Parquet table with one row per step, written before the step runs."""

import contextlib
import io
import threading
import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.errors import ExportFailed, RunStopped
from tideline.functions.error_events import render_event
from tideline.functions.periods import UNIX_EPOCH, time_literal
from tideline.operators.groups import add_row_numbers
from tideline.plans.steps import Step, StepName
from tideline.session import to_arrow_table
from tideline.sources.folders import open_folder
from tideline.sources.tables import SCHEMAS


class AuditLog:
    """The audit log at ``path``. It uses the ``maintenance_log`` schema so that every report can read it.

    Steps that run in the same Spark job are appended as one small file, without launching another job.
    IDs are nanosecond timestamps, so runs do not need a shared counter. Timestamps are in UTC.
    A table's database schema is its family, so ``schema_name`` holds the partition function's name.
    """

    _next_id = 0
    _id_guard = threading.Lock()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.schema = StructType.fromDDL(SCHEMAS["maintenance_log"])
        self._folder = open_folder(spark, path)

    def create(self) -> "AuditLog":
        """Write an empty file if the log has none, so that it can be read."""
        if not self._folder.names():
            self.append(None, None, [])
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._folder.uri)

    def append(
        self,
        db_name: str | None,
        function_name: str | None,
        steps: list[Step],
        error: BaseException | None = None,
        **extra_columns: object,
    ) -> None:
        """Append one row per step. Each of ``extra_columns`` is a constant or a callable that takes the step."""
        first_id, insert_time = self._reserve(len(steps))
        rows = [
            {
                "log_id": log_id,
                "insert_time": insert_time,
                "step_name": step.name,
                "db_name": db_name,
                "function_name": function_name,
                "schema_name": step.table and function_name,
                "table_name": step.table,
                "partition_number": step.partition,
                "boundary_time": step.boundary,
                "row_total": step.rows,
                "error_xml": error and render_event(error, insert_time),
                **{
                    name: value(step) if callable(value) else value
                    for name, value in extra_columns.items()
                },
            }
            for log_id, step in enumerate(steps, first_id)
        ]
        records = [[row.get(column) for column in self.schema.names] for row in rows]
        buffer = io.BytesIO()
        pq.write_table(to_arrow_table(records, self.schema), buffer)
        self._folder.write_new(f"{first_id}.parquet", buffer.getvalue())

    def append_all(self, step_name: StepName, steps: DataFrame) -> None:
        """Log one ``step_name`` step per row of a DataFrame of any size. Log columns that it lacks are set to null."""
        first_id, insert_time = self._reserve(steps.count())
        numbered_df = add_row_numbers(
            steps, ["db_name", "function_name", "partition_number"], "log_id", first_id
        )
        log_df = numbered_df.withColumns(
            {
                "insert_time": time_literal(insert_time),
                "step_name": F.lit(step_name.value),
            }
        )
        columns = (
            F.col(field.name) if field.name in log_df.columns else F.lit(None)
            for field in self.schema
        )
        log_df = log_df.select(
            *(
                col.cast(field.dataType).alias(field.name)
                for col, field in zip(columns, self.schema)
            )
        )
        log_df.write.parquet(self._folder.uri, mode="append")

    @classmethod
    def _reserve(cls, count: int) -> tuple[int, datetime]:
        """Reserve ``count`` consecutive IDs and return the first ID and its timestamp."""
        with cls._id_guard:
            first_id = max(time.time_ns(), AuditLog._next_id)
            AuditLog._next_id = first_id + count + 1
        return first_id, UNIX_EPOCH + timedelta(microseconds=first_id // 1000)


@dataclass(frozen=True)
class AuditLogger:
    """Writes the audit records for one partition function."""

    log: AuditLog
    db_name: str
    function_name: str

    def record(
        self, *steps: Step, error: BaseException | None = None, **extra_columns: object
    ) -> None:
        if steps:
            self.log.append(
                self.db_name, self.function_name, list(steps), error, **extra_columns
            )

    @contextlib.contextmanager
    def taking(self, *steps: Step, **extra_columns: object) -> Iterator[None]:
        """Log the steps before the block runs. If the block fails, log the error and re-raise it."""
        self.record(*steps, **extra_columns)
        try:
            yield
        except RunStopped:
            raise
        except Exception as error:
            self.record(_get_failed_step(steps, error), error=error)
            raise


def _get_failed_step(steps: tuple[Step, ...], error: Exception) -> Step:
    """Return the step at which an export failed, or else a step holding only the name of the one in progress."""
    if isinstance(error, ExportFailed):
        for step in steps:
            if step.place == (error.table, error.partition):
                return step
    return Step(steps[0].name if steps else None)
