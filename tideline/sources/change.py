"""Writing to a stored family: new files first, then one commit that makes them visible."""

import contextlib
import functools
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideline.errors import ConcurrentChange, ConstraintViolated
from tideline.functions.hashing import row_hash
from tideline.functions.names import sanitize_folder_name, quoted
from tideline.operators.sifting import split_by_bloom_filter
from tideline.session import run_in_parallel
from tideline.sources.family import Family, Snapshot
from tideline.sources.layout import (
    FILE,
    LOAD_LABEL,
    RANGE_START,
    ROW_INDEX,
    WRITE_ID,
    Layout,
    SortKey,
    write_folder_of,
)
from tideline.sources.revision import Revision
from tideline.sources.tally import Tally

logger = logging.getLogger(__name__)

MAX_ATTEMPTS = 10

# Enough buckets that few partitions share one, and few enough that Spark tracks their exact sizes.
WRITE_BUCKETS = 1024

# Decides which task writes which rows, in what order. Its input carries ``RANGE_START``.
WriteDistribution = Callable[[DataFrame], DataFrame]


def rebalanced(rows: DataFrame) -> DataFrame:
    """Gather each partition's rows, but never a hot partition's into one task.

    Adaptive execution joins small buckets and splits large ones by their real size. Without it, a
    range shuffle on a hash of the row does the splitting, at the price of a pass for sampling.
    """
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", WRITE_BUCKETS, RANGE_START)
    return rows.repartitionByRange(RANGE_START, row_hash(rows.schema))


def unshuffled(rows: DataFrame) -> DataFrame:
    """For rows that already come partition by partition, such as stored ones."""
    return rows


def evened_out(rows: DataFrame) -> DataFrame:
    """For a table without partitions: files of even size, without any key to shuffle on."""
    return rows.hint("rebalance")


def row_salt(rows: DataFrame) -> Column:
    """Tells rows apart, stored ones even if they are equal, and is the same when a lost task runs again."""
    return (
        F.xxhash64(FILE, ROW_INDEX) if FILE in rows.columns else row_hash(rows.schema)
    )


@dataclass(frozen=True)
class Clustered:
    """A sort that is spread by range, so that a partition's files, taken by name, continue each other's order.

    ``deal`` replaces that spreading, and must keep the promise.
    """

    order: Sequence[SortKey]
    deal: Callable[[DataFrame, list[Column]], DataFrame] = (
        lambda rows, keys: rows.repartitionByRange(*keys)
    )

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.sort(self.spread(rows))

    def spread(self, rows: DataFrame) -> DataFrame:
        return self.deal(
            rows.withColumn("_salt", row_salt(rows)),
            [*self._keys(rows), F.col("_salt")],
        )

    def sort(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self._keys(rows))

    def _keys(self, rows: DataFrame) -> list[Column]:
        levels = [
            F.col(name) for name in (LOAD_LABEL, RANGE_START) if name in rows.columns
        ]
        return [*levels, *(key.ordering() for key in self.order)]


def retried(operation: Callable) -> Callable:
    """Run an operation again, from the newest state, when another job got in its way."""

    @functools.wraps(operation)
    def attempt(*args, **kwargs):
        for _ in range(MAX_ATTEMPTS - 1):
            try:
                return operation(*args, **kwargs)
            except ConcurrentChange as conflict:
                logger.info("%s starts over: %s", operation.__name__, conflict)
        return operation(*args, **kwargs)

    return attempt


@contextlib.contextmanager
def changing(family: Family, base: Snapshot | None = None) -> Iterator["Change"]:
    """A change whose parts take effect together when the block ends, or not at all.

    It starts from ``base``, or else from the newest snapshot. Jobs may change a family side by side;
    see ``Revision`` for when one of them has to start over.
    """
    change = Change(base or family.snapshot())
    try:
        yield change
        change.check_unique_keys()
    except BaseException:
        change.abandon()
        raise
    change.commit()


class Change(Revision):
    """A revision of the snapshot ``base``, together with the files that are written for it.

    Once it is committed, ``result`` is the snapshot that it led to, whatever other jobs did next.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base.layout)
        self.base = self.result = base
        self._data = base.family.data
        self._writes: list[str] = []
        self._counted: set[tuple[str, str]] = set()

    def add(
        self,
        table: str,
        rows: DataFrame,
        arrange: WriteDistribution | None = None,
        codec: str | None = None,
        tally: Tally | None = None,
    ) -> list[str]:
        """Write ``rows`` into new folders of the table and return those.

        Each partition gets a folder. In a sorted write each file does, so that it can later be merged on its own.
        Columns that the table lacks are left out. Order and codec are the table's unless given.
        """
        filed, columns = self._filed(table, rows)
        arrange = arrange or self._usual_arrangement(table)
        codec = codec or self.table(table).codec
        counted = tally.on if tally else unshuffled
        if isinstance(arrange, Clustered):
            by_task = counted(arrange.spread(filed)).withColumn(
                LOAD_LABEL, F.spark_partition_id()
            )
            ordered = arrange.sort(by_task).selectExpr(
                *columns, LOAD_LABEL, RANGE_START
            )
            return self._write_labelled(
                table, ordered, {}, arrange, codec, series=uuid.uuid4().hex
            )
        target = self._claim(table)
        self._data.write_rows(
            counted(arrange(filed)).selectExpr(*columns, RANGE_START),
            target,
            [RANGE_START],
            codec,
        )
        return self._attach_written(table, target)

    def add_all(
        self, rows: Mapping[str, DataFrame], tallies: Mapping[str, Tally] = {}
    ) -> dict[str, list[str]]:
        """``add`` to several tables side by side."""

        def add(table: str) -> list[str]:
            return self.add(table, rows[table], tally=tallies.get(table))

        return dict(zip(rows, run_in_parallel(self.base.family.spark, add, rows)))

    def add_loads(
        self,
        table: str,
        rows: DataFrame,
        label: Column,
        arrange: WriteDistribution | None = None,
    ) -> None:
        """Like ``add``, in one pass, but the rows of each ``label`` get folders of their own."""
        self._add_labelled(
            table, *self._filed(table, rows.withColumn(LOAD_LABEL, label)), {}, arrange
        )

    def add_diverting(
        self, table: str, rows: DataFrame, is_diverted: Column, side_table: str
    ) -> None:
        """Like ``add``, in one pass, but some rows go to an unpartitioned table of the same structure."""
        self.table(side_table).check_structure(self.table(table).schema, table)
        filed, columns = self._filed(table, rows.withColumn(LOAD_LABEL, is_diverted))
        unfiled = filed.withColumn(
            RANGE_START, F.expr(f"IF({LOAD_LABEL}, NULL, {RANGE_START})")
        )
        self._add_labelled(table, unfiled, columns, {"true": side_table})

    def take_back(self, table: str, folders: Iterable[str]) -> None:
        """Delete folders that this change has just added to the table."""
        folders = list(folders)
        self.detach(table, folders)
        for folder in folders:
            self._data.discard(folder)

    def found_unique(self, table: str, folders: Iterable[str]) -> None:
        """Note that this change has counted the keys of those folders, which make up whole partitions of the table."""
        self._counted.update((table, folder) for folder in folders)

    def check_unique_keys(self) -> None:
        """Refuse the change if it repeats a unique key. Only the key columns of partitions that gain rows are read.

        Stored keys do not repeat each other, so they are shuffled only if the new rows may hold them too.
        """
        for name in [
            name
            for name, folders in self._attached.items()
            if folders and self.table(name).unique_key
        ]:
            revised = self.applied_to(self.base.layout)
            touched = set(map(revised.partition_of, self._attached[name]))
            new = [
                folder
                for folder in self._attached[name]
                if (name, folder) not in self._counted
            ]
            if new and (
                repeated := _find_duplicate_key(
                    Snapshot(self.base.family, revised), name, new
                )
            ):
                raise ConstraintViolated(
                    f"the unique key of {name} would repeat, for example {repeated.asDict()}"
                )
            if name in self.base.layout.tables:
                self.rely_on(name, touched)

    def commit(self) -> None:
        """Store the revised layout, then delete the folders of this process that it no longer uses."""
        if self.applied_to(self.base.layout) == self.base.layout:
            self.abandon()
            return
        try:
            before, after = self.base.family.commit(self._releasing)
        except ConcurrentChange:
            # After any other error the commit may have happened, so the new files have to stay.
            self.abandon()
            raise
        self.result = Snapshot(self.base.family, after)
        let_go = before.live_folders - after.live_folders
        emptied = {*self._writes, *map(write_folder_of, let_go)} - set(
            map(write_folder_of, after.live_folders)
        )
        for folder in (*let_go, *emptied):
            self._data.discard(folder)

    def abandon(self) -> None:
        for folder in self._writes:
            self._data.discard(folder)

    def _releasing(self, latest: Layout) -> Layout:
        revised = self.applied_to(latest)
        foreign = [
            folder
            for folder in latest.live_folders - revised.live_folders
            if not self._data.is_own(folder)
        ]
        return replace(revised, released=(*latest.released, *sorted(foreign)))

    def _usual_arrangement(self, name: str) -> WriteDistribution:
        table = self.table(name)
        if table.order:
            return Clustered(table.order)
        return evened_out if table.key is None else rebalanced

    def _add_labelled(
        self,
        table: str,
        filed: DataFrame,
        columns: list[str],
        others: Mapping[str, str],
        arrange: WriteDistribution | None = None,
    ) -> None:
        """Write filed rows by their ``LOAD``. A label in ``others`` belongs to the table named there."""
        arrange = arrange or self._usual_arrangement(table)
        codec = self.table(table).codec
        self._write_labelled(
            table,
            arrange(filed).selectExpr(*columns, LOAD_LABEL, RANGE_START),
            others,
            arrange,
            codec,
        )

    def _write_labelled(
        self,
        table: str,
        arranged: DataFrame,
        others: Mapping[str, str],
        arrange: WriteDistribution,
        codec: str | None,
        series: str | None = None,
    ) -> list[str]:
        """Give the rows of each ``LOAD`` their own folders. In a ``series``, labels number the parts of one write."""
        draft, folders = self._claim(table), []
        self._data.write_rows(arranged, draft, [LOAD_LABEL, RANGE_START], codec)
        for load in self._data.claim_children(draft, f"{LOAD_LABEL}="):
            label = load.rpartition("=")[2]
            owner = others.get(label, table)
            target = self._claim(
                owner, arrange, codec, f"{series}.{label:0>7}-" if series else ""
            )
            self._data.publish(load, target)
            folders += self._attach_written(owner, target)
        return folders

    def _claim(
        self,
        name: str,
        arrange: WriteDistribution | None = None,
        codec: str | None = None,
        part: str = "",
    ) -> str:
        table = self.table(name)
        is_clustered = isinstance(arrange, Clustered) and (arrange.order, codec) == (
            table.order,
            table.codec,
        )
        tag = f"{table.clustering_tag}-" if is_clustered else ""
        target = self._data.claim(
            f"{WRITE_ID}={sanitize_folder_name(name)}-{tag}{part}"
        )
        self._writes.append(target)
        return target

    def _attach_written(self, table: str, target: str) -> list[str]:
        folders = self._data.claim_children(target, f"{RANGE_START}=")
        self.attach(table, folders)
        return folders

    def _filed(self, name: str, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """``rows`` with their ``RANGE_START``, and the SQL for the columns that the table stores."""
        table = self.table(name)
        given = rows.schema
        boundaries = self.base.layout.filing
        offered = StructType(
            [given[column] for column in table.schema.names if column in given.names]
        )
        table.check_structure(offered, "the input")
        number = boundaries.route(table.key) if table.key else F.lit(1)
        columns = [
            quoted(each.name) if each.nullable else _not_null_check_sql(each.name)
            for each in table.schema
        ]
        return rows.withColumn(RANGE_START, boundaries.lo(number)), columns


def _find_duplicate_key(revised: Snapshot, table: str, new: list[str]) -> Row | None:
    """Some key of the ``new`` folders that their partitions hold more than once."""
    layout = revised.layout
    key = revised.layout.table(table).unique_key
    rows = revised.scan(table, new)
    if stored := sorted(
        set(layout.folders(table, set(map(layout.partition_of, new)))).difference(new)
    ):
        rows = rows.union(
            split_by_bloom_filter(revised.scan(table, stored), rows, key).suspects
        )
    keys = rows.groupBy(*map(quoted, key)).agg(F.count("*").alias("_copies"))
    return keys.filter("_copies > 1").drop("_copies").first()


def _not_null_check_sql(column: str) -> str:
    """SQL that fails the write on a null in a column declared NOT NULL."""
    message = f"{sanitize_folder_name(column)} must not be null"
    return f"coalesce({quoted(column)}, raise_error('{message}')) AS {quoted(column)}"
