"""The command line. Nothing is purged unless ``--execute`` is given."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.errors import ConstraintViolated, TidelineError
from tideline.fleet.space import space_by_state, warehouse_folders
from tideline.functions.periods import Unit
from tideline.jobs import in_place, maintenance, restoring
from tideline.jobs.registry import PolicyRegistry
from tideline.jobs.run import Run
from tideline.jobs.schedule import maintain_all
from tideline.operators.archiving import restore_archives
from tideline.operators.loading import load_raw
from tideline.operators.rewriting import compact_partitions
from tideline.operators.space import space_used
from tideline.operators.storing import derive_initial_boundaries, store_family
from tideline.plans.policy import Policy
from tideline.plans.steps import steps_to_df
from tideline.queries.index import all_queries
from tideline.session import create_small_df
from tideline.sources.archive import Archive
from tideline.sources.plain_tables import (
    AdoptedTable,
    RegisteredTable,
    list_registered_members,
)
from tideline.sources.tables import SCHEMAS, KeyedTable
from tideline.sources.warehouse import Warehouse


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tideline").setLevel(logging.INFO)
    try:
        args.command(args)
    except TidelineError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def onboard(args: argparse.Namespace) -> None:
    """Store Parquet tables as a new family, under boundaries derived from the first one's keys."""
    warehouse = _open_warehouse(args)
    tables = [
        KeyedTable(name, warehouse.spark.read.parquet(path), key)
        for name, path, key in args.table
    ]
    boundaries = derive_initial_boundaries(tables[0], args.unit, args.ahead)
    family = store_family(
        warehouse.family_path(args.database, args.function), boundaries, tables
    )
    print(f"{len(boundaries.numbers)} partitions at {family.path}")


def load(args: argparse.Namespace) -> None:
    """Append Parquet rows to a table, quarantining misfits. Loading the same path again adds nothing."""
    family = _open_warehouse(args).family(args.database, args.function)
    raw = family.spark.read.parquet(args.path)
    loaded = load_raw(family, args.table, raw, args.order, load_id=args.path)
    print(f"{loaded.rows} rows loaded, {loaded.rejected} quarantined")


def maintain(args: argparse.Namespace) -> None:
    """Slide one family's window, or list the steps that this would take."""
    run = _run_slide_job(
        args,
        maintenance.maintain,
        _open_warehouse(args).family(args.database, args.function),
    )
    if run.released:
        print(
            f"{len(run.released)} folders of {run.released_mb} MB await deletion; see the command 'released'"
        )


def maintain_in_place(args: argparse.Namespace) -> None:
    """Slide the window of ordinary partitioned tables, given by their folders or found in the SQL catalog."""
    if args.namespace:
        tables = list_registered_members(
            _get_spark_session(), args.namespace, args.function
        )
    else:
        tables = [AdoptedTable(_get_spark_session(), path) for path in args.path]
    for folder in _run_slide_job(args, in_place.maintain_in_place, tables).released:
        print(f"awaits deletion: {folder}")


def _run_slide_job(
    args: argparse.Namespace, job: Callable[..., Run], tables: object
) -> Run:
    switches = {
        name: getattr(args, name, False)
        for name in ("merge", "split", "supplement", "via_staging")
    }
    archiving = args.archive or args.archive_folder is not None
    policy = Policy(
        args.database,
        args.function,
        args.unit,
        args.keep_days,
        args.ahead,
        archive=archiving,
        **switches,
    )
    run = job(
        tables,
        policy,
        args.now,
        log=_open_warehouse(args).log,
        archive=_open_archive(args),
        dry_run=not args.execute,
    )
    _show_all(steps_to_df(_get_spark_session(), run.steps))
    print(f"{run.expired_mb} MB have expired, {run.freed_mb} MB were freed")
    return run


def register(args: argparse.Namespace) -> None:
    """Put a function under a policy for the scheduled job. A function can have only one."""
    warehouse = _open_warehouse(args)
    registry = PolicyRegistry(warehouse)
    if not registry.exists():
        PolicyRegistry.create(warehouse)
    settings = {
        "boundary_unit": Unit.parse(args.unit).name,
        "days_to_keep_data": args.keep_days,
        "num_future_partitions": args.ahead,
        "archive_path": args.archive_path,
        **{f"is_{name}": getattr(args, name) for name in ("merge", "split", "archive")},
    }
    schema = "function_id bigint, db_name string, function_name string"
    function = create_small_df(
        warehouse.spark, [(0, args.database, args.function)], schema
    )
    if not registry.submit(function, datetime.now(), settings):
        raise ConstraintViolated(
            f"{args.database}.{args.function} already has a policy"
        )


def run_policies(args: argparse.Namespace) -> None:
    """Maintain the family of every active policy; fail at the end if any of them failed."""
    warehouse = Warehouse(_get_spark_session(), args.warehouse, dict(args.archive_root))
    policies = _read_policies(args)
    if args.database:
        policies = policies.filter(F.lower("db_name") == args.database.lower())
    outcomes, error = maintain_all(
        policies,
        warehouse,
        args.now,
        dry_run=not args.execute,
        supplement=args.supplement,
    )
    _show_all(outcomes)
    if error is not None:
        raise error


def restore(args: argparse.Namespace) -> None:
    """Copy a table's archives back into it."""
    family = _open_warehouse(args).family(args.database, args.function)
    print(
        f"restored into partitions {restore_archives(family, args.table, _open_archive(args))}"
    )


def restore_in_place(args: argparse.Namespace) -> None:
    """Copy the archives of an ordinary partitioned table back into it."""
    if args.namespace:
        table = RegisteredTable(_get_spark_session(), args.namespace, args.table)
    else:
        table = AdoptedTable(_get_spark_session(), args.table)
    added = restoring.restore_in_place(table, _open_archive(args), args.name)
    print(f"restored {len(added)} partitions")


def compact(args: argparse.Namespace) -> None:
    """Fold together the small files, and in a clustered table the overlapping ones, of each partition."""
    family = _open_warehouse(args).family(args.database, args.function)
    compact_partitions(family, args.table, list(family.layout().partitions(args.table)))


def space(args: argparse.Namespace) -> None:
    """Measure the bytes that each table of a family takes, and how many of them it no longer uses."""
    _show_all(
        space_used(
            _open_warehouse(args).family(args.database, args.function).snapshot()
        ).drop("bytes_expired")
    )


def warehouse_space(args: argparse.Namespace) -> None:
    """Measure all families at once: what is kept, what their policies would purge, and what awaits deletion."""
    folders = warehouse_folders(_open_warehouse(args), _read_policies(args), args.now)
    _show_all(
        space_by_state(folders).orderBy(
            "db_name", "function_name", "table_name", "state"
        )
    )
    if args.released_to:
        folders.filter("state = 'released'").drop("table_name", "state").write.parquet(
            args.released_to
        )


def released(args: argparse.Namespace) -> None:
    """Print the folders that a family no longer uses and that may now be deleted."""
    family = _open_warehouse(args).family(args.database, args.function)
    for folder in family.reclaim() + (family.leftovers() if args.leftovers else []):
        print(folder)


def list_queries(args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")


def query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a snapshot folder."""
    result = all_queries()[args.name](_get_spark_session(), args.snapshot)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tideline").getOrCreate()


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), args.warehouse)


def _read_policies(args: argparse.Namespace) -> DataFrame:
    if args.policies:
        return (
            _get_spark_session()
            .read.schema(SCHEMAS["retention_policies"])
            .parquet(args.policies)
        )
    return PolicyRegistry(_open_warehouse(args)).read()


def _open_archive(args: argparse.Namespace) -> Archive:
    if args.archive_folder:
        return Archive(_get_spark_session(), args.archive_folder)
    return _open_warehouse(args).archive(args.database, args.function)


def _show_all(report: DataFrame) -> None:
    report.show(report.count(), truncate=False)


def _build_shared_options() -> SimpleNamespace:
    """The groups of arguments that several commands have in common."""
    names = (
        "warehouse",
        "function",
        "table",
        "window",
        "policy",
        "policies",
        "archive",
        "now",
        "run",
        "late",
    )
    options = SimpleNamespace(
        **{name: argparse.ArgumentParser(add_help=False) for name in names}
    )
    options.warehouse.add_argument(
        "warehouse", help="the folder with the tables, archives and audit log"
    )
    options.function.add_argument("database")
    options.function.add_argument("function")
    options.table.add_argument("table")
    options.window.add_argument(
        "--unit", required=True, help="YEAR, QUARTER, MONTH, WEEK, DAY or HOUR"
    )
    options.window.add_argument(
        "--ahead", type=int, required=True, help="future partitions to hold ready"
    )
    options.policy.add_argument("--keep-days", type=int, required=True)
    options.policy.add_argument(
        "--archive", action="store_true", help="export partitions before purging them"
    )
    options.policy.add_argument("--no-merge", dest="merge", action="store_false")
    options.policy.add_argument("--no-split", dest="split", action="store_false")
    options.archive.add_argument(
        "--archive-folder", help="use these archives instead of the warehouse's"
    )
    options.policies.add_argument(
        "--policies", help="a Parquet table to use instead of the registered policies"
    )
    for timed in (options.now, options.run):
        timed.add_argument(
            "--now",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="a zone-less time",
        )
    options.late.add_argument(
        "--supplement", action="store_true", help="archive late rows instead of failing"
    )
    options.run.add_argument(
        "--execute", action="store_true", help="take the steps instead of listing them"
    )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tideline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    options = _build_shared_options()
    family = options.warehouse, options.function

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(onboard, *family, options.window).add_argument(
        "--table",
        nargs=3,
        action="append",
        required=True,
        metavar=("NAME", "PATH", "KEY"),
    )
    loading = add(load, *family, options.table)
    loading.add_argument("path")
    loading.add_argument(
        "--order",
        nargs="+",
        default=(),
        help="the columns that an identity counts along",
    )
    add(
        maintain,
        *family,
        options.window,
        options.policy,
        options.archive,
        options.run,
        options.late,
    ).add_argument(
        "--via-staging",
        action="store_true",
        help="switch partitions out before archiving them",
    )
    plain = add(
        maintain_in_place,
        *family,
        options.window,
        options.policy,
        options.archive,
        options.run,
        options.late,
    )
    tables = plain.add_mutually_exclusive_group(required=True)
    tables.add_argument(
        "--path",
        action="append",
        help="a table with folders <key>=<value>; one for each member",
    )
    tables.add_argument(
        "--namespace",
        help="where the SQL catalog has the tables that are tagged with the function",
    )
    add(register, *family, options.window, options.policy).add_argument(
        "--archive-path", help="a name for the place of its archives; see run-policies"
    )
    scheduled = add(
        run_policies, options.warehouse, options.policies, options.run, options.late
    )
    scheduled.add_argument("--database", help="run only this database's policies")
    scheduled.add_argument(
        "--archive-root",
        nargs=2,
        action="append",
        default=[],
        metavar=("ARCHIVE_PATH", "FOLDER"),
        help="where the policies with that archive path keep their archives",
    )
    add(restore, *family, options.table, options.archive)
    putting_back = add(restore_in_place, *family, options.archive)
    putting_back.add_argument(
        "table", help="the path of a table with folders <key>=<value>, or its name"
    )
    putting_back.add_argument(
        "--namespace", help="where the SQL catalog has the table of that name"
    )
    putting_back.add_argument(
        "--name",
        action="append",
        help="restore only this archive, with its supplements",
    )
    add(compact, *family, options.table)
    add(space, *family)
    add(warehouse_space, options.warehouse, options.policies, options.now).add_argument(
        "--released-to",
        help="write the folders that may be deleted to this new Parquet table",
    )
    add(released, *family).add_argument(
        "--leftovers",
        action="store_true",
        help="also folders of killed jobs; use while no job is writing",
    )
    add(list_queries)
    querying = add(query)
    querying.add_argument("name", choices=all_queries(), metavar="name")
    querying.add_argument("snapshot", help="the folder with the input tables")
    querying.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its top",
    )
    return parser
