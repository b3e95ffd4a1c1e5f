"""Consolidate and validate tables and run reports. A failed check or a rejected load exits with status 1."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from fractions import Fraction
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mergewright.errors import MergewrightError
from mergewright.jobs import all_jobs
from mergewright.plans.loading.consolidation import Mode, consolidate
from mergewright.plans.loading.database import DatabaseLoad, consolidate_database
from mergewright.plans.loading.manifest import Manifest
from mergewright.plans.loading.validation import locate_differences
from mergewright.plans.merging.journal import undo
from mergewright.plans.quality.rules import CONSTRAINTS
from mergewright.plans.results import run_with_verdict
from mergewright.session import build_session
from mergewright.sources.extract import snapshot_database
from mergewright.sources.jdbc import Database
from mergewright.sources.schemas import TableSpec
from mergewright.sources.snapshot import Snapshot, snapshot_folder
from mergewright.sources.tables import read_tables
from mergewright.sources.target import Target
from mergewright.workspace import materialize_with_count

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 100
_DATA_HELP = "folder with one <table>.parquet per table, or a target"
_OUTPUT_HELP = "new folder for the whole result; without it, the first rows are shown"

# Maps the type annotation of a job's keyword argument to its argparse settings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Fraction: {"type": Fraction},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("mergewright").setLevel(logging.INFO)
    command = arguments.pop("command")
    try:
        return 0 if command(build_session(), **arguments) else 1
    except (MergewrightError, AnalysisException) as error:
        log.error("%s", error)
        return 1


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data: str,
    output: str | None,
    **options,
) -> bool:
    result_df, passed = run_with_verdict(job, spark, data, **options)
    _write_or_show(result_df, output)
    return passed


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(_PREVIEW_ROWS, truncate=40)


def _consolidate(
    spark: SparkSession,
    source: str,
    target: str,
    manifest: dict,
    mode: Mode,
    masters: str | None,
    allow_drift: bool,
    operation: str | None,
    catalog: str | None,
    **jdbc,
) -> bool:
    plan = Manifest.from_dict(manifest)
    specs = {
        spec.name: spec
        for spec in (*(plan.merge_sources if mode.merges else ()), *plan.load)
    }
    snapshot = _snapshot(spark, source, plan, list(specs.values()), **jdbc)
    if target.startswith("jdbc:"):
        database = Database(spark, target, jdbc["jdbc_options"], jdbc["connections"])
        report_df, passed = consolidate_database(
            snapshot, database, plan, mode, allow_drift=allow_drift
        )
    else:
        options = {
            "allow_drift": allow_drift,
            "operation": operation,
            "catalog": catalog,
        }
        report_df, passed = consolidate(
            snapshot, Target(spark, target), plan, mode, masters_dir=masters, **options
        )
    report_df.show(_PREVIEW_ROWS, truncate=False)
    return passed


def _snapshot(
    spark: SparkSession,
    source: str,
    plan: Manifest,
    specs: Sequence[TableSpec],
    jdbc_options: dict,
    source_jdbc_options: dict | None,
    connections: int,
) -> Snapshot:
    if not source.startswith("jdbc:"):
        return snapshot_folder(spark, source, specs)
    connection_options = (
        jdbc_options if source_jdbc_options is None else source_jdbc_options
    )
    database = Database(
        spark, source, connection_options, connections, schema=plan.schemas.source
    )
    return snapshot_database(database, specs, Target(spark))


def _compare(
    spark: SparkSession,
    source: str,
    target: str,
    manifest: dict,
    output: str | None,
    **jdbc,
) -> bool:
    plan = Manifest.from_dict(manifest)
    source_tables = _snapshot(spark, source, plan, plan.load, **jdbc).tables
    if target.startswith("jdbc:"):
        database = Database(
            spark,
            target,
            jdbc["jdbc_options"],
            jdbc["connections"],
            schema=plan.schemas.load,
        )
        existing = database.table_names()
        target_tables = {
            spec.name: database.read(database.describe(spec))
            for spec in plan.load
            if spec.name in existing
        }
    else:
        release = Target(spark, target).current()
        target_tables = {
            name: release.read(name) for name in plan.names if name in release.tables
        }
    if missing := sorted(
        set(plan.names) - (source_tables.keys() & target_tables.keys())
    ):
        raise MergewrightError(f"the source or the target lacks {', '.join(missing)}")
    diff_df, diff_count = materialize_with_count(
        locate_differences(
            source_tables, target_tables, {spec.name: spec.serial for spec in plan.load}
        )
    )
    _write_or_show(diff_df, output)
    return not diff_count


def _export(
    spark: SparkSession,
    target: str,
    database: str,
    schema: str | None,
    jdbc_options: dict,
    connections: int,
) -> bool:
    export_db = Database(spark, database, jdbc_options, connections, schema=schema)
    DatabaseLoad.of_release(Target(spark, target).current(), export_db).apply(export_db)
    return True


def _undo(spark: SparkSession, target: str, operation: str) -> bool:
    for outcome in undo(Target(spark, target), operation):
        print(outcome)
    return True


def _check_constraints(spark: SparkSession, data: str) -> bool:
    violations = CONSTRAINTS.violations(read_tables(spark, data, *CONSTRAINTS.tables))
    for name, count in violations.items():
        print(f"{name}: {count}")
    return not violations


def _list_unused(spark: SparkSession, target: str) -> bool:
    for folder in Target(spark, target).unused_folders():
        print(folder)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mergewright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    load_cmd = commands.add_parser(
        "consolidate", help="reload and merge tables into a target, all or nothing"
    )
    load_cmd.set_defaults(command=_consolidate)
    load_cmd.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.LOAD)
    load_cmd.add_argument(
        "--masters",
        help="folder with the master tables, for a target that has none yet",
    )
    load_cmd.add_argument(
        "--allow-drift",
        action="store_true",
        help="leave undecided tables and columns behind",
    )
    load_cmd.add_argument(
        "--operation", help="name under which a folder's merges can be undone"
    )
    load_cmd.add_argument(
        "--catalog",
        help="namespace in Spark's catalog for the statistics of a folder's tables",
    )

    compare_cmd = commands.add_parser(
        "compare", help="list the keys at which a target differs from its source"
    )
    compare_cmd.set_defaults(command=_compare)
    compare_cmd.add_argument("--output", help=_OUTPUT_HELP)
    for command in (load_cmd, compare_cmd):
        command.add_argument(
            "--source", required=True, help="data folder, or a JDBC URL"
        )
        command.add_argument(
            "--target", required=True, help="folder of published tables, or a JDBC URL"
        )
        command.add_argument(
            "--manifest",
            required=True,
            type=_load_json_file,
            help="JSON file that lists the tables",
        )
        command.add_argument(
            "--source-jdbc-options",
            type=_load_json_file,
            help="the source's login, if another",
        )

    export_cmd = commands.add_parser(
        "export", help="load a target's tables into a database in one transaction"
    )
    export_cmd.set_defaults(command=_export)
    export_cmd.add_argument(
        "--target", required=True, help="folder that was published to"
    )
    export_cmd.add_argument("--database", required=True, help="JDBC URL")
    export_cmd.add_argument(
        "--schema", help="schema to write to, if not the connection's own"
    )
    for command in (load_cmd, compare_cmd, export_cmd):
        command.add_argument(
            "--jdbc-options",
            type=_load_json_file,
            default={},
            help="JSON file with the login",
        )
        command.add_argument(
            "--connections",
            type=int,
            default=4,
            help="connections per table; default: 4",
        )

    undo_cmd = commands.add_parser(
        "undo", help="take back a merge, keeping what was written since"
    )
    undo_cmd.set_defaults(command=_undo)
    undo_cmd.add_argument(
        "--target", required=True, help="folder that was published to"
    )
    undo_cmd.add_argument(
        "--operation",
        required=True,
        help="the merge's name, by default release-<number>",
    )

    check_cmd = commands.add_parser(
        "check", help="count what breaks the tables' constraints"
    )
    check_cmd.set_defaults(command=_check_constraints)
    check_cmd.add_argument("--data", required=True, help=_DATA_HELP)

    unused_cmd = commands.add_parser(
        "unused", help="list the folders that a target's current release does not use"
    )
    unused_cmd.set_defaults(command=_list_unused)
    unused_cmd.add_argument(
        "--target", required=True, help="folder that was published to"
    )

    job_commands = commands.add_parser("run", help="run one job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        _add_job_arguments(
            job_commands.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.set_defaults(command=_run_job, job=job)
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    parser.add_argument("--output", help=_OUTPUT_HELP)
    for param in inspect.signature(job).parameters.values():
        if (
            param.kind is param.KEYWORD_ONLY
            and param.annotation in _ARGPARSE_KWARGS_BY_TYPE
        ):
            flag = f"--{param.name.replace('_', '-')}"
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[param.annotation]
            parser.add_argument(
                flag, default=param.default, help="default: %(default)s", **kwargs
            )


def _load_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
