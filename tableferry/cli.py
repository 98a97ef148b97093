"""The command line: set up, look at a source, load tables, tend them and undo a load."""

import argparse
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import InvalidSpec
from tableferry.functions.frames import create_local_df
from tableferry.operators.compaction import (
    TARGET_FILE_BYTES,
    SMALL_FILE_BYTES,
    compact_files,
)
from tableferry.operators.deferred import apply_deferred_changes
from tableferry.operators.limits import Limits, load_within_limits
from tableferry.operators.load import DEFAULT_CONCURRENCY, load_table, run_manifest
from tableferry.operators.setup import SETUP_COMPLETE, set_up
from tableferry.operators.versions import VersionLog
from tableferry.plans.keys import discover_keys
from tableferry.plans.manifest import FIELDS, check_manifest
from tableferry.plans.references import rank_references
from tableferry.plans.specs import FAILED, LoadSpec, Target
from tableferry.sinks import ParquetWarehouse, TableFormatWarehouse, Verifier, Warehouse
from tableferry.sources import FileSource, JdbcSource, Source
from tableferry.sources.files import MAX_RANGES


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Results are printed as JSON Lines."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("tableferry").getOrCreate()
    return args.run(spark, args)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read load specs from a CSV file with a header, a JSON array or a Parquet table.

    If there is no ``spec_id`` column, specs are numbered from 1 in file order.
    """
    if path.endswith(".csv"):
        manifest = spark.read.csv(path, header=True)
    elif path.endswith(".json"):
        manifest = spark.read.json(path, multiLine=True, primitivesAsString=True)
    else:
        manifest = spark.read.parquet(path)
    if "spec_id" in manifest.columns:
        return manifest
    numbered_rows = [
        (spec_id, *row) for spec_id, row in enumerate(manifest.collect(), start=1)
    ]
    return create_local_df(
        spark, numbered_rows, f"spec_id bigint, {manifest.schema.toDDL()}"
    )


def _run_setup(spark: SparkSession, args: argparse.Namespace) -> int:
    source = _create_source(spark, args)
    warehouse = _warehouse(spark, args)
    tables = set_up(
        source, warehouse, args.source_schema, args.target_schema, args.target_catalog
    )
    print(json.dumps({"status": SETUP_COMPLETE, "probed_tables": tables}))
    return 0


def _list_tables(spark: SparkSession, args: argparse.Namespace) -> int:
    _print_report(_create_source(spark, args).describe(args.source_schema))
    return 0


def _preview_table(spark: SparkSession, args: argparse.Namespace) -> int:
    table = _create_source(spark, args).table(args.source_schema, args.source_table)
    _print_report(table.preview(args.rows))
    return 0


def _keys(spark: SparkSession, args: argparse.Namespace) -> int:
    _print_report(discover_keys(_create_source(spark, args), args.source_schema))
    return 0


def _discover_references(spark: SparkSession, args: argparse.Namespace) -> int:
    ranked_df = rank_references(_create_source(spark, args), args.source_schema)
    _print_report(ranked_df.orderBy("child_table", "child_column", "choice_no"))
    return 0


def _check_manifest(spark: SparkSession, args: argparse.Namespace) -> int:
    checked_df = check_manifest(
        read_manifest(spark, args.manifest), _create_source(spark, args)
    )
    report = _print_report(
        checked_df.select("spec_id", "target", "read_plan", "problem").orderBy(
            "spec_id"
        )
    )
    return int(any(row["problem"] for row in report))


def _run_load(spark: SparkSession, args: argparse.Namespace) -> int:
    spec = LoadSpec.from_parameters(**{name: getattr(args, name) for name in FIELDS})
    if args.sampled and spec.is_split:
        key_columns = tuple(name.strip() for name in spec.partition_column.split(","))
        spec = replace(spec, partition_column=None, sampled_key=key_columns)
    result = load_table(_create_source(spark, args), _warehouse(spark, args), spec)
    print(result.to_json())
    return int(args.strict and result.failed)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    source = _create_source(spark, args)
    warehouse = _warehouse(spark, args)
    manifest = read_manifest(spark, args.manifest)
    load_fn = partial(
        load_within_limits, limits=Limits(args.connections, args.deadline)
    )
    report = _print_report(
        run_manifest(source, warehouse, manifest, args.concurrency, load_fn)
    )
    return int(args.strict and any(result["status"] == FAILED for result in report))


def _count_rows(spark: SparkSession, args: argparse.Namespace) -> int:
    _print_report(_warehouse(spark, args).row_counts(map(Target.parse, args.targets)))
    return 0


def _run_unused(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = ParquetWarehouse(spark, args.root)
    for target in args.targets:
        for folder in warehouse.unused_folders(Target.parse(target)):
            print(json.dumps({"target": target, "folder": folder}))
    return 0


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = ParquetWarehouse(spark, args.root).guarded(Verifier())
    for target in map(Target.parse, args.targets):
        result = compact_files(warehouse, target, args.small_bytes, args.merged_bytes)
        print(json.dumps({"target": str(target), **asdict(result)}))
    return 0


def _run_fold(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = ParquetWarehouse(spark, args.root)
    targets = list(map(Target.parse, args.targets))
    for target in targets:
        apply_deferred_changes(warehouse, target)
    _print_report(warehouse.row_counts(targets))
    return 0


def _list_versions(spark: SparkSession, args: argparse.Namespace) -> int:
    version_log = VersionLog(ParquetWarehouse(spark, args.root))
    targets = list(map(Target.parse, args.targets))
    version_log.record(targets)
    for target in targets:
        _print_report(version_log.versions(target))
    return 0


def _restore_version(spark: SparkSession, args: argparse.Namespace) -> int:
    requests = (request.partition("=") for request in args.versions)
    target_versions = {
        Target.parse(name): int(version_no) for name, _, version_no in requests
    }
    version_log = VersionLog(ParquetWarehouse(spark, args.root))
    for target, version_no in version_log.restore(target_versions).items():
        print(json.dumps({"target": str(target), "version_no": version_no}))
    return 0


def _print_report(report_df: DataFrame) -> list[dict]:
    rows = [row.asDict() for row in report_df.collect()]
    for row in rows:
        print(json.dumps(row, default=str))
    return rows


def _create_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.extract:
        schema, _, folder = args.extract.partition("=")
        return FileSource(
            spark, folder, {schema: "*"}, 1 if args.single_pass else MAX_RANGES
        )
    password = os.environ[args.password_variable] if args.password_variable else None
    return JdbcSource(
        spark,
        args.url,
        args.user,
        password,
        args.driver,
        max_connections=args.max_connections,
    )


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.root:
        warehouse = ParquetWarehouse(spark, args.root)
        return warehouse.guarded(Verifier()) if args.verify else warehouse
    if args.verify:
        raise InvalidSpec(
            "--verify needs --root, where files are checked before readers see them"
        )
    return TableFormatWarehouse(spark, args.table_format)


def _build_parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--url", help="JDBC URL of the source database")
    source_group.add_argument(
        "--extract", metavar="SCHEMA=FOLDER", help="Parquet tables instead"
    )
    source.add_argument("--user")
    source.add_argument(
        "--password-variable", help="environment variable that holds the password"
    )
    source.add_argument(
        "--driver", help="JDBC driver class, if the URL doesn't select it"
    )
    source.add_argument("--max-connections", type=int, help="per table")
    source.add_argument(
        "--single-pass", action="store_true", help="read an extract without ranges"
    )

    warehouse = argparse.ArgumentParser(add_help=False)
    storage_group = warehouse.add_mutually_exclusive_group(required=True)
    storage_group.add_argument("--root", help="shared folder for Parquet tables")
    storage_group.add_argument(
        "--table-format", help="a transactional format instead, such as delta"
    )
    warehouse.add_argument(
        "--verify", action="store_true", help="check files before publishing"
    )

    load_options = argparse.ArgumentParser(add_help=False, parents=[source, warehouse])
    load_options.add_argument(
        "--strict", action="store_true", help="exit with 1 if a load fails"
    )

    parser = argparse.ArgumentParser(prog="tableferry", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    setup = add_command(
        "setup", _run_setup, "create schemas and probe the source", source, warehouse
    )
    setup.add_argument("--source-schema", required=True)
    setup.add_argument("--target-catalog", default="")
    setup.add_argument(
        "--target-schema", action="append", required=True, help="may be repeated"
    )

    schema = argparse.ArgumentParser(add_help=False, parents=[source])
    schema.add_argument("--source-schema", required=True)
    add_command("tables", _list_tables, "list the tables of a source schema", schema)
    add_command(
        "keys", _keys, "find the columns that identify each table's rows", schema
    )
    add_command(
        "references",
        _discover_references,
        "find which id columns point to which keys",
        schema,
    )

    preview = add_command(
        "preview", _preview_table, "show a few rows of a source table", source
    )
    preview.add_argument("--source-schema", required=True)
    preview.add_argument("--source-table", required=True)
    preview.add_argument("--rows", type=int, default=5)

    add_command(
        "check", _check_manifest, "name the faults of a manifest", source
    ).add_argument("manifest")

    load = add_command("load", _run_load, "load one table", load_options)
    for name in FIELDS:
        load.add_argument(f"--{name.replace('_', '-')}", default="")
    load.add_argument(
        "--sampled",
        action="store_true",
        help="cut at quantiles: of text, or of columns a,b",
    )

    refresh = add_command(
        "refresh", _run_refresh, "load every table of a manifest", load_options
    )
    refresh.add_argument("manifest")
    refresh.add_argument("--concurrency", type=int, default=DEFAULT_CONCURRENCY)
    refresh.add_argument("--connections", type=int, help="for all tables together")
    refresh.add_argument(
        "--deadline", type=float, help="seconds after which a load is cancelled"
    )

    add_command("count", _count_rows, "count loaded tables", warehouse).add_argument(
        "targets", nargs="+"
    )

    parquet = argparse.ArgumentParser(add_help=False)
    parquet.add_argument(
        "--root", required=True, help="shared folder for Parquet tables"
    )

    unused = add_command(
        "unused", _run_unused, "list the superseded folders of Parquet tables", parquet
    )
    unused.add_argument("targets", nargs="+")

    compact = add_command(
        "compact", _run_compact, "merge the small files of Parquet tables", parquet
    )
    compact.add_argument("targets", nargs="+")
    compact.add_argument("--small-bytes", type=int, default=SMALL_FILE_BYTES)
    compact.add_argument("--merged-bytes", type=int, default=TARGET_FILE_BYTES)

    fold = add_command(
        "fold",
        _run_fold,
        "write the changes that streams deferred into tables",
        parquet,
    )
    fold.add_argument("targets", nargs="+")

    versions = add_command(
        "versions", _list_versions, "record the current versions and list all", parquet
    )
    versions.add_argument("targets", nargs="+")

    restore = add_command(
        "restore", _restore_version, "make recorded versions current again", parquet
    )
    restore.add_argument("versions", nargs="+", metavar="TARGET=VERSION")
    return parser
