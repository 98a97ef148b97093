"""Load tables from their specs, individually or concurrently, and report each result."""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import InvalidSpec, LoadFailed, describe_error
from tableferry.functions.frames import create_local_df
from tableferry.plans.manifest import PROBLEMS, check_manifest, spec_of
from tableferry.plans.ranges import KeyRange
from tableferry.plans.sampled import sampled_ranges
from tableferry.plans.specs import (
    DEFAULT_MODE,
    FAILED,
    SUCCESS,
    LoadResult,
    LoadSpec,
    Target,
)
from tableferry.session import run_concurrently
from tableferry.sinks import Warehouse
from tableferry.sources import Source, SourceTable
from tableferry.sources.selection import push_down_filters, select_rows

DEFAULT_CONCURRENCY = 5
REPORT_SCHEMA = "target string, row_count bigint, status string, error string"

log = logging.getLogger(__name__)


def plan_read_ranges(table: SourceTable, spec: LoadSpec) -> list[KeyRange] | None:
    """Plan key ranges for a partitioned read of the current table, or return None if not split."""
    if not spec.is_split:
        return None
    if spec.sampled_key:
        return sampled_ranges(table, spec.sampled_key, spec.num_partitions)
    return table.equal_ranges(spec.partition_column, spec.num_partitions, spec.bounds)


def read_table(
    table: SourceTable, spec: LoadSpec, ranges: Sequence[KeyRange] | None = None
) -> DataFrame:
    """Read the rows selected by the spec, using ``ranges`` if given or else the spec's split."""
    table = push_down_filters(table, spec.matching, spec.where)
    if ranges is None:
        ranges = plan_read_ranges(table, spec)
    plan_summary = (
        f"in {len(ranges)} ranges of {ranges[0].column}"
        if ranges
        else "without a split"
    )
    table_name = f"{spec.source_schema}.{spec.source_table}"
    log.info(
        "reading %s %s, %d rows per fetch", table_name, plan_summary, spec.fetchsize
    )
    return select_rows(
        table.read(ranges, spec.fetchsize), spec.columns, spec.matching, spec.where
    )


def open_table(source: Source, spec: LoadSpec) -> SourceTable:
    """Open the source table, restricted to the spec's window if it has one."""
    table = source.table(spec.source_schema, spec.source_table)
    if spec.window is None:
        return table
    return table.within(
        [replace(spec.window, column=table.split_field(spec.window.column).name)]
    )


def read_source(source: Source, spec: LoadSpec) -> DataFrame:
    """Read the rows selected by the spec, using the source's current schema."""
    return read_table(open_table(source, spec), spec)


def build_load_result(warehouse: Warehouse, target: Target) -> LoadResult:
    """Build and log a successful result, with the row count read back from the target."""
    result = LoadResult(str(target), warehouse.read(target).count(), SUCCESS)
    log.info("%s", result.to_json())
    return result


def failed(target: Target, error: str) -> LoadResult:
    result = LoadResult(str(target), 0, FAILED, error)
    log.warning("%s", result.to_json())
    return result


def attempt_load(
    source: Source,
    warehouse: Warehouse,
    target: Target,
    mode: str,
    read: Callable[[], DataFrame],
    write: Callable[[DataFrame], None] | None = None,
) -> LoadResult:
    """Load one target and count its rows, returning a failed result on any error.

    The error message is prefixed with the failing step: prepare, copy or count. The target has
    been modified only if the failure was in the count step.
    """
    step = "prepare"
    try:
        if warehouse.needs_write(target, mode):
            df = read()
            step = "copy"
            if write:
                write(df)
            else:
                warehouse.write(df, target, mode)
        step = "count"
        return build_load_result(warehouse, target)
    except Exception as error:
        return failed(target, f"{step}: {describe_error(error, source.secrets)}")


def load_table(source: Source, warehouse: Warehouse, spec: LoadSpec) -> LoadResult:
    """Copy one table without a shuffle and count the rows in the target."""
    read = partial(read_source, source, spec)
    return attempt_load(source, warehouse, spec.target, spec.mode, read)


def load_from_parameters(
    source: Source, warehouse: Warehouse, **parameters: str
) -> str:
    """Load one table from a scheduler task's nine string parameters and return a JSON result."""
    return load_table(
        source, warehouse, LoadSpec.from_parameters(**parameters)
    ).to_json()


def load_query(
    source: Source,
    warehouse: Warehouse,
    sql: str,
    target: Target,
    mode: str = DEFAULT_MODE,
) -> LoadResult:
    """Run a SELECT on the source and write its result to the target."""
    return attempt_load(source, warehouse, target, mode, partial(source.query, sql))


def prepare_targets(warehouse: Warehouse, specs: Sequence[LoadSpec]) -> None:
    """Reject duplicate targets to prevent write conflicts, then create the target schemas."""
    target_counts = Counter(warehouse.name(spec.target).lower() for spec in specs)
    if duplicates := sorted(name for name, count in target_counts.items() if count > 1):
        raise InvalidSpec(f"more than one load writes to {', '.join(duplicates)}")
    for schema, catalog in {
        (spec.target.schema, spec.target.catalog) for spec in specs
    }:
        # A schema creation error must fail only that schema's loads, which retry and report it.
        with suppress(PySparkException, Py4JJavaError):
            warehouse.create_schema(schema, catalog)


def load_tables(
    source: Source,
    warehouse: Warehouse,
    specs: Sequence[LoadSpec],
    concurrency: int = DEFAULT_CONCURRENCY,
    raise_on_failure: bool = False,
) -> list[LoadResult]:
    """Load tables, ``concurrency`` at a time, and return their results in spec order.

    Each table commits independently, so one failure doesn't stop the others. With
    ``raise_on_failure``, failures raise ``LoadFailed`` after all loads finish. Source connections
    can reach ``concurrency`` times the ranges per table, bounded by the cluster's free cores; use
    ``load_within_limits`` to cap them.
    """
    prepare_targets(warehouse, specs)
    load = partial(load_table, source, warehouse)
    results = run_concurrently(warehouse.spark, load, specs, concurrency)
    failures = [
        f"{result.table}: {result.error}" for result in results if result.failed
    ]
    if failures and raise_on_failure:
        raise LoadFailed("; ".join(failures))
    return results


def load_report(spark: SparkSession, results: Iterable[LoadResult]) -> DataFrame:
    """Return results as a DataFrame of ``target``, ``row_count``, ``status`` and ``error``."""
    return create_local_df(spark, map(_report_row, results), REPORT_SCHEMA)


def run_manifest(
    source: Source,
    warehouse: Warehouse,
    manifest_df: DataFrame,
    concurrency: int = DEFAULT_CONCURRENCY,
    load: Callable[..., Sequence[LoadResult]] = load_tables,
) -> DataFrame:
    """Validate a hand-written manifest, load the valid requests, and report all by ``spec_id``."""
    # Safe to collect: there is only one row per load, and each will launch its own Spark jobs.
    requests = check_manifest(manifest_df, source).collect()
    valid_requests = [request for request in requests if request.problem is None]
    results = load(
        source, warehouse, [spec_of(request) for request in valid_requests], concurrency
    )
    result_rows = [
        (request.spec_id, *_report_row(result))
        for request, result in zip(valid_requests, results)
    ]
    rejected_rows = [
        (
            request.spec_id,
            request.target,
            0,
            FAILED,
            f"validate: {PROBLEMS[request.problem]}",
        )
        for request in requests
        if request.problem
    ]
    id_type = manifest_df.schema["spec_id"].dataType.simpleString()
    return create_local_df(
        warehouse.spark,
        result_rows + rejected_rows,
        f"spec_id {id_type}, {REPORT_SCHEMA}",
    )


def _report_row(result: LoadResult) -> tuple:
    return result.table, result.row_count, result.status, result.error
