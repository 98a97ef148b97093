"""Write-audit-publish for full refreshes, so an overwrite doesn't expose bad source data."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from tableferry.errors import describe_error
from tableferry.functions.frames import create_local_df
from tableferry.functions.names import column, resolve_name
from tableferry.operators.load import DEFAULT_CONCURRENCY, prepare_targets, read_source
from tableferry.plans.specs import FAILED, SUCCESS, LoadSpec
from tableferry.session import run_concurrently
from tableferry.sinks import ParquetWarehouse
from tableferry.sources import Source

WITHHELD = "withheld"


@dataclass(frozen=True)
class GuardedLoad:
    """An overwrite load and the data quality checks it must pass.

    ``key`` must be unique, and the row count may drop by at most ``max_shrink_percent``.
    """

    spec: LoadSpec
    key: Sequence[str] = ()
    max_shrink_percent: int = 10
    allow_dropped_columns: bool = False


@dataclass(frozen=True)
class ValidationResult:
    target: str
    previous_rows: int | None
    new_rows: int | None
    objections: str | None
    status: str


def refresh_guarded(
    source: Source,
    warehouse: ParquetWarehouse,
    loads: Sequence[GuardedLoad],
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Stage and validate each table, publishing it only if all checks pass.

    Returns ``target``, ``previous_rows``, ``new_rows``, ``objections`` (any of dropped_columns,
    repeated_keys and shrunk, or an error message) and ``status`` (success, withheld or failed).
    """
    prepare_targets(warehouse, [load.spec for load in loads])

    def try_refresh(load: GuardedLoad) -> ValidationResult:
        try:
            return _stage_and_validate(source, warehouse, load)
        except Exception as error:
            message = describe_error(error, source.secrets)
            return ValidationResult(str(load.spec.target), None, None, message, FAILED)

    return create_local_df(
        warehouse.spark,
        map(
            astuple, run_concurrently(warehouse.spark, try_refresh, loads, concurrency)
        ),
        "target string, previous_rows bigint, new_rows bigint, objections string, status string",
    )


def _stage_and_validate(
    source: Source, warehouse: ParquetWarehouse, load: GuardedLoad
) -> ValidationResult:
    target = load.spec.target
    previous_df = warehouse.read(target) if warehouse.exists(target) else None
    previous_count = None if previous_df is None else previous_df.count()
    staged = warehouse.stage(read_source(source, load.spec), target)
    try:
        staged_df = warehouse.read_version(staged)
        new_count = staged_df.count()
        violations = []
        if previous_df is not None and not load.allow_dropped_columns:
            if not all(
                resolve_name(name, staged_df.columns) for name in previous_df.columns
            ):
                violations.append("dropped_columns")
        if (
            load.key
            and staged_df.select(*map(column, load.key)).distinct().count() < new_count
        ):
            violations.append("repeated_keys")
        if (
            previous_count
            and 100 * new_count < (100 - load.max_shrink_percent) * previous_count
        ):
            violations.append("shrunk")
        if violations:
            return ValidationResult(
                str(target), previous_count, new_count, ",".join(violations), WITHHELD
            )
        warehouse.publish(staged)
        return ValidationResult(str(target), previous_count, new_count, None, SUCCESS)
    finally:
        warehouse.discard(staged)
