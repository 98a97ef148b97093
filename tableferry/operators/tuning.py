"""Tune load settings by benchmarking trial loads, without publishing any data."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from time import perf_counter

from pyspark.sql import DataFrame

from tableferry.errors import describe_error
from tableferry.functions.frames import create_local_df
from tableferry.operators.load import read_source
from tableferry.plans.specs import FAILED, SUCCESS, LoadSpec
from tableferry.session import run_concurrently
from tableferry.sinks import ParquetWarehouse, Version
from tableferry.sources import Source

SKIPPED = "skipped"
# Minimum relative reduction in runtime that justifies putting more load on the source.
MIN_IMPROVEMENT = 0.05


@dataclass(frozen=True)
class Settings:
    tables_in_flight: int
    ranges: int
    fetch_size: int


@dataclass(frozen=True)
class Trial:
    status: str
    row_count: int | None = None
    seconds: float | None = None
    error: str | None = None


def tune_loads(
    source: Source,
    warehouse: ParquetWarehouse,
    specs: Sequence[LoadSpec],
    tables_in_flight: Sequence[int] = (1, 5),
    ranges: Sequence[int] = (1, 4, 16),
    fetch_sizes: Sequence[int] = (1_000, 10_000),
    max_connections: int | None = None,
) -> DataFrame:
    """Benchmark full loads of the tables under several settings and mark the best as ``chosen``.

    Each trial costs the source a full refresh, so this uses a greedy search instead of a grid
    search: it starts from the lowest settings, raises one at a time and keeps any improvement.
    Settings that need more than ``max_connections`` are skipped, and a trial that the source
    rejects is reported as failed. An initial warm-up run keeps caching from favouring later trials.
    """
    grid = {
        "tables_in_flight": tables_in_flight,
        "ranges": ranges,
        "fetch_size": fetch_sizes,
    }

    def peak_connections(settings: Settings) -> int:
        per_table = [
            replace(spec, num_partitions=settings.ranges).n_reads for spec in specs
        ]
        return sum(sorted(per_table, reverse=True)[: settings.tables_in_flight])

    def run_trial(settings: Settings) -> Trial:
        if max_connections is not None and peak_connections(settings) > max_connections:
            return Trial(
                SKIPPED, error=f"needs more than {max_connections} connections"
            )
        return _time_copy(source, warehouse, specs, settings)

    best = Settings(**{name: min(values) for name, values in grid.items()})
    run_trial(best)
    trials = {best: run_trial(best)}
    for name, values in grid.items():
        for value in sorted(set(values))[1:]:
            candidate = replace(best, **{name: value})
            trials[candidate] = run_trial(candidate)
            if _is_better(trials[candidate], trials[best]):
                best = candidate

    chosen = best if trials[best].status == SUCCESS else None
    report = [
        (
            i,
            *astuple(settings),
            peak_connections(settings),
            *astuple(trial),
            settings == chosen,
        )
        for i, (settings, trial) in enumerate(trials.items(), start=1)
    ]
    return create_local_df(
        warehouse.spark,
        report,
        "trial_no int, tables_in_flight int, ranges int, fetch_size int, peak_connections int, "
        "status string, row_count bigint, seconds double, error string, chosen boolean",
    )


def _is_better(trial: Trial, best: Trial) -> bool:
    if trial.status != SUCCESS:
        return False
    return best.status != SUCCESS or trial.seconds < best.seconds * (
        1 - MIN_IMPROVEMENT
    )


def _time_copy(
    source: Source,
    warehouse: ParquetWarehouse,
    specs: Sequence[LoadSpec],
    settings: Settings,
) -> Trial:
    staged_versions: list[Version] = []

    def copy_table(spec: LoadSpec) -> int:
        trial_spec = replace(
            spec, num_partitions=settings.ranges, fetchsize=settings.fetch_size
        )
        version = warehouse.stage(read_source(source, trial_spec), spec.target)
        staged_versions.append(version)
        return warehouse.read_version(version).count()

    start_time = perf_counter()
    try:
        row_count = sum(
            run_concurrently(
                warehouse.spark, copy_table, specs, settings.tables_in_flight
            )
        )
        return Trial(SUCCESS, row_count, perf_counter() - start_time)
    except Exception as error:
        return Trial(FAILED, error=describe_error(error, source.secrets))
    finally:
        for version in staged_versions:
            warehouse.discard(version)
