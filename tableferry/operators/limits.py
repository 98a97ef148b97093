"""Refresh multiple tables with a shared source connection limit and per-table timeouts."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import astuple, dataclass, field
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from tableferry.deadlines import Deadline
from tableferry.errors import DeadlineExceeded, InvalidSpec
from tableferry.operators.load import (
    DEFAULT_CONCURRENCY,
    attempt_load,
    failed,
    open_table,
    prepare_targets,
    read_table,
)
from tableferry.plans.specs import LoadResult, LoadSpec, Target
from tableferry.sinks import ParquetWarehouse, Warehouse
from tableferry.sources import Source


@dataclass(frozen=True)
class Limits:
    """Source connection limits and timeouts for a refresh.

    ``connections`` caps the total across all loads. ``seconds`` is the copy timeout, measured from
    the start of each load, and ``deadlines`` overrides it per target; None means no limit. A
    cancelled load has ``grace_seconds`` to stop. ``sizes``, such as row counts from the last run,
    rank tables for scheduling. Without them, tables are ranked by their number of read ranges.
    """

    connections: int | None = None
    seconds: float | None = None
    deadlines: Mapping[Target, float | None] = field(default_factory=dict)
    sizes: Mapping[Target, int] = field(default_factory=dict)
    grace_seconds: float = 60

    def __post_init__(self):
        limits = (self.connections, self.seconds, *self.deadlines.values())
        if any(limit is not None and limit <= 0 for limit in limits):
            raise InvalidSpec("connections and deadlines must be positive")

    def seconds_for(self, spec: LoadSpec) -> float | None:
        return self.deadlines.get(spec.target, self.seconds)


@dataclass(frozen=True, kw_only=True)
class LimitedResult(LoadResult):
    """A load result with its reserved ``connections``. Starts and ends share a 1-based sequence."""

    connections: int
    start_no: int
    end_no: int


@dataclass(frozen=True)
class _AdmittedLoad:
    spec: LoadSpec
    connections: int
    start_no: int


def load_within_limits(
    source: Source,
    warehouse: Warehouse,
    specs: Sequence[LoadSpec],
    concurrency: int = DEFAULT_CONCURRENCY,
    limits: Limits = Limits(),
) -> list[LimitedResult]:
    """Load tables like ``load_tables`` while enforcing ``limits``. Results are in spec order.

    A load reserves one connection per range for its whole duration. If it has more ranges than
    the connection limit, they share connections. The largest table that fits is scheduled first
    to avoid stragglers, and smaller ones use the spare capacity. Queue time doesn't count toward
    the timeout.

    A load that times out is cancelled and reported as failed, leaving its target unchanged. Its
    connections are released once its tasks stop. If they hang, for example on a blocked socket,
    those connections stay unavailable for the rest of the refresh.
    """
    if not isinstance(warehouse, ParquetWarehouse) and any(
        map(limits.seconds_for, specs)
    ):
        raise InvalidSpec(
            "only a ParquetWarehouse can keep a cancelled load from committing"
        )
    prepare_targets(warehouse, specs)
    max_connections = limits.connections or sum(spec.n_reads for spec in specs)
    pending = sorted(
        specs, key=lambda spec: (-limits.sizes.get(spec.target, 0), -spec.n_reads)
    )
    running: dict[Future, _AdmittedLoad] = {}
    results, event_counter = {}, count(1)

    def can_start(spec: LoadSpec) -> bool:
        in_use = sum(load.connections for load in running.values())
        return (
            len(running) < concurrency
            and in_use + min(spec.n_reads, max_connections) <= max_connections
        )

    with ThreadPoolExecutor(concurrency) as pool:
        while pending or running:
            while spec := next(filter(can_start, pending), None):
                pending.remove(spec)
                load = _AdmittedLoad(
                    spec, min(spec.n_reads, max_connections), next(event_counter)
                )
                run_load = inheritable_thread_target(warehouse.spark)(
                    _load_with_timeout
                )
                running[pool.submit(run_load, source, warehouse, load, limits)] = load

            for future in wait(running, return_when=FIRST_COMPLETED).done:
                load = running.pop(future)
                try:
                    result = future.result()
                except DeadlineExceeded as error:
                    result = failed(load.spec.target, f"deadline: {error}")
                    max_connections -= 0 if error.has_stopped else load.connections
                results[load.spec.target] = LimitedResult(
                    *astuple(result),
                    connections=load.connections,
                    start_no=load.start_no,
                    end_no=next(event_counter),
                )
    return [results[spec.target] for spec in specs]


def _load_with_timeout(
    source: Source, warehouse: Warehouse, load: _AdmittedLoad, limits: Limits
) -> LoadResult:
    spec = load.spec
    if load.connections == 0:
        return failed(
            spec.target, "prepare: cancelled loads still hold every connection"
        )
    deadline = Deadline(warehouse.spark, limits.seconds_for(spec), limits.grace_seconds)

    def read() -> DataFrame:
        table = open_table(source, spec).over_connections(load.connections)
        deadline.check()
        return read_table(table, spec)

    def write_with_deadline(
        df: DataFrame, folder: str, write: Callable[[DataFrame], None]
    ) -> None:
        deadline.check()
        write(df)
        deadline.meet()

    guarded_warehouse = (
        warehouse.guarded(write_with_deadline)
        if limits.seconds_for(spec)
        else warehouse
    )
    return deadline.run(
        lambda: attempt_load(source, guarded_warehouse, spec.target, spec.mode, read)
    )
