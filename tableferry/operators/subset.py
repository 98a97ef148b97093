"""Copy a subset of a database while preserving referential integrity."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tableferry.errors import InvalidSpec
from tableferry.functions.frames import union_all
from tableferry.functions.joins import BROADCAST_BYTES, KeySet
from tableferry.functions.names import column
from tableferry.operators.load import (
    DEFAULT_CONCURRENCY,
    attempt_load,
    prepare_targets,
    read_source,
)
from tableferry.plans.specs import LoadResult, LoadSpec
from tableferry.session import run_concurrently
from tableferry.sinks import ParquetWarehouse, Version
from tableferry.sources import Source


@dataclass(frozen=True)
class SubsetRule:
    """Select the rows of ``spec`` whose ``column`` matches a key in an upstream table's subset.

    ``named_by`` lists the upstream (source table, column) pairs. If empty, the seed keys are used.
    """

    spec: LoadSpec
    column: str
    named_by: Sequence[tuple[str, str]] = ()


def load_by_keys(
    source: Source,
    warehouse: ParquetWarehouse,
    spec: LoadSpec,
    key: str,
    keys: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> LoadResult:
    """Load the rows whose ``key`` is in the single-column ``keys``, which is evaluated once.

    The key set may be too large for an IN list or exceed ``broadcast_bytes``. A Bloom filter then
    drops nearly all non-matching rows during the scan, so shuffle size scales with the matches.
    """

    def write(df: DataFrame) -> None:
        with warehouse.working_copy(
            keys.toDF("key").distinct(), spec.target
        ) as keys_df:
            warehouse.write(
                KeySet(keys_df, broadcast_bytes).keep(df, key), spec.target, spec.mode
            )

    read = partial(read_source, source, spec)
    return attempt_load(source, warehouse, spec.target, spec.mode, read, write)


def copy_subset(
    source: Source,
    warehouse: ParquetWarehouse,
    seed_keys: DataFrame,
    rules: Sequence[SubsetRule],
    concurrency: int = DEFAULT_CONCURRENCY,
) -> None:
    """Stage each rule's subset in dependency order, then publish all tables together.

    Selection starts from the single-column ``seed_keys``. Each source table is read once, and
    downstream rules get their keys from the staged upstream rows. Semi-joins ensure that a row is
    copied only once, even if multiple paths reference it.
    """
    prepare_targets(warehouse, [rule.spec for rule in rules])
    staged: dict[str, Version] = {}

    def stage_subset(rule: SubsetRule) -> None:
        upstream_keys = [
            warehouse.read_version(staged[table]).select(column(name).alias("key"))
            for table, name in rule.named_by
        ]
        df = KeySet(union_all(upstream_keys or [seed_keys])).keep(
            read_source(source, rule.spec), rule.column
        )
        staged[rule.spec.source_table] = warehouse.stage(df, rule.spec.target)

    try:
        while pending := [
            rule for rule in rules if rule.spec.source_table not in staged
        ]:
            ready = [
                rule
                for rule in pending
                if all(table in staged for table, _ in rule.named_by)
            ]
            if not ready:
                raise InvalidSpec(
                    "some takes wait for each other, or for a table that isn't taken"
                )
            run_concurrently(warehouse.spark, stage_subset, ready, concurrency)
        warehouse.publish(*staged.values())
    finally:
        for version in staged.values():
            warehouse.discard(version)
