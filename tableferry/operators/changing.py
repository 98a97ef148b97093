"""Load related tables consistently from a source with concurrent writes.

Ranges and tables are read at different times, so a plain load can pair an order's new header
with its old line items. This module reads all tables in ranges of their shared key, then reads
them again. If a key's rows match in two passes, it had exactly those rows in all tables at a point
between the passes, and it has converged. Later passes only reread ranges containing changed keys.
A single key rarely changes twice in a row, so the load converges even if the source is never idle.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tableferry.errors import InvalidSpec, LoadFailed
from tableferry.functions.frames import union_all
from tableferry.functions.joins import KeySet
from tableferry.functions.names import column
from tableferry.functions.rows import checksum, row_hash
from tableferry.operators.load import open_table, prepare_targets, read_table
from tableferry.operators.release import complete_release, publish_release
from tableferry.plans.ranges import KeyRange
from tableferry.plans.specs import LoadSpec, Target
from tableferry.plans.splits import rows_per_range
from tableferry.session import run_concurrently
from tableferry.sinks import ParquetWarehouse
from tableferry.sources import Source


@dataclass(frozen=True)
class ConvergenceResult:
    """Load statistics. ``moved_keys`` holds the changed key count for each pass after the first."""

    moved_keys: tuple[int, ...]

    @property
    def passes(self) -> int:
        return len(self.moved_keys) + 1

    @property
    def unsettled_keys(self) -> int:
        return self.moved_keys[-1]


def load_until_consistent(
    source: Source,
    warehouse: ParquetWarehouse,
    specs: Sequence[LoadSpec],
    release: Target,
    max_passes: int = 6,
    allow_inconsistent: bool = False,
) -> ConvergenceResult:
    """Overwrite the targets with a consistent snapshot of each key, and publish them together.

    Every spec's ``partition_column`` must be the shared key, and the first spec sets the ranges.
    Rows with a null key come from the second pass. If keys are still changing after ``max_passes``,
    nothing is published unless ``allow_inconsistent`` is set, which accepts their rows as last read.
    """
    spec_checks = (
        spec.is_split and spec.partition_column and spec.mode == "overwrite"
        for spec in specs
    )
    if max_passes < 2 or not all(spec_checks):
        raise InvalidSpec(
            "settling needs two passes, and overwriting specs split on a shared key"
        )
    prepare_targets(warehouse, specs)
    complete_release(warehouse, release)
    spark, first_spec = warehouse.spark, specs[0]
    keys = [spec.partition_column for spec in specs]
    ranges = open_table(source, first_spec).equal_ranges(
        keys[0], first_spec.num_partitions, first_spec.bounds
    )

    def read_ranges(
        spec: LoadSpec, key_ranges: Sequence[KeyRange], key_filter: KeySet | None = None
    ) -> DataFrame:
        table = open_table(source, spec)
        key = table.split_field(spec.partition_column).name
        df = read_table(
            table, spec, [replace(key_range, column=key) for key_range in key_ranges]
        )
        return key_filter.keep(df, key) if key_filter else df

    with ExitStack() as stack:

        def materialize(df: DataFrame, target: Target = release) -> DataFrame:
            return stack.enter_context(warehouse.working_copy(df, target))

        # The first pass is only a baseline for comparison, so store just its digests.
        digests_df = materialize(
            _row_digests([read_ranges(spec, ranges) for spec in specs], keys)
        )
        pending_ranges, changed_keys, changed_counts, passes = ranges, None, [], []
        while pending_ranges and len(passes) + 1 < max_passes:
            tables = run_concurrently(
                spark,
                lambda spec: materialize(
                    read_ranges(spec, pending_ranges, changed_keys), spec.target
                ),
                specs,
            )
            digests_df = materialize(
                _find_changed_keys(digests_df, _row_digests(tables, keys))
            )
            changed_keys, range_counts = KeySet(
                digests_df.select("key")
            ), rows_per_range(digests_df, "key", ranges)
            pending_ranges = list(range_counts)
            changed_counts.append(sum(range_counts.values()))
            passes.append((tables, changed_keys))
        if pending_ranges and not allow_inconsistent:
            raise LoadFailed(
                f"{changed_counts[-1]} keys still changed in pass {max_passes}"
            )

        def merge_passes(table_index: int) -> DataFrame:
            """Return each key's rows from the last pass that read it."""
            *earlier_passes, (last_dfs, _) = passes
            converged_dfs = [
                reread_keys.drop(dfs[table_index], keys[table_index])
                for dfs, reread_keys in earlier_passes
            ]
            return union_all([*converged_dfs, last_dfs[table_index]])

        versions = run_concurrently(
            spark,
            lambda i: warehouse.stage(merge_passes(i), specs[i].target),
            range(len(specs)),
        )
    publish_release(warehouse, versions, release)
    return ConvergenceResult(tuple(changed_counts))


def _row_digests(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return ``key`` and ``digest`` for every row with a non-null key across all tables."""
    return union_all(
        df.select(
            column(key).alias("key"), row_hash(df.columns, table_index).alias("digest")
        )
        for table_index, (df, key) in enumerate(zip(tables, keys))
    ).where(col("key").isNotNull())


def _find_changed_keys(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the keys whose checksums differ between two passes, with the current checksum."""
    combined_df = previous_df.withColumnRenamed("digest", "before").unionByName(
        current_df, allowMissingColumns=True
    )
    checksums_df = combined_df.groupBy("key").agg(
        checksum(col("before")).alias("before"), checksum(col("digest")).alias("digest")
    )
    return checksums_df.where(~col("before").eqNullSafe(col("digest"))).drop("before")
