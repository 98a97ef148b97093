"""Generate the load manifest for a whole schema by introspecting the source."""

import math
import re
from dataclasses import replace

from pyspark.sql import DataFrame

from tableferry.plans.ranges import is_splittable
from tableferry.plans.specs import LoadSpec, Target
from tableferry.session import run_concurrently
from tableferry.sources import Source

ROWS_PER_PROFILING_RANGE = 1_000_000


def discover_specs(
    source: Source,
    source_schema: str,
    target_schema: str,
    rows_per_range: int = 10_000,
    max_ranges: int = 16,
    concurrency: int = 5,
) -> list[LoadSpec]:
    """Build an overwrite-mode load spec for each table in a schema.

    Reads are partitioned on the first splittable column, with the partition count based on the
    row count. Targets keep the table's name, with underscores replacing characters that are
    invalid in a catalog. A table that can't be opened or counted gets an unpartitioned spec, so
    its load reports the error without blocking the others.
    """

    def build_spec(name: tuple[str, str]) -> LoadSpec:
        spec = LoadSpec(
            *name, Target(target_schema, re.sub(r"\W", "_", name[1], flags=re.ASCII))
        )
        try:
            table = source.open(*name)
            row_count = table.extent().collect()[0].row_count
        except Exception:
            return spec
        num_partitions = min(math.ceil(row_count / rows_per_range), max_ranges)
        key = next(
            (field.name for field in table.schema if is_splittable(field.dataType)),
            None,
        )
        if num_partitions <= 1 or key is None:
            return spec
        return replace(spec, partition_column=key, num_partitions=num_partitions)

    return run_concurrently(
        source.spark, build_spec, source.table_names(source_schema), concurrency
    )


def read_schema(
    source: Source, schema: str, concurrency: int = 5
) -> dict[str, DataFrame]:
    """Return a schema's tables as DataFrames by name, partitioned as in ``discover_specs``."""

    def read_table(spec: LoadSpec) -> DataFrame:
        table = source.open(spec.source_schema, spec.source_table)
        if not spec.is_split:
            return table.read()
        return table.read(
            table.equal_ranges(spec.partition_column, spec.num_partitions)
        )

    specs = discover_specs(
        source, schema, "any", ROWS_PER_PROFILING_RANGE, concurrency=concurrency
    )
    dfs = run_concurrently(source.spark, read_table, specs, concurrency)
    return {spec.source_table: df for spec, df in zip(specs, dfs)}
