"""Refresh related tables, such as headers and line items, as a single unit.

A release is a small manifest table that records the folder of each member table. It is updated in
a single catalog call, so ``read_release`` always returns a consistent snapshot. The members' own
catalog entries are then updated one by one. If an update fails, all are rolled back; if the process
crashes partway through, the next run starts by publishing the remaining members.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from tableferry.errors import InvalidSpec, describe_error
from tableferry.functions.frames import create_local_df
from tableferry.operators.load import (
    DEFAULT_CONCURRENCY,
    build_load_result,
    prepare_targets,
    read_source,
)
from tableferry.plans.specs import FAILED, LoadResult, LoadSpec, Target
from tableferry.session import run_concurrently
from tableferry.sinks import ParquetWarehouse, Version
from tableferry.sources import Source

RELEASE_SCHEMA = "target string, columns string, folder string, replaces string"


def load_together(
    source: Source,
    warehouse: ParquetWarehouse,
    specs: Sequence[LoadSpec],
    release: Target,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> list[LoadResult]:
    """Overwrite all targets or none. Nothing is published until every table has been staged."""
    if any(spec.mode != "overwrite" for spec in specs):
        raise InvalidSpec("only overwriting loads can be published together")
    prepare_targets(warehouse, specs)
    complete_release(warehouse, release)
    targets = [spec.target for spec in specs]
    errors: dict[Target, str] = {}

    def stage_table(spec: LoadSpec) -> Version | None:
        try:
            return warehouse.stage(read_source(source, spec), spec.target)
        except Exception as error:
            errors[spec.target] = f"copy: {describe_error(error, source.secrets)}"
            return None

    staged = run_concurrently(warehouse.spark, stage_table, specs, concurrency)
    if not errors:
        publish_release(warehouse, staged, release)
        return [build_load_result(warehouse, target) for target in targets]

    for version in filter(None, staged):
        warehouse.discard(version)
    abort_reason = f"publish: withheld because {', '.join(map(str, errors))} failed"
    return [
        LoadResult(str(target), 0, FAILED, errors.get(target, abort_reason))
        for target in targets
    ]


def publish_release(
    warehouse: ParquetWarehouse, versions: Sequence[Version], release: Target
) -> None:
    """Commit the release manifest, then publish the staged version of each member table."""
    members = [
        (
            str(version.target),
            version.schema.json(),
            version.folder,
            _current_folder(warehouse, version.target),
        )
        for version in versions
    ]
    manifest_df = create_local_df(warehouse.spark, members, RELEASE_SCHEMA).coalesce(1)
    warehouse.publish(warehouse.stage(manifest_df, release), *versions)


def read_release(
    warehouse: ParquetWarehouse, release: Target
) -> dict[Target, DataFrame]:
    """Read a consistent snapshot of all member tables, unaffected by concurrent publishes."""
    versions = map(_parse_version, warehouse.read(release).collect())
    return {version.target: warehouse.read_version(version) for version in versions}


def complete_release(warehouse: ParquetWarehouse, release: Target) -> None:
    """Publish members still on the version the release replaced, leaving later loads untouched."""
    for member in (
        warehouse.read(release).collect() if warehouse.exists(release) else []
    ):
        version = _parse_version(member)
        if _current_folder(warehouse, version.target) == member.replaces:
            warehouse.publish(version)


def _parse_version(member: Row) -> Version:
    schema = StructType.fromJson(json.loads(member.columns))
    return Version(Target.parse(member.target), schema, member.folder)


def _current_folder(warehouse: ParquetWarehouse, target: Target) -> str | None:
    version = warehouse.current(target)
    return version.folder if version else None
