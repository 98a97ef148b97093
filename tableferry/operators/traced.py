"""Load a table with lineage from each target row to the source read that produced it."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, regexp_extract

from tableferry.errors import InvalidSpec
from tableferry.operators.load import open_table, plan_read_ranges, read_table
from tableferry.plans.ranges import KeyRange
from tableferry.plans.specs import LoadSpec
from tableferry.session import run_concurrently
from tableferry.sinks import ParquetWarehouse, Version
from tableferry.sources import Source


def load_with_lineage(
    source: Source, warehouse: ParquetWarehouse, spec: LoadSpec
) -> DataFrame:
    """Overwrite a target from a split spec, and read it back with each row's ``read_no``.

    Each key range is staged in its own folder by a separate job, and all are published together.
    ``read_no`` is parsed from the folder name, so it reflects how the source actually partitioned
    the rows. Spark can't recompute this for string keys if the source uses a different collation.
    """
    if not spec.is_split or spec.mode != "overwrite":
        raise InvalidSpec("a traced load must be split and must overwrite")
    table = open_table(source, spec)
    ranges = plan_read_ranges(table, spec)

    with ExitStack() as stack:

        def stage_range(key_range: KeyRange) -> Version:
            staged = warehouse.stage(read_table(table, spec, [key_range]), spec.target)
            stack.callback(warehouse.discard, staged)
            return staged

        versions = run_concurrently(
            warehouse.spark, stage_range, ranges, table.max_connections
        )
        parts = {f"read-{i}": staged.folder for i, staged in enumerate(versions)}
        warehouse.publish(warehouse.combine(spec.target, versions[0].schema, parts))

    read_no = regexp_extract(input_file_name(), r"/read-(\d+)/[^/]+$", 1).cast("int")
    return warehouse.read(spec.target).withColumn("read_no", read_no)
