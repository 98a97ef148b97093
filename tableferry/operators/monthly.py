"""Backfill and repair month-partitioned tables, one full partition at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tableferry.functions.frames import add_label_columns, create_local_df
from tableferry.functions.names import column
from tableferry.functions.rows import checksum, row_hash
from tableferry.operators.deferred import apply_deferred_changes
from tableferry.operators.load import open_table, read_table
from tableferry.plans.specs import LoadSpec, Target
from tableferry.sinks import ByMonth, ParquetWarehouse
from tableferry.sinks.months import Month, month_from, partition_values
from tableferry.sinks.schemas import conform_to_schema
from tableferry.sources import Source, SourceTable

LOG_SCHEMA = "run_no int, event string, month date"
STARTED = "started"
COMMITTED = "committed"


def repair_months(
    source: Source, warehouse: ParquetWarehouse, spec: LoadSpec, layout: ByMonth
) -> DataFrame:
    """Reload the monthly partitions that differ from the source, leaving the rest untouched.

    Months are compared by row count and checksum, which shuffles one row per month and task.
    Returns the month, ``repair`` (added, removed, replaced or kept), ``rows_before`` and
    ``rows_after``, which is read back from the target.
    """
    table = open_table(source, spec)
    source_df = read_table(table, spec)
    warehouse.create_if_missing(
        layout.add_to(source_df).schema, spec.target, layout.name
    )
    apply_deferred_changes(warehouse, spec.target)
    target_df = warehouse.read(spec.target).drop(layout.name)
    combined_df = add_label_columns(
        conform_to_schema(source_df, target_df.schema), _side="source"
    ).unionByName(add_label_columns(target_df, _side="target"))
    summaries = (
        layout.add_to(combined_df)
        .groupBy("_side", column(layout.name))
        .agg(F.count("*"), checksum(row_hash(target_df.columns)))
        .collect()
    )
    source_stats, target_stats = (
        {
            month: (count, digest)
            for side, month, count, digest in summaries
            if side == name
        }
        for name in ("source", "target")
    )

    def get_repair_action(month: Month) -> str:
        if month not in target_stats:
            return "added"
        if month not in source_stats:
            return "removed"
        return "kept" if source_stats[month] == target_stats[month] else "replaced"

    actions = {
        month: get_repair_action(month)
        for month in source_stats.keys() | target_stats.keys()
    }
    if drifted_months := [
        month for month, action in actions.items() if action != "kept"
    ]:
        df = conform_to_schema(
            _read_months(table, spec, layout, drifted_months).drop(layout.name),
            target_df.schema,
        )
        staged = warehouse.stage(layout.gathered(df), spec.target, layout.name)
        warehouse.replace_partitions(staged, partition_values(drifted_months))

    rows_after = dict(
        warehouse.read(spec.target).groupBy(column(layout.name)).count().collect()
    )
    report = [
        (
            month,
            action,
            target_stats[month][0] if month in target_stats else 0,
            rows_after.get(month, 0),
        )
        for month, action in actions.items()
    ]
    schema = "month date, repair string, rows_before bigint, rows_after bigint"
    return create_local_df(warehouse.spark, report, schema).withColumnRenamed(
        "month", layout.name
    )


def backfill_months(
    source: Source,
    warehouse: ParquetWarehouse,
    spec: LoadSpec,
    layout: ByMonth,
    log_table: Target,
    months_per_write: int = 1,
) -> list[Month]:
    """Backfill the months missing from the target, oldest first, and return them.

    A month is committed by registering its fully written folder as a partition, after which the
    run is recorded in ``log_table``. At worst, an interrupted run leaves unregistered folders,
    which are never read.

    Each write scans the source. Increase ``months_per_write`` if the source can't filter by month
    efficiently; an interruption then loses at most that many months of work.
    """
    table = open_table(source, spec)
    schema = layout.add_to(read_table(table, spec, ranges=[])).schema
    warehouse.create_if_missing(schema, spec.target, layout.name)
    apply_deferred_changes(warehouse, spec.target)
    version = warehouse.current(spec.target)
    committed = set(map(month_from, version.partitions))

    def append_to_log(entries: list[tuple[int, str, Month]]) -> None:
        warehouse.append(
            create_local_df(warehouse.spark, entries, LOG_SCHEMA).coalesce(1), log_table
        )

    log_entries = (
        warehouse.read(log_table).collect() if warehouse.exists(log_table) else []
    )
    run_no = max((entry.run_no for entry in log_entries), default=0) + 1
    # The previous run may have been interrupted after committing a month but before logging it.
    unlogged = committed - {
        entry.month for entry in log_entries if entry.event == COMMITTED
    }
    append_to_log(
        [
            *((run_no - 1, COMMITTED, month) for month in unlogged),
            (run_no, STARTED, None),
        ]
    )

    missing_months = [
        month for month in table.months(layout.date_column) if month not in committed
    ]
    for start in range(0, len(missing_months), months_per_write):
        df = _read_months(
            table, spec, layout, missing_months[start : start + months_per_write]
        )
        staged = warehouse.stage(
            conform_to_schema(df, version.schema), spec.target, layout.name
        )
        warehouse.add_partitions(staged)
        append_to_log(
            [(run_no, COMMITTED, month_from(value)) for value in staged.partitions]
        )
    return missing_months


def backfill_report(
    warehouse: ParquetWarehouse,
    target: Target,
    layout: ByMonth,
    log_table: Target,
    key: str,
) -> DataFrame:
    """Return each monthly partition's row count, key range and the ``run_no`` that committed it."""
    stats_df = (
        warehouse.read(target)
        .groupBy(column(layout.name))
        .agg(
            F.count("*").alias("row_count"),
            F.min(column(key)).alias("first_id"),
            F.max(column(key)).alias("last_id"),
        )
    )
    commits_df = (
        warehouse.read(log_table)
        .where(col("event") == COMMITTED)
        .groupBy("month")
        .agg(F.max("run_no").alias("run_no"))
    )
    return stats_df.join(
        commits_df, stats_df[layout.name].eqNullSafe(commits_df["month"])
    ).select(stats_df[layout.name], "run_no", "row_count", "first_id", "last_id")


def _read_months(
    table: SourceTable, spec: LoadSpec, layout: ByMonth, months: list[Month]
) -> DataFrame:
    df = read_table(layout.narrow(table, months), spec)
    return layout.add_to(df).where(layout.is_among(months))
