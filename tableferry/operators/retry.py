"""Resumable runs that persist their results, so a retry loads only the pending tables."""

from collections.abc import Sequence
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by
from pyspark.sql.types import StructType

from tableferry.functions.frames import create_local_df
from tableferry.operators.load import (
    REPORT_SCHEMA,
    DEFAULT_CONCURRENCY,
    attempt_load,
    prepare_targets,
    read_source,
)
from tableferry.plans.specs import SUCCESS, LoadResult, LoadSpec, Target, validate_name
from tableferry.session import run_concurrently
from tableferry.sinks import ParquetWarehouse
from tableferry.sources import Source

RESULT_LOG = Target("ops", "load_results")
LOG_SCHEMA = f"run_id string, attempt int, {REPORT_SCHEMA}"


def load_pending_tables(
    source: Source,
    warehouse: ParquetWarehouse,
    specs: Sequence[LoadSpec],
    run_id: str,
    concurrency: int = DEFAULT_CONCURRENCY,
    result_log: Target = RESULT_LOG,
) -> list[LoadResult]:
    """Load the tables that have not yet succeeded under ``run_id``, and log each result.

    Retry with the same ID, such as the business date, until no failures are returned.
    Appends are tagged with the ID to make them idempotent, so rows aren't duplicated even if a
    process crashed after writing a table but before logging its result.
    """
    spark = warehouse.spark
    validate_name(run_id)
    prepare_targets(warehouse, specs)
    warehouse.create_if_missing(StructType.fromDDL(LOG_SCHEMA), result_log)
    prior_results = {
        row.target: row for row in run_status(warehouse, run_id, result_log).collect()
    }

    def load_and_record(spec: LoadSpec) -> LoadResult:
        def append_idempotently(df: DataFrame) -> None:
            warehouse.append(df, spec.target, load_id=run_id)

        read = partial(read_source, source, spec)
        write = append_idempotently if spec.mode == "append" else None
        result = attempt_load(source, warehouse, spec.target, spec.mode, read, write)
        attempt = (
            prior_results[result.table].attempts + 1
            if result.table in prior_results
            else 1
        )
        log_entry_df = create_local_df(
            spark, [(run_id, attempt, *astuple(result))], LOG_SCHEMA
        )
        warehouse.append(log_entry_df, result_log)
        return result

    succeeded = {
        target for target, row in prior_results.items() if row.status == SUCCESS
    }
    pending_specs = [spec for spec in specs if str(spec.target) not in succeeded]
    return run_concurrently(spark, load_and_record, pending_specs, concurrency)


def run_status(
    warehouse: ParquetWarehouse, run_id: str, result_log: Target = RESULT_LOG
) -> DataFrame:
    """Return ``first_status``, ``attempts`` and the latest result for each target in a run."""
    return (
        warehouse.read(result_log)
        .where(col("run_id") == run_id)
        .groupBy("target")
        .agg(
            min_by("status", "attempt").alias("first_status"),
            F.max("attempt").alias("attempts"),
            *(
                max_by(name, "attempt").alias(name)
                for name in ("status", "row_count", "error")
            ),
        )
    )
