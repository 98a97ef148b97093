"""Load a table, quarantining invalid rows instead of failing the load."""

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from tableferry.errors import InvalidSpec
from tableferry.functions.joins import KeySet
from tableferry.functions.names import column, resolve_name
from tableferry.operators.load import build_load_result, read_source
from tableferry.plans.specs import LoadResult, LoadSpec, Target
from tableferry.sinks import ParquetWarehouse, Version
from tableferry.sources import Source

REASON_COLUMN = "reason"


@dataclass(frozen=True)
class NotInKeys:
    """Foreign key rule: reject rows whose ``column`` is null or not in single-column ``keys``."""

    column: str
    keys: DataFrame

    def unknown_values(self, df: DataFrame) -> DataFrame:
        values_df = df.select(column(self.column).alias("value")).distinct()
        return values_df.join(self.keys.toDF("value"), "value", "left_anti")


def load_or_quarantine(
    source: Source,
    warehouse: ParquetWarehouse,
    spec: LoadSpec,
    reject_rules: Mapping[str, str | NotInKeys],
    quarantine: Target,
) -> list[LoadResult]:
    """Overwrite the target with valid rows, and ``quarantine`` with invalid rows and their reason.

    ``reject_rules`` maps each reason to a SQL condition or a ``NotInKeys``; the first matching rule
    sets a row's reason. A single write populates both tables, so each row goes to exactly one even
    if the source changes during the load. Returns the target and quarantine load results.
    """
    df = read_source(source, spec)
    if resolve_name(REASON_COLUMN, df.columns):
        raise InvalidSpec(f"the source table has a column {REASON_COLUMN!r} of its own")

    with ExitStack() as stack:
        flagged_df, cases = df, []
        for reason, rule in reject_rules.items():
            if isinstance(rule, NotInKeys):
                # The parent key set grows with the data, but unmatched keys are usually few.
                # Finding them from the key column first avoids shuffling full rows.
                unmatched_keys = warehouse.working_copy(
                    rule.unknown_values(df), spec.target
                )
                flag_column = f"_unknown_{len(cases)}"
                flagged_df = KeySet(stack.enter_context(unmatched_keys)).flag(
                    flagged_df, rule.column, flag_column
                )
                cases.append(
                    when(col(flag_column) | column(rule.column).isNull(), reason)
                )
            else:
                cases.append(when(expr(rule), reason))
        checked_df = flagged_df.select(
            *map(column, df.columns), coalesce(*cases).alias(REASON_COLUMN)
        )
        classified_df = checked_df.withColumn("_sound", col(REASON_COLUMN).isNull())
        staged = warehouse.stage(classified_df, spec.target, "_sound")
        stack.callback(warehouse.discard, staged)
        warehouse.publish(
            warehouse.combine(
                spec.target, df.schema, _get_partition_folder(staged, "true")
            ),
            warehouse.combine(
                quarantine, checked_df.schema, _get_partition_folder(staged, "false")
            ),
        )
    return [
        build_load_result(warehouse, target) for target in (spec.target, quarantine)
    ]


def _get_partition_folder(staged: Version, value: str) -> dict[str, str]:
    """Return ``{"rows": folder}`` for a partition, or an empty dict if it has no rows."""
    return {"rows": staged.partitions[value]} if value in staged.partitions else {}
