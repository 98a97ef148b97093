"""Detect column renames by comparing the values of dropped and added columns."""

import logging
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructField

from tableferry.functions.frames import create_local_df
from tableferry.functions.names import column, resolve_name
from tableferry.functions.rows import has_variable_width
from tableferry.operators.load import attempt_load, read_source
from tableferry.plans.specs import LoadResult, LoadSpec
from tableferry.sinks import Warehouse
from tableferry.sources import Source

# Longer values are compared by SHA-256. The 64-character digest can't equal an unhashed value.
MAX_UNHASHED_LENGTH = 63
# Loads apply renames without manual review, so they use a stricter threshold than reports.
MIN_RENAME_AGREEMENT = 0.9

log = logging.getLogger(__name__)


def match_renames(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    min_agreement: float = 0.5,
) -> DataFrame:
    """Classify the columns that exist on only one side as 'renamed', 'dropped' or 'added'.

    A target-only and a source-only column are a candidate pair if both are integers, both are
    decimals or they have the same type. After joining on ``keys``, their agreement is the fraction
    of equal values among rows where either is non-null, so mostly null columns don't falsely
    match. Pairs are matched greedily by descending agreement, with ties broken by name and each
    column used at most once.

    Duplicate rows count once, and ``keys`` should otherwise be unique. All pairs are scored in a
    single join of the dropped and added columns. Returns ``old_name``, ``new_name``, ``drift``
    and ``agreement``.
    """
    dropped = [
        field
        for field in target_df.schema
        if not resolve_name(field.name, source_df.columns)
    ]
    added = [
        field
        for field in source_df.schema
        if not resolve_name(field.name, target_df.columns)
    ]
    scores = _compute_agreement_scores(source_df, target_df, keys, dropped, added)

    old_names, new_names = (
        [field.name for field in fields] for fields in (dropped, added)
    )
    report = []
    for old, new in sorted(scores, key=lambda pair: (-scores[pair], pair)):
        both_unmatched = old in old_names and new in new_names
        if both_unmatched and scores[old, new] >= Fraction(str(min_agreement)):
            old_names.remove(old)
            new_names.remove(new)
            report.append((old, new, "renamed", float(scores[old, new])))
    report += [(name, None, "dropped", None) for name in old_names]
    report += [(None, name, "added", None) for name in new_names]
    schema = "old_name string, new_name string, drift string, agreement double"
    return create_local_df(source_df.sparkSession, report, schema)


def load_following_renames(
    source: Source,
    warehouse: Warehouse,
    spec: LoadSpec,
    keys: Sequence[str],
    min_agreement: float = MIN_RENAME_AGREEMENT,
) -> LoadResult:
    """Load a table like ``load_table``, mapping renamed source columns to their target names.

    Queries on the target keep working after a rename, and appends keep populating the same column.
    Each rename is logged as a warning. Other schema changes depend on the spec's mode: an overwrite
    still adds, drops and retypes columns, and an append still rejects new ones.

    Every load detects renames again with ``match_renames``. If there are candidates, this costs an
    extra read of ``keys`` and the added columns. If no keys match between source and target,
    nothing is renamed. Near-constant columns, such as rarely set flags, can match by chance;
    increase ``min_agreement`` for tables that have them.
    """

    def read_with_target_names() -> DataFrame:
        df = read_source(source, spec)
        if not warehouse.exists(spec.target):
            return df
        report = match_renames(
            df, warehouse.read(spec.target), keys, min_agreement
        ).collect()
        column_mapping = {
            row.new_name: row.old_name for row in report if row.drift == "renamed"
        }
        for new, old in column_mapping.items():
            log.warning(
                "%s keeps the name %r for the source's column %r", spec.target, old, new
            )
        return df.toDF(*(column_mapping.get(name, name) for name in df.columns))

    return attempt_load(
        source, warehouse, spec.target, spec.mode, read_with_target_names
    )


def _compute_agreement_scores(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    dropped: list[StructField],
    added: list[StructField],
) -> dict[tuple[str, str], Fraction]:
    """Return the agreement score of each candidate pair with at least one non-null value."""
    pairs = [
        (old, new)
        for old in dropped
        for new in added
        if _type_family(old.dataType) == _type_family(new.dataType)
    ]
    if not pairs:
        return {}

    def prepare_join_side(
        df: DataFrame, fields: list[StructField], prefix: str
    ) -> DataFrame:
        key_cols = (column(name).alias(f"key_{i}") for i, name in enumerate(keys))
        value_cols = (
            _hash_long_values(field).alias(f"{prefix}{i}")
            for i, field in enumerate(fields)
        )
        return df.select(*key_cols, *value_cols).distinct()

    def compare_pair(index: int, old: StructField, new: StructField) -> Column:
        old_col = col(f"old_{dropped.index(old)}")
        new_col = col(f"new_{added.index(new)}")
        # Two decimal types may have no lossless common type, so a direct comparison could round.
        is_equal = (old_col.try_cast(new.dataType) == new_col) & (
            new_col.try_cast(old.dataType) == old_col
        )
        has_value = old_col.isNotNull() | new_col.isNotNull()
        return struct(
            lit(index).alias("no"), is_equal.alias("equal"), has_value.alias("either")
        )

    join_keys = [f"key_{i}" for i in range(len(keys))]
    joined_df = prepare_join_side(target_df, dropped, "old_").join(
        prepare_join_side(source_df, added, "new_"), join_keys
    )
    comparisons = array(*(compare_pair(i, *pair) for i, pair in enumerate(pairs)))
    comparisons_df = joined_df.select(inline(comparisons)).where("either")
    counts = comparisons_df.groupBy("no").agg(count_if("equal"), count("*")).collect()
    return {
        tuple(field.name for field in pairs[i]): Fraction(*ratio)
        for i, *ratio in counts
    }


def _type_family(data_type: DataType) -> object:
    families = (
        family
        for family in (IntegralType, DecimalType)
        if isinstance(data_type, family)
    )
    return next(families, data_type.simpleString())


def _hash_long_values(field: StructField) -> Column:
    value = column(field.name)
    if not has_variable_width(field):
        return value
    digest = sha2(value, 256).cast(field.dataType)
    return when(length(value) > MAX_UNHASHED_LENGTH, digest).otherwise(value)
