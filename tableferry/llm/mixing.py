"""Mix data sources according to target weights using systematic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from tableferry.functions.names import column
from tableferry.llm.frames import (
    broadcast_if_small,
    to_utf8_bytes,
    checkpoint_df,
    pack_rows,
    unpack_rows,
    split_words,
)
from tableferry.llm.prefix_sums import PrefixSums

# Use decimals for expected copy counts so sums are exact regardless of aggregation order.
EXPECTED_COPIES_TYPE = "decimal(18,12)"
OFFSET_STEPS = 10**9
SOURCE_ENTRY_BYTES = 64


def word_count(text: Column) -> Column:
    """Return the number of words in the text, or 0 if it is null."""
    return F.size(split_words(text)).cast("long")


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin, returning ``source`` and ``weight`` columns.

    Sources are sorted by code point, with nulls last.
    """
    sources = docs.select(column(source).alias("source")).distinct()
    sources = checkpoint_df(
        sources.withColumns({"last": isnull("source"), "one": lit(1)})
    )
    ranked = PrefixSums(sources, order=["last", "source"], values=["one"]).add_to(
        sources
    )
    weight = get(lit(list(cycle)), (col("one_before") % len(cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` size to a DataFrame of ``source``, ``source_size`` and ``weight``.

    A budget of ``share`` times the total size is allocated in proportion to the weights. Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed by
    weight until no target exceeds its cap. If every weighted source is capped, the mix falls
    short of the budget.
    """
    sources = checkpoint_df(sources)
    weight = col("weight")
    cap = col("source_size") * max_copies
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * size_per_weight)
        n_capped, total, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).collect()[0]
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * size_per_weight)
            )
        size_per_weight = (share * total - capped_size) / uncapped_weight
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add per-source ``source_size`` and ``target`` columns and a per-document ``copies`` count.

    Each document's expected copy count is ``target / source_size``. Expected counts are summed
    cumulatively within each source and shifted by a single random offset. A document gets one copy
    per integer boundary its interval crosses, so ``copies`` is the expected count rounded up or
    down. Documents are sorted by size and then by a seeded hash, so a source's sampled size differs
    from its target by at most its largest document. Results are deterministic for a given seed.

    ``weights`` has the columns ``source`` and ``weight``. Null is treated as a regular source.
    Sources with no positive weight or with zero size get no copies, and a null size counts as 0.
    Duplicate rows are treated as separate documents, empty input produces empty output, and
    existing columns with the output names are overwritten. Documents are never split, regardless
    of length. ``docs`` is read twice and must not change between reads.
    """
    packed = pack_rows(
        docs,
        source=column(source),
        size=greatest(size.cast("long"), lit(0)),
        draw=xxhash64(column(id_column), lit(seed)),
    )
    doc_sizes = checkpoint_df(packed.drop("row"))
    targets = compute_source_targets(
        _join_source_weights(doc_sizes, weights), share, max_copies
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    rates = targets.select(
        col("source").alias("rated"),
        "source_size",
        "target",
        expected_copies.cast(EXPECTED_COPIES_TYPE).alias("expected"),
    )
    entry_bytes = (
        length(to_utf8_bytes(col("rated").cast("string"))) + SOURCE_ENTRY_BYTES
    )
    rates = broadcast_if_small(
        rates, rates.agg(F.sum(entry_bytes)).collect()[0][0] or 0
    )

    def join_rates(df: DataFrame) -> DataFrame:
        return df.join(rates, col("source").eqNullSafe(col("rated"))).drop("rated")

    sums = PrefixSums(
        join_rates(doc_sizes), ["size", "draw"], ["expected"], within="source"
    )
    offset = pmod(xxhash64("source", lit(seed)), lit(OFFSET_STEPS)) / OFFSET_STEPS
    start = col("expected_before") + offset.cast(EXPECTED_COPIES_TYPE)
    return unpack_rows(
        sums.add_to(join_rates(packed)),
        source_size=col("source_size"),
        target=col("target"),
        copies=(floor(start + col("expected")) - floor(start)).cast("int"),
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    id_column: str = "doc_id",
    source: str = "source",
    **options,
) -> DataFrame:
    """Return each document unchanged, repeated by the copy count that ``plan_mix`` assigns it."""
    packed = pack_rows(docs, doc_id=column(id_column), source=column(source), size=size)
    plan = plan_mix(packed, weights, col("size"), **options)
    return plan.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    lookup = weights.groupBy(col("source").alias("weighted")).agg(
        F.max("weight").alias("weight")
    )
    joined = source_sizes.join(
        lookup, col("source").eqNullSafe(col("weighted")), "left"
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    return joined.select("source", "source_size", weight.alias("weight"))
