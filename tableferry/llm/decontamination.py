"""Finding benchmark passages in training text by spaced seeds, with built-in functions only."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)

from tableferry.functions import bloom
from tableferry.functions.frames import union_all
from tableferry.functions.names import column
from tableferry.llm.frames import checkpoint_df, exclude_ids
from tableferry.llm.salting import salted_join

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# The corpus has far more seeds than hits, so the filter gets twice the usual room.
FILTER_HEADROOM_FACTOR = 2


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, sign in enumerate(mask) if sign == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """What counts as an overlap, and the masks that find it.

    An overlap is ``window`` tokens in a row of which at most ``substitutions`` differ. A mask
    hashes the tokens at its ones and ignores those at its zeros. The masks are refused unless,
    wherever the substitutions fall, one of them fits into the window without touching any.
    """

    masks: tuple[str, ...] = ("1110111", "111010011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not all(re.fullmatch("1([01]*1)?", mask) for mask in self.masks):
            raise ValueError("a mask consists of 0 and 1, and begins and ends with 1")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {changed}"
                )


# An item is searched with the first of these whose window it fills.
DEFAULT_SEEDS = (
    SpacedSeeds(),
    SpacedSeeds(("1110111",), window=10, substitutions=1),
    SpacedSeeds(("11011",), window=7, substitutions=1),
    *(
        SpacedSeeds(("1" * size,), window=size, substitutions=0)
        for size in (4, 3, 2, 1)
    ),
)


@dataclass(frozen=True)
class SearchConfig:
    """How items are searched for.

    An item that is shorter than the longest window must occur whole, with as many substitutions as
    its ``seeds`` allow. One of fewer than ``min_tokens`` is taken to be no evidence. The benchmark
    reaches the corpus as a Bloom filter of at most ``filter_bytes``, which changes no result.
    """

    seeds: Sequence[SpacedSeeds] = DEFAULT_SEEDS
    min_tokens: int = 4
    filter_bytes: int = bloom.MAX_BYTES

    @property
    def window(self) -> int:
        return max(seeds.window for seeds in self.seeds)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig = SearchConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row for each document and each benchmark item (``item_id``, ``text``) that overlap.

    The columns are ``doc_id``, ``item_id``, ``first_token`` and ``end_token``, which enclose the
    overlaps in the document, and the fewest ``substitutions`` in any of their windows. Tokens
    are lower-cased runs of letters and digits, compared by 64-bit hashes, so case, punctuation
    and line breaks hide nothing.

    The corpus is read once, and only the seeds that pass the filter are shuffled, each with the
    few tokens around it. So a text may be of any length. A frequent seed is spread over many tasks.

    Null and empty texts overlap nothing. Rows with the same id, even null, count as one document
    or item. An empty table on either side gives no row, and other columns are ignored.
    """
    probes = checkpoint_df(_build_probes(benchmark, search))
    windows = _find_matching_windows(docs, probes, search, id_column, text)
    passages = _aggregate_overlaps(windows, "passage")
    items = probes.select("passage", "item_id").distinct()
    return _aggregate_overlaps(
        _skew_join(passages, items, "passage", ["doc_id"]), "item_id"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig = SearchConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The documents for which ``find_overlaps`` finds nothing, with their columns unchanged.

    A passage that many items share is compared once, and never expanded into those items.
    """
    probes = checkpoint_df(_build_probes(benchmark, search))
    windows = _find_matching_windows(docs, probes, search, id_column, text)
    return exclude_ids(docs, id_column, windows.select("doc_id").distinct())


def _hash_tokens(text: Column) -> Column:
    tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)
    return transform(tokens, lambda token: xxhash64(token))


def _explode_seeds(tokenized: DataFrame, masks: Collection[str]) -> DataFrame:
    """A row for each ``position`` and mask that fits there, with the hash ``seed``.

    Generated code hands the token array from one step to the next without copying it.
    """
    tokens = col("tokens")
    position = col("position")
    hashes = [
        when(
            position + len(mask) <= F.size(tokens),
            xxhash64(
                lit(int(mask, 2)),
                *(get(tokens, position + at) for at in _mask_offsets(mask)),
            ),
        )
        for mask in masks
    ]
    positions = sequence(lit(0), greatest(F.size(tokens) - 1, lit(0)))
    seeded = tokenized.withColumn("position", explode(positions))
    return seeded.withColumn("seed", explode(array(*hashes))).where(isnotnull("seed"))


def _context_window(window: int) -> tuple[Column, Column]:
    """The tokens that a window over ``position`` can reach, and how many of them lie before it."""
    before = least(col("position"), lit(window - 1))
    return F.slice("tokens", col("position") - before + 1, before + window), before


def _build_probes(benchmark: DataFrame, search: SearchConfig) -> DataFrame:
    """The items' seeds. ``passage`` names the ``context`` of one, which other items may share."""
    n_tokens, (context, before) = F.size("tokens"), _context_window(search.window)
    fitting = (
        when(n_tokens >= seeds.window, at) for at, seeds in enumerate(search.seeds)
    )
    items = benchmark.select("item_id", _hash_tokens(col("text")).alias("tokens"))
    items = checkpoint_df(items).where(n_tokens >= search.min_tokens)
    items = items.withColumn("seeds_no", coalesce(*fitting))

    def probes(number: int, seeds: SpacedSeeds) -> DataFrame:
        return _explode_seeds(
            items.where(col("seeds_no") == number), seeds.masks
        ).select(
            "item_id",
            "seeds_no",
            "seed",
            xxhash64(context).alias("passage"),
            context.alias("context"),
            before.alias("before"),
            least(n_tokens, lit(search.window)).alias("width"),
            lit(seeds.substitutions).alias("allowed"),
        )

    return union_all(probes(*numbered) for numbered in enumerate(search.seeds))


def _find_matching_windows(
    docs: DataFrame, probes: DataFrame, search: SearchConfig, id_column: str, text: str
) -> DataFrame:
    """The windows around each hit in which a document and a passage differ in few enough tokens."""
    used = [
        search.seeds[at] for (at,) in probes.select("seeds_no").distinct().collect()
    ]
    masks = sorted({mask for seeds in used or search.seeds[:1] for mask in seeds.masks})
    n_keys = FILTER_HEADROOM_FACTOR * probes.count()
    known = bloom.BloomFilter(probes.select("seed"), n_keys, search.filter_bytes)

    corpus = docs.select(
        column(id_column).alias("doc_id"), _hash_tokens(column(text)).alias("tokens")
    )
    nearby, lead = _context_window(search.window)
    hits = known.keep(_explode_seeds(corpus, masks), col("seed"))
    hits = hits.select(
        "seed", "doc_id", "position", nearby.alias("nearby"), lead.alias("lead")
    )
    passages = probes.drop("item_id", "seeds_no").distinct()
    return _verify_hits(_skew_join(hits, passages, "seed", ["doc_id", "position"]))


def _verify_hits(hits: DataFrame) -> DataFrame:
    width = col("width")
    shift = col("shift")
    start = col("start")
    offset = col("lead") - col("before")
    equal = transform("context", lambda token, at: token == get("nearby", offset + at))
    shifts = sequence(lit(0), least(col("before"), F.size("context") - width))
    windows = hits.withColumn("equal", equal).withColumn("shift", explode(shifts))
    windows = windows.withColumn("start", offset + shift)

    substitutions = F.size(array_remove(F.slice("equal", shift + 1, width), True))
    first_token = col("position") - col("lead") + start
    return (
        windows.where((start >= 0) & (start + width <= F.size("nearby")))
        .withColumn("substitutions", substitutions)
        .where(col("substitutions") <= col("allowed"))
        .withColumns({"first_token": first_token, "end_token": first_token + width})
    )


def _aggregate_overlaps(overlaps: DataFrame, key: str) -> DataFrame:
    return overlaps.groupBy("doc_id", key).agg(
        F.min("first_token").alias("first_token"),
        F.max("end_token").alias("end_token"),
        F.min("substitutions").alias("substitutions"),
    )


def _skew_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: list[str]
) -> DataFrame:
    rows = checkpoint_df(rows)
    counts = checkpoint_df(rows.groupBy(key).agg(count("*").alias("n_rows")))
    return salted_join(rows, table, key, counts, spread_by)
