"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-tree search."""

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tableferry.functions.frames import get_latest_records, union_all
from tableferry.functions.names import column
from tableferry.llm.bk_tree import build_tree, search_tree
from tableferry.llm.components import connected_components, local_connected_components
from tableferry.llm.frames import (
    broadcast_if_small,
    to_utf8_bytes,
    checkpoint_df,
    materialize,
    exclude_ids,
)
from tableferry.llm.salting import salted_join

HASH_SEED = 42
TREE_SIZE = 1024
TREE_NODE_BYTES = 24
# Blocking keys that would fill more trees than this are split, up to MAX_SPLIT_DEPTH times.
HOT_BUCKET_TREES = 8
MAX_SPLIT_DEPTH = 3
BROADCAST_BYTES = 8 * 1024 * 1024
TREE_SCHEMA = (
    "bucket long, part long, values array<long>, ids array<long>, edges array<long>"
)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long, by bitwise majority of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time.
    A text shorter than ``shingle_words`` words is one shingle. Returns 0 for null or no words.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprint_udf(to_utf8_bytes(text))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
    **search_options,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) per row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``.
    Fingerprints are deduplicated before the search, so exact duplicates never expand into pairs.

    Ids must be integers. Null and empty texts have fingerprint 0 and are linked like any other.
    Long texts are not truncated. Rows with the same id are assumed to have the same text and get
    the same result. A row with a null id is assigned to a group but never supplies its
    ``component_id``. Empty input produces an empty result, and other columns are ignored.
    """
    fingerprint = simhash(column(text), shingle_words).alias("fingerprint")
    hashed = checkpoint_df(
        docs.select(column(id_column).cast("long").alias("doc_id"), fingerprint)
    )
    min_id = F.min("doc_id").alias("node")
    n_rows = count("*").alias("n_rows")
    nodes = checkpoint_df(hashed.groupBy("fingerprint").agg(min_id, n_rows))
    parents = connected_components(
        find_near_duplicate_edges(nodes.drop("n_rows"), max_distance, **search_options)
    )
    groups = nodes.join(parents, "node", "left").select(
        "fingerprint", coalesce("parent", "node").alias("component_id")
    )
    members = salted_join(hashed, groups, "fingerprint", nodes, ["doc_id"])
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``.

    The schema is unchanged. If several rows share that id, the one whose text sorts last is kept.
    Rows with a null id cannot be distinguished, so all of them are kept.
    """
    groups = checkpoint_df(
        near_duplicate_groups(docs, id_column=id_column, text=text, **options)
    )
    is_canonical = col("doc_id") == col("component_id")
    deduped = exclude_ids(docs, id_column, groups.where(~is_canonical).select("doc_id"))
    duplicate_ids = (
        groups.where(is_canonical).groupBy("doc_id").count().where(col("count") > 1)
    )
    if duplicate_ids.count() == 0:
        return deduped
    has_id = column(id_column).isNotNull()
    return get_latest_records(deduped.where(has_id), [id_column], [text]).union(
        deduped.where(~has_id)
    )


def find_near_duplicate_edges(
    nodes: DataFrame,
    max_distance: int,
    tree_size: int = TREE_SIZE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return edges that connect all ``node`` ids with fingerprints within ``max_distance``.

    Near-duplicate fingerprints match under at least one blocking mask, so each is indexed by all
    of its masked values and queried only against the trees in those buckets. Hot keys are split
    using wider masks. Large buckets are partitioned into trees of about ``tree_size`` nodes, and
    each tree's nodes are also queried against all earlier trees, so no match is missed.
    Trees are broadcast if their total size fits in ``broadcast_bytes``, and shuffled otherwise.
    """
    entries, n_entries = _assign_blocking_keys(
        nodes.where(isnotnull("node")), max_distance, tree_size
    )
    entries = entries.withColumn(
        "bucket", pmod("key", lit(2 * n_entries // tree_size + 1))
    )
    sizes = checkpoint_df(entries.groupBy("bucket").agg(count("*").alias("n_rows")))
    part = pmod(xxhash64("fingerprint"), ceil(col("n_rows") / tree_size)).alias("part")
    shards = salted_join(entries, sizes, "bucket", sizes, ["fingerprint"])
    shards = shards.select("bucket", part, "fingerprint", "node")
    trees = checkpoint_df(
        shards.groupBy("bucket", "part").applyInArrow(_build_tree, TREE_SCHEMA)
    )

    queries = trees.select(
        "bucket",
        explode(sequence(lit(0), col("part"))).alias("part"),
        col("values").alias("query_values"),
        col("ids").alias("query_ids"),
    )
    trees = broadcast_if_small(trees, n_entries * TREE_NODE_BYTES, broadcast_bytes)
    searches = queries.join(trees, ["bucket", "part"])
    return searches.mapInArrow(
        lambda batches: _search_trees(batches, max_distance), "a long, b long"
    )


def _assign_blocking_keys(
    nodes: DataFrame, max_distance: int, tree_size: int
) -> tuple[DataFrame, int]:
    """Return one row per node and blocking ``key``, and the row count. Near-duplicates share a key.

    A hot key is split by extending its mask with each of ``max_distance + 1`` bit blocks. At least
    one block has no differing bits, so near-duplicates still match under one of the wider masks.
    """

    def apply_masks(df: DataFrame, masks: list[int]) -> DataFrame:
        extended_mask = explode(
            array(*(col("mask").bitwiseOR(lit(mask)) for mask in masks))
        )
        df = df.select("node", "fingerprint", extended_mask.alias("mask"))
        return df.withColumn("key", expr("xxhash64(mask, fingerprint & mask)"))

    masks = _blocking_masks(max_distance)
    finalized = []
    entries = apply_masks(nodes.withColumn("mask", lit(0)), masks)
    n_entries = nodes.count() * len(masks)
    for depth in range(MAX_SPLIT_DEPTH):
        key_counts = entries.groupBy("key").agg(count("*").alias("n_rows"))
        hot_keys = checkpoint_df(
            key_counts.where(col("n_rows") > HOT_BUCKET_TREES * tree_size)
        )
        n_hot_entries = hot_keys.agg(F.sum("n_rows")).collect()[0][0]
        if not n_hot_entries:
            break
        flagged = materialize(
            salted_join(entries, hot_keys, "key", hot_keys, ["node"], "left"), "buckets"
        )
        finalized.append(flagged.where(isnull("n_rows")).drop("n_rows"))
        blocks = _blocks(Random(depth).sample(range(64), 64), max_distance + 1)
        entries = apply_masks(flagged.where(isnotnull("n_rows")), blocks)
        n_entries += n_hot_entries * max_distance
    return union_all([*finalized, entries]), n_entries


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _blocking_masks(max_distance: int) -> list[int]:
    """Return a mask for each pair of ``max_distance + 2`` bit blocks.

    Near-duplicates differ in at most ``max_distance`` blocks, so at least one pair matches.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16")
    return [
        left | right
        for left, right in combinations(_blocks(range(64), max_distance + 2), 2)
    ]


def _blocks(bits: Sequence[int], n_blocks: int) -> list[int]:
    """Distribute the bits round-robin into masks, signed to match Spark's long type."""
    masks = (sum(1 << bit for bit in bits[i::n_blocks]) for i in range(n_blocks))
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]


def _build_tree(key: tuple, shard: pa.Table) -> pa.Table:
    values = shard["fingerprint"].to_numpy()
    ids = shard["node"].to_numpy()
    order, edges = build_tree(values.view(np.uint64))
    arrays = {"values": values[order], "ids": ids[order], "edges": edges}
    columns = {
        name: pa.array([items], pa.list_(pa.int64())) for name, items in arrays.items()
    }
    return pa.table({"bucket": [key[0].as_py()], "part": [key[1].as_py()], **columns})


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    column_names = ("values", "ids", "edges", "query_values", "query_ids")
    for batch in batches:
        for row in zip(*(batch[name] for name in column_names)):
            values, ids, edges, queries, query_ids = (
                cell.values.to_numpy() for cell in row
            )
            values = values.view(np.uint64)
            queries = queries.view(np.uint64)
            query_idx, node_idx = search_tree(values, edges, queries, radius)
            yield pa.record_batch(
                list(local_connected_components(query_ids[query_idx], ids[node_idx])),
                ["a", "b"],
            )
