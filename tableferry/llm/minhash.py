"""Near-duplicate detection using b-bit MinHash, with every link verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes in the same LSH bucket become candidates if the similarity estimated from their packed
   signatures is high enough. No text is shuffled up to this point.
3. A bucket with more nodes than fit in a block would produce too many pairs. Its nodes get their
   candidates from an exact prefix filter on their rarest shingles instead.
4. Full shingle sets are compared only within connected components of candidates.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    lit,
    size,
)
from xxhash import xxh3_128_digest

from tableferry.functions.joins import KeySet
from tableferry.functions.names import column
from tableferry.llm.arrays import iter_row_chunks
from tableferry.llm.frames import to_utf8_bytes, materialize
from tableferry.llm.linking import (
    Payloads,
    compute_components,
    link_within_groups,
    link_within_blocks,
    with_group_stats,
)
from tableferry.llm.prefix_filter import link_by_prefix, compute_shingle_prefixes
from tableferry.llm.salting import salted_join
from tableferry.llm.signatures import BitMinHash, reach_similarity, shingle_set

BLOCK_ROWS = 256
BLOCK_SHINGLES = 500_000
SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature array<long>, bands array<long>"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: BitMinHash = BitMinHash(),
    block_rows: int = BLOCK_ROWS,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per row.

    Documents are linked if the Jaccard similarity of their ``shingle_set`` is >= ``threshold``.
    There are no false positives. A link is missed with probability at most
    ``minhash.miss_probability``, by default four in a million at 0.8. Buckets are never capped:
    each task compares blocks of about ``block_rows`` documents, or fewer if they are very long.

    Ids must be integers. Null or empty text has no shingles and is never linked. Rows with the
    same id are assumed to have the same text and get the same result. A row with a null id is
    assigned to the group of an identical shingle set, if any, and creates no links. Empty input
    returns an empty result, and other columns are ignored.
    """
    if shingle_words < 1 or block_rows < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "need shingle_words >= 1, block_rows >= 1 and 0 < threshold <= 1"
        )
    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        to_utf8_bytes(column(text)).alias("text"),
    )
    sketch_partition = partial(
        _compute_sketches, shingle_words=shingle_words, minhash=minhash
    )
    sketches = materialize(
        texts.mapInArrow(sketch_partition, SKETCH_SCHEMA), "sketches"
    )
    sketch_aggs = (first(name).alias(name) for name in ("signature", "bands"))
    min_doc_id = F.min("doc_id").alias("node")
    n_rows = count("*").alias("n_rows")
    distinct_sketches = (
        sketches.where(isnotnull("digest"))
        .groupBy("digest")
        .agg(min_doc_id, n_rows, *sketch_aggs)
    )
    distinct_sketches = materialize(distinct_sketches, "sketches")

    nodes = distinct_sketches.where(isnotnull("node"))
    candidate_links, hot_bucket_nodes = _find_candidates(
        nodes, minhash, threshold, block_rows
    )
    shingle_sets = _load_shingle_sets(
        texts, candidate_links, hot_bucket_nodes, shingle_words
    )
    parents = _verify_candidates(
        shingle_sets,
        candidate_links,
        Fraction(threshold).limit_denominator(),
        block_rows,
    )

    groups = distinct_sketches.join(parents, "node", "left")
    groups = groups.select("digest", coalesce("parent", "node").alias("component_id"))
    doc_digests = sketches.select("doc_id", "n_shingles", "digest")
    return salted_join(
        doc_digests, groups, "digest", distinct_sketches, ["doc_id"], "left"
    ).select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, minhash: BitMinHash
) -> Iterator[pa.RecordBatch]:
    for rows in (rows for batch in batches for rows in iter_row_chunks(batch)):
        shingle_sets = [shingle_set(row["text"], shingle_words) for row in rows]
        minima = np.stack([minhash.minima(shingles) for shingles in shingle_sets])
        digests = [
            xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array([row["doc_id"] for row in rows], pa.int64()),
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": pa.array(digests, pa.binary()),
                "signature": list(minhash.signatures(minima).view(np.int64)),
                "bands": list(minhash.band_keys(minima)),
            }
        )


def _find_candidates(
    nodes: DataFrame, minhash: BitMinHash, threshold: float, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return candidate links based on estimated similarity, and the nodes in oversized buckets."""
    min_estimate = minhash.least_estimate(threshold)

    def match_signatures(left: Payloads, right: Payloads) -> np.ndarray:
        signatures = (
            values.reshape(len(offsets) - 1, -1) for values, offsets in (left, right)
        )
        return minhash.estimates(*signatures) >= min_estimate

    bucket_members = nodes.select(explode("bands").alias("group"), "node")
    bucket_members = bucket_members.withColumns(
        {"load": lit(1 / block_rows), "centrality": lit(0)}
    )
    members_with_stats = with_group_stats(bucket_members)
    is_single_block = col("n_blocks") == 1
    signatures = nodes.select("node", col("signature").alias("payload"))
    links = link_within_blocks(
        members_with_stats.where(is_single_block), signatures, match_signatures
    )
    return materialize(links, "links"), members_with_stats.where(
        ~is_single_block
    ).select("node")


def _load_shingle_sets(
    texts: DataFrame,
    candidate_links: DataFrame,
    hot_bucket_nodes: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Re-read candidate texts and return ``node``, ``is_crowded``, ``shingles`` and ``n_shingles``."""

    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            shingle_set(text.as_py(), shingle_words).view(np.int64) for text in texts
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    linked_nodes = candidate_links.select(explode(array("a", "b")), lit(False))
    candidate_nodes = hot_bucket_nodes.withColumn("is_crowded", lit(True)).union(
        linked_nodes
    )
    texts = KeySet(candidate_nodes.select("node").distinct()).narrow(texts, "doc_id")
    shingle_sets = texts.select(
        col("doc_id").alias("node"), compute_shingles("text").alias("shingles")
    )
    # A single aggregation both matches nodes to their shingle sets and deduplicates rows.
    grouped = candidate_nodes.unionByName(
        shingle_sets, allowMissingColumns=True
    ).groupBy("node")
    shingle_sets = grouped.agg(
        *(F.max(name).alias(name) for name in ("is_crowded", "shingles"))
    )
    shingle_sets = shingle_sets.where(isnotnull("is_crowded")).withColumn(
        "n_shingles", size("shingles")
    )
    return materialize(shingle_sets, "sets")


def _verify_candidates(
    shingle_sets: DataFrame,
    candidate_links: DataFrame,
    threshold: Fraction,
    block_rows: int,
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return ``node`` and ``parent``."""
    prefixes = materialize(
        compute_shingle_prefixes(shingle_sets.where("is_crowded"), threshold),
        "prefixes",
    )
    clusters = compute_components(candidate_links.union(link_by_prefix(prefixes)))
    members = shingle_sets.join(clusters, "node", "left").join(prefixes, "node", "left")
    members = members.select(
        coalesce("parent", "node").alias("group"),
        "node",
        greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / block_rows)).alias("load"),
        coalesce("centrality", lit(0)).alias("centrality"),
    )
    payloads = shingle_sets.select("node", col("shingles").alias("payload"))
    jaccard_matcher = partial(reach_similarity, threshold=threshold)
    return link_within_groups(members, payloads, jaccard_matcher)
