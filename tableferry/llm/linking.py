"""Link matching members within groups of any size, without materializing all pairs.

Each group is partitioned into blocks that fit in a task. A task compares a block with itself or
with one other block, and emits only enough links to connect the matches.

1. A group that fits in one block is resolved in a single pass. A larger group is hash-partitioned
   twice with different seeds, and its most central member is replicated to every block of one
   partitioning. This connects a cluster of near-duplicates at a cost linear in its size.
2. Members still outside the group's largest component (outliers) are compared with the whole
   group. No match is missed, at a cost of the group size times the number of outliers.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tableferry.llm.components import connected_components, local_connected_components
from tableferry.llm.frames import materialize
from tableferry.llm.salting import salted_join

# A block's concatenated payloads and the offsets that delimit them.
Payloads = tuple[np.ndarray, np.ndarray]
# Returns a boolean matrix of pairwise matches between the payloads of two blocks.
Matcher = Callable[[Payloads, Payloads], np.ndarray]

LINK_SCHEMA = "a long, b long"
LINKS_PER_BATCH = 1_000_000


def link_within_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Link matches in each group and return ``node`` and ``parent`` as in ``connected_components``.

    ``members`` has ``group``, ``node``, ``centrality`` and ``load``, the fraction of a block that
    the node fills. ``payloads`` has ``node`` and the ``payload`` to compare, an array of longs.
    Both inputs are read several times.
    """
    members_with_stats = with_group_stats(members)
    parents = compute_components(
        link_within_blocks(members_with_stats, payloads, matcher)
    )
    multi_block_members = members_with_stats.where(col("n_blocks") > 1)
    if multi_block_members.isEmpty():
        return parents
    multi_block_members = multi_block_members.join(parents, "node", "left").select(
        "group", "node", "load", coalesce("parent", "node").alias("component")
    )
    unresolved_groups = materialize(
        _find_unresolved_groups(multi_block_members), "groups"
    )
    if unresolved_groups.isEmpty():
        return parents
    block_pairs = _pair_outsider_blocks(
        multi_block_members, unresolved_groups, payloads
    )
    return compute_components(
        _link_block_pairs(block_pairs, "outsiders", "members", matcher).union(parents)
    )


def with_group_stats(members: DataFrame) -> DataFrame:
    """Add each group's ``n_blocks`` and ``centre`` to its members, dropping singleton groups."""
    group_stats = members.groupBy("group").agg(
        count("*").alias("n_rows"),
        ceil(F.sum("load")).alias("n_blocks"),
        max_by("node", "centrality").alias("centre"),
    )
    group_stats = materialize(group_stats.where(col("n_rows") > 1), "groups")
    return materialize(
        salted_join(
            members, group_stats.drop("n_rows"), "group", group_stats, ["node"]
        ),
        "members",
    )


def link_within_blocks(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Run step 1 on the output of ``with_group_stats``. This fully resolves single-block groups."""
    n_blocks = col("n_blocks")
    in_all_blocks = (n_blocks == 1) | (col("node") == col("centre"))
    hashed_block_ids = array(
        _assign_block(n_blocks, 0), n_blocks + _assign_block(n_blocks, 1)
    )
    block_ids = when(in_all_blocks, sequence(lit(0), n_blocks - 1)).otherwise(
        hashed_block_ids
    )
    assignments = members.withColumn("block", explode(block_ids)).withColumn(
        "component", col("node")
    )
    return _link_block_pairs(
        _blocks(assignments, payloads), "members", "members", matcher
    )


def compute_components(links: DataFrame) -> DataFrame:
    """Like ``connected_components``, but each task first merges a bounded number of links locally."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduce_to_stars(
            (batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches
        )

    links = materialize(links, "links")
    n_tasks = links.count() // LINKS_PER_BATCH + 1
    stars = (
        links.coalesce(n_tasks)
        .mapInArrow(reduce_partition, LINK_SCHEMA)
        .toDF("node", "parent")
    )
    return connected_components(stars) if n_tasks > 1 else materialize(stars, "links")


def _assign_block(n_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "group", "node"), n_blocks)


def _blocks(
    assignments: DataFrame, payloads: DataFrame, *extra_columns: str
) -> DataFrame:
    members = collect_list(struct("component", "payload")).alias("members")
    return (
        assignments.join(payloads, "node")
        .groupBy("group", "block", *extra_columns)
        .agg(members)
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return multi-component groups with the ``largest`` component and block counts in and outside it."""
    components = members.groupBy("group", "component").agg(
        count("*").alias("n_rows"), F.sum("load").alias("load")
    )
    groups = components.groupBy("group").agg(
        count("*").alias("n_components"),
        F.sum("n_rows").alias("n_rows"),
        max_by("component", "load").alias("largest"),
        ceil(F.max("load")).alias("n_inside"),
        greatest(ceil(F.sum("load") - F.max("load")), lit(1)).alias("n_outside"),
    )
    return groups.where(col("n_components") > 1).drop("n_components")


def _pair_outsider_blocks(
    members: DataFrame, unresolved_groups: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Pair each ``outsiders`` block with itself and every later ``members`` block in its group."""
    n_inside = col("n_inside")
    n_outside = col("n_outside")
    block = col("block")
    is_outlier = col("component") != col("largest")
    block_id = when(is_outlier, _assign_block(n_outside, 0)).otherwise(
        n_outside + _assign_block(n_inside, 0)
    )
    unresolved_members = salted_join(
        members, unresolved_groups.drop("n_rows"), "group", unresolved_groups, ["node"]
    )
    blocks = _blocks(
        unresolved_members.withColumn("block", block_id),
        payloads,
        "n_inside",
        "n_outside",
    )

    right_block_id = explode(sequence(block, n_outside + n_inside - 1)).alias("second")
    left_blocks = blocks.where(block < n_outside).select(
        "group", block.alias("first"), right_block_id, col("members").alias("outsiders")
    )
    left_block_id = explode(sequence(lit(0), least(block, n_outside - 1))).alias(
        "first"
    )
    right_blocks = blocks.select(
        "group", left_block_id, block.alias("second"), "members"
    )
    return left_blocks.join(right_blocks.hint("merge"), ["group", "first", "second"])


def _link_block_pairs(
    blocks: DataFrame, left_column: str, right_column: str, matcher: Matcher
) -> DataFrame:
    """Return links that connect the matching members of the two blocks in each row."""

    def iter_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            sides = _unpack_blocks(batch[left_column]), _unpack_blocks(
                batch[right_column]
            )
            for (left_ids, left_block), (right_ids, right_block) in zip(*sides):
                rows, columns = np.nonzero(
                    matcher(left_block, right_block) & (left_ids[:, None] != right_ids)
                )
                yield left_ids[rows], right_ids[columns]

    blocks = blocks.select(*sorted({left_column, right_column}))
    return blocks.mapInArrow(
        lambda batches: _reduce_to_stars(iter_matches(batches)), LINK_SCHEMA
    )


def _unpack_blocks(blocks: pa.ListArray) -> Iterator[tuple[np.ndarray, Payloads]]:
    members = blocks.values
    block_offsets = blocks.offsets.to_numpy()
    ids = members.field(0).to_numpy()
    payloads = members.field(1)
    values = payloads.values.to_numpy().view(np.uint64)
    payload_offsets = payloads.offsets.to_numpy()
    for start, end in zip(block_offsets, block_offsets[1:]):
        offsets = payload_offsets[start : end + 1]
        yield ids[start:end], (values[offsets[0] : offsets[-1]], offsets - offsets[0])


def _reduce_to_stars(
    links: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce links to star graphs with the same connectivity, one bounded batch at a time."""

    def build_star_batch(buffer: list) -> pa.RecordBatch:
        return pa.record_batch(
            list(local_connected_components(*map(np.concatenate, zip(*buffer)))),
            ["a", "b"],
        )

    buffer, n_buffered = [], 0
    for endpoints in (endpoints for endpoints in links if len(endpoints[0])):
        buffer.append(endpoints)
        n_buffered += len(endpoints[0])
        if n_buffered >= LINKS_PER_BATCH:
            yield build_star_batch(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield build_star_batch(buffer)
