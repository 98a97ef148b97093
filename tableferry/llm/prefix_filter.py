"""Prefix filtering for set similarity joins, with no false negatives (Xiao et al., 2008).

The shingles of every set are sorted in one global order, by ascending document frequency. Similar
sets differ in only a few shingles, so their first shared shingle appears early in both. Texts that
share only boilerplate have disjoint prefixes and are pruned without a pairwise comparison.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    when,
)

from tableferry.llm.frames import materialize
from tableferry.llm.salting import salted_join


def compute_shingle_prefixes(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """For each ``node``, compute the ``prefix`` of ``shingles`` that any similar set must overlap.

    In the smaller of two similar sets, a shared shingle appears among the first ``n_leading``.
    ``centrality`` is the mean document frequency of a set's shingles, which is highest for the
    original in a group of near duplicates.
    """
    postings = shingle_sets.select("node", explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").agg(count("*").alias("n_rows"))
    counts = materialize(counts.where(col("n_rows") > 1), "shingles")
    postings = salted_join(
        postings, counts, "shingle", counts, ["node"], "left"
    ).fillna(1, "n_rows")
    sorted_sets = postings.groupBy("node").agg(
        sort_array(collect_list(struct("n_rows", "shingle")))["shingle"].alias(
            "shingles"
        ),
        avg("n_rows").alias("centrality"),
    )

    def prefix_length(ratio: Fraction) -> Column:
        """Return the max number of unmatched shingles (``ratio`` of the set size) plus one."""
        return expr(
            f"INT(size(shingles) * {ratio.numerator}L DIV {ratio.denominator}) + 1"
        )

    return sorted_sets.select(
        "node",
        F.slice("shingles", 1, prefix_length(1 - threshold)).alias("prefix"),
        prefix_length((1 - threshold) / (1 + threshold)).alias("n_leading"),
        "centrality",
    )


def link_by_prefix(prefixes: DataFrame) -> DataFrame:
    """Build candidate edges from the output of ``compute_shingle_prefixes``.

    Every pair of similar sets ends up connected, with few false positives.
    """
    postings = prefixes.select(
        "node", "n_leading", posexplode("prefix").alias("place", "shingle")
    )
    leader = F.min(when(col("place") < col("n_leading"), col("node"))).alias("leader")
    shared = postings.groupBy("shingle").agg(leader, count("*").alias("n_rows"))
    shared = materialize(
        shared.where(isnotnull("leader") & (col("n_rows") > 1)), "shingles"
    )
    return salted_join(postings, shared, "shingle", shared, ["node"]).select(
        "node", "leader"
    )
