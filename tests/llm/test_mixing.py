import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tableferry.llm.mixing import (
    cyclic_weights,
    mix_documents,
    plan_mix,
    compute_source_targets,
    word_count,
)
from tableferry.llm.queries import mixed_sources
from tests.helpers import bag
from tests.llm.corpus import (
    DOCUMENTS_WITH_SOURCE_SCHEMA,
    make_df,
    read_table_rows,
    with_clashing_columns,
    words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict) -> dict:
    targets, capped = {}, set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        for source, size in sizes.items():
            targets[source] = (
                3 * size
                if source in capped
                else remaining_budget * weights[source] / uncapped_weight
            )
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "a10", "a2", "￿", "😀", None]
    docs_df = make_df(
        spark,
        [(1, None, source) for source in sources[::-1] * 2],
        DOCUMENTS_WITH_SOURCE_SCHEMA,
    )
    assert bag(cyclic_weights(docs_df, (1, 2, 3))) == bag(zip(sources, [1, 2, 3] * 3))


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {"tiny": 1, "small": 70, "mid": 110, "void": 0, None: 1000}
    weights = {"tiny": 3.0, "small": 2.0, "mid": 2.0, "void": 1.0, None: 1.0}
    rows = [(source, size, weights[source]) for source, size in sizes.items()]
    sources_df = make_df(spark, rows, "source string, source_size long, weight double")
    targets = {
        row.source: row.target
        for row in compute_source_targets(sources_df, 1.0, 3).collect()
    }
    assert targets == pytest.approx(reference_targets(sizes, weights))
    assert targets["mid"] == 330


def test_sampling_is_systematic_and_deterministic(spark):
    rows = [(n, "w " * (1 + n % 7), "hot" if n % 10 else "rare") for n in range(1000)]
    weights_df = make_df(spark, [("hot", 3.0), ("rare", 1.0)], WEIGHTS_SCHEMA)

    def collect_mix_plan(docs_df, seed=0):
        return plan_mix(
            docs_df, weights_df, word_count(col("text")), seed=seed
        ).collect()

    baseline = collect_mix_plan(make_df(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA))
    copies = Counter()
    expected = Counter()
    for row in baseline:
        rate = row.target / row.source_size
        assert row.copies in (math.floor(rate), math.ceil(rate))
        copies[row.source] += row.copies
        expected[row.source] += rate
    assert all(abs(copies[source] - expected[source]) < 1 for source in expected)
    assert bag(
        collect_mix_plan(
            make_df(spark, rows[::-1], DOCUMENTS_WITH_SOURCE_SCHEMA).repartition(3)
        )
    ) == bag(baseline)
    assert bag(
        collect_mix_plan(make_df(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA), seed=1)
    ) != bag(baseline)


def test_edge_case_rows_are_emitted_unchanged(spark):
    rows = [(1, "a b", None), (1, "a b", None), (None, None, None), (2, "", "void")]
    rows += [(3, "w " * 100_000, "unweighted"), (4, "a", "negative")]
    docs_df = with_clashing_columns(
        make_df(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA),
        "copies",
        "size",
        "target",
        "col",
    )
    weights_df = make_df(
        spark,
        [(None, 1.0), ("void", 1.0), ("negative", -1.0), ("gone", 9.0)],
        WEIGHTS_SCHEMA,
    )

    mixed_df = mix_documents(docs_df, weights_df, word_count(col("text")))
    assert mixed_df.columns == docs_df.columns
    assert bag(mixed_df) == bag(docs_df.where("source IS NULL").collect() * 3)
    assert mix_documents(docs_df.limit(0), weights_df, lit(1)).collect() == []


def test_query_meets_every_target_within_one_document(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents")
    sizes = defaultdict(dict)
    sampled_sizes = Counter()
    for doc in docs:
        sizes[doc["source"]][doc["doc_id"]] = len(words(doc["text"]))
    totals = {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()}
    targets = reference_targets(
        totals, {s: 1 + n % 3 for n, s in enumerate(sorted(totals))}
    )

    result = mixed_sources(spark, corpus_dir).collect()
    assert len(result) == len(docs)
    for row in result:
        assert (row.size, row.source_size) == (
            sizes[row.source][row.doc_id],
            totals[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 3 * row.size
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[s] - targets[s]) <= max(sizes[s].values()) for s in sizes
    )
