from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from tests.helpers import bag
from tests.llm.corpus import (
    DOCUMENTS_WITH_SOURCE_SCHEMA,
    make_df,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_TEXT = generate_text(999, 20)


def write_extract(spark, extract_dir, docs_df) -> str:
    docs_df.write.parquet(str(extract_dir / "documents.parquet"))
    benchmark_df = make_df(
        spark, [(1, BENCHMARK_TEXT), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(extract_dir / "benchmark.parquet"))
    return str(extract_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input and each stage's output rows for a corpus that exercises every stage."""
    clean_rows = [(n, generate_text(n, 100), "ab"[n % 2]) for n in range(40)]
    long_text = generate_text(50, 3000)
    edge_case_rows = [
        (40, generate_text(40, 100), None),
        (40, generate_text(40, 100), None),
        (41, None, "a"),
        (42, "", "a"),
        (43, "spam " * 100, "b"),
        (44, clean_rows[3][1], "a"),
        (45, long_text, "a"),
        (46, f"{long_text} more", "b"),
        (47, f"{generate_text(47, 90)} {BENCHMARK_TEXT.replace('a', 'o', 1)}", "b"),
    ]
    docs_df = make_df(spark, clean_rows + edge_case_rows, DOCUMENTS_WITH_SOURCE_SCHEMA)
    docs_df = with_clashing_columns(
        docs_df, "kept", "component_id", "seed", "size", "copies", "one"
    )
    extract_dir = write_extract(spark, tmp_path_factory.mktemp("extract"), docs_df)

    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, extract_dir).write.parquet(f"{extract_dir}/{name}")
        docs_df = spark.read.parquet(f"{extract_dir}/{name}")
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_each_filter_drops_only_the_expected_rows(stages):
    assert ids(stages["input"]) - ids(stages["quality"]) == Counter([41, 42, 43])
    assert ids(stages["quality"]) - ids(stages["near_duplicates"]) == Counter(
        [40, 44, 46]
    )
    assert ids(stages["near_duplicates"]) - ids(stages["decontamination"]) == Counter(
        [47]
    )


def test_rows_pass_through_unchanged(stages):
    for name in ("quality", "near_duplicates", "decontamination", "mixing"):
        assert set(stages[name]) <= set(stages["input"])
        assert stages[name][0].__fields__ == stages["input"][0].__fields__


def test_mixing_upsamples_small_source_and_downsamples_large_source(stages):
    copies = ids(stages["mixing"])
    assert copies[40] == 3 and max(copies.values()) == 3
    assert 0 < sum(copies[n] for n in range(0, 40, 2)) < 20


def test_sharding_assigns_each_row_a_unique_position(stages):
    assert bag(row[:-2] for row in stages["sharding"]) == bag(stages["mixing"])
    shard_sizes = Counter(row.shard for row in stages["sharding"])
    expected_positions = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert bag((row.shard, row.slot) for row in stages["sharding"]) == bag(
        expected_positions
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    result = corpus_pipeline.run(
        spark,
        write_extract(
            spark, tmp_path, make_df(spark, [], DOCUMENTS_WITH_SOURCE_SCHEMA)
        ),
    )
    assert result.columns == ["doc_id", "text", "source", "shard", "slot"]
    assert result.collect() == []


def test_sample_corpus_populates_all_shards(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.shard for row in rows} == set(range(16))
    assert len({row.text for row in rows}) == len(ids(rows))

    ordered_ids = [
        row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    n_adjacent_duplicates = sum(
        doc_id == next_id for doc_id, next_id in pairwise(ordered_ids)
    )
    assert n_adjacent_duplicates < (len(rows) - len(ids(rows))) / 20
