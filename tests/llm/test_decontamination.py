import random
import re
from itertools import combinations

import pytest

from tableferry.llm.decontamination import (
    SearchConfig,
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
)
from tableferry.llm.queries import benchmark_contamination
from tests.event_log import logged_tasks
from tests.helpers import bag, get_query_plan
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_overlaps(docs: dict, items: dict, min_tokens: int = 4) -> list[tuple]:
    """Find overlaps by comparing every document token window with every benchmark item window."""
    rows = []
    for doc_id, text in docs.items():
        for item_id, item in items.items():
            doc_tokens, item_tokens = (
                re.findall(r"[^\W_]+", (t or "").lower()) for t in (text, item)
            )
            width = min(13, len(item_tokens))
            windows = [
                (
                    start,
                    sum(
                        a != b
                        for a, b in zip(
                            doc_tokens[start:],
                            item_tokens[item_start : item_start + width],
                        )
                    ),
                )
                for start in range(len(doc_tokens) - width + 1)
                for item_start in range(len(item_tokens) - width + 1)
            ]
            max_substitutions = (width >= 7) + (width == 13)
            matches = [
                window
                for window in windows
                if width >= min_tokens and window[1] <= max_substitutions
            ]
            if matches:
                starts, substitutions = zip(*matches)
                rows.append(
                    (
                        doc_id,
                        item_id,
                        min(starts),
                        max(starts) + width,
                        min(substitutions),
                    )
                )
    return rows


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(min_tokens=1, filter_bytes=0)]
)
def test_overlaps_match_brute_force_regardless_of_prefilter(spark, search):
    rng = random.Random(1)
    sizes = (1, 2, 3, 4, 6, 7, 9, 10, 12, 13, 14, 30)
    items = {size: generate_text(size, size) for size in sizes}
    items |= {40: None, 41: "", 42: "la " * 20}
    docs = {
        -1: None,
        -2: "",
        None: "La, " * 15,
        -4: items[30].upper().replace(" ", "!\n"),
    }
    for doc_id in range(300):
        tokens = items[rng.choice(sizes)].split()
        for i in rng.sample(range(len(tokens)), rng.randint(0, len(tokens) // 3)):
            tokens[i] = "other"
        prefix, suffix = (
            generate_text(1000 + doc_id, rng.randint(0, 5)) for _ in range(2)
        )
        docs[doc_id] = " ".join([prefix, *tokens[rng.randint(0, 1) :], suffix])

    input_dfs = make_df(spark, docs.items()), make_df(
        spark, items.items(), ITEMS_SCHEMA
    )
    expected = brute_force_overlaps(docs, items, search.min_tokens)
    assert {row[4] for row in expected} == {0, 1, 2}
    assert bag(find_overlaps(*input_dfs, search)) == bag(expected)


def test_matches_any_two_substitutions_but_never_three(spark):
    tokens = generate_text(1, 13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if i in positions else w for i, w in enumerate(tokens))
        for positions in substitutions
    ]
    benchmark_df = make_df(spark, [(0, " ".join(tokens))], ITEMS_SCHEMA)
    overlaps_df = find_overlaps(make_df(spark, enumerate(texts)), benchmark_df)
    assert {substitutions[doc_id] for doc_id in collect_by_id(overlaps_df)} == set(
        combinations(range(13), 2)
    )


@pytest.mark.parametrize("masks", [("111111",), ("1110111",), ("0111",), ("1x1",), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError):
        SpacedSeeds(masks)


def test_handles_long_texts_duplicate_rows_and_column_name_collisions(spark):
    item = generate_text(1, 20)
    rows = [
        (1, f"{generate_text(2, 200_000)} {item}"),
        (2, item),
        (2, item),
        (3, "clean"),
        (3, "clean"),
    ]
    rows += [(4, None), (None, item)]
    docs_df = with_clashing_columns(make_df(spark, rows), "tokens", "seed", "item_id")
    benchmark_df = with_clashing_columns(
        make_df(spark, [(7, item), (7, item)], ITEMS_SCHEMA), "doc_id"
    )

    expected = [(1, 7, 200_000, 200_020, 0), (2, 7, 0, 20, 0), (None, 7, 0, 20, 0)]
    assert bag(find_overlaps(docs_df, benchmark_df)) == bag(expected)
    assert bag(drop_contaminated(docs_df, benchmark_df)) == bag(
        docs_df.where("doc_id > 2")
    )


def test_clean_text_is_not_shuffled_and_duplicate_passages_are_compared_once(
    spark, tmp_path
):
    passage = generate_text(-1, 15)
    docs_df = make_df(
        spark,
        [(n, generate_text(n, 5000) + f" {passage}" * (n < 3)) for n in range(2, 60)],
    )
    items_df = make_df(
        spark, [(item_id, passage) for item_id in range(3000)], ITEMS_SCHEMA
    )
    with logged_tasks(spark, tmp_path) as tasks:
        assert drop_contaminated(docs_df, items_df).count() == 57
    assert sum(task.shuffle_rows_read for task in tasks) < 1000


def test_handles_empty_tables(spark):
    docs_df = make_df(spark, [(1, generate_text(1, 20))])
    items_df = make_df(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    assert find_overlaps(docs_df.limit(0), items_df).collect() == []
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 1


def test_query_flags_exactly_the_contaminated_documents_without_python_udfs(
    spark, corpus_dir
):
    items = [row["text"] for row in read_table_rows(corpus_dir, "benchmark")]
    docs = read_table_rows(corpus_dir, "documents")
    expected = {
        doc["doc_id"]: any(item in doc["text"] for item in items) for doc in docs
    }
    result = benchmark_contamination(spark, corpus_dir)
    assert "Python" not in get_query_plan(result) and any(expected.values())
    assert {
        doc_id: row.contaminated for doc_id, row in collect_by_id(result).items()
    } == expected
