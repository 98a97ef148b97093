import random
import re
from collections import Counter

import pytest

from tableferry.llm.quality import Rule, filter_quality, quality_report
from tableferry.llm.queries import quality_results
from tests.helpers import bag, get_query_plan
from tests.llm.corpus import (
    collect_by_id,
    make_df,
    generate_text,
    read_table_rows,
    with_clashing_columns,
    words,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
GOOD_TEXT = generate_text(1, 120)


def reference_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n\n \n",
        "a",
        "a a a",
        "a a a a",
        "x\r\nx\nx\r\n\xa0\n\xa0",
        "😀é #|",
        "<",
    ]
    texts += [
        "".join(rng.choices("ab \n\t&", k=rng.randint(0, 60))) for _ in range(200)
    ]
    texts += [generate_text(2, 150_000), "same " * 100_000]
    report = quality_report(make_df(spark, enumerate(texts))).select(
        "doc_id", *BASE_COUNTS
    )
    assert bag(report) == bag(
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    )


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [generate_text(seed, 20) for seed in range(6)]
    failing_texts = {
        "length": generate_text(1, 49),
        "word_length": " ".join(w if w == "the" else w * 4 for w in GOOD_TEXT.split()),
        "symbols": GOOD_TEXT.replace("a", "a#"),
        "capitals": GOOD_TEXT.upper(),
        "stop_words": " ".join(word for word in GOOD_TEXT.split() if len(word) > 3),
        "repeated_words": f"{GOOD_TEXT} {GOOD_TEXT}",
        "repeated_lines": "\n".join([*lines, *["next"] * 7]),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    docs = make_df(
        spark,
        [*failing_texts.items(), ("good", GOOD_TEXT)],
        "doc_id string, text string",
    )
    results = {
        name: (r.failed_rules, r.kept)
        for name, r in collect_by_id(quality_report(docs)).items()
    }
    assert results == {name: ([name], False) for name in failing_texts} | {
        "good": ([], True)
    }


def test_custom_rules_have_inclusive_bounds_and_reject_unknown_metrics(spark):
    docs = make_df(spark, [(n_words, "word " * n_words) for n_words in range(5)])
    filtered = filter_quality(docs, [Rule("size", "n_words", low=2, high=3)])
    assert sorted(collect_by_id(filtered)) == [2, 3]
    assert filter_quality(docs, []).count() == 5
    with pytest.raises(ValueError):
        Rule("unknown", "n_things")


def test_handles_duplicates_nulls_and_clashing_columns(spark):
    docs = make_df(
        spark, [(1, GOOD_TEXT), (1, GOOD_TEXT), (None, GOOD_TEXT), (2, None)]
    )
    docs = with_clashing_columns(docs, "KEPT", "n_words", "verdict")
    report = quality_report(docs).select("doc_id", "kept", "n_words", "verdict", "row")
    passing = (True, 120, "extra", "extra")
    assert bag(report) == bag(
        [(1, *passing), (1, *passing), (None, *passing), (2, False, 0, *passing[2:])]
    )
    assert bag(filter_quality(docs)) == bag(docs.where("text IS NOT NULL"))


def test_empty_table(spark):
    assert quality_report(make_df(spark, [])).collect() == []


def test_query_is_single_pass_and_tokenizes_each_text_once(spark, corpus_dir):
    plan = get_query_plan(quality_results(spark, corpus_dir))
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert plan.count("array_distinct(flatten") == 1


def test_query_matches_reference_counts_and_labels(spark, corpus_dir):
    results = collect_by_id(quality_results(spark, corpus_dir))
    for doc in read_table_rows(corpus_dir, "documents"):
        counts, row = reference_counts(doc["text"]), results[doc["doc_id"]]
        assert tuple(row[name] for name in BASE_COUNTS) == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])

    labeled_rows = [
        (results[r["doc_id"]], r["quality"])
        for r in read_table_rows(corpus_dir, "labels")
    ]
    matches = [
        row.kept == bool(label) for row, label in labeled_rows if not row.base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)
