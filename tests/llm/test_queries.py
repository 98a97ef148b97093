"""Test every query on empty tables and on tables with nulls in every column and extra columns."""

import math
import re
import zlib
from collections import defaultdict
from decimal import Decimal
from hashlib import sha1, sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

import corpus_pipeline
from tableferry.llm import queries
from tableferry.llm.quality import STOP_WORDS
from tests.helpers import bag
from tests.llm import (
    test_chat,
    test_clustering,
    test_decontamination,
    test_html_extraction,
    test_language,
    test_mixing,
    test_quality,
    test_token_alignment,
)
from tests.llm.corpus import read_table_rows, words

TABLES = ("documents", "pages", "conversations", "benchmark", "embeddings")
# Names of columns that the queries create.
CLASHING_COLUMNS = """row size count words tokens seed n_items kept held_out score fingerprint component_id
    shard slot copies target weight bytes spans payload segment blocks one last""".split()
QUERIES = {
    queries.balanced_shards: "documents",
    queries.repeated_passage_removal: "documents",
    queries.near_duplicate_components: "documents",
    queries.similar_document_components: "documents",
    corpus_pipeline.run: None,
}


def roughened(table: pa.Table) -> pa.Table:
    """Add duplicate rows and clashing columns, and null out each column in a different set of rows."""
    rows = table.to_pylist()
    for row_idx, row in enumerate(rows):
        row.update(
            (name, None)
            for col_idx, name in enumerate(table.schema.names)
            if row_idx % 9 == col_idx
        )
    table = pa.Table.from_pylist(rows + rows[:20], table.schema)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    return table


@pytest.fixture(
    scope="module", params=[roughened, lambda table: table[:0]], ids=["rough", "empty"]
)
def folder(request, data_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        table = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(request.param(table), tables_dir / f"{name}.parquet")
    return tables_dir


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_expected_row_count(spark, folder, query):
    n_rows = len(query(spark, str(folder)).collect())
    table = pq.read_table(folder / f"{QUERIES[query] or 'documents'}.parquet")
    assert n_rows == len(table) if QUERIES[query] else bool(n_rows) == bool(len(table))


def test_chat_repair_covers_all_turns_at_minimum_cost(spark, folder):
    chats = defaultdict(list)
    for turn in read_table_rows(folder, "conversations"):
        chats[turn["conv_id"]].append(
            (turn["turn"] is None, turn["turn"], turn["role"] or "")
        )
    rendered = queries.repaired_chats(spark, str(folder)).collect()

    assert {row.conv_id: row.n_turns for row in rendered} == {
        conv_id: len(turns) for conv_id, turns in chats.items()
    }
    assert all(
        test_chat.is_valid_chat(row.text) and row.n_segments == 1 for row in rendered
    )
    # Brute force is exponential in the number of turns, so only check short chats.
    for row in (row for row in rendered if row.n_turns <= 4):
        pattern = "".join(role[:1] or "?" for *_, role in sorted(chats[row.conv_id]))
        assert row.cost == test_chat.brute_force_cost(pattern)


def test_quality_results_match_rule_thresholds(spark, folder):
    def passes_quality_rules(text: str) -> bool:
        n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words = (
            test_quality.reference_counts(text)
        )
        lines = [line for line in text.split("\n") if words(line)]
        stop_word_forms = {
            form for w in STOP_WORDS for form in (w, w.capitalize(), w.upper())
        }
        return n_words >= 50 and (
            3 <= n_chars / n_words <= 10
            and n_symbols / n_words <= 0.1
            and sum(map(str.isupper, text)) / n_chars <= 0.4
            and sum(word in stop_word_forms for word in words(text)) / n_words >= 0.02
            and n_repeat_words / n_words <= 0.5
            and n_dup_lines / len(lines) <= 0.4
            and sum(bool(re.match(r"\s*[-*•‣◦·]\s", line)) for line in lines)
            / len(lines)
            <= 0.9
            and sum(line.rstrip().endswith(("...", "…")) for line in lines) / len(lines)
            <= 0.3
        )

    assert bag(
        queries.quality_results(spark, str(folder)).select("doc_id", "kept")
    ) == bag(
        (doc["doc_id"], passes_quality_rules(doc["text"] or ""))
        for doc in read_table_rows(folder, "documents")
    )


def test_contamination_matches_brute_force(spark, folder):
    def extract_trigrams(text: str | None) -> set:
        tokens = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(tokens, tokens[1:], tokens[2:]))

    docs = read_table_rows(folder, "documents")
    spans = defaultdict(lambda: defaultdict(list))
    items = [
        (item, extract_trigrams(item["text"]))
        for item in read_table_rows(folder, "benchmark")
    ]
    for doc in docs:
        # Every overlap contains an exact trigram match, so prefilter on shared trigrams.
        doc_trigrams = extract_trigrams(doc["text"])
        for item in (
            item for item, item_trigrams in items if doc_trigrams & item_trigrams
        ):
            for row in test_decontamination.brute_force_overlaps(
                {0: doc["text"]}, {0: item["text"]}
            ):
                spans[doc["doc_id"]][item["item_id"]] += row[2:4]

    span_lengths = (
        [max(bounds) - min(bounds) for bounds in spans[doc["doc_id"]].values()]
        for doc in docs
    )
    assert bag(queries.benchmark_contamination(spark, str(folder))) == bag(
        (doc["doc_id"], bool(lengths), len(lengths), max(lengths, default=0))
        for doc, lengths in zip(docs, span_lengths)
    )


def test_predicted_languages_match_reference_backoff_model(spark, folder):
    docs = read_table_rows(folder, "documents")
    folds = [
        zlib.crc32(b"" if d["doc_id"] is None else b"%d" % d["doc_id"]) % 5
        for d in docs
    ]
    model = test_language.ReferenceBackoffModel(
        (d["lang"], d["text"]) for d, fold in zip(docs, folds) if fold
    )
    predicted = queries.predicted_languages(spark, str(folder)).drop("score")
    assert bag(predicted) == bag(
        (doc["doc_id"], fold == 0, model.predict(doc["text"])[0])
        for doc, fold in zip(docs, folds)
    )


def test_extracted_main_text_matches_article_text(spark, folder):
    assert bag(
        queries.page_main_texts(spark, str(folder)).select("page_id", "text")
    ) == bag(
        (
            page["page_id"],
            (
                test_html_extraction.extract_article_text(page["html"])
                if page["html"]
                else ""
            ),
        )
        for page in read_table_rows(folder, "pages")
    )


def test_source_mixing_matches_systematic_sampling(spark, folder):
    docs = queries.read_table(spark, str(folder), "documents")
    hash_cols = (xxhash64(name, lit(0)) for name in ("doc_id", "source"))
    docs_by_source, offsets = defaultdict(list), {}
    hashed_rows = docs.select("doc_id", "text", "source", *hash_cols).collect()
    for doc_id, text, source, doc_hash, source_hash in hashed_rows:
        docs_by_source[source].append((len(words(text)), doc_hash, doc_id))
        offsets[source] = Decimal(source_hash % 10**9) / 10**9
    sizes = {
        source: sum(size for size, *_ in source_docs)
        for source, source_docs in docs_by_source.items()
    }
    sorted_sources = sorted(docs_by_source, key=lambda source: (source is None, source))
    targets = test_mixing.reference_targets(
        sizes, {s: 1 + n % 3 for n, s in enumerate(sorted_sources)}
    )

    expected = []
    for source, source_docs in docs_by_source.items():
        rate = round(Decimal(targets[source] / (sizes[source] or 1)), 12)
        for rank, (size, _, doc_id) in enumerate(sorted(source_docs)):
            start = offsets[source] + rank * rate
            expected.append(
                (doc_id, size * (math.floor(start + rate) - math.floor(start)))
            )
    assert bag(
        queries.mixed_sources(spark, str(folder)).select("doc_id", "taken")
    ) == bag(expected)


def test_duplicate_payloads_of_at_least_1000_bytes_become_revisits(spark, tmp_path):
    pages = [None, "", *["x" * 999] * 2, *["é" * 500] * 3, "y" * 1000]
    table = pa.table(
        {"page_id": range(8), "url": ["http://a.example/"] * 8, "html": pages}
    )
    pq.write_table(table, tmp_path / "pages.parquet")
    payloads = [(html or "").encode() for html in pages]
    types_and_refs = [
        ("revisit", 6) if page_id in (4, 5) else ("response", None)
        for page_id in range(8)
    ]
    assert bag(
        row[:5] for row in queries.archived_pages(spark, str(tmp_path)).collect()
    ) == bag(
        (n, len(data), sha1(data).hexdigest(), *types_and_refs[n])
        for n, data in enumerate(payloads)
    )


def test_token_alignments_match_reference(spark, folder):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(folder, "documents")
    ]
    assert bag(queries.aligned_tokenizations(spark, str(folder))) == bag(
        (*fields, groups and sha256(groups.encode()).hexdigest())
        for *fields, groups in test_token_alignment.reference_corpus_alignment(rows)[0]
    )


def test_clusters_match_reference_k_means(spark, folder):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(folder, "embeddings")
    ]
    expected, _ = test_clustering.reference_clusters(rows, 64, 8, 10, seed=3)
    clustered = queries.embedding_clusters(spark, str(folder))
    assert bag(clustered.drop("centroid_sha256")) == bag(expected)
