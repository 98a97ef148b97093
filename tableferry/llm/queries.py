"""Queries that run each corpus operator on a full table of an extract, with production settings."""

import os
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    crc32,
    get,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    timestamp_seconds,
    when,
)

from tableferry.llm.capture_index import build_capture_index
from tableferry.llm.chat import format_chats
from tableferry.llm.clustering import cluster_vectors, quantize
from tableferry.llm.decontamination import find_overlaps
from tableferry.llm.frames import to_utf8_bytes, checkpoint_df, create_scratch_dir
from tableferry.llm.html_extraction import extract_main_text
from tableferry.llm.language import identify_language, train_language_model
from tableferry.llm.minhash import find_near_duplicate_groups
from tableferry.llm.mixing import cyclic_weights, plan_mix, word_count
from tableferry.llm.quality import quality_report
from tableferry.llm.sharding import assign_shards, line_bytes
from tableferry.llm.simhash import near_duplicate_groups
from tableferry.llm.substring_dedup import remove_duplicate_substrings
from tableferry.llm.token_alignment import align_corpus
from tableferry.llm.warc import read_archives, resolve_revisits, write_archives

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
N_SHARDS = 16
MIN_REPEAT_BYTES = 100
HELD_OUT_FOLDS = 5
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
MINHASH_SHINGLE_WORDS = 4
MIN_SIMILARITY = 0.8
EMBEDDING_DIMENSIONS = 64
N_CLUSTERS = 8
CLUSTERING_ROUNDS = 10
CLUSTERING_SEED = 3

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS holder
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id < holder, 'revisit', 'response') AS record_type,
    if(payload_bytes >= 1000 AND page_id < holder, holder, NULL) AS refers_to
FROM payloads
"""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def repaired_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as ChatML and report the repairs that made its roles valid."""
    return format_chats(read_table(spark, sf_dir, "conversations"))


def quality_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quality metrics and results. ``base_failed`` flags short or repetitive documents."""
    report = quality_report(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    n_words = col("n_words")
    base_failed = (n_words < 50) | (100 * col("n_repeat_words") > 50 * n_words)
    return report.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that overlap with benchmark items and count the items each one matches."""
    docs = read_table(spark, sf_dir, "documents")
    overlaps = find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    overlap_stats = overlaps.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.max(col("end_token") - col("first_token")).alias("widest_overlap"),
    )
    joined = docs.select("doc_id").join(overlap_stats, "doc_id", "left")
    return joined.select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("widest_overlap", lit(0)).alias("widest_overlap"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` fold."""
    fold = crc32(to_utf8_bytes(col("doc_id").cast("string"))) % HELD_OUT_FOLDS
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", fold == 0)
    model = train_language_model(docs.where(~col("held_out")))
    predictions = identify_language(docs.select("doc_id", "held_out", "text"), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = extract_main_text(
        read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan a mix the size of the corpus and report words sampled per document, including copies."""
    docs = read_table(spark, sf_dir, "documents")
    sizes = checkpoint_df(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    weights = cyclic_weights(sizes, SOURCE_WEIGHTS)
    plan = plan_mix(sizes, weights, col("size"), max_copies=MAX_COPIES)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents, in id order, to shards of roughly equal byte size."""
    sizes = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        line_bytes(col("text")).alias("size"),
        crc32(to_utf8_bytes(col("text"))).alias("text_crc32"),
    )
    order_by = [col("doc_id"), col("text_crc32")]
    return assign_shards(checkpoint_df(sizes), N_SHARDS, col("size"), order_by).select(
        *sizes.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate substrings, keeping first occurrences, and report removals per document."""
    deduped = remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), MIN_REPEAT_BYTES
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives and return each page's capture index entry.

    Pages have no timestamp, so all records use the Unix epoch.
    """
    archive_dir = create_scratch_dir(spark, "archives")
    write_archives(
        read_table(spark, sf_dir, "pages"), archive_dir, timestamp_seconds(lit(0))
    )
    index = build_capture_index(read_archives(spark, archive_dir, with_payload=False))
    return resolve_revisits(checkpoint_df(index)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
    )


def aligned_tokenizations(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score how typical that is.

    Both tokenizers are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    base_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    paths = (base_dir / name for name in ALIGNED_TOKENIZERS)
    aligned = align_corpus(
        read_table(spark, sf_dir, "documents"), *paths, keep_groups=hash_groups
    )
    return aligned.documents.withColumnRenamed("groups", "groups_sha256")


def similar_document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents with MinHash and flag the one to keep from each group."""
    docs = read_table(spark, sf_dir, "documents")
    groups = find_near_duplicate_groups(docs, MINHASH_SHINGLE_WORDS, MIN_SIMILARITY)
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid embedding's cluster, distance to the centroid and centroid digest."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"), EMBEDDING_DIMENSIONS)
    assigned, centroids = cluster_vectors(
        vectors, N_CLUSTERS, CLUSTERING_ROUNDS, CLUSTERING_SEED
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    digests_by_cluster = lit(digests).cast("array<string>")
    return assigned.withColumn("centroid_sha256", get(digests_by_cluster, "cluster"))
