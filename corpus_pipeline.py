"""Five-stage pipeline that turns raw documents into balanced training shards.

Each stage takes the Spark session, the previous stage's output and the extract directory. Its
result is checkpointed to shared storage as Parquet, so losing an executor recomputes at most part
of one stage, and each stage's output can be inspected.

Every stage processes texts without truncation and returns empty output for empty input. Extra
columns pass through under any name, except that the last stage overwrites ``shard`` and ``slot``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableferry.llm.decontamination import drop_contaminated
from tableferry.llm.frames import create_scratch_dir
from tableferry.llm.mixing import cyclic_weights, mix_documents, word_count
from tableferry.llm.quality import filter_quality
from tableferry.llm.queries import (
    MAX_BIT_DISTANCE,
    MAX_COPIES,
    N_SHARDS,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    read_table,
)
from tableferry.llm.sharding import assign_shuffled_shards, line_bytes
from tableferry.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the extract's benchmark. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, so its share of words matches its weight."""
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_documents(docs, weights, word_count(col("text")), max_copies=MAX_COPIES)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``shard`` and ``slot`` in seeded random order, placing each duplicate separately."""
    text = col("text")
    return assign_shuffled_shards(
        docs, N_SHARDS, line_bytes(text), [col("doc_id"), text]
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the extract's documents."""
    scratch_dir = create_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
