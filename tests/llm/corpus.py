"""Helpers to build small synthetic corpora and read the sample tables without Spark."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
FUNCTION_WORDS = ("the", "of", "and", "to", "in")


def make_df(spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    return create_local_df(spark, rows, schema)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words mixed with function words. Different seeds share no passage."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        random_word = "".join(rng.choices("abdegiklmnoprstu", k=rng.randint(4, 8)))
        return rng.choice(FUNCTION_WORDS) if position % 4 == 0 else random_word

    return " ".join(map(generate_word, range(n_words)))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in ("row", "a.b", "_", *names))
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
