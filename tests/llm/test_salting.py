import pytest
from pyspark.sql.functions import count, spark_partition_id

from tableferry.llm.salting import salted_join
from tests.helpers import bag
from tests.llm.corpus import make_df

N_ROWS = 60_000
LOOKUP_ROWS = [
    (-1, "hot"),
    (-1, "hot again"),
    (2, "rare"),
    (N_ROWS, "unused"),
    (None, "null"),
]


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share one hot key and another third have null keys."""
    return spark.range(N_ROWS).selectExpr("array(-1, NULL, id)[id % 3] AS key", "id")


@pytest.fixture
def table(spark):
    return make_df(spark, LOOKUP_ROWS, "key long, value string")


def count_by_key(df):
    return df.groupBy("key").agg(count("*").alias("n_rows"))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("counted_rows", ["true", "id < 9000", "false"])
def test_matches_unsalted_join_regardless_of_key_counts(rows, table, how, counted_rows):
    joined = salted_join(
        rows, table, "key", count_by_key(rows.where(counted_rows)), ["id"], how
    )
    assert joined.columns == ["key", "id", "value"]
    assert bag(joined) == bag(rows.join(table, "key", how))


def test_hot_and_null_keys_are_spread_across_partitions(spark, rows, table):
    coalesce_conf = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf, "false")
    try:
        joined = salted_join(
            rows, table.hint("merge"), "key", count_by_key(rows), ["id"], "left"
        )
        joined_rows = joined.select(
            "key", "id", spark_partition_id().alias("task")
        ).collect()
    finally:
        spark.conf.unset(coalesce_conf)
    for key in (-1, None):
        rows_per_partition = bag((row.task,) for row in joined_rows if row.key == key)
        assert max(rows_per_partition.values()) < 0.4 * rows_per_partition.total()


def test_empty_left_or_right_side(rows, table):
    empty_df = rows.limit(0)
    assert (
        salted_join(empty_df, table, "key", count_by_key(empty_df), ["id"]).collect()
        == []
    )
    assert (
        salted_join(
            rows, table.limit(0), "key", count_by_key(rows), ["id"], "left"
        ).count()
        == N_ROWS
    )
