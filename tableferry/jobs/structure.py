"""Jobs that infer candidate keys and foreign keys from shop data, since loads don't copy them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from tableferry.jobs.shop import SOURCE_SCHEMA, STANDARD_REFRESH, ShopEnvironment
from tableferry.plans.keys import discover_keys
from tableferry.plans.references import rank_references


def discover_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List all minimal unique keys of each source table, including coincidental ones."""
    return discover_keys(
        ShopEnvironment(spark, folder, single_pass=True).source, SOURCE_SCHEMA
    )


def discover_references(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the candidate parent keys for each 64-bit ID column in the source."""
    ranked_df = rank_references(
        ShopEnvironment(spark, folder, single_pass=True).source, SOURCE_SCHEMA, LongType
    )
    return ranked_df.drop("child_is_key")


_ALL_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{spec.source_table}' AS t, c, v FROM (SELECT COLUMNS('_id$') FROM {spec.source_table}"
    ") UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))"
    for spec in STANDARD_REFRESH
)

RANKED_REFERENCES_SQL = f"""
    WITH ids AS ({_ALL_IDS_SQL}), sized AS (
        SELECT t, c, count(DISTINCT v) AS n, count(DISTINCT v) = count(*) AS is_key
        FROM ids GROUP BY ALL
    ), held AS (SELECT DISTINCT * FROM ids JOIN sized USING (t, c)), pairs AS (
        SELECT child.t AS child_table, child.c AS child_column,
               parent.t AS parent_table, parent.c AS parent_column,
               child.n AS child_values, parent.n AS parent_values, count(*) AS shared_values
        FROM held child JOIN held parent USING (v)
        WHERE parent.is_key AND (child.t, child.c) <> (parent.t, parent.c) GROUP BY ALL
    )
    SELECT *, shared_values / child_values AS containment, row_number() OVER (
        PARTITION BY child_table, child_column
        ORDER BY shared_values / (child_values + parent_values - shared_values) DESC,
                 parent_table, parent_column
    )::INTEGER AS choice_no
    FROM pairs
"""
