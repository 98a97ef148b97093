"""Extract the main text of web pages using shallow block features (Kohlschütter et al., 2010)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    split,
    xxhash64,
)

from tableferry.functions.names import column
from tableferry.llm.decision_tree import Tree, tree_to_column, fit_tree
from tableferry.llm.frames import pack_rows, unpack_rows
from tableferry.llm.html_features import page_blocks
from tableferry.llm.html_examples import generate_example_blocks


def extract_text_blocks(html: Column) -> Column:
    """Parse HTML into an array of blocks with ``text`` and ``features`` (see ``html_features``)."""
    block_type = pa.struct({"text": pa.string(), "features": pa.list_(pa.float64())})

    @arrow_udf("array<struct<text: string, features: array<double>>>")
    def parse_pages(pages: pa.Array) -> pa.Array:
        def parse_page(page: pa.Scalar) -> list[tuple]:
            return [
                (text, list(map(float, features)))
                for text, features in page_blocks(page.as_py() or "")
            ]

        return pa.array(map(parse_page, pages), pa.list_(block_type), size=len(pages))

    return parse_pages(html)


def default_tree() -> Tree:
    """Fit a decision tree on the built-in synthetic training data."""
    features, labels = zip(*generate_example_blocks())
    return fit_tree(np.array(features, float), np.array(labels))


def train_tree(labelled_df: DataFrame, max_blocks: int = 50_000, **limits) -> Tree:
    """Train a custom decision tree on pages with ``html`` and the expected ``main_text``.

    A block is labelled as content if it equals a line of the main text. At most ``max_blocks``
    blocks, sampled by hash, are collected to the driver for training.
    """
    blocks = labelled_df.select("main_text", inline(extract_text_blocks(col("html"))))
    is_main = array_contains(split(coalesce("main_text", lit("")), "\n"), col("text"))
    blocks = blocks.select(
        "features", is_main.alias("is_main"), xxhash64("text").alias("draw")
    )
    sample = blocks.orderBy("draw", "features").limit(max_blocks).collect()
    features = [block.features for block in sample]
    labels = [block.is_main for block in sample]
    return fit_tree(np.array(features, float), np.array(labels, bool), **limits)


def extract_main_text(
    pages: DataFrame, tree: Tree | None = None, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks classified as content, one per line in page order.

    Character references are decoded and whitespace within a block is collapsed. Each page is
    parsed in full and independently, without a shuffle. Malformed markup is parsed best-effort.
    Null or empty HTML, or a page without an article, yields an empty string. Duplicate rows get the
    same text, empty input returns an empty result, and an existing ``text`` column is replaced.
    """
    tree = default_tree() if tree is None else tree
    content_blocks = F.filter(
        "blocks", lambda block: tree_to_column(tree, lambda i: block["features"][i])
    )
    parsed_df = pack_rows(pages, blocks=extract_text_blocks(column(html)))
    return unpack_rows(parsed_df, text=array_join(content_blocks["text"], "\n"))
