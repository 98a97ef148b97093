import random
import time
from collections import Counter

import pytest

from tableferry.llm.frames import SHUFFLE_CLEANUP_KEY, checkpoint_df
from tableferry.llm.prefix_sums import PrefixSums
from tests.helpers import bag, get_query_plan
from tests.llm.corpus import make_df

RNG = random.Random(1)
GROUPS = ["hot", "hot", "hot", None, "", 'é"\\', "z"]
ROWS = [
    (RNG.choice(GROUPS), key, RNG.randint(0, 9)) for key in [None, *range(-900, 900)]
]


@pytest.fixture(scope="module")
def rows(spark):
    return checkpoint_df(
        make_df(spark, ROWS, "name string, key long, size long").repartition(5)
    )


@pytest.mark.parametrize("within", [None, "name"])
def test_prefix_sums_match_sequential_scan(rows, within):
    running_totals, expected = Counter(), []
    for name, key, size in ROWS:
        expected.append((name, key, size, running_totals[within and name]))
        running_totals[within and name] += size
    assert bag(PrefixSums(rows, ["key"], ["size"], within).add_to(rows)) == bag(
        expected
    )


def test_splits_skewed_group_across_ranges_and_parses_boundaries_once(rows):
    with_ranges_df = PrefixSums(rows, ["key"], ["size"], "name").locate(rows)
    assert (
        max(Counter(row.range_no for row in with_ranges_df.collect()).values())
        < len(ROWS) / 10
    )
    assert "from_json" not in get_query_plan(with_ranges_df)


def test_checkpoint_uses_configured_directory_and_releases_shuffle_blocks(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    initial_block_count = disk_manager.getAllBlocks().size()
    shuffled_df = spark.range(10, numPartitions=50).repartition(3)
    checkpointed_df = checkpoint_df(shuffled_df)
    deadline = time.monotonic() + 10
    while disk_manager.getAllBlocks().size() > initial_block_count:
        assert time.monotonic() < deadline
        time.sleep(0.1)
    assert checkpointed_df.count() == 10
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting
