"""Streaming recovery from crashes between write and commit, with late and duplicate rows."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tableferry import ByMonth
from tableferry.functions.frames import create_local_df
from tableferry.streaming import (
    append_stream,
    append_unseen_stream,
    landing,
    progress,
    progress_stream,
    read_extracts,
    upsert_stream,
)
from tableferry.streaming.batches import for_each_batch
from tests.helpers import TARGET, bag

TABLE_SCHEMA = (
    "id bigint, revision int, changed timestamp_ntz, is_live boolean, note string"
)
EARLY = datetime(1999, 1, 1, 23, 59)
LATE = datetime(2025, 3, 9, 2, 30)
MICRO_BATCHES = [
    [(1, 2, LATE, False, None), (1, 2, LATE, False, None), (2, 1, LATE, True, "live")],
    [
        (1, 1, EARLY, False, "late"),
        (2, 1, LATE, False, "old"),
        (3, 1, LATE, False, "old"),
    ],
    [(1, 2, LATE, False, None), (3, 1, EARLY, True, "live")],
]
ALL_ROWS = [row for batch in MICRO_BATCHES for row in batch]


@pytest.fixture
def stream_through(spark, warehouse, tmp_path, monkeypatch):
    """Run one query per micro-batch. The first two crash after writing their batch."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def for_each_batch_with_crash(stream, write_batch, checkpoint):
        def write_then_crash(batch_df, load_id):
            write_batch(batch_df, load_id)
            latest_batch_id = len(list(input_dir.iterdir())) - 1
            if latest_batch_id < 2 and load_id.endswith(f"_{latest_batch_id}"):
                raise RuntimeError("killed")

        return for_each_batch(stream, write_then_crash, checkpoint)

    monkeypatch.setattr(landing, "for_each_batch", for_each_batch_with_crash)
    monkeypatch.setattr(progress, "for_each_batch", for_each_batch_with_crash)

    def run_query(writer, checkpoint="checkpoint"):
        stream = read_extracts(
            spark, str(input_dir), StructType.fromDDL(TABLE_SCHEMA), files_per_batch=1
        )
        query = writer(stream, warehouse, TARGET, str(tmp_path / checkpoint))
        query.trigger(availableNow=True).start().awaitTermination()

    def run_micro_batches(writer):
        for batch_id, batch in enumerate(MICRO_BATCHES):
            df = create_local_df(spark, batch, TABLE_SCHEMA)
            df.coalesce(1).write.parquet(str(input_dir / str(batch_id)))
            if batch_id == 2:
                run_query(writer)
            else:
                with pytest.raises(StreamingQueryException, match="killed"):
                    run_query(writer)
        return run_query

    return run_micro_batches


def test_append_is_idempotent_on_replay_but_new_checkpoint_reprocesses(
    stream_through, warehouse
):
    run_query = stream_through(append_stream)
    assert bag(warehouse.read(TARGET)) == bag(ALL_ROWS)

    run_query(append_stream, "another checkpoint")
    assert bag(warehouse.read(TARGET)) == bag(ALL_ROWS * 2)


def test_append_unseen_keeps_first_row_per_key_across_checkpoints(
    stream_through, warehouse
):
    writer = partial(append_unseen_stream, keys=["id", "revision"])
    run_query = stream_through(writer)
    run_query(writer, "another checkpoint")

    first_batch, second_batch, _ = MICRO_BATCHES
    assert bag(warehouse.read(TARGET)) == bag(
        [*first_batch[1:], second_batch[0], second_batch[2]]
    )


@pytest.mark.parametrize("layout", [None, ByMonth("changed", "month")])
def test_upsert_keeps_highest_revision_and_prefers_live_row_on_ties(
    stream_through, warehouse, layout
):
    options = dict(key="id", revision="revision", wins_ties="is_live", layout=layout)
    stream_through(partial(upsert_stream, **options))

    assert bag(warehouse.read(TARGET).drop("month")) == bag(
        [(1, 2, LATE, None), (2, 1, LATE, "live"), (3, 1, EARLY, "live")]
    )


def test_progress_counts_late_rows_by_event_date_and_ignores_replays(
    stream_through, warehouse
):
    stream_through(partial(progress_stream, key="id", changed_at="changed"))
    assert bag(warehouse.read(TARGET)) == bag(
        [(date(1999, 1, 1), 2, 1, 3, EARLY), (date(2025, 3, 9), 6, 1, 3, LATE)]
    )
