"""Continuous ingestion of extracts with Structured Streaming.

Each writer function returns a configured ``DataStreamWriter``; the caller sets the trigger and
starts the query. Progress is stored in ``checkpoint``, a directory shared by all executors.
Micro-batch writes are idempotent, so they can be replayed after a restart. No watermarks are
used, so late data is never dropped. The input stream should be stateless, because a replayed
batch that has already been committed is not read again.
"""

from tableferry.streaming.batches import read_extracts
from tableferry.streaming.landing import (
    append_stream,
    append_unseen_stream,
    upsert_stream,
)
from tableferry.streaming.progress import daily_progress, progress_stream
from tableferry.streaming.replication import replicate_stream

__all__ = [
    "append_stream",
    "append_unseen_stream",
    "daily_progress",
    "progress_stream",
    "read_extracts",
    "replicate_stream",
    "upsert_stream",
]
