"""Align two tokenizers over a corpus and count token pair co-occurrences.

The counts map one vocabulary onto another, which is needed to distill a model or reuse its
embeddings with a new tokenizer. There are about as many pair-document records as tokens, too many
to shuffle as rows, so they are aggregated with an external merge sort:

1. Each task sorts the records for a few megabytes of text, partitions them by the radix of their
   A id and spills them to the shared directory as compressed runs.
2. Each partition's runs are heap-merged, with bounded fan-in, into one set of pair counts.
3. The counts are sorted by A id, which gives each A id's maximum count. A second pass over the
   runs looks up the merged counts to compute per-document scores.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tableferry.functions.names import column
from tableferry.llm.arrays import run_start_mask
from tableferry.llm.frames import to_utf8_bytes, materialize
from tableferry.llm.pair_runs import (
    POSITION_BITS,
    best_pair_mask,
    compute_contributions,
    merge_pair_counts,
    read_pair_counts,
    spill_runs,
)
from tableferry.llm.token_links import ID_BITS, Aligner
from tableferry.llm.vocabularies import VocabularyFile

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
SCORE_COLUMNS = ("n_best", "count_sum")
# A row is a document or a run. One task writes both, so a retry replaces both together.
SPILL_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("spill", "position", "doc_id", *COUNT_COLUMNS, "radix"), pa.int64()
        ),
        "groups": pa.string(),
        "tally": pa.binary(),
        "postings": pa.binary(),
    }
)


@dataclass(frozen=True)
class SpillConfig:
    """Spill and merge tuning options. These do not affect the results.

    A task buffers links for ``text_bytes`` of text at a time, or for one longer text. Pairs are
    split into ``2 ** radix_bits`` partitions, and each merge reads about ``fan_in`` runs.
    """

    text_bytes: int = 4 * 1024 * 1024
    radix_bits: int = 4
    fan_in: int = 64

    def __post_init__(self):
        if self.text_bytes < 1 or self.fan_in < 2 or not 0 <= self.radix_bits <= 16:
            raise ValueError(
                "need text_bytes >= 1, fan_in >= 2 and radix_bits from 0 to 16"
            )


@dataclass(frozen=True)
class CorpusAlignment:
    """The result of ``align_corpus``.

    ``documents`` has ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (the number of links whose pair ``is_best``), ``count_sum`` (``n_docs`` summed over
    the links) and ``groups`` (each group's A and B token ids, formatted as ``1,2|7;3|8,9``).

    ``pairs`` has ``id_a``, ``id_b``, ``n_docs`` (the pair's document frequency) and ``is_best``
    (whether that is the highest count for the A id, including ties).
    """

    documents: DataFrame
    pairs: DataFrame


def align_corpus(
    docs: DataFrame,
    tokenizer_a: str | Path,
    tokenizer_b: str | Path,
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
    spilling: SpillConfig = SpillConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> CorpusAlignment:
    """Prefix each text with a space, encode it with both tokenizer files, and align the tokens.

    Two tokens are linked if their byte ranges overlap, and a group ends at each shared token
    boundary. ``groups`` is several times larger than its text, so ``keep_groups`` can reduce it
    before it is stored. Each text is read and encoded once, without truncation.

    Null and empty texts, and texts that either tokenizer fails to round-trip exactly, get zero
    counts and empty groups. Every row counts as a document, even if its integer id is null or
    duplicated. Empty input produces empty results, and other columns are ignored.
    """
    vocab_files = VocabularyFile.read(tokenizer_a), VocabularyFile.read(tokenizer_b)
    vocab_bc = docs.sparkSession.sparkContext.broadcast(list(map(astuple, vocab_files)))

    def spill_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        partition_id = TaskContext.get().partitionId()
        for i, batch in enumerate(_slice_batches(batches, spilling.text_bytes)):
            aligner = aligner or Aligner(
                *(VocabularyFile(*file).load() for file in vocab_bc.value)
            )
            yield from _build_spill_batches(
                batch, partition_id << 32 | i, aligner, spilling.radix_bits
            )

    prefixed_text = to_utf8_bytes(
        when(column(text) != "", concat(lit(" "), column(text)))
    )
    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"), prefixed_text.alias("text")
    )
    spilled = texts.mapInArrow(spill_partition, from_arrow_schema(SPILL_SCHEMA))
    spilled = materialize(
        spilled.withColumn("groups", keep_groups(col("groups"))), "runs"
    )

    runs = spilled.where(isnotnull("radix")).select(
        "spill", "radix", "tally", "postings"
    )
    n_spills = spilled.where(col("position") == 0).count()
    n_buckets = max(math.ceil(n_spills / spilling.fan_in), 1)
    totals = materialize(_merge_runs(runs, n_buckets, spilling.fan_in), "tallies")

    documents = spilled.where(isnull("radix"))
    documents = documents.join(
        _compute_scores(runs, totals, n_buckets), ["spill", "position"], "left"
    )
    return CorpusAlignment(
        documents.select("doc_id", *COUNT_COLUMNS, *SCORE_COLUMNS, "groups").fillna(
            0, SCORE_COLUMNS
        ),
        totals.mapInArrow(
            _decode_pair_counts, "id_a long, id_b long, n_docs long, is_best boolean"
        ),
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], text_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``text_bytes``, each with at most ``2 ** POSITION_BITS`` rows."""
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // text_bytes
        starts = np.flatnonzero(
            run_start_mask(slice_ids + (np.arange(len(batch)) >> POSITION_BITS))
        )
        yield from (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        )


def _build_spill_batches(
    batch: pa.RecordBatch, spill_id: int, aligner: Aligner, radix_bits: int
) -> Iterator[pa.RecordBatch]:
    def build_batch(n_rows: int, **columns: object) -> pa.RecordBatch:
        nulls = {field.name: pa.nulls(n_rows, field.type) for field in SPILL_SCHEMA}
        return pa.record_batch(
            nulls | columns | {"spill": np.full(n_rows, spill_id)}, SPILL_SCHEMA
        )

    aligned = aligner.align(batch["text"])
    positions = np.arange(len(batch))
    alignment_columns = {"groups": aligned.groups, **aligned.counts}
    yield build_batch(
        len(batch), position=positions, doc_id=batch["doc_id"], **alignment_columns
    )
    for radix, counts, postings in spill_runs(
        aligned.pairs, aligned.counts["n_links"], radix_bits
    ):
        yield build_batch(1, radix=[radix], tally=[counts], postings=[postings])


def _merge_runs(runs: DataFrame, n_buckets: int, fan_in: int) -> DataFrame:
    """Merge runs into one ``tally`` per ``radix``, bounded by vocabulary size, not corpus size."""

    def merge(key: tuple, inputs: pa.Table) -> pa.Table:
        radix, bucket = (value.as_py() for value in key)
        merged = merge_pair_counts(inputs["tally"].to_pylist())
        return pa.table({"radix": [radix], "share": [bucket], "tally": [merged]})

    counts = runs.select("radix", xxhash64("spill").alias("share"), "tally")
    while True:
        buckets = counts.withColumn("share", pmod("share", n_buckets)).groupBy(
            "radix", "share"
        )
        counts = buckets.applyInArrow(merge, "radix long, share long, tally binary")
        if n_buckets == 1:
            return counts.drop("share")
        n_buckets = math.ceil(n_buckets / fan_in)


def _compute_scores(runs: DataFrame, totals: DataFrame, n_buckets: int) -> DataFrame:
    """Compute ``SCORE_COLUMNS`` for each ``spill`` and ``position``.

    Each radix's totals are replicated to every bucket of its runs.
    """
    runs = runs.withColumn("share", pmod(xxhash64("spill"), n_buckets))
    bucket_ids = sequence(lit(0).cast("long"), lit(n_buckets - 1))
    totals = totals.withColumn("share", explode(bucket_ids))
    cogrouped = runs.groupBy("radix", "share").cogroup(totals.groupBy("radix", "share"))
    return (
        cogrouped.applyInArrow(
            _score_runs, "spill long, n_best array<long>, count_sum array<long>"
        )
        .repartition("spill")
        .select(
            "spill", posexplode(arrays_zip(*SCORE_COLUMNS)).alias("position", "part")
        )
        .groupBy("spill", col("position").cast("long").alias("position"))
        .agg(*(F.sum(f"part.{name}").alias(name) for name in SCORE_COLUMNS))
    )


def _score_runs(runs: pa.Table, totals: pa.Table) -> pa.Table:
    counts = read_pair_counts(totals["tally"][0].as_py())
    pairs = counts["pair"].copy()
    weights = (best_pair_mask(counts), counts["n_docs"])
    contributions = [
        compute_contributions(run_counts.as_py(), postings.as_py(), pairs, weights)
        for run_counts, postings in zip(runs["tally"], runs["postings"])
    ]
    scores = {
        name: pa.array(
            [run_scores[i] for run_scores in contributions], pa.list_(pa.int64())
        )
        for i, name in enumerate(SCORE_COLUMNS)
    }
    return pa.table({"spill": runs["spill"], **scores})


def _decode_pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for counts in (
        read_pair_counts(blob.as_py()) for batch in batches for blob in batch["tally"]
    ):
        columns = [
            *np.divmod(counts["pair"], 1 << ID_BITS),
            counts["n_docs"],
            best_pair_mask(counts),
        ]
        yield pa.record_batch(columns, ["id_a", "id_b", "n_docs", "is_best"])
