"""Render conversations for training after a minimum-cost repair of their role sequences.

Long conversations are split into segments of bounded length. For each segment, we compute the
minimum transition cost between every pair of automaton states. These small cost tables are merged
hierarchically into blocks until one block spans the conversation. The minimum-cost path is then
propagated back down to fix the boundary states, so each segment can be repaired and rendered
independently. The total cost remains optimal, and no task holds more than a segment or a block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    left,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.llm.arrays import iter_row_chunks
from tableferry.llm.frames import broadcast_if_small, checkpoint_df
from tableferry.llm.prefix_sums import PrefixSums
from tableferry.llm.role_repair import (
    START_STATE,
    UNREACHABLE,
    RoleGrammar,
    RoleRepairer,
)

RENDERED_SCHEMA = """segment long, continues boolean, text string, roles array<string>,
    loss_spans array<struct<start: int, end: int>>, n_turns int, n_merged int, n_relabelled int,
    n_inserted int, cost long"""
TRANSITIONS_SCHEMA = (
    "segment long, crossings array<struct<entry: string, exit: string, cost: long>>"
)
BOUNDARY_SCHEMA = "segment long, entry string, exit string, is_last boolean"
BOUNDARY_ENTRY_BYTES = 256
SEGMENTS_PER_BLOCK = 32
# Boundary states for a segment or block that spans an entire conversation.
DEFAULT_BOUNDARY = {"entry": START_STATE, "exit": None, "is_last": True}


@dataclass(frozen=True)
class ChatTemplate:
    """Message format (ChatML by default) and the role on which training loss is computed."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    learned_role: str = "assistant"

    def defuse(self, text: str) -> str:
        """Escape markers in a turn's text by inserting a space, to prevent message injection."""
        for marker in self.markers:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def format_chats(
    turns: DataFrame,
    grammar: RoleGrammar = RoleGrammar(),
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1000,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as chats valid under ``grammar``.

    Returns one row per ``segment`` of up to ``segment_turns`` turns, so a row holds a complete chat
    when ``n_segments`` is 1. ``text_offset`` is the position of the row's ``text`` within the chat.
    A message is closed in the row where it ends, and ``continues`` is true if the row starts with
    a merged turn. Each row also has the ``roles`` of the messages that start in it, the edit counts
    by type, their ``cost``, and ``loss_spans``: zero-based, end-exclusive code point ranges of the
    learned role's text, including the closing marker. Turn length is not limited.

    No turns are dropped. Null turn numbers sort last, and ties are broken by role and text hash, so
    the output is deterministic. Null or unknown roles are assigned the best-fitting role, null text
    is treated as empty, duplicate rows count as separate turns, and null ids form one conversation.
    Empty input gives an empty result. Other columns are ignored. ``turns`` is read more than once.
    """
    repairer = RoleRepairer(grammar)
    is_null_turn = isnull("turn").alias("last")
    text_hash = xxhash64("text").alias("draw")
    turns = turns.select(
        "conv_id",
        struct(is_null_turn, "turn", "role", text_hash).alias("place"),
        "text",
    )

    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    turn_counts = checkpoint_df(turn_counts.where(col("count") > segment_turns))
    n_long, max_turns = turn_counts.agg(count("*"), F.max("count")).collect()[0]
    turn_counts = broadcast_if_small(turn_counts, n_long * BOUNDARY_ENTRY_BYTES)

    def render_segments(segments: DataFrame) -> DataFrame:
        results = _map_segments(
            segments, partial(_render_segment, repairer, template), RENDERED_SCHEMA
        )
        return results.select("conv_id", "result.*")

    zero = lit(0).cast("long")
    short_turns = turns.join(
        turn_counts, _is_long_conversation(), "left_anti"
    ).withColumn("segment", zero)
    chats = render_segments(
        _with_null_boundary(_group_turns_by_segment(short_turns, "text"))
    )
    chats = chats.withColumns({"n_segments": zero + 1, "text_offset": zero})
    if not n_long:
        return chats

    long_turns = turns.join(turn_counts, _is_long_conversation(), "left_semi")
    segments = render_segments(
        _split_long_conversations(repairer, long_turns, segment_turns, max_turns)
    )
    n_segments = F.ceil(col("count") / segment_turns).alias("n_segments")
    segments = segments.join(turn_counts, _is_long_conversation()).select(
        *segments.columns, n_segments
    )
    return chats.unionByName(
        _stitch_segments(checkpoint_df(segments), len(template.closing))
    )


def _stitch_segments(segments: DataFrame, closing_length: int) -> DataFrame:
    """Strip the closing marker of messages continued by the next segment; add ``text_offset``."""
    continued = segments.where("continues").select(
        col("conv_id").alias("long_id"), (col("segment") - 1).alias("reopened")
    )
    flagged = segments.join(
        continued, _is_long_conversation() & (col("segment") == col("reopened")), "left"
    )
    trim_length = when(isnull("reopened"), 0).otherwise(closing_length)
    size = col("size")
    spans = transform(
        "loss_spans", lambda span: span.withField("end", least(span.end, size))
    )
    trimmed = flagged.withColumn("size", length("text") - trim_length)
    trimmed = checkpoint_df(
        trimmed.withColumns({"text": left("text", size), "loss_spans": spans})
    )
    with_offsets = PrefixSums(
        trimmed, order=["segment"], values=["size"], within="conv_id"
    ).add_to(trimmed)
    return with_offsets.select(
        *segments.columns, col("size_before").alias("text_offset")
    )


def _is_long_conversation() -> Column:
    return col("conv_id").eqNullSafe(col("long_id"))


def _group_turns_by_segment(turns: DataFrame, *fields: str) -> DataFrame:
    """Return one row per segment, with its ``turns`` collected into a sorted array."""
    sorted_turns = sort_array(collect_list(struct("place", *fields)))
    return turns.groupBy("conv_id", "segment").agg(sorted_turns.alias("turns"))


def _with_null_boundary(segments: DataFrame) -> DataFrame:
    return segments.withColumn("joint", lit(None).cast(f"struct<{BOUNDARY_SCHEMA}>"))


def _split_long_conversations(
    repairer: RoleRepairer, turns: DataFrame, segment_turns: int, max_turns: int
) -> DataFrame:
    """Split long conversations into segments by turn rank and add boundary states as ``joint``."""
    turns = turns.withColumn("one", lit(1))
    turn_metadata = checkpoint_df(turns.drop("text"))
    ranks = PrefixSums(turn_metadata, order=["place"], values=["one"], within="conv_id")
    segment = call_function("div", col("one_before"), lit(segment_turns))

    roles = _group_turns_by_segment(
        ranks.add_to(turn_metadata).withColumn("segment", segment)
    )
    texts = _group_turns_by_segment(
        ranks.add_to(turns).withColumn("segment", segment), "text"
    )
    transitions = _map_segments(
        roles, partial(_segment_transitions, repairer), TRANSITIONS_SCHEMA
    )
    return _with_boundary_states(
        repairer, texts, transitions, ceil(max_turns / segment_turns)
    )


def _with_boundary_states(
    repairer: RoleRepairer,
    segments: DataFrame,
    transitions: DataFrame,
    max_segments: int,
) -> DataFrame:
    """Add a ``joint`` column with each segment's entry and exit states.

    Each block of segments is treated as a single segment one level up and resolved recursively.
    """
    block = call_function("div", col("result.segment"), lit(SEGMENTS_PER_BLOCK))
    blocks = transitions.groupBy("conv_id", block.alias("segment"))
    blocks = blocks.agg(sort_array(collect_list("result")).alias("parts"))
    if max_segments <= SEGMENTS_PER_BLOCK:
        blocks = _with_null_boundary(blocks)
    else:
        blocks = checkpoint_df(blocks)
        block_transitions = _map_segments(
            blocks, partial(_block_transitions, repairer), TRANSITIONS_SCHEMA
        )
        blocks = _with_boundary_states(
            repairer, blocks, block_transitions, ceil(max_segments / SEGMENTS_PER_BLOCK)
        )

    boundaries = _map_segments(
        blocks,
        partial(_resolve_boundary_states, repairer),
        f"joints array<struct<{BOUNDARY_SCHEMA}>>",
    )
    boundaries = boundaries.select("conv_id", explode("result.joints"))
    boundaries = checkpoint_df(boundaries.toDF("long_id", "joint"))
    boundaries = broadcast_if_small(
        boundaries, boundaries.count() * BOUNDARY_ENTRY_BYTES
    )
    join_condition = _is_long_conversation() & (col("segment") == col("joint.segment"))
    return segments.join(boundaries, join_condition).drop("long_id")


def _map_segments(
    segments: DataFrame, func: Callable[[dict], dict], result_schema: str
) -> DataFrame:
    """Apply ``func`` to each segment, returning ``conv_id`` and a ``result`` struct."""
    key_schema = StructType().add("conv_id", segments.schema["conv_id"].dataType)
    schema = key_schema.add("result", StructType.fromDDL(result_schema))
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_row_chunks(batch):
                results = [
                    {"conv_id": row["conv_id"], "result": func(row)} for row in rows
                ]
                yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return segments.mapInArrow(map_batches, schema)


def _segment_transitions(repairer: RoleRepairer, segment: dict) -> dict:
    roles = [repairer.known_role(turn["place"]["role"]) for turn in segment["turns"]]
    return _min_transition_costs(repairer, segment, partial(repairer.paths, roles))


def _block_transitions(repairer: RoleRepairer, block: dict) -> dict:
    return _min_transition_costs(repairer, block, partial(_block_paths, block["parts"]))


def _min_transition_costs(
    repairer: RoleRepairer, segment: dict, paths_from: Callable[[str], dict]
) -> dict:
    transitions = [
        (entry, exit_, cost)
        for entry in repairer.states
        for exit_, (cost, _) in paths_from(entry).items()
    ]
    return {"segment": segment["segment"], "crossings": transitions}


def _block_paths(
    parts: list[dict], start_state: str
) -> dict[str, tuple[int, tuple | None]]:
    """Find minimum-cost paths over a block's segments, using the same recurrence as for turns."""
    best_paths = {start_state: (0, None)}
    for part in parts:
        next_paths = {}
        for entry, exit_, cost in (
            transition.values() for transition in part["crossings"]
        ):
            prev_cost, backpointer = best_paths.get(entry, UNREACHABLE)
            if prev_cost + cost < next_paths.get(exit_, UNREACHABLE)[0]:
                next_paths[exit_] = (prev_cost + cost, (entry, exit_, backpointer))
        best_paths = next_paths
    return best_paths


def _resolve_boundary_states(repairer: RoleRepairer, block: dict) -> dict:
    """Return segment boundary states along the minimum-cost path between the block's boundaries."""
    block_boundary = block["joint"] or DEFAULT_BOUNDARY
    best_paths = _block_paths(block["parts"], block_boundary["entry"])
    boundaries = []
    backpointer = best_paths[
        block_boundary["exit"] or repairer.cheapest_end(best_paths)
    ][1]
    for part in reversed(block["parts"]):
        entry, exit_, backpointer = backpointer
        boundaries.append(
            (
                part["segment"],
                entry,
                exit_,
                block_boundary["is_last"] and not boundaries,
            )
        )
    return {"joints": boundaries}


def _render_segment(
    repairer: RoleRepairer, template: ChatTemplate, segment: dict
) -> dict:
    boundary = segment["joint"] or DEFAULT_BOUNDARY
    input_roles = [
        repairer.known_role(turn["place"]["role"]) for turn in segment["turns"]
    ]
    steps = repairer.steps(input_roles, boundary["entry"], boundary["exit"])
    trailing_roles = repairer.endings[steps[-1].role] if boundary["is_last"] else ()

    # Messages are (role, texts) pairs. The first may have started in an earlier segment.
    is_continuation = steps[0].merges
    messages = [(steps[0].role, [""])] if is_continuation else []
    for step, turn in zip(steps, segment["turns"]):
        messages += (
            [] if step.merges else [(role, []) for role in (*step.inserted, step.role)]
        )
        messages[-1][1].append(template.defuse(turn["text"] or ""))
    messages += [(role, []) for role in trailing_roles]

    parts, spans, offset = [], [], 0
    for role, texts in messages:
        is_open = is_continuation and not parts
        opening = "" if is_open else template.opening.format(role=role)
        parts.append(opening + template.joiner.join(texts) + template.closing)
        if role == template.learned_role and (is_open or any(texts)):
            spans.append((offset + len(opening), offset + len(parts[-1])))
        offset += len(parts[-1])

    return {
        "segment": segment["segment"],
        "continues": is_continuation,
        "text": "".join(parts),
        "roles": [role for role, _ in messages[is_continuation:]],
        "loss_spans": spans,
        "n_turns": len(steps),
        "n_merged": sum(step.merges for step in steps),
        "n_relabelled": sum(
            step.role != role for step, role in zip(steps, input_roles)
        ),
        "n_inserted": sum(len(step.inserted) for step in steps) + len(trailing_roles),
        "cost": sum(step.cost for step in steps)
        + len(trailing_roles) * repairer.grammar.insert_cost,
    }
