"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tableferry.functions.names import column
from tableferry.llm.frames import WORD_PATTERN, let, pack_rows, unpack_rows, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦·]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
REPEAT_WINDOW = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les ne pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count, or on the ratio ``count / per`` when ``per`` is set."""

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def __post_init__(self):
        if self.count not in COUNTS or self.per not in (None, *COUNTS):
            raise ValueError(f"rule {self.name} may use only {', '.join(COUNTS)}")

    def is_broken(self, counts: Column) -> Column:
        value = counts[self.count]
        if self.per:
            value = coalesce(try_divide(value, counts[self.per]), lit(0.0))
        too_low = lit(False) if self.low is None else value < self.low
        return too_low if self.high is None else too_low | (value > self.high)


DEFAULT_RULES = (
    Rule("length", "n_words", low=50),
    Rule("word_length", "word_chars", per="n_words", low=3, high=10),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("capitals", "n_capitals", per="word_chars", high=0.4),
    Rule("stop_words", "n_stop_words", per="n_words", low=0.02),
    Rule("repeated_words", "n_repeat_words", per="n_words", high=0.5),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.4),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def quality_report(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add all ``COUNTS`` columns, the ``failed_rules`` names and a ``kept`` flag to each document.

    Each row is evaluated independently on its full text, without a shuffle. Null is treated as
    empty text, for which every count and ratio is 0. Duplicate rows get the same result, empty
    input produces empty output, and existing columns with the output names are overwritten.
    """
    evaluated = pack_rows(
        docs, verdict=_evaluate_rules(column(text_column), rules, stop_words)
    )
    result = col("verdict")
    return unpack_rows(
        evaluated,
        **{name: result["counts"][name] for name in COUNTS},
        failed_rules=result["failed"],
        kept=size(result["failed"]) == 0,
    )


def filter_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that ``quality_report`` marks as ``kept``, with columns unchanged."""
    return docs.where(
        size(_evaluate_rules(column(text_column), rules, stop_words)["failed"]) == 0
    )


def _evaluate_rules(
    text: Column, rules: Sequence[Rule], stop_words: Collection[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        names = array(*(when(rule.is_broken(counts), rule.name) for rule in rules))
        failed = array_compact(names.cast("array<string>"))
        return struct(counts.alias("counts"), failed.alias("failed"))

    return let(_compute_counts(coalesce(text, lit("")), stop_words), apply_rules)


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    """Return a struct of all counts. Line counts exclude lines that contain no words."""
    case_variants = sorted(
        {form for w in stop_words for form in (w, w.capitalize(), w.upper())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(case_variants))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    text_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(text_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, including each n-gram's first occurrence.

    Sorting makes identical n-grams adjacent. A cheap first pass narrows the candidates by sorting
    packed keys, with the n-gram hash in the high bits and its position in the low bits. A second
    pass compares the actual words to rule out hash collisions.
    """
    offsets = range(REPEAT_WINDOW)

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + i] for i in offsets]

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        return let(
            sort_array(items),
            lambda sorted_items: F.filter(
                sorted_items,
                lambda item, index: (key(item) == key(get(sorted_items, index - 1)))
                | (key(item) == key(get(sorted_items, index + 1))),
            ),
        )

    def decode_candidate(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    packed_keys = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW),
        lambda start: shiftleft(F.hash(*ngram_at(start)).cast("long"), 32) + start,
    )
    candidates = find_duplicates(
        packed_keys, lambda packed_key: shiftright(packed_key, 32)
    )
    repeats = find_duplicates(
        transform(candidates, decode_candidate), lambda item: item["words"]
    )
    covered = transform(
        repeats, lambda item: array(*(item["start"] + i for i in offsets))
    )
    n_covered = size(array_distinct(flatten(covered)))
    return when(size(words) > REPEAT_WINDOW, n_covered).otherwise(0)
