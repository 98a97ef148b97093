"""Load specifications, target table names and load results."""

import json
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from tableferry.errors import InvalidSpec, LoadFailed
from tableferry.plans.ranges import KeyRange

DEFAULT_FETCH_SIZE = 10_000
DEFAULT_MODE = "overwrite"
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

# Both patterns must match a whole field.
NAME_PATTERN = "[A-Za-z0-9_]+"
COUNT_PATTERN = "(?=0*[1-9])[0-9]{1,9}"

SUCCESS = "success"
FAILED = "failed"


def validate_name(name: str) -> str:
    """Validate that a target name is safe as both a catalog identifier and a folder name."""
    if not re.fullmatch(NAME_PATTERN, name):
        raise InvalidSpec(
            f"{name!r} is not a name of ASCII letters, digits and underscores"
        )
    return name


@dataclass(frozen=True)
class Target:
    """A table's logical name, which the warehouse maps to a catalog identifier."""

    schema: str
    table: str
    catalog: str = ""

    def __post_init__(self):
        for part in (self.schema, self.table, *filter(None, [self.catalog])):
            validate_name(part)

    @classmethod
    def parse(cls, name: str) -> "Target":
        """Parse ``schema.table`` or ``catalog.schema.table``."""
        parts = name.split(".")
        if len(parts) not in (2, 3):
            raise InvalidSpec(f"{name!r} is not schema.table or catalog.schema.table")
        return cls(parts[-2], parts[-1], *parts[:-2])

    def __str__(self) -> str:
        return ".".join(filter(None, [self.catalog, self.schema, self.table]))


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for loading one table.

    The read is partitioned only if both ``partition_column`` and ``num_partitions`` are set. Cut
    points are evenly spaced between the column's minimum and maximum, or between ``bounds`` if
    given. Bounds only determine the cut points: rows outside them are still loaded.

    ``sampled_key`` replaces ``partition_column`` for string keys, such as GUIDs, or composite keys.
    Its cut points are quantiles, which cost the source a count and two scans of those columns.

    ``columns``, ``matching`` and ``where`` project and filter the data; see ``sources.selection``.
    ``window`` is a range filter that is always pushed down to the source, before bounds are
    computed.
    """

    source_schema: str
    source_table: str
    target: Target
    partition_column: str | None = None
    num_partitions: int | None = None
    fetchsize: int = DEFAULT_FETCH_SIZE
    mode: str = DEFAULT_MODE
    bounds: tuple | None = None
    columns: tuple[str, ...] | None = None
    matching: Mapping[str, object] = field(default_factory=dict, hash=False)
    where: str | None = None
    window: KeyRange | None = None
    sampled_key: tuple[str, ...] = ()

    def __post_init__(self):
        if self.mode not in SAVE_MODES:
            raise InvalidSpec(f"mode {self.mode!r} is none of {', '.join(SAVE_MODES)}")
        if self.fetchsize < 1:
            raise InvalidSpec("fetchsize must be positive")
        if self.is_split and self.num_partitions < 1:
            raise InvalidSpec("num_partitions must be positive")
        if self.sampled_key and (self.partition_column or self.bounds):
            raise InvalidSpec("sampled_key excludes partition_column and bounds")

    @property
    def is_split(self) -> bool:
        return (
            bool(self.partition_column or self.sampled_key)
            and self.num_partitions is not None
        )

    @property
    def n_reads(self) -> int:
        """The maximum number of concurrent reads for this load."""
        return self.num_partitions if self.is_split else 1

    @classmethod
    def from_parameters(
        cls,
        source_schema: str,
        source_table: str,
        target_catalog: str,
        target_schema: str,
        target_table: str,
        partition_column: str = "",
        num_partitions: str = "",
        fetchsize: str = "",
        mode: str = "",
    ) -> "LoadSpec":
        """Build a spec from a scheduler's string parameters, treating blank values as unset."""
        split_column = _normalize_text(partition_column)
        split_count = _normalize_text(num_partitions)
        is_split = bool(split_column and split_count)
        return cls(
            _normalize_text(source_schema),
            _normalize_text(source_table),
            Target(
                _normalize_text(target_schema),
                _normalize_text(target_table),
                _normalize_text(target_catalog),
            ),
            partition_column=split_column if is_split else None,
            num_partitions=(
                _parse_count("num_partitions", split_count) if is_split else None
            ),
            fetchsize=_parse_count(
                "fetchsize", _normalize_text(fetchsize) or str(DEFAULT_FETCH_SIZE)
            ),
            mode=_normalize_text(mode).lower() or DEFAULT_MODE,
        )


@dataclass(frozen=True)
class LoadResult:
    """The outcome of one load.

    ``row_count`` is the target's total row count after the load, so it includes existing rows
    after an append. It is 0 for a failed load, even if the target still contains data.
    """

    table: str
    row_count: int
    status: str
    error: str | None = None

    @property
    def failed(self) -> bool:
        return self.status == FAILED

    def raise_if_failed(self) -> "LoadResult":
        if self.failed:
            raise LoadFailed(f"{self.table}: {self.error}")
        return self

    def to_json(self) -> str:
        """Serialize the result as a JSON object, including ``error`` only on failure."""
        return json.dumps(
            {key: value for key, value in asdict(self).items() if value is not None}
        )


def _normalize_text(value: object) -> str:
    return "" if value is None else str(value).strip()


def _parse_count(parameter: str, text: str) -> int:
    if not re.fullmatch(COUNT_PATTERN, text):
        raise InvalidSpec(f"{parameter} {text!r} is not a positive whole number")
    return int(text)
