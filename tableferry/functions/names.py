"""Quote identifiers and escape string literals for safe use in Spark SQL."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(*parts: str) -> str:
    """Return a backtick-quoted Spark identifier from one or more parts, escaping as needed."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(quoted(name))


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def resolve_name(requested_name: str, names: Iterable[str]) -> str | None:
    """Return the exact match in ``names``, else the unique case-insensitive match, else None."""
    candidates = {name for name in names if name.lower() == requested_name.lower()}
    if requested_name in candidates:
        return requested_name
    return candidates.pop() if len(candidates) == 1 else None
