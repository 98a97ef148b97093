"""SQL dialects for the syntax that differs between source databases."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from decimal import Decimal

from tableferry.plans.ranges import KeyRange


@dataclass(frozen=True)
class Dialect:
    """Standard SQL, with JDBC escape sequences where there is no portable syntax.

    ``text`` is the string literal template. It can use ``hex`` (hex-encoded UTF-8), ``plain``
    (quotes doubled) or ``escaped`` (quotes and backslashes doubled). ``escaped`` is safe in any
    database, but changes the value in those that treat backslashes literally.
    """

    quotes: str = '""'
    text: str = "'{escaped}'"
    count: str = "COUNT"
    random: str = "RANDOM()"
    first_rows: str = "SELECT * FROM {relation} FETCH FIRST {count} ROWS ONLY"
    ranked_rows: str = (
        "SELECT ROW_NUMBER() OVER (ORDER BY {order}) AS {rank}, {keys} FROM {rows}"
    )
    list_tables: str = "SELECT TABLE_SCHEMA, TABLE_NAME FROM INFORMATION_SCHEMA.TABLES"

    @property
    def count_rows(self) -> str:
        return f"{self.count}(*)"

    def count_within(self, key_range: KeyRange) -> str:
        return f"{self.count}(CASE WHEN {self._in_range(key_range)} THEN 1 END)"

    def quote(self, *parts: str) -> str:
        opening, closing = self.quotes
        return ".".join(
            opening + part.replace(closing, closing * 2) + closing for part in parts
        )

    def aliased(self, expressions: Mapping[str, str]) -> list[str]:
        return [f"{sql} AS {self.quote(alias)}" for alias, sql in expressions.items()]

    def function(self, name: str, argument: str) -> str:
        return f"{{fn {name}({argument})}}"

    def literal(self, value: object) -> str:
        """Format a number, date, timestamp or string as a literal, safe from SQL injection."""
        if isinstance(value, str):
            plain = value.replace("'", "''")
            encodings = {
                "escaped": plain.replace("\\", "\\\\"),
                "hex": value.encode().hex(),
            }
            return self.text.format(plain=plain, **encodings)
        if isinstance(value, datetime):
            return self._timestamp(value)
        if isinstance(value, date):
            return self._date(value)
        if isinstance(value, Decimal):
            return f"{value:f}"
        if isinstance(value, float):
            return f"{value:.16E}"
        if isinstance(value, int):
            return str(value)
        raise TypeError(f"a key range cannot end at a {type(value).__name__}")

    def keeps_text(self, value: str) -> bool:
        """Return whether the database is guaranteed to parse a string's ``literal`` losslessly."""
        has_control_char = any(char < " " for char in value)
        return not has_control_char and ("\\" not in value or self.text != Dialect.text)

    def key_order(self, columns: Sequence[str]) -> str:
        """Build an ORDER BY list that sorts nulls first, consistent with key ranges."""
        keys = map(self.quote, columns)
        return ", ".join(
            f"CASE WHEN {key} IS NULL THEN 0 ELSE 1 END, {key}" for key in keys
        )

    def condition(self, ranges: Sequence[KeyRange]) -> str:
        """Build a WHERE predicate that matches rows in any of the ranges."""
        return (
            " OR ".join(f"({self._in_range(key_range)})" for key_range in ranges)
            or "1 = 0"
        )

    def _in_range(self, key_range: KeyRange) -> str:
        if key_range.part:
            outer_predicate = self._in_range(replace(key_range, part=None))
            return f"({outer_predicate}) AND ({self._in_range(key_range.part)})"
        start, end = key_range.edges()
        if not start:
            return self._below(end) if end else "1 = 1"
        if not end:
            return self._reached(start)
        if len(end) > 1 or start[0][1] is None:
            return f"({self._reached(start)}) AND ({self._below(end)})"
        [(name, value)] = end
        return f"{self._reached(start)} AND {self.quote(name)} < {self.literal(value)}"

    def _below(self, bound: Sequence[tuple[str, object]]) -> str:
        """Build a predicate for keys strictly less than ``bound``.

        Columns are compared individually because few databases support row value comparisons,
        and none handle nulls in them.
        """
        (name, value), *rest = bound
        key = self.quote(name)
        if value is None:
            return f"{key} IS NULL AND ({self._below(rest)})" if rest else "1 = 0"
        tiebreaker = (
            f" OR {key} = {self.literal(value)} AND ({self._below(rest)})"
            if rest
            else ""
        )
        return f"{key} < {self.literal(value)} OR {key} IS NULL{tiebreaker}"

    def _reached(self, bound: Sequence[tuple[str, object]]) -> str:
        """Build a predicate for keys at or above ``bound``, the exact complement of ``_below``."""
        (name, value), *rest = bound
        key = self.quote(name)
        if value is None:
            return f"{key} IS NOT NULL OR ({self._reached(rest)})" if rest else "1 = 1"
        tiebreaker = (
            f" AND ({key} > {self.literal(value)} OR ({self._reached(rest)}))"
            if rest
            else ""
        )
        return f"{key} >= {self.literal(value)}{tiebreaker}"

    def _date(self, value: date) -> str:
        return f"{{d '{value.isoformat()}'}}"

    def _timestamp(self, value: datetime) -> str:
        if value.tzinfo:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        # Millisecond-precision columns reject extra fractional digits, even trailing zeros.
        precision = "microseconds" if value.microsecond % 1000 else "milliseconds"
        return f"{{ts '{value.isoformat(' ', precision)}'}}"


@dataclass(frozen=True)
class SparkDialect(Dialect):
    """The Spark SQL dialect, for tables that Spark reads directly."""

    quotes: str = "``"
    # Hex-encode strings because Spark substitutes ${...} variables even inside quoted literals.
    text: str = "CAST(X'{hex}' AS STRING)"

    def function(self, name: str, argument: str) -> str:
        return f"{name}({argument})"

    def _date(self, value: date) -> str:
        return f"DATE '{value.isoformat()}'"

    def _timestamp(self, value: datetime) -> str:
        return f"TIMESTAMP_{'LTZ' if value.tzinfo else 'NTZ'} '{value.isoformat(' ')}'"


SPARK = SparkDialect()

_MYSQL = Dialect(
    quotes="``",
    text="_utf8mb4 X'{hex}'",
    random="RAND()",
    first_rows="SELECT * FROM {relation} LIMIT {count}",
)
_DIALECTS_BY_URL_SCHEME = {
    "derby": Dialect(
        text="'{plain}'",
        ranked_rows=(
            "SELECT ROW_NUMBER() OVER () AS {rank}, {keys} "
            "FROM (SELECT {keys} FROM {rows} ORDER BY {order}) o"
        ),
        list_tables=(
            # The cast lets a name from the system tables be compared under any collation.
            "SELECT CAST(s.SCHEMANAME AS VARCHAR(128)) AS SCHEMANAME, t.TABLENAME "
            "FROM SYS.SYSTABLES t JOIN SYS.SYSSCHEMAS s ON s.SCHEMAID = t.SCHEMAID"
        ),
    ),
    "mariadb": _MYSQL,
    "mysql": _MYSQL,
    "postgresql": Dialect(text="E'{escaped}'"),
    "sqlserver": Dialect(
        quotes="[]",
        text="N'{plain}'",
        count="COUNT_BIG",
        # An unseeded RAND() is evaluated only once per statement.
        random="RAND(CHECKSUM(NEWID()))",
        first_rows="SELECT TOP {count} * FROM {relation}",
    ),
}


def dialect_for(url: str) -> Dialect:
    """Return the dialect for a JDBC URL, falling back to standard SQL for unknown databases."""
    scheme = url.lower().removeprefix("jdbc:").partition(":")[0]
    return _DIALECTS_BY_URL_SCHEME.get(scheme, Dialect())
