"""Verify that written data matches its input before it is published."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, count, lit

from tableferry.errors import WriteVerificationFailed
from tableferry.functions.rows import checksum, row_hash

COUNT_DIFFERS = "count_differs"
CONTENT_DIFFERS = "content_differs"


@dataclass(frozen=True)
class Verification:
    """Row counts and checksums for a write's input and its output files."""

    rows_read: int
    rows_stored: int
    read_checksum: str
    stored_checksum: str

    @property
    def fault(self) -> str | None:
        if self.rows_read != self.rows_stored:
            return COUNT_DIFFERS
        return CONTENT_DIFFERS if self.read_checksum != self.stored_checksum else None


@dataclass(frozen=True)
class Verifier:
    """A guard for ``ParquetWarehouse.guarded`` that raises ``WriteVerificationFailed`` on mismatch.

    Rows are counted and hashed during the write, so the source is read only once and concurrent
    source changes cause no false positives. A retried task contributes its metrics and files only
    once. The files are then read back, which shuffles one row per task.

    The checksum is the sum of 64-bit full-row hashes. It is independent of row order, but detects
    values moved between rows or columns, as well as missing or duplicated rows. ``report`` is
    called with the ``Verification`` of every write, whether it passes or fails.
    """

    report: Callable[[Verification], None] | None = None

    def __call__(
        self, rows: DataFrame, folder: str, write: Callable[[DataFrame], None]
    ) -> None:
        observation = Observation()
        write(rows.observe(observation, *_count_and_checksum(rows)))
        written_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
        expected = observation.get
        actual = written_df.agg(*_count_and_checksum(rows)).collect()[0]

        result = Verification(
            expected["n_rows"], actual.n_rows, expected["checksum"], actual.checksum
        )
        if self.report:
            self.report(result)
        if result.fault:
            raise WriteVerificationFailed(
                f"{result.fault}: read {result.rows_read} rows with checksum {result.read_checksum}, "
                f"but stored {result.rows_stored} with {result.stored_checksum}"
            )


def _count_and_checksum(df: DataFrame) -> tuple[Column, Column]:
    checksum_expr = coalesce(checksum(row_hash(df.columns)).cast("string"), lit("0"))
    return count("*").alias("n_rows"), checksum_expr.alias("checksum")
