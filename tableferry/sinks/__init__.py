"""Sinks that write catalog tables as plain Parquet or in a transactional table format."""

from tableferry.sinks.months import ByMonth
from tableferry.sinks.parquet import ParquetWarehouse
from tableferry.sinks.verification import Verification, Verifier
from tableferry.sinks.version import Version
from tableferry.sinks.warehouse import TableFormatWarehouse, Warehouse

__all__ = [
    "ByMonth",
    "ParquetWarehouse",
    "TableFormatWarehouse",
    "Verification",
    "Verifier",
    "Version",
    "Warehouse",
]
