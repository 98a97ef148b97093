"""Load tables from a relational database into Spark catalog tables and keep them in sync."""

from tableferry.operators.limits import Limits, load_within_limits
from tableferry.operators.load import (
    load_query,
    load_report,
    load_table,
    load_tables,
    run_manifest,
)
from tableferry.operators.setup import set_up
from tableferry.plans.ranges import KeyRange
from tableferry.plans.specs import LoadResult, LoadSpec, Target
from tableferry.sinks import ByMonth, ParquetWarehouse, TableFormatWarehouse, Verifier
from tableferry.sources import FileSource

__all__ = [
    "ByMonth",
    "FileSource",
    "KeyRange",
    "Limits",
    "LoadResult",
    "LoadSpec",
    "ParquetWarehouse",
    "TableFormatWarehouse",
    "Target",
    "Verifier",
    "load_query",
    "load_report",
    "load_table",
    "load_tables",
    "load_within_limits",
    "run_manifest",
    "set_up",
]
