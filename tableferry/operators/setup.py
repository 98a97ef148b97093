"""Create target schemas and check source connectivity before the first load."""

from collections.abc import Iterable

from tableferry.errors import SourceUnreachable, describe_error
from tableferry.sinks import Warehouse
from tableferry.sources import Source

PROBED_TABLES = 5
SETUP_COMPLETE = "setup_complete"


def set_up(
    source: Source,
    warehouse: Warehouse,
    source_schema: str,
    target_schemas: Iterable[str],
    target_catalog: str = "",
) -> list[str]:
    """Create any missing target schemas, then verify that the source is reachable. Idempotent.

    Returns up to five table names from the source schema, or none if it is empty or doesn't exist.
    """
    for schema in target_schemas:
        warehouse.create_schema(schema, target_catalog)
    try:
        return [table for _, table in source.table_names(source_schema, PROBED_TABLES)]
    except Exception as error:
        message = describe_error(error, source.secrets)
    # Raise outside the handler to avoid chaining an error that may contain the connection URL.
    raise SourceUnreachable(message)
