"""Inputs and outputs: declared schemas, table readers, CSV and table writers."""

from orderkpi.sources.schemas import (
    INVENTORY_RAW_SCHEMA,
    ORDER_COLUMNS,
    ORDERS_RAW_SCHEMA,
    PRODUCTS_SCHEMA,
    TABLE_SCHEMAS,
    validate_schema,
)
from orderkpi.sources.tables import read_table

__all__ = [
    "INVENTORY_RAW_SCHEMA",
    "ORDER_COLUMNS",
    "ORDERS_RAW_SCHEMA",
    "PRODUCTS_SCHEMA",
    "TABLE_SCHEMAS",
    "read_table",
    "validate_schema",
]
