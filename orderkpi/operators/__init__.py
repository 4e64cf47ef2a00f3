"""Reusable DataFrame -> DataFrame steps."""

from orderkpi.operators.dedupe import keep_first, keep_latest
from orderkpi.operators.cleaning import (
    CLEAN_ORDER_COLUMNS,
    INPUT_ORDER,
    clean_inventory,
    clean_orders,
    clean_orders_with_lineage,
    complete_orders,
    inventory_current,
    typed_orders,
)

__all__ = [
    "CLEAN_ORDER_COLUMNS",
    "INPUT_ORDER",
    "clean_inventory",
    "clean_orders",
    "clean_orders_with_lineage",
    "complete_orders",
    "inventory_current",
    "keep_first",
    "keep_latest",
    "typed_orders",
]
