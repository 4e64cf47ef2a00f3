"""Declared schemas of the three inputs, and a check of a table against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The thirteen columns of an order as the shop system writes it.
ORDER_COLUMNS = (
    "order_id", "product_id", "category", "supplier", "warehouse", "quantity", "unit_price",
    "discount", "order_date", "promised_delivery_days", "actual_delivery_days", "status",
    "contact_email",
)

ORDERS_RAW_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("discount", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("promised_delivery_days", T.LongType()),
    T.StructField("actual_delivery_days", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("contact_email", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

INVENTORY_RAW_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("stock_on_hand", T.LongType()),
    T.StructField("reorder_level", T.LongType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("last_restocked", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("launched_on", T.DateType()),
])

TABLE_SCHEMAS = {
    "orders_raw": ORDERS_RAW_SCHEMA,
    "inventory_raw": INVENTORY_RAW_SCHEMA,
    "products": PRODUCTS_SCHEMA,
}

VALIDATION_SCHEMA = "table_name string, column_name string, present boolean, type_ok boolean"


def validate_schema(spark: SparkSession, tables: dict[str, DataFrame | None],
                    expected: dict[str, T.StructType] | None = None) -> DataFrame:
    """One row per (table, expected column): is the column present (exact,
    case-sensitive name) and of the expected type. A table given as None is
    missing, so all its columns are absent. Extra columns give no row.

    Only schemas are compared; no data is read.
    """
    expected = expected or TABLE_SCHEMAS
    rows = []
    for name, schema in expected.items():
        df = tables.get(name)
        actual = {} if df is None else {f.name: f.dataType for f in df.schema.fields}
        for field in schema.fields:
            present = field.name in actual
            rows.append((name, field.name, present, present and actual[field.name] == field.dataType))
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)
