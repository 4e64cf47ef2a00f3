"""The landed tables of a data folder, raw and cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderkpi.operators.cleaning import clean_inventory, clean_orders, clean_orders_with_lineage, inventory_current
from orderkpi.sources.tables import read_table


def orders_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders_raw")


def inventory_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory_raw")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def cleaned_orders(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Cleaned orders; ``columns`` narrows them to what a report reads."""
    return clean_orders(orders_raw(spark, data_dir), columns)


def cleaned_orders_with_lineage(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return clean_orders_with_lineage(orders_raw(spark, data_dir), columns=columns)


def cleaned_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_inventory(inventory_raw(spark, data_dir))


def current_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_current(inventory_raw(spark, data_dir))


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the cleaned tables of ``data_dir`` as temporary views
    orders_clean, inventory_clean and inventory_current, so that reports can
    be written in SQL (``spark.sql``) as well as with DataFrames."""
    views = {
        "orders_clean": cleaned_orders(spark, data_dir),
        "inventory_clean": cleaned_inventory(spark, data_dir),
        "inventory_current": current_inventory(spark, data_dir),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def sql_query(spark: SparkSession, text: str) -> DataFrame:
    """Run a SQL statement over registered tables and views."""
    return spark.sql(text)
