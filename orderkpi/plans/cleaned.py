"""The cleaned tables themselves, as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderkpi.plans.inputs import cleaned_inventory, cleaned_orders, current_inventory


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, deduplicated order table."""
    return cleaned_orders(spark, data_dir)


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock snapshot row, typed, with reorder flag and stock value."""
    return cleaned_inventory(spark, data_dir)


def inventory_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current stock row per product, newest snapshot winning."""
    return current_inventory(spark, data_dir)
