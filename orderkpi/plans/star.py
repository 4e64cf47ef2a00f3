"""Orders and stock as a star schema for dashboard tools.

Two fact tables share dimensions of products, suppliers, warehouses and days.
A dimension has one row per value and one that stands for null, so facts join
to it without losing rows. Its 64-bit keys only have to be unique; each task
numbers its own rows, and no order over all rows is needed. Days are numbered
by the calendar, which needs no lookup.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderkpi.operators.cleaning import clean_inventory, clean_orders, with_clean_tables_sql
from orderkpi.plans.inputs import inventory_raw, orders_raw, products
from orderkpi.sources.sinks import output_root, publish_table

#: The key of the day that stands for null; no calendar day has it.
NO_DAY = -(1 << 40)
#: The dimensions that each fact table refers to by key.
FACT_KEYS = {"fact_orders": ("product", "supplier", "warehouse", "date"), "fact_stock": ("product", "date")}


class BrokenStarError(ValueError):
    """A fact row finds no row or several rows in a dimension."""


def date_key(day: Column | str) -> Column:
    return F.coalesce(F.unix_date(day).cast("long"), F.lit(NO_DAY))


def _dimension(values: DataFrame, key: str) -> DataFrame:
    """The distinct rows of ``values`` whose first column isn't null, one row of
    nulls, and a key for each."""
    nulls = values.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in values.schema])
    known = values.where(F.col(values.columns[0]).isNotNull()).distinct()
    return known.unionByName(nulls).select(F.monotonically_increasing_id().alias(key), "*")


def _calendar(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest order or snapshot, and null."""
    days = orders.select(F.col("order_date").alias("day")).unionByName(stock.select(F.col("snapshot_date").alias("day")))
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every = F.when(F.col("first").isNotNull(), F.concat(F.sequence("first", "last"), F.array(F.lit(None).cast("date"))))
    return (span.select(F.explode(F.coalesce(every, F.array(F.lit(None).cast("date")))).alias("day"))
            .select(date_key("day").alias("date_key"), "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"),
                    F.month("day").alias("month")))


def _with_key(facts: DataFrame, dimension: DataFrame, key: str, column: str) -> DataFrame:
    """Put the key of the dimension's row in place of ``column``."""
    keys = dimension.select(key, F.col(column).alias("_value"))
    return facts.join(keys, facts[column].eqNullSafe(keys["_value"]), "left").drop("_value", column)


def publish_star(orders: DataFrame, stock: DataFrame, catalogue: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Publish the six tables of the star under ``out_dir``, replacing earlier
    ones, and return them by name. ``orders`` and ``stock`` are cleaned."""
    spark = orders.sparkSession
    staged = []
    for name, table in (("orders", orders), ("stock", stock)):   # cleaned once, read for every dimension
        table.write.mode("overwrite").parquet(os.path.join(out_dir, "staged", name))
        staged.append(spark.read.schema(table.schema).parquet(os.path.join(out_dir, "staged", name)))
    orders, stock = staged
    publish = lambda name, table: publish_table(table, name, os.path.join(out_dir, name))

    known = catalogue.select("product_id", "product_name", F.col("category").alias("product_category"))
    ids = orders.select("product_id").unionByName(stock.select("product_id")).unionByName(catalogue.select("product_id")).distinct()
    dims = {
        "dim_product": publish("dim_product", _dimension(ids.join(known, "product_id", "left"), "product_key")),
        "dim_supplier": publish("dim_supplier", _dimension(orders.select("supplier"), "supplier_key")),
        "dim_warehouse": publish("dim_warehouse", _dimension(orders.select("warehouse"), "warehouse_key")),
        "dim_date": publish("dim_date", _calendar(orders, stock)),
    }
    fact_orders = orders.withColumn("date_key", date_key("order_date")).drop("order_date")
    for name, column in (("product", "product_id"), ("supplier", "supplier"), ("warehouse", "warehouse")):
        fact_orders = _with_key(fact_orders, dims[f"dim_{name}"], f"{name}_key", column)
    fact_stock = stock.withColumn("date_key", date_key("snapshot_date")).drop("snapshot_date")
    star = dims | {"fact_orders": publish("fact_orders", fact_orders),
                   "fact_stock": publish("fact_stock", _with_key(fact_stock, dims["dim_product"], "product_key", "product_id"))}
    check_star(star)
    return star


def check_star(star: dict[str, DataFrame]) -> None:
    """Fail unless every key of every fact row finds exactly one dimension row."""
    for fact, names in FACT_KEYS.items():
        for name in names:
            key = f"{name}_key"
            used = star[fact].select(key).distinct()
            rows = star[f"dim_{name}"].groupBy(F.col(key).alias("found")).count()
            broken = used.join(rows, used[key] == rows["found"], "left").where("count IS NULL OR count > 1").limit(3).collect()
            if broken:
                raise BrokenStarError(f"{fact}.{key} without exactly one row in dim_{name}: {[row[key] for row in broken]}")


def read_orders(star: dict[str, DataFrame]) -> DataFrame:
    """The order facts joined to all their dimensions."""
    return (star["fact_orders"].join(star["dim_product"], "product_key").join(star["dim_supplier"], "supplier_key")
            .join(star["dim_warehouse"], "warehouse_key").join(star["dim_date"], "date_key")
            .select("order_id", F.col("day").alias("order_date"), "product_id", "product_name", "product_category", "supplier",
                    "warehouse", "quantity", "revenue", "is_late"))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star and return its orders, read back with their dimensions."""
    star = publish_star(clean_orders(orders_raw(spark, data_dir)), clean_inventory(inventory_raw(spark, data_dir)),
                        products(spark, data_dir), output_root(spark, "star_schema_build", data_dir))
    return read_orders(star)


#: What the published orders read back as, over views of the landed tables.
STAR_ORDERS_SQL = with_clean_tables_sql("""
SELECT o.order_id, o.order_date, o.product_id, p.product_name, p.category AS product_category, o.supplier, o.warehouse,
       o.quantity, o.revenue, o.is_late
FROM clean_orders o LEFT JOIN products p USING (product_id)
""")
