"""The star schema and the erasure of buyers, on given tables and made-up rows."""

from __future__ import annotations

import os
import subprocess

import pytest
from pyspark.sql import functions as F

from orderkpi.operators.cleaning import clean_inventory, clean_orders
from orderkpi.plans import star
from orderkpi.plans.inputs import inventory_raw, orders_raw, products
from orderkpi.sources.schemas import ORDERS_RAW_SCHEMA
from tests.conftest import assert_same_rows, duck


def test_star_reads_back_every_order(spark, odd_dir, tmp_path):
    tables = clean_orders(orders_raw(spark, odd_dir)), clean_inventory(inventory_raw(spark, odd_dir)), products(spark, odd_dir)
    for _ in range(2):   # a second run replaces the first
        built = star.publish_star(*tables, str(tmp_path))
    assert_same_rows(star.read_orders(built), duck(odd_dir).execute(star.STAR_ORDERS_SQL).df())
    assert built["fact_stock"].count() == inventory_raw(spark, odd_dir).count()
    for name in ("product", "supplier", "warehouse", "date"):
        dim = built[f"dim_{name}"]
        value = {"product": "product_id", "date": "day"}.get(name, name)
        assert dim.where(F.col(f"{name}_key").isNull()).isEmpty() and dim.where(F.col(value).isNull()).count() == 1
        assert dim.count() == dim.select(f"{name}_key").distinct().count() == dim.select(value).distinct().count()
    days = built["dim_date"].agg(F.min("day"), F.max("day"), F.count("day")).first()
    assert (days[1] - days[0]).days + 1 == days[2]


def test_a_key_without_its_row_fails_the_star(spark, sf_small, tmp_path):
    built = star.publish_star(clean_orders(orders_raw(spark, sf_small)), clean_inventory(inventory_raw(spark, sf_small)),
                              products(spark, sf_small), str(tmp_path))
    with pytest.raises(star.BrokenStarError, match="supplier"):
        star.check_star(built | {"dim_supplier": built["dim_supplier"].where("supplier IS NOT NULL")})
    with pytest.raises(star.BrokenStarError, match="warehouse"):
        star.check_star(built | {"dim_warehouse": built["dim_warehouse"].unionByName(built["dim_warehouse"])})


def made_up(spark):
    """Made-up rows of three buyers, one of them in several spellings."""
    rows = [("A", " Ann@x.org", "2023-01-02"), ("B", "ANN@X.ORG ", "2023-02-02"), ("C", "bob@x.org", "2023-01-05"), ("D", None, None),
            ("E", "n/a", "2023-01-05"), ("A", "ann@x.org", "2023-03-02"), ("F", "Cy@x.org", "2024-01-05")]
    given = [{"order_id": i, "contact_email": email, "order_date": day, "quantity": "2", "unit_price": "1", "source_file": "f", "line_no": n}
             for n, (i, email, day) in enumerate(rows)]
    table = spark.createDataFrame([tuple(row.get(c) for c in ORDERS_RAW_SCHEMA.names) for row in given], ORDERS_RAW_SCHEMA)
    return table.withColumn("loaded_at", F.coalesce("order_date", F.lit("2023-09-09")).cast("timestamp_ntz"))
