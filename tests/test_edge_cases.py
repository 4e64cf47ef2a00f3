"""Hand-built rows for the cleaning rules. All values are made up for the test."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from orderkpi.functions.rounding import half_even, half_up
from orderkpi.functions.text import mask_email, normalize_status, parse_decimal
from orderkpi.operators.cleaning import clean_inventory, clean_orders, inventory_current
from orderkpi.sources.schemas import INVENTORY_RAW_SCHEMA, ORDERS_RAW_SCHEMA

T0 = datetime.datetime(2024, 1, 2, 1, 0)


def order(order_id="ORD-1", quantity="10", unit_price="2.50", discount="0", order_date="2024-01-01",
          promised=5, actual=5, status="Delivered", email="a@b.test", source="orders/2024-01-02/p.csv",
          line=2, loaded=T0, product="P1", category="Tools", supplier="S", warehouse="W"):
    return (order_id, product, category, supplier, warehouse, quantity, unit_price, discount, order_date,
            promised, actual, status, email, source, line, loaded)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDERS_RAW_SCHEMA)


def test_numbers_from_text(spark):
    cases = ["abc", "NaN", "1d", "", None, "12 units", "inf", "$19.99", "12,50", "5%", "none",
             "2.5", "0", "-3", " 7 ", "7.0", "1e2", "+4", ".5", "\t8 "]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r.v for r in df.select(parse_decimal("t").alias("v")).collect()]
    assert got == [None] * 11 + [2.5, 0.0, -3.0, 7.0, 7.0, 100.0, 4.0, 0.5, 8.0]


def test_status_normalisation(spark):
    cases = ["\t in TRANSIT ", "on-hold", "ON-HOLD", " delivered ", None, "NA", "Cancelled"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r.v for r in df.select(normalize_status("s").alias("v")).collect()]
    assert got == ["In Transit", "On-Hold", "On-Hold", "Delivered", None, None, "Cancelled"]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(0.125,), (2.5,), (6961.125,), (-0.001,)], "x double")
    rows = df.select(half_even("x", 2).alias("e"), half_up("x", 2).alias("u"), half_even("x", 0).alias("e0")).collect()
    assert [r.e for r in rows] == [0.12, 2.5, 6961.12, 0.0]
    assert [r.u for r in rows] == [0.13, 2.5, 6961.13, 0.0]
    assert [r.e0 for r in rows] == [0.0, 2.0, 6961.0, 0.0]


def test_masking(spark):
    cases = ["Buyer01@Mail.Example.TEST", "noatsign", "unknown@client.com", "@x.test"]
    df = spark.createDataFrame([(c,) for c in cases], "e string")
    got = [r.v for r in df.select(mask_email("e").alias("v")).collect()]
    assert got == ["B***@mail.example.test", "***", "unknown@client.com", "***@x.test"]


def test_first_complete_copy_wins_and_null_ids_form_one_group(spark):
    rows = [
        order("ORD-1", unit_price=None, line=2),            # incomplete: dropped first
        order("ORD-1", unit_price="3.00", line=3),           # first complete copy: kept
        order("ORD-1", unit_price="4.00", line=4),           # later copy
        order(None, quantity="1", line=5),                   # null ids: one group
        order(None, quantity="2", line=6),
        order("ORD-2", quantity="abc", line=7),              # unparseable quantity: dropped
    ]
    got = {(r.order_id, r.unit_price, r.quantity) for r in clean_orders(orders_df(spark, rows)).collect()}
    assert got == {("ORD-1", 3.0, 10.0), (None, 2.5, 1.0)}


def test_input_order_is_loaded_at_then_file_then_line(spark):
    later = T0 + datetime.timedelta(days=1)
    rows = [order("ORD-1", unit_price="9.00", line=2, loaded=later),
            order("ORD-1", unit_price="8.00", source="orders/b.csv", line=9),
            order("ORD-1", unit_price="7.00", source="orders/a.csv", line=9)]
    assert [r.unit_price for r in clean_orders(orders_df(spark, rows)).collect()] == [7.0]


def test_outliers_upper_tail_only(spark):
    high = [order(f"H{i}", quantity="10", line=i) for i in range(20)] + [order("H99", quantity="1000", line=99)]
    flagged = {r.order_id for r in clean_orders(orders_df(spark, high)).filter("is_quantity_outlier = 1").collect()}
    assert flagged == {"H99"}
    low = [order(f"L{i}", quantity="1000", line=i) for i in range(20)] + [order("L99", quantity="10", line=99)]
    assert clean_orders(orders_df(spark, low)).filter("is_quantity_outlier = 1").count() == 0
    assert clean_orders(orders_df(spark, [order()])).first().is_quantity_outlier == 0


def test_revenue_delivery_flags_and_calendar(spark):
    rows = [order("A", quantity="1", unit_price="0.25", discount="0.5", promised=5, actual=4, line=2),
            order("B", promised=5, actual=5, line=3, email="NA"),
            order("C", promised=5, actual=6, line=4, discount="none"),
            order("D", promised=5, actual=None, line=5, order_date=None)]
    got = {r.order_id: r for r in clean_orders(orders_df(spark, rows)).collect()}
    assert got["A"].revenue == 0.12
    assert [(got[k].is_late, got[k].on_time_flag) for k in "ABCD"] == [(0, 1), (0, 1), (1, 0), (0, 1)]
    assert got["B"].contact_email == "unknown@client.com"
    assert got["C"].discount == 0.0
    assert (got["A"].order_yearmonth, got["A"].order_month_name, got["A"].order_quarter) == ("2024-01", "Jan", 1)
    assert got["D"].order_yearmonth is None


def test_malformed_date_fails_the_job(spark):
    with pytest.raises(Exception):
        clean_orders(orders_df(spark, [order(order_date="2024-13-01")])).collect()


def test_reorder_flag_and_current_snapshot(spark):
    snap = datetime.date(2024, 1, 1)
    later = datetime.date(2024, 2, 1)
    rows = [("P1", "C", 49, 50, 1.5, "2023-12-01", snap, "inventory/a.csv", 2),
            ("P2", "C", 50, 50, 1.5, None, snap, "inventory/a.csv", 3),
            ("P3", "C", None, 50, 1.5, "2023-12-01", snap, "inventory/a.csv", 4),
            ("P1", "C", 80, 50, 1.5, "2024-01-15", later, "inventory/b.csv", 2)]
    df = spark.createDataFrame(rows, INVENTORY_RAW_SCHEMA)
    flags = [(r.product_id, r.below_reorder) for r in clean_inventory(df).orderBy("snapshot_date", "line_no").collect()]
    assert flags == [("P1", 1), ("P2", 0), ("P3", 0), ("P1", 0)]
    current = {r.product_id: r.stock_on_hand for r in inventory_current(df).collect()}
    assert current == {"P1": 80, "P2": 50, "P3": None}


def test_cleaning_does_not_depend_on_partitioning(spark, sf_small):
    from orderkpi.plans.inputs import orders_raw
    raw = orders_raw(spark, sf_small)
    a = clean_orders(raw).orderBy("order_id", "order_date").collect()
    b = clean_orders(raw.repartition(3, F.col("line_no"))).orderBy("order_id", "order_date").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
