"""Files with their own column order, rows that cleaning leaves out, and
values that are far too large. All rows are made up for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from orderkpi.operators.cleaning import clean_inventory, clean_orders
from orderkpi.plans import incremental, jobs
from orderkpi.sources.schemas import ORDERS_RAW_SCHEMA


def order(line: int, **values):
    row = dict.fromkeys(ORDERS_RAW_SCHEMA.names) | {
        "order_id": f"ORD-{line}", "quantity": "2", "unit_price": "1.50", "order_date": "2024-01-05", "source_file": "a.csv",
        "line_no": line, "loaded_at": datetime.datetime(2024, 1, 6)}
    return tuple((row | values)[name] for name in ORDERS_RAW_SCHEMA.names)


def test_clean_and_quarantined_rows_are_all_rows(spark):
    raw = spark.createDataFrame([order(1, order_id="NA"), order(2, order_id=None), order(3, order_id="null"), order(4, order_id="A"),
                                 order(5, order_id="A"), order(6, quantity="abc")], ORDERS_RAW_SCHEMA)
    held = jobs.quarantined_rows(raw).collect()
    assert clean_orders(raw).count() == 2
    assert sorted((r.line_no, r.order_id, r.reason) for r in held if r.order_id) == [
        (3, "null", "duplicate"), (5, "A", "duplicate"), (6, "ORD-6", "missing_quantity")]
    assert len(held) == 4


@pytest.mark.parametrize("add, table, column", [(incremental.upsert, incremental.current_orders, "copies"),
                                                (incremental.extend_history, incremental.order_history, "version")])
def test_a_batch_leaves_what_earlier_ones_stored(spark, tmp_path, add, table, column):
    first = [order(1, order_id="A"), order(2, order_id="B")]
    later = [order(1, order_id="A", quantity="3", source_file="b.csv", loaded_at=datetime.datetime(2024, 1, 7))]
    add(spark.createDataFrame(first, ORDERS_RAW_SCHEMA), str(tmp_path))
    stored = set(tmp_path.rglob("part-*.parquet"))
    add(spark.createDataFrame(later, ORDERS_RAW_SCHEMA), str(tmp_path))
    new = set(tmp_path.rglob("part-*.parquet")) - stored
    assert sum(spark.read.parquet(str(file)).where("order_id IS NOT NULL").count() for file in new if "_recorded" not in str(file)) == 1
    found = table(spark, str(tmp_path)).read().groupBy("order_id").agg(F.max(column)).collect()
    assert {tuple(row) for row in found} == {("A", 2), ("B", 1)}
