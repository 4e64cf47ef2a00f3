"""Order streams on made-up copies of orders that arrive in any order."""

from __future__ import annotations

from datetime import datetime

from orderkpi.sources.schemas import ORDERS_RAW_SCHEMA
from orderkpi.streaming import orders


def copy_of(order_id, quantity, file, hour, late_days=0):
    given = {"order_id": order_id, "product_id": "P1", "supplier": "S", "warehouse": "W", "quantity": quantity, "unit_price": "2.50",
             "order_date": "2024-03-05", "promised_delivery_days": 3, "actual_delivery_days": 3 + late_days, "status": "shipped",
             "source_file": file, "line_no": 1, "loaded_at": datetime(2024, 3, 6, hour)}
    return tuple(given.get(name) for name in ORDERS_RAW_SCHEMA.fieldNames())


def test_a_late_file_neither_repeats_nor_hides_an_order(spark, tmp_path):
    landing = str(tmp_path / "landing")
    waves = [[copy_of("A", "4", "b.csv", 1, late_days=9), copy_of(None, "1", "b.csv", 2)],
             [copy_of("A", "2", "a.csv", 1, late_days=8), copy_of("B", "1e30", "a.csv", 3)],
             [copy_of("A", "7", "c.csv", 5, late_days=20), copy_of(None, "5", "c.csv", 5), copy_of("C", "NA", "c.csv", 5)]]
    months = []
    for wave in waves:
        spark.createDataFrame(wave, ORDERS_RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        clean = orders.run_clean_orders(spark, landing, str(tmp_path / "clean"))
        alerts = orders.run_delivery_alerts(spark, landing, str(tmp_path / "alerts"))
        months.append([tuple(r) for r in orders.run_monthly_revenue(spark, landing, str(tmp_path / "monthly")).collect()])
    assert {(r.order_id, r.quantity) for r in clean.collect()} == {("A", 2.0), (None, 1.0), ("B", 1e30)}
    assert clean.count() == 3
    assert [(r.order_id, r.delivery_variance, r.alert_loaded_at.hour) for r in alerts.collect()] == [("A", 8, 1)]
    # the late copy of A replaces 10.00 by 5.00
    assert months == [[("2024-03", 1, 12.5)], [("2024-03", 2, 2.5e30)], [("2024-03", 2, 2.5e30)]]
    raised = spark.read.parquet(str(tmp_path / "alerts" / "raised")).collect()
    assert [(r.order_id, r.delivery_variance, r.batch_id) for r in raised] == [("A", 9, 0)]


def test_monthly_totals_follow_each_file(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    waves = [[copy_of("A", "4", "b.csv", 5)], [copy_of("A", "2", "a.csv", 1), copy_of("B", "1", "a.csv", 2)], [copy_of("B", "8", "c.csv", 9)]]
    found = []
    for wave in waves:
        spark.createDataFrame(wave, ORDERS_RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found.append([tuple(r) for r in orders.run_monthly_revenue(spark, landing, out).collect()])
    assert found == [[("2024-03", 1, 10.0)], [("2024-03", 2, 7.5)], [("2024-03", 2, 7.5)]]
