"""Properties every cleaning run and report must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from orderkpi.plans.inputs import cleaned_orders


@pytest.fixture(scope="module")
def clean(spark, sf_small):
    return cleaned_orders(spark, sf_small)


def test_delivery_flags_sum_to_one(clean):
    assert clean.filter(F.col("is_late") + F.col("on_time_flag") != 1).count() == 0


def test_order_ids_unique(clean):
    assert clean.filter("order_id IS NOT NULL").groupBy("order_id").count().filter("count > 1").count() == 0


def test_cleaning_is_stable_across_runs_and_partitionings(spark, sf_small):
    from orderkpi.operators.cleaning import clean_orders
    from orderkpi.plans.inputs import orders_raw
    raw = orders_raw(spark, sf_small)
    a = sorted(map(tuple, clean_orders(raw).collect()), key=str)
    b = sorted(map(tuple, clean_orders(raw.repartition(7)).collect()), key=str)
    assert a == b
