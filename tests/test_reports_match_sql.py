"""Each report equals an independent DuckDB statement of it, on the regular
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from orderkpi.operators import cleaning
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["odd", "sf_small"])
def test_clean_orders_matches_sql(spark, request, which):
    from orderkpi.plans.inputs import cleaned_orders
    data_dir = request.getfixturevalue("odd_dir" if which == "odd" else "sf_small")
    assert_same_rows(cleaned_orders(spark, data_dir), duck(data_dir).execute(cleaning.CLEAN_ORDERS_SQL).df())


def test_inventory_current_matches_sql(spark, odd_dir):
    from orderkpi.plans.inputs import current_inventory
    assert_same_rows(current_inventory(spark, odd_dir), duck(odd_dir).execute(cleaning.INVENTORY_CURRENT_SQL).df())
