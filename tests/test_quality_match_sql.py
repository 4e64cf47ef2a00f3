"""Data-quality checks equal independent DuckDB statements of them."""

from __future__ import annotations

import pytest

from orderkpi.plans import quality as Q
from tests.conftest import assert_same_rows, duck

CASES = [
    (Q.table_shape, Q.TABLE_SHAPE_SQL),
    (Q.null_profile, Q.NULL_PROFILE_SQL),
    (Q.duplicate_count, Q.DUPLICATE_COUNT_SQL),
    (Q.exact_duplicate_rows, Q.EXACT_DUPLICATE_ROWS_SQL),
    (Q.status_transitions, Q.STATUS_TRANSITIONS_SQL),
    (Q.file_ingest_summary, Q.FILE_INGEST_SUMMARY_SQL),
    (Q.late_arrivals, Q.LATE_ARRIVALS_SQL),
    (Q.orphan_products, Q.ORPHAN_PRODUCTS_SQL),
    (Q.catalogue_price_mismatch, Q.CATALOGUE_PRICE_MISMATCH_SQL),
    (Q.category_mismatch, Q.CATEGORY_MISMATCH_SQL),
    (Q.cleaning_audit, Q.CLEANING_AUDIT_SQL),
    (Q.duplicate_conflicts, Q.DUPLICATE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, odd_dir, runner, sql):
    assert_same_rows(runner(spark, odd_dir), duck(odd_dir).execute(sql).df())
