"""Analytical reports against straightforward pandas versions computed from
the cleaned table, on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from orderkpi.plans import analytics, jobs, quality
from orderkpi.plans.inputs import cleaned_orders, orders_raw


def hu(x, k):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return float(Decimal(repr(round(x * 10**k, 6))).quantize(Decimal(1), ROUND_HALF_UP)) / 10**k


@pytest.fixture(scope="module")
def clean(spark, odd_dir):
    return cleaned_orders(spark, odd_dir).toPandas()


def by_key(pdf, key):
    return {tuple(r[k] for k in key): r for r in pdf.to_dict("records")}


def test_percentiles_nearest_rank(spark, odd_dir, clean):
    got = by_key(analytics.delivery_variance_percentiles(spark, odd_dir).toPandas(), ["supplier"])
    d = clean.dropna(subset=["supplier", "delivery_variance"])
    for s, g in d.groupby("supplier"):
        v = np.sort(g["delivery_variance"].to_numpy())
        n = len(v)
        for p, col in ((50, "p50"), (90, "p90"), (99, "p99")):
            assert got[(s,)][col] == v[math.ceil(p * n / 100) - 1]
        assert got[(s,)]["n"] == n


def test_abc_classes(spark, odd_dir, clean):
    got = analytics.product_abc_classes(spark, odd_dir).toPandas().sort_values("revenue_rank")
    d = clean.dropna(subset=["product_id"])
    cents = (d["revenue"] * 100).round().astype("int64").groupby(d["product_id"]).sum()
    order = sorted(cents.items(), key=lambda kv: (-kv[1], kv[0]))
    total = sum(cents)
    before = 0
    for rank, (pid, c) in enumerate(order, start=1):
        row = got.iloc[rank - 1]
        share_before = before / total
        assert (row.product_id, row.revenue_rank) == (pid, rank)
        assert row.abc_class == ("A" if share_before < 0.8 else "B" if share_before < 0.95 else "C")
        before += c
        assert abs(row.cumulative_share - before / total) < 1e-6


def test_repeat_buyers(spark, odd_dir, clean):
    got = by_key(analytics.repeat_buyer_rate(spark, odd_dir).toPandas(), ["month"])
    d = clean.dropna(subset=["order_yearmonth"]).copy()
    d["buyer"] = d["contact_email"].str.strip().str.lower()
    d = d[d["buyer"] != "unknown@client.com"]
    first = d.groupby("buyer")["order_yearmonth"].min()
    for m, g in d.groupby("order_yearmonth"):
        b = set(g["buyer"])
        rep = sum(1 for x in b if first[x] < m)
        assert (got[(m,)]["buyers"], got[(m,)]["repeat_buyers"]) == (len(b), rep)


def test_smoothing(spark, odd_dir, clean):
    got = analytics.revenue_smoothing_forecast(spark, odd_dir).toPandas()
    d = clean.dropna(subset=["category", "order_yearmonth"])
    for cat, g in d.groupby("category"):
        monthly = g.groupby("order_yearmonth")["revenue"].apply(lambda s: (s * 100).round().sum() / 100)
        months = pd.period_range(monthly.index.min(), monthly.index.max(), freq="M").strftime("%Y-%m")
        rows = got[got.category == cat].sort_values("month")
        assert list(rows.month) == list(months)
        s = None
        for m, r in zip(months, rows.itertuples()):
            rev = float(monthly.get(m, 0.0))
            assert r.forecast_next == s or (s is None and r.forecast_next is None) or math.isnan(r.forecast_next)
            s = rev if s is None else 0.3 * rev + 0.7 * s
            assert math.isclose(r.smoothed, s, rel_tol=1e-9)


def test_robust_scores(spark, odd_dir, clean):
    got = analytics.quantity_anomaly_scores(spark, odd_dir).toPandas()
    d = clean.dropna(subset=["product_id"])
    med = d.groupby("product_id")["quantity"].median()
    mad = (d["quantity"] - d["product_id"].map(med)).abs().groupby(d["product_id"]).median()
    assert len(got) == len(d)
    merged = got.merge(pd.DataFrame({"med": med, "mad": mad}), left_on="product_id", right_index=True)
    expect = np.where(merged["mad"] != 0, (merged["quantity"] - merged["med"]) / (1.4826 * merged["mad"]), np.nan)
    assert np.allclose(merged["score"].astype(float), expect, equal_nan=True)


def test_rolling_three_months(spark, odd_dir, clean):
    got = analytics.rolling_3_month_revenue(spark, odd_dir).toPandas().sort_values("month")
    d = clean.dropna(subset=["order_yearmonth"])
    cents = (d["revenue"] * 100).round().astype("int64").groupby(d["order_yearmonth"]).sum()
    months = pd.period_range(cents.index.min(), cents.index.max(), freq="M").strftime("%Y-%m")
    vals = [int(cents.get(m, 0)) for m in months]
    for i, r in enumerate(got.itertuples()):
        window = vals[max(0, i - 2): i + 1]
        assert (r.month, r.months_in_window) == (months[i], len(window))
        assert r.rolling_3m_revenue == hu(sum(window) / 100, 2)


def test_quarantine_conserves_rows(spark, odd_dir):
    raw = orders_raw(spark, odd_dir)
    q = jobs.quarantined_rows(raw)
    assert q.count() + cleaned_orders(spark, odd_dir).count() == raw.count()
    dup = quality.duplicate_count(spark, odd_dir).first().duplicate_rows
    assert q.filter("reason = 'duplicate'").count() == dup


def test_duplicate_conflicts(spark, odd_dir):
    raw = orders_raw(spark, odd_dir).toPandas()
    cols = list(raw.columns[:13])
    got = by_key(quality.duplicate_conflicts(spark, odd_dir).toPandas(), ["order_id"])
    d = raw.dropna(subset=["order_id"]).astype(object).where(raw.notna(), "\x00null")
    expected = 0
    for oid, g in d.groupby("order_id"):
        versions = len(g[cols].drop_duplicates())
        if versions < 2:
            assert (oid,) not in got
            continue
        expected += 1
        diff = [c for c in cols if g[c].nunique() > 1]
        row = got[(oid,)]
        assert (row["copies"], row["distinct_versions"], list(row["differing_columns"])) == (len(g), versions, diff)
    assert expected == len(got)
