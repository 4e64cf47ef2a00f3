"""Pieces of DuckDB SQL shared by the statements that restate each report,
so that tests can compare a Spark job with an independent engine."""

from __future__ import annotations

# Exact revenue sum: cents summed as integers.
REVENUE_SUM = "(sum(CAST(round(revenue * 100) AS BIGINT)) / 100.0)"


def half_even_sql(x: str, places: int) -> str:
    f = f"{10**places}.0"
    return f"(round_even(({x}) * {f}, 0) / {f} + 0.0)"


def half_up_sql(x: str, places: int) -> str:
    f = f"{10**places}.0"
    return f"(round(({x}) * {f}) / {f} + 0.0)"


def exact_sum_sql(col: str) -> str:
    return f"(sum(CAST(round({col} * 100) AS BIGINT)) / 100.0)"


def exact_avg_sql(col: str) -> str:
    return f"({exact_sum_sql(col)} / count({col}))"


def pct_sql(num: str, den: str, places: int) -> str:
    return half_up_sql(f"CAST({num} AS DOUBLE) / NULLIF({den}, 0) * 100", places)
