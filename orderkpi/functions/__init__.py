"""Column expressions shared by every job."""

from orderkpi.functions.rounding import (
    exact_avg,
    exact_mean,
    exact_sum,
    half_even,
    half_up,
    pct,
    sum_cents,
)
from orderkpi.functions.text import (
    MISSING_TOKENS,
    PLACEHOLDER_EMAIL,
    buyer_key,
    email_domain,
    mask_email,
    missing_to_null,
    normalize_status,
    parse_decimal,
    strip_unicode,
)
from orderkpi.functions.dates import parse_iso_date, year_month

__all__ = [
    "MISSING_TOKENS",
    "PLACEHOLDER_EMAIL",
    "buyer_key",
    "email_domain",
    "exact_avg",
    "exact_mean",
    "exact_sum",
    "half_even",
    "half_up",
    "mask_email",
    "missing_to_null",
    "normalize_status",
    "parse_decimal",
    "parse_iso_date",
    "pct",
    "strip_unicode",
    "sum_cents",
    "year_month",
]
