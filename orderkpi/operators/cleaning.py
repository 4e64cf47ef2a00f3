"""Cleaning of raw order lines and stock snapshots.

Order cleaning, in order:
  1. missing-value tokens become null; quantity, unit price and discount are
     parsed from text; a missing discount becomes 0; order_date is parsed
     (malformed text fails the job);
  2. rows missing quantity or unit price are dropped;
  3. the first remaining row of each order id is kept, in input order
     (loaded_at, source_file, line_no); null ids form one group;
  4. quantities above mean + 3 sample standard deviations are flagged;
  5. revenue, delivery, calendar and status columns are derived, and a
     missing e-mail gets the placeholder address.
Dropping incomplete rows before deduplication means the first *usable* copy
of an order survives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderkpi.functions.dates import parse_iso_date, year_month
from orderkpi.functions.rounding import half_even
from orderkpi.functions.text import PLACEHOLDER_EMAIL, missing_to_null, normalize_status, parse_decimal
from orderkpi.operators.dedupe import keep_first, keep_latest, split_repeated

# Input order of raw order rows, used wherever "first" or "latest" matters.
INPUT_ORDER = ("loaded_at", "source_file", "line_no")

# Snapshot order of stock rows.
SNAPSHOT_ORDER = ("snapshot_date", "source_file", "line_no")

TEXT_ORDER_COLUMNS = ("order_id", "product_id", "category", "supplier", "warehouse", "status", "contact_email")

CLEAN_ORDER_COLUMNS = (
    "order_id", "product_id", "category", "supplier", "warehouse", "quantity", "unit_price",
    "discount", "order_date", "promised_delivery_days", "actual_delivery_days", "status",
    "contact_email", "is_quantity_outlier", "revenue", "delivery_variance", "is_late",
    "on_time_flag", "order_year", "order_month", "order_quarter", "order_month_name",
    "order_yearmonth",
)

CLEAN_INVENTORY_COLUMNS = (
    "product_id", "category", "stock_on_hand", "reorder_level", "unit_cost", "last_restocked",
    "snapshot_date", "source_file", "line_no", "below_reorder", "inventory_value",
)

CURRENT_INVENTORY_COLUMNS = (
    "product_id", "category", "stock_on_hand", "reorder_level", "unit_cost", "last_restocked",
    "snapshot_date", "below_reorder", "inventory_value",
)

OUTLIER_DEVIATIONS = 3.0


def typed_orders(raw: DataFrame) -> DataFrame:
    """Raw order rows with tokens nulled and numbers and dates typed.

    Discount defaults to 0. Status is left as text (normalised later) and
    the e-mail is not yet imputed, so this is the state a null profile reads.
    """
    return raw.select(
        *[missing_to_null(c).alias(c) for c in ("order_id", "product_id", "category", "supplier", "warehouse")],
        parse_decimal("quantity").alias("quantity"),
        parse_decimal("unit_price").alias("unit_price"),
        F.coalesce(parse_decimal("discount"), F.lit(0.0)).alias("discount"),
        parse_iso_date("order_date", "order_date").alias("order_date"),
        "promised_delivery_days",
        "actual_delivery_days",
        missing_to_null("status").alias("status"),
        missing_to_null("contact_email").alias("contact_email"),
        "source_file",
        "line_no",
        "loaded_at",
    )


def complete_orders(raw: DataFrame) -> DataFrame:
    """Typed order rows that have both a quantity and a unit price."""
    return typed_orders(raw).filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())


# Raw columns each cleaned column is computed from.
_SOURCES = {
    "revenue": ("quantity", "unit_price", "discount"),
    "delivery_variance": ("promised_delivery_days", "actual_delivery_days"),
    "is_late": ("promised_delivery_days", "actual_delivery_days"),
    "on_time_flag": ("promised_delivery_days", "actual_delivery_days"),
    "order_year": ("order_date",),
    "order_month": ("order_date",),
    "order_quarter": ("order_date",),
    "order_month_name": ("order_date",),
    "order_yearmonth": ("order_date",),
    "is_quantity_outlier": ("quantity",),
}


def derive_order_columns(df: DataFrame) -> DataFrame:
    """Revenue, delivery flags, calendar parts, status and e-mail defaults;
    each derived column is added when the columns it needs are present."""
    have = set(df.columns)
    variance = F.col("actual_delivery_days") - F.col("promised_delivery_days")
    late = F.when(variance > 0, 1).otherwise(0)
    derived = {
        "revenue": lambda: half_even(F.col("quantity") * F.col("unit_price") * (F.lit(1.0) - F.col("discount")), 2),
        "delivery_variance": lambda: variance,
        "is_late": lambda: late,
        "on_time_flag": lambda: F.lit(1) - late,
        "order_year": lambda: F.year("order_date"),
        "order_month": lambda: F.month("order_date"),
        "order_quarter": lambda: F.quarter("order_date"),
        "order_month_name": lambda: F.date_format("order_date", "MMM"),
        "order_yearmonth": lambda: year_month("order_date"),
    }
    cols = {name: build() for name, build in derived.items() if set(_SOURCES[name]) <= have}
    if "status" in have:
        cols["status"] = normalize_status("status")
    if "contact_email" in have:
        cols["contact_email"] = F.coalesce(F.col("contact_email"), F.lit(PLACEHOLDER_EMAIL))
    return df.withColumns(cols)


def flag_quantity_outliers(df: DataFrame, deviations: float = OUTLIER_DEVIATIONS) -> DataFrame:
    """is_quantity_outlier = 1 when quantity > mean + k * sample stddev.

    The threshold is a scalar subquery over the same rows (one value, run
    once before the main plan); a window over the whole table would move
    every row into one task. When the flag is not used downstream, column
    pruning removes the subquery. With fewer than two rows the deviation is
    null and nothing is flagged.
    """
    threshold = df.agg(F.avg("quantity") + F.lit(deviations) * F.stddev_samp("quantity")).scalar()
    return df.withColumn("is_quantity_outlier", F.when(F.col("quantity") > threshold, 1).otherwise(0))


def raw_columns_for(columns) -> list[str]:
    """Typed raw columns needed to produce the given cleaned columns."""
    need = {"order_id"}
    for c in columns:
        need.update(_SOURCES.get(c, (c,)))
    typed_order = ("order_id", "product_id", "category", "supplier", "warehouse", "quantity", "unit_price",
                   "discount", "order_date", "promised_delivery_days", "actual_delivery_days", "status",
                   "contact_email")
    return [c for c in typed_order if c in need]


def one_copy_each(raw: DataFrame, columns: list[str], keep: Callable[..., DataFrame]) -> DataFrame:
    """The complete copy of each order that ``keep`` (keep_first, keep_latest)
    picks, typed, with ``columns``. Few orders have several copies, and only
    the rows of those are shuffled."""
    complete = parse_decimal("quantity").isNotNull() & parse_decimal("unit_price").isNotNull()
    alone, others = split_repeated(raw, missing_to_null("order_id"), complete)
    usable = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    candidates = typed_orders(others).select(*columns, usable.alias("_complete"))
    kept = keep(candidates, "order_id", INPUT_ORDER, where=F.col("_complete"))
    return typed_orders(alone).select(*columns).unionByName(kept.select(*columns))


def clean_orders_with_lineage(raw: DataFrame, with_outliers: bool = True, columns=None) -> DataFrame:
    """Cleaned orders plus the kept row's source_file, line_no and loaded_at.

    ``columns`` narrows the output to the cleaned columns a consumer needs;
    only the raw columns they derive from are carried through the
    deduplication, which keeps its sort and shuffle narrow. The result for
    those columns is the same as for the full table.
    """
    full = [c for c in CLEAN_ORDER_COLUMNS if with_outliers or c != "is_quantity_outlier"] + list(INPUT_ORDER)
    wanted = list(columns) if columns is not None else full
    carried = raw_columns_for(wanted) + list(INPUT_ORDER)
    kept = one_copy_each(raw, carried, keep_first)
    if with_outliers and "is_quantity_outlier" in wanted:
        kept = flag_quantity_outliers(kept)
    return derive_order_columns(kept).select(*wanted)


def clean_orders(raw: DataFrame, columns=None) -> DataFrame:
    """The cleaned, deduplicated order table (23 columns, or ``columns``)."""
    return clean_orders_with_lineage(raw, columns=list(columns) if columns is not None else list(CLEAN_ORDER_COLUMNS))


def latest_copies(raw: DataFrame, columns: list[str]) -> DataFrame:
    """The latest complete copy of each order, typed, with the columns asked for."""
    carried = list(dict.fromkeys(["order_id", *columns, "quantity", "unit_price", *INPUT_ORDER]))
    latest = one_copy_each(raw.where(missing_to_null("order_id").isNotNull()), carried, keep_latest)
    return derive_order_columns(latest).select("order_id", *columns)


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Every snapshot row, typed, with below_reorder and inventory_value.
    No row is dropped or merged."""
    return raw.select(
        "product_id", "category", "stock_on_hand", "reorder_level", "unit_cost",
        parse_iso_date("last_restocked", "last_restocked").alias("last_restocked"),
        "snapshot_date", "source_file", "line_no",
        F.when(F.col("stock_on_hand") < F.col("reorder_level"), 1).otherwise(0).alias("below_reorder"),
        half_even(F.col("stock_on_hand") * F.col("unit_cost"), 2).alias("inventory_value"),
    )


def current_from_clean(cleaned: DataFrame) -> DataFrame:
    """One current row per product from cleaned snapshot rows: the newest
    row wins (snapshot_date, then source_file, then line_no). Folding
    snapshots in any order gives the same table, because the winner is a
    maximum."""
    return keep_latest(cleaned, "product_id", SNAPSHOT_ORDER).select(*CURRENT_INVENTORY_COLUMNS)


def inventory_current(raw: DataFrame) -> DataFrame:
    """One current row per product from raw snapshot rows."""
    return current_from_clean(clean_inventory(raw))


# DuckDB statements that compute the same tables from views named
# orders_raw and inventory_raw; the tests compare the Spark jobs with them.

_TOKENS_SQL = "('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None')"
_STRIP_SQL = r"regexp_replace({}, '^[\s\p{{Z}}\x{{85}}]+|[\s\p{{Z}}\x{{85}}]+$', '', 'g')"
_NUMBER_SQL = (r"CASE WHEN regexp_full_match({t}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
               r"THEN TRY_CAST({t} AS DOUBLE) END")


def _nulled_sql(col: str) -> str:
    return f"CASE WHEN {col} IN {_TOKENS_SQL} THEN NULL ELSE {col} END"


def _number_sql(col: str) -> str:
    return _NUMBER_SQL.format(t=_STRIP_SQL.format(_nulled_sql(col)))


TYPED_ORDERS_SQL = f"""
SELECT
  {_nulled_sql('order_id')} AS order_id,
  {_nulled_sql('product_id')} AS product_id,
  {_nulled_sql('category')} AS category,
  {_nulled_sql('supplier')} AS supplier,
  {_nulled_sql('warehouse')} AS warehouse,
  {_number_sql('quantity')} AS quantity,
  {_number_sql('unit_price')} AS unit_price,
  coalesce({_number_sql('discount')}, 0.0) AS discount,
  CAST({_nulled_sql('order_date')} AS DATE) AS order_date,
  promised_delivery_days,
  actual_delivery_days,
  {_nulled_sql('status')} AS status,
  {_nulled_sql('contact_email')} AS contact_email,
  source_file, line_no, loaded_at
FROM orders_raw
"""

CLEAN_ORDERS_WITH_LINEAGE_SQL = f"""
WITH typed AS ({TYPED_ORDERS_SQL}),
kept AS (
  SELECT * FROM typed
  WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at, source_file, line_no) = 1
),
stat AS (SELECT avg(quantity) AS m, stddev_samp(quantity) AS sd FROM kept),
norm AS (
  SELECT kept.*, {_STRIP_SQL.format('status')} AS s_stripped,
         actual_delivery_days - promised_delivery_days AS dv,
         CASE WHEN quantity > stat.m + 3 * stat.sd THEN 1 ELSE 0 END AS outlier
  FROM kept, stat
)
SELECT
  order_id, product_id, category, supplier, warehouse, quantity, unit_price, discount, order_date,
  promised_delivery_days, actual_delivery_days,
  CASE WHEN s_stripped IS NULL THEN NULL ELSE array_to_string(list_transform(
    regexp_extract_all(s_stripped, '(\\p{{L}}+|\\P{{L}}+)', 1),
    lambda x: upper(x[1]) || lower(x[2:])), '') END AS status,
  coalesce(contact_email, 'unknown@client.com') AS contact_email,
  CAST(outlier AS INTEGER) AS is_quantity_outlier,
  round_even(quantity * unit_price * (1 - discount) * 100, 0) / 100 + 0.0 AS revenue,
  dv AS delivery_variance,
  CAST(CASE WHEN dv > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_late,
  CAST(CASE WHEN dv > 0 THEN 0 ELSE 1 END AS INTEGER) AS on_time_flag,
  CAST(year(order_date) AS INTEGER) AS order_year,
  CAST(month(order_date) AS INTEGER) AS order_month,
  CAST(quarter(order_date) AS INTEGER) AS order_quarter,
  strftime(order_date, '%b') AS order_month_name,
  strftime(order_date, '%Y-%m') AS order_yearmonth,
  source_file, line_no, loaded_at
FROM norm
"""

CLEAN_ORDERS_SQL = f"""
SELECT {', '.join(CLEAN_ORDER_COLUMNS)} FROM ({CLEAN_ORDERS_WITH_LINEAGE_SQL})
"""

CLEAN_INVENTORY_SQL = """
SELECT product_id, category, stock_on_hand, reorder_level, unit_cost,
  CAST(CASE WHEN last_restocked IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None')
       THEN NULL ELSE last_restocked END AS DATE) AS last_restocked,
  snapshot_date, source_file, line_no,
  CAST(CASE WHEN stock_on_hand < reorder_level THEN 1 ELSE 0 END AS INTEGER) AS below_reorder,
  round_even(stock_on_hand * unit_cost * 100, 0) / 100 + 0.0 AS inventory_value
FROM inventory_raw
"""

INVENTORY_CURRENT_SQL = f"""
SELECT {', '.join(CURRENT_INVENTORY_COLUMNS)} FROM ({CLEAN_INVENTORY_SQL})
QUALIFY row_number() OVER (PARTITION BY product_id
                           ORDER BY snapshot_date DESC, source_file DESC, line_no DESC) = 1
"""


def with_clean_tables_sql(body: str) -> str:
    """Prefix a query with CTEs clean_orders, clean_orders_lineage,
    clean_inventory and inventory_current over the raw views."""
    return (f"WITH clean_orders_lineage AS ({CLEAN_ORDERS_WITH_LINEAGE_SQL}),\n"
            f"clean_orders AS (SELECT {', '.join(CLEAN_ORDER_COLUMNS)} FROM clean_orders_lineage),\n"
            f"clean_inventory AS ({CLEAN_INVENTORY_SQL}),\n"
            f"inventory_current AS ({INVENTORY_CURRENT_SQL})\n{body}")
