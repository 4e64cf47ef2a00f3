"""Data-quality checks of the landed feeds and of a cleaning run.

Every check is an aggregation over the whole input; duplicate and conflict
checks group by the order id or by the whole row, which Spark combines per
map task before shuffling, so a hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderkpi.functions.dates import year_month
from orderkpi.functions.text import missing_to_null, normalize_status
from orderkpi.operators.cleaning import (
    INPUT_ORDER,
    TYPED_ORDERS_SQL,
    clean_orders,
    inventory_current,
    typed_orders,
    with_clean_tables_sql,
)
from orderkpi.operators.dedupe import split_repeated
from orderkpi.plans.inputs import cleaned_orders, inventory_raw, orders_raw, products
from orderkpi.sources.schemas import ORDER_COLUMNS, TABLE_SCHEMAS, validate_schema as check_schema
from orderkpi.sources.tables import try_read_table


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each table as read."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                    F.lit(len(df.columns)).alias("column_count")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_null_profile(raw: DataFrame) -> DataFrame:
    """Missing values per order column after token, number and discount rules,
    before e-mail imputation; only columns with a missing value are listed."""
    typed = typed_orders(raw)
    counts = typed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ORDER_COLUMNS])
    return (counts.unpivot([], list(ORDER_COLUMNS), "column_name", "null_count")
            .filter(F.col("null_count") > 0))


def order_duplicate_count(raw: DataFrame) -> DataFrame:
    """Complete rows minus distinct order ids (all null ids one value)."""
    typed = typed_orders(raw)
    complete = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    per_id = typed.groupBy("order_id").agg(F.count_if(complete).alias("n"))
    return per_id.agg(F.coalesce(F.sum(F.greatest(F.col("n") - 1, F.lit(0))), F.lit(0)).cast("long")
                      .alias("duplicate_rows"))


def audit_cleaning(raw: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rows read, incomplete, duplicate and kept; outliers; products below reorder."""
    return audit_against(raw, clean_orders(raw, ["order_id", "is_quantity_outlier"]), inventory_current(inventory))


def audit_against(raw: DataFrame, cleaned: DataFrame, current: DataFrame) -> DataFrame:
    """The cleaning audit of ``raw`` given its cleaned orders and current
    stock, e.g. tables just published, so cleaning is not computed again."""
    typed = typed_orders(raw)
    read = typed.agg(F.count(F.lit(1)).alias("rows_read"),
                     F.count_if(F.col("quantity").isNull() | F.col("unit_price").isNull()).alias("incomplete_rows"))
    rows_kept = cleaned.agg(F.count(F.lit(1))).scalar()
    outliers = cleaned.agg(F.coalesce(F.sum("is_quantity_outlier"), F.lit(0)).cast("long")).scalar()
    below = current.agg(F.coalesce(F.sum("below_reorder"), F.lit(0)).cast("long")).scalar()
    return read.select("rows_read", "incomplete_rows",
                       (F.col("rows_read") - F.col("incomplete_rows") - rows_kept).alias("duplicate_rows"),
                       rows_kept.alias("rows_kept"), outliers.alias("quantity_outliers"),
                       below.alias("products_below_reorder"))


def ingest_summary_per_file(raw: DataFrame) -> DataFrame:
    """Per landed file: lines, distinct lines, incomplete rows, null ids, date range."""
    typed = typed_orders(raw)
    return typed.groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.count_if(F.col("quantity").isNull() | F.col("unit_price").isNull()).alias("incomplete_rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
    )


def repeated_lines_per_file(raw: DataFrame) -> DataFrame:
    """Rows beyond the first of each set of identical rows, per file. Rows that
    no other equals are counted where they are read; the others are compared."""
    alone, others = split_repeated(raw, F.struct(*raw.columns), F.lit(True))
    per_row = others.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n")).select("source_file", "n")
    return (per_row.unionByName(alone.select("source_file", F.lit(1).cast("long").alias("n"))).groupBy("source_file")
            .agg(F.sum(F.col("n") - 1).alias("repeated_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("repeated_rows") > 0))


def conflicting_copies(raw: DataFrame) -> DataFrame:
    """Orders whose copies disagree, with the columns that differ.

    An order with one row has nothing to disagree with, so only rows of
    repeated ids are shuffled. They are first reduced to their distinct
    versions per order id (one aggregation; identical copies are combined per
    task before the shuffle). Over the versions, a column differs when it holds two non-null
    values (min != max) or both a null and a non-null value; no list of
    values is collected.
    """
    _, copies = split_repeated(raw.select(*ORDER_COLUMNS).filter(F.col("order_id").isNotNull()), F.col("order_id"), F.lit(True))
    versions = (copies.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    v = F.count(F.lit(1))
    differs = {c: (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < v)) for c in ORDER_COLUMNS}
    agg = versions.groupBy("order_id").agg(
        F.sum("_n").alias("copies"),
        v.alias("distinct_versions"),
        *[F.coalesce(d, F.lit(False)).alias(f"_d_{c}") for c, d in differs.items()],
    )
    names = F.filter(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in ORDER_COLUMNS]), lambda x: x.isNotNull())
    return (agg.filter(F.col("distinct_versions") > 1)
            .select("order_id", "copies", "distinct_versions", names.alias("differing_columns")))


def arrival_lag_by_month(raw: DataFrame) -> DataFrame:
    """How late rows land after their order date, per order month."""
    d = F.try_to_date(missing_to_null("order_date"), "yyyy-MM-dd")
    dated = raw.select(d.alias("order_date"), F.to_date("loaded_at").alias("load_date")).filter(F.col("order_date").isNotNull())
    lag = F.datediff("load_date", "order_date")
    month_close = F.date_add(F.add_months(F.trunc("order_date", "month"), 1), 4)
    return dated.groupBy(year_month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > 1).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count_if(F.col("load_date") > month_close).alias("rows_after_month_close"),
    )


def products_missing_from_catalogue(orders: DataFrame, inventory: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Product ids used by orders or snapshots but absent from the catalogue.
    Each side is reduced to one row per id before the joins."""
    o = (orders.filter(F.col("product_id").isNotNull()).groupBy("product_id")
         .agg(F.count(F.lit(1)).alias("order_rows"), F.min("loaded_at").alias("first_seen")))
    i = (inventory.filter(F.col("product_id").isNotNull()).groupBy("product_id")
         .agg(F.count(F.lit(1)).alias("snapshot_rows")))
    used = o.join(i, "product_id", "full_outer")
    return (used.join(catalogue.select("product_id"), "product_id", "left_anti")
            .select("product_id", F.coalesce("order_rows", F.lit(0)).alias("order_rows"),
                    F.coalesce("snapshot_rows", F.lit(0)).alias("snapshot_rows"), "first_seen"))


def price_mismatches(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Cleaned orders priced more than half a cent away from the list price."""
    from orderkpi.functions.rounding import half_even
    cat = catalogue.select("product_id", F.col("unit_price").alias("list_price"))
    diff = half_even(F.col("unit_price") - F.col("list_price"), 2)
    return (orders.select("order_id", "product_id", "unit_price").join(cat, "product_id")
            .filter(F.abs(F.col("unit_price") - F.col("list_price")) > 0.005)
            .select("order_id", "product_id", "unit_price", "list_price", diff.alias("price_diff"),
                    half_even(diff / F.col("list_price") * 100.0, 2).alias("price_diff_pct")))


def category_mismatches(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per catalogue product, cleaned orders whose category is null or differs.
    Orders are counted per (product, category) before the join."""
    per_pair = orders.groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("n"))
    cat = catalogue.select("product_id", F.col("category").alias("catalogue_category"))
    joined = per_pair.join(cat, "product_id")
    bad = F.col("category").isNull() | (F.col("category") != F.col("catalogue_category"))
    return (joined.groupBy("product_id", "catalogue_category")
            .agg(F.sum("n").alias("orders"),
                 F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("mismatched_orders"),
                 F.sum(F.when(F.col("category").isNull(), F.col("n")).otherwise(0)).alias("null_category_orders"))
            .filter(F.col("mismatched_orders") > 0))


def status_changes(raw: DataFrame) -> DataFrame:
    """(first status, latest status) pairs of orders sent more than once."""
    order = F.struct(*[F.col(c) for c in INPUT_ORDER])
    rows = raw.filter(F.col("order_id").isNotNull()).select("order_id", normalize_status("status").alias("status"), *INPUT_ORDER)
    per_id = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("status", order).alias("from_status"),
        F.max_by("status", order).alias("to_status"))
    return (per_id.filter(F.col("n") >= 2).groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("orders")))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_shapes({"orders_raw": orders_raw(spark, data_dir), "inventory_raw": inventory_raw(spark, data_dir)})


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_null_profile(orders_raw(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_duplicate_count(orders_raw(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_cleaning(orders_raw(spark, data_dir), inventory_raw(spark, data_dir))


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: try_read_table(spark, data_dir, name) for name in TABLE_SCHEMAS}
    return check_schema(spark, tables)


def file_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_summary_per_file(orders_raw(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_lines_per_file(orders_raw(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_copies(orders_raw(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_lag_by_month(orders_raw(spark, data_dir))


def orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_missing_from_catalogue(orders_raw(spark, data_dir), inventory_raw(spark, data_dir),
                                           products(spark, data_dir))


def catalogue_price_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_mismatches(cleaned_orders(spark, data_dir, ('order_id', 'product_id', 'unit_price')), products(spark, data_dir))


def category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_mismatches(cleaned_orders(spark, data_dir, ('product_id', 'category')), products(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_changes(orders_raw(spark, data_dir))


# DuckDB statements computing the same checks over the raw views.

TABLE_SHAPE_SQL = """
SELECT 'orders_raw' AS table_name, count(*) AS row_count, 16 AS column_count FROM orders_raw
UNION ALL SELECT 'inventory_raw', count(*), 9 FROM inventory_raw
"""

NULL_PROFILE_SQL = ("WITH typed AS (" + TYPED_ORDERS_SQL + ")\n" + """
SELECT column_name, null_count FROM (
  UNPIVOT (SELECT """ + ", ".join(f"count(*) - count({c}) AS {c}" for c in ORDER_COLUMNS) + """ FROM typed)
  ON """ + ", ".join(ORDER_COLUMNS) + """ INTO NAME column_name VALUE null_count)
WHERE null_count > 0
""")

DUPLICATE_COUNT_SQL = f"""
SELECT CAST(count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
       AS duplicate_rows
FROM ({TYPED_ORDERS_SQL}) WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT source_file, CAST(sum(n - 1) AS BIGINT) AS repeated_rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM orders_raw GROUP BY ALL) GROUP BY source_file HAVING sum(n - 1) > 0
"""

STATUS_TRANSITIONS_SQL = with_clean_tables_sql(r"""
, norm AS (
  SELECT order_id, loaded_at, source_file, line_no,
    CASE WHEN s IS NULL THEN NULL ELSE array_to_string(list_transform(
      regexp_extract_all(s, '(\p{L}+|\P{L}+)', 1), lambda x: upper(x[1]) || lower(x[2:])), '') END AS status
  FROM (SELECT *, regexp_replace(CASE WHEN status IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None')
        THEN NULL ELSE status END, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS s FROM orders_raw WHERE order_id IS NOT NULL)
), ranked AS (
  SELECT order_id, count(*) AS n,
    arg_min_null(status, (loaded_at, source_file, line_no)) AS from_status,
    arg_max_null(status, (loaded_at, source_file, line_no)) AS to_status
  FROM norm GROUP BY order_id
)
SELECT from_status, to_status, count(*) AS orders FROM ranked WHERE n >= 2 GROUP BY ALL
""")

_TYPED = f"WITH typed AS ({TYPED_ORDERS_SQL})\n"

FILE_INGEST_SUMMARY_SQL = _TYPED + """
SELECT source_file, min(loaded_at) AS loaded_at, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
       count_if(quantity IS NULL OR unit_price IS NULL) AS incomplete_rows,
       count_if(order_id IS NULL) AS null_order_ids, min(order_date) AS min_order_date, max(order_date) AS max_order_date
FROM typed GROUP BY source_file
"""

LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT CAST(try_strptime(CASE WHEN order_date IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None')
                  THEN NULL ELSE order_date END, '%Y-%m-%d') AS DATE) AS od,
         CAST(loaded_at AS DATE) AS ld
  FROM orders_raw)
SELECT strftime(od, '%Y-%m') AS order_month, count(*) AS rows, count_if(date_diff('day', od, ld) > 1) AS late_rows,
       CAST(max(date_diff('day', od, ld)) AS INTEGER) AS max_lag_days,
       count_if(ld > CAST(date_trunc('month', od) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS DATE)) AS rows_after_month_close
FROM d WHERE od IS NOT NULL GROUP BY 1
"""

ORPHAN_PRODUCTS_SQL = """
WITH o AS (SELECT product_id, count(*) AS order_rows, min(loaded_at) AS first_seen FROM orders_raw
           WHERE product_id IS NOT NULL GROUP BY 1),
i AS (SELECT product_id, count(*) AS snapshot_rows FROM inventory_raw WHERE product_id IS NOT NULL GROUP BY 1),
u AS (SELECT coalesce(o.product_id, i.product_id) AS product_id, coalesce(order_rows, 0) AS order_rows,
             coalesce(snapshot_rows, 0) AS snapshot_rows, first_seen FROM o FULL OUTER JOIN i USING (product_id))
SELECT * FROM u WHERE product_id NOT IN (SELECT product_id FROM products)
"""

CATALOGUE_PRICE_MISMATCH_SQL = with_clean_tables_sql("""
, j AS (SELECT c.order_id, c.product_id, c.unit_price, p.unit_price AS list_price,
               round_even((c.unit_price - p.unit_price) * 100, 0) / 100 + 0.0 AS price_diff
        FROM clean_orders c JOIN products p USING (product_id) WHERE abs(c.unit_price - p.unit_price) > 0.005)
SELECT order_id, product_id, unit_price, list_price, price_diff,
       round_even(price_diff / list_price * 100 * 100, 0) / 100 + 0.0 AS price_diff_pct FROM j
""")

CATEGORY_MISMATCH_SQL = with_clean_tables_sql("""
SELECT c.product_id, p.category AS catalogue_category, count(*) AS orders,
       count_if(c.category IS NULL OR c.category <> p.category) AS mismatched_orders,
       count_if(c.category IS NULL) AS null_category_orders
FROM clean_orders c JOIN products p USING (product_id) GROUP BY 1, 2
HAVING count_if(c.category IS NULL OR c.category <> p.category) > 0
""")

CLEANING_AUDIT_SQL = with_clean_tables_sql(f"""
, typed AS ({TYPED_ORDERS_SQL}),
r AS (SELECT count(*) AS rows_read, count_if(quantity IS NULL OR unit_price IS NULL) AS incomplete_rows FROM typed),
k AS (SELECT count(*) AS rows_kept, CAST(coalesce(sum(is_quantity_outlier), 0) AS BIGINT) AS quantity_outliers
      FROM clean_orders),
b AS (SELECT CAST(coalesce(sum(below_reorder), 0) AS BIGINT) AS products_below_reorder FROM inventory_current)
SELECT rows_read, incomplete_rows, rows_read - incomplete_rows - rows_kept AS duplicate_rows, rows_kept,
       quantity_outliers, products_below_reorder FROM r, k, b
""")

_COLS = ", ".join(ORDER_COLUMNS)
DUPLICATE_CONFLICTS_SQL = f"""
WITH g AS (
  SELECT order_id, count(*) AS copies, count(DISTINCT ({_COLS})) AS distinct_versions,
         list_filter([{", ".join(f"CASE WHEN count(DISTINCT {c}) + CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END > 1 THEN '{c}' END" for c in ORDER_COLUMNS)}],
                     lambda x: x IS NOT NULL) AS differing_columns
  FROM orders_raw WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT * FROM g WHERE distinct_versions > 1
"""
