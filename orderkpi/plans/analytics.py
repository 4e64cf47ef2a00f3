"""Analytical reports over the cleaned order and stock tables.

Conventions: revenue sums are exact sums of cents; "half_up" rounding is half
away from zero. Windows are only ever partitioned by a group key over data
already aggregated to one row per group and month (or product), or ordered
over a calendar of months or days, whose size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderkpi.functions.rounding import exact_sum, half_up, pct, sum_cents
from orderkpi.functions.text import buyer_key, email_domain
from orderkpi.operators.cleaning import latest_copies
from orderkpi.operators.cleaning import with_clean_tables_sql as _with_clean
from orderkpi.operators.ordering import running_totals
from orderkpi.plans.sql_text import half_even_sql as _he
from orderkpi.plans.sql_text import half_up_sql as _hu
from orderkpi.plans.sql_text import pct_sql as _pct
from orderkpi.plans.inputs import (
    cleaned_inventory,
    cleaned_orders,
    cleaned_orders_with_lineage,
    current_inventory,
    orders_raw,
    products,
)

STOCK_COVER_DAYS = 90
STALE_RESTOCK_DAYS = 90
ABC_LIMITS = (0.80, 0.95)
AS_OF_DELAYS = (0, 7, 30, 90)
SMOOTHING_ALPHA = 0.3
TOP_PER_GROUP = 3

WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _money(cents_col):
    return half_up(cents_col / F.lit(100.0), 2)


# ---------------------------------------------------------------- delivery

def variance_histogram(orders: DataFrame) -> DataFrame:
    per_value = (orders.filter(F.col("supplier").isNotNull() & F.col("delivery_variance").isNotNull())
                 .groupBy("supplier", "delivery_variance").agg(F.count(F.lit(1)).alias("orders")))
    supplier_total = F.sum("orders").over(Window.partitionBy("supplier"))
    return per_value.withColumn("share_pct", half_up(F.col("orders") / supplier_total * 100.0, 2))


def variance_percentiles(orders: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles: counts per (supplier, value), then a
    running count over the supplier's distinct values, which are few."""
    per_value = (orders.filter(F.col("supplier").isNotNull() & F.col("delivery_variance").isNotNull())
                 .groupBy("supplier", "delivery_variance").agg(F.count(F.lit(1)).alias("k")))
    w = Window.partitionBy("supplier").orderBy("delivery_variance").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_value.withColumns({"cum": F.sum("k").over(w), "n": F.sum("k").over(Window.partitionBy("supplier"))})

    def nearest_rank(p: int):
        return F.min(F.when(F.col("cum") * 100 >= F.col("n") * p, F.col("delivery_variance")))

    return ranked.groupBy("supplier").agg(F.first("n").alias("n"), nearest_rank(50).alias("p50"),
                                          nearest_rank(90).alias("p90"), nearest_rank(99).alias("p99"))


def late_rate_by_supplier_month(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("supplier").isNotNull() & F.col("order_yearmonth").isNotNull())
            .groupBy("supplier", F.col("order_yearmonth").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("is_late") == 1).alias("late_orders"),
                 half_up(F.avg("delivery_variance"), 2).alias("avg_delivery_variance"))
            .select("supplier", "month", "orders", "late_orders",
                    pct(F.col("late_orders"), F.col("orders"), 1).alias("late_rate_pct"), "avg_delivery_variance"))


def scorecard_trend(orders: DataFrame) -> DataFrame:
    """Suppliers ranked by late rate in each quarter, and how each rank moved
    against the quarter before. Windows run over one row per supplier and
    quarter."""
    per = (orders.filter(F.col("supplier").isNotNull() & F.col("order_year").isNotNull())
           .groupBy("supplier", "order_year", "order_quarter")
           .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("is_late") == 1).alias("late_orders")))
    # Whole tenths of a per cent, half away from zero: 1000 * late / orders.
    tenths = F.expr("(2000 * late_orders + orders) div (2 * orders)")
    ranked = (per.withColumn("late_rate_pct", tenths / 10.0)
              .withColumn("late_rank", F.rank().over(Window.partitionBy("order_year", "order_quarter").orderBy(F.desc("late_rate_pct")))))
    number = F.col("order_year") * 4 + F.col("order_quarter")
    before = Window.partitionBy("supplier").orderBy(number).rangeBetween(-1, -1)
    return (ranked.withColumn("prev_rank", F.max("late_rank").over(before))
            .withColumn("rank_change", F.col("late_rank") - F.col("prev_rank")))


def cancellations(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("supplier").isNotNull() & F.col("order_year").isNotNull()
                          & F.col("order_quarter").isNotNull())
            .groupBy("supplier", "order_year", "order_quarter")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("status") == "Cancelled").alias("cancelled"))
            .withColumn("cancel_rate_pct", pct(F.col("cancelled"), F.col("orders"), 1)))


# ---------------------------------------------------------------- products

def abc_classes(orders: DataFrame) -> DataFrame:
    """Products ranked by revenue, with cumulative share and class.
    The running totals are distributed (see operators.ordering)."""
    per_product = (orders.filter(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(sum_cents("revenue").alias("rev_cents")))
    ranked = running_totals(per_product, [F.desc("rev_cents"), F.asc("product_id")],
                            {"cum_cents": F.col("rev_cents"), "revenue_rank": F.lit(1)})
    total = ranked.agg(F.sum("rev_cents")).scalar()
    share_before = (F.col("cum_cents") - F.col("rev_cents")) / total
    a, b = ABC_LIMITS
    return (ranked
            .select("product_id", _money(F.col("rev_cents")).alias("revenue"),
                    F.col("revenue_rank").cast("int").alias("revenue_rank"),
                    half_up(F.col("cum_cents") / total, 6).alias("cumulative_share"),
                    F.when(share_before < a, "A").when(share_before < b, "B").otherwise("C").alias("abc_class")))


def top_per_group(orders: DataFrame, group_col: str, group_alias: str, with_units: bool) -> DataFrame:
    """The three highest-revenue products per group; Spark trims each
    group to its top rows before the shuffle (window group limit)."""
    aggs = [sum_cents("revenue").alias("rev_cents"), F.count("order_id").alias("orders")]
    if with_units:
        aggs.append(F.sum("quantity").alias("units"))
    per = (orders.filter(F.col(group_col).isNotNull() & F.col("product_id").isNotNull())
           .groupBy(F.col(group_col).alias(group_alias), "product_id").agg(*aggs))
    w = Window.partitionBy(group_alias).orderBy(F.desc("rev_cents"), F.asc("product_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= TOP_PER_GROUP)
    cols = [group_alias, "rank", "product_id", _money(F.col("rev_cents")).alias("revenue")]
    if with_units:
        cols.append("units")
    return ranked.select(*cols, "orders")


def robust_quantity_scores(orders: DataFrame) -> DataFrame:
    """Robust z-score of each order's quantity within its product.

    Rows are first counted per product and quantity. Both medians come from
    these counts, and the scores are joined back by product and quantity, so
    no product's rows are gathered into one task."""
    rows = orders.filter(F.col("product_id").isNotNull()).select("order_id", "product_id", "quantity")
    counts = rows.groupBy("product_id", "quantity").agg(F.count(F.lit(1)).alias("n"))
    med = counts.groupBy("product_id").agg(F.percentile("quantity", 0.5, F.col("n")).alias("med"))
    with_med = counts.join(med, "product_id")
    mad = (with_med.groupBy("product_id")
           .agg(F.percentile(F.abs(F.col("quantity") - F.col("med")), 0.5, F.col("n")).alias("mad")))
    scores = with_med.join(mad, "product_id").select("product_id", "quantity", "med", "mad")
    scored = rows.join(scores, ["product_id", "quantity"])
    score = F.when(F.col("mad") != 0, (F.col("quantity") - F.col("med")) / (F.lit(1.4826) * F.col("mad")))
    return (scored.withColumn("score", score)
            .select("order_id", "product_id", "quantity", "score",
                    F.when(F.abs(F.col("score")) > 3.5, 1).otherwise(0).alias("is_anomaly")))


def unsold(catalogue: DataFrame, orders: DataFrame, current: DataFrame) -> DataFrame:
    sold = orders.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    stock = current.select("product_id", "stock_on_hand", "inventory_value")
    return (catalogue.join(sold, "product_id", "left_anti").join(stock, "product_id", "left")
            .select("product_id", "category", "unit_price", "stock_on_hand", "inventory_value"))


# ------------------------------------------------------------------ buyers

def _buyers(orders: DataFrame) -> DataFrame:
    return orders.withColumn("buyer", buyer_key("contact_email")).filter(F.col("buyer").isNotNull())


def buyers(orders: DataFrame) -> DataFrame:
    """Per buyer: orders, revenue, products, first and last order date.
    Cleaned orders hold each order id once, so counting non-null ids counts
    distinct orders; only products need a distinct count (one distinct
    aggregate plans as two hash aggregations, without row expansion)."""
    return (_buyers(orders).groupBy("buyer")
            .agg(F.count("order_id").alias("orders"), half_up(exact_sum("revenue"), 2).alias("revenue"),
                 F.count_distinct("product_id").alias("products"),
                 F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")))


def repeat_buyers(orders: DataFrame) -> DataFrame:
    pairs = (_buyers(orders).filter(F.col("order_yearmonth").isNotNull())
             .select("buyer", F.col("order_yearmonth").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("buyer"))
    return (pairs.withColumn("is_repeat", F.when(F.col("month") > first, 1).otherwise(0))
            .groupBy("month").agg(F.count(F.lit(1)).alias("buyers"), F.sum("is_repeat").cast("long").alias("repeat_buyers"))
            .withColumn("repeat_rate_pct", pct(F.col("repeat_buyers"), F.col("buyers"), 2)))


def email_domains(orders: DataFrame) -> DataFrame:
    b = _buyers(orders).withColumn("domain", email_domain("buyer")).filter(F.col("domain").isNotNull())
    # order ids are unique in cleaned orders: counting them counts distinct orders
    return b.groupBy("domain").agg(F.count_distinct("buyer").alias("buyers"), F.count("order_id").alias("orders"),
                                   half_up(exact_sum("revenue"), 2).alias("revenue"))


# --------------------------------------------------------------- discounts

def discount_bands(orders: DataFrame) -> DataFrame:
    from orderkpi.functions.rounding import half_even
    return (orders.groupBy(half_even("discount", 4).alias("discount"))
            .agg(F.count("order_id").alias("orders"), F.sum("quantity").alias("units"),
                 exact_sum("revenue").alias("revenue"), half_up(F.avg("quantity"), 2).alias("avg_quantity")))


# --------------------------------------------------------------- inventory

def stock_cover(current: DataFrame, orders: DataFrame, days: int = STOCK_COVER_DAYS) -> DataFrame:
    end = orders.agg(F.max("order_date")).scalar()
    recent = (orders.filter(F.col("product_id").isNotNull())
              .filter((F.col("order_date") > F.date_sub(end, days)) & (F.col("order_date") <= end))
              .groupBy("product_id").agg(F.sum("quantity").alias("units_90d")))
    avg_daily = half_up(F.col("units_90d") / float(days), 4)
    return (current.select("product_id", "stock_on_hand").join(recent, "product_id", "left")
            .withColumn("units_90d", F.coalesce("units_90d", F.lit(0.0)))
            .withColumn("avg_daily_units", avg_daily)
            .withColumn("days_of_cover", F.when(F.col("stock_on_hand").isNotNull() & (F.col("avg_daily_units") > 0),
                                                half_up(F.col("stock_on_hand") / F.col("avg_daily_units"), 1))))


def stale_stock(current: DataFrame, days: int = STALE_RESTOCK_DAYS) -> DataFrame:
    since = F.datediff("snapshot_date", "last_restocked")
    return (current.filter(F.col("last_restocked").isNotNull() & (since > days))
            .select("product_id", "snapshot_date", "last_restocked", since.cast("int").alias("days_since_restock"),
                    "stock_on_hand", "inventory_value"))


def stock_value_by_category(current: DataFrame) -> DataFrame:
    return current.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.sum("below_reorder").cast("long").alias("below_reorder_products"),
        F.sum("stock_on_hand").alias("stock_units"), half_up(exact_sum("inventory_value"), 2).alias("inventory_value"))


def snapshot_changes(inventory: DataFrame) -> DataFrame:
    """Stock movement between a product's consecutive snapshot rows; exact
    repeats count once. Each window partition is one product's snapshots."""
    rows = inventory.select("product_id", "snapshot_date", "source_file", "line_no", "stock_on_hand",
                            "category", "reorder_level", "unit_cost", "last_restocked").distinct()
    w = Window.partitionBy("product_id").orderBy("snapshot_date", "source_file", "line_no")
    month_index = F.year("snapshot_date") * 12 + F.month("snapshot_date")
    return (rows.withColumns({"prev_stock": F.lag("stock_on_hand").over(w),
                              "_prev_idx": F.lag(month_index).over(w)})
            .select("product_id", "snapshot_date", "stock_on_hand", "prev_stock",
                    (F.col("stock_on_hand") - F.col("prev_stock")).alias("stock_change"),
                    (month_index - F.col("_prev_idx")).cast("int").alias("months_since_prev")))


# ----------------------------------------------------------------- rollups

def warehouse_category_totals(orders: DataFrame) -> DataFrame:
    agg = (orders.rollup("warehouse", "category")
           .agg(F.grouping_id().alias("_g"), F.count("order_id").alias("orders"),
                half_up(exact_sum("revenue"), 2).alias("revenue")))
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "warehouse").otherwise("total")
    return agg.select(level.alias("level"), "warehouse", "category", "orders", "revenue")


# ------------------------------------------------------------------ backlog

def backlog(latest: DataFrame) -> DataFrame:
    """Orders placed, delivered, open and overdue per warehouse and day.

    Each order adds one where a count rises and takes one off where it falls:
    open from its order date until delivery, overdue from the day after the
    promised one until delivery. These changes are summed per warehouse and
    day, and running sums over the days give the counts."""
    dated = latest.where("order_date IS NOT NULL AND NOT (status <=> 'Cancelled')"
                         " AND NOT (status <=> 'Delivered' AND actual_delivery_days IS NULL)")
    placed = F.col("order_date")
    delivered = F.date_add(placed, F.greatest("actual_delivery_days", F.lit(0)).cast("int"))
    overdue = F.greatest(placed, F.date_add(placed, (F.col("promised_delivery_days") + 1).cast("int")))
    late = F.col("promised_delivery_days").isNotNull() & (F.col("actual_delivery_days").isNull() | (overdue < delivered))
    change = lambda day, **counts: F.struct(day.alias("day"), *[F.lit(counts.get(c, 0)).alias(c) for c in ("placed", "delivered", "overdue")])
    changes = F.array(change(placed, placed=1), F.when(F.col("actual_delivery_days").isNotNull(), change(delivered, delivered=1)),
                      F.when(late, change(overdue, overdue=1)),
                      F.when(late & F.col("actual_delivery_days").isNotNull(), change(delivered, overdue=-1)))
    summed = (dated.select("warehouse", F.explode(F.array_compact(changes)).alias("change"))
              .groupBy("warehouse", "change.day").agg(*[F.sum(f"change.{c}").alias(c) for c in ("placed", "delivered", "overdue")]))
    first, last = (dated.agg(end("order_date")).scalar() for end in (F.min, F.max))
    every = summed.select("warehouse").distinct().select("warehouse", F.explode(F.sequence(first, last)).alias("day"))
    filled = (every.join(summed.withColumnsRenamed({"warehouse": "_warehouse", "day": "_day"}),
                         F.col("warehouse").eqNullSafe(F.col("_warehouse")) & (F.col("day") == F.col("_day")), "left")
              .na.fill(0, ["placed", "delivered", "overdue"]))
    so_far = Window.partitionBy("warehouse").orderBy("day")
    return filled.select("warehouse", "day", "placed", "delivered", F.sum(F.col("placed") - F.col("delivered")).over(so_far).alias("open_orders"),
                         F.sum("overdue").over(so_far).alias("overdue_orders"))


# ------------------------------------------------------------ revenue changes

def change_drivers(orders: DataFrame) -> DataFrame:
    """Each category's monthly revenue change, split into products that are new
    or lost, volume and price.

    A product's month is compared with its calendar month before by moving the
    earlier sums one month on and adding both up, without a join."""
    sums = (orders.where("order_date IS NOT NULL").groupBy("category", "product_id", F.trunc("order_date", "month").alias("month"))
            .agg(sum_cents("revenue").alias("cents"), exact_sum("quantity", 6).alias("units")))
    last = sums.agg(F.max("month")).scalar()
    first = sums.agg(F.min("month")).scalar()
    now = sums.select("category", "product_id", "month", F.struct("cents", "units").alias("now"), F.lit(None).alias("before"))
    before = sums.select("category", "product_id", F.add_months("month", 1).alias("month"), F.lit(None).alias("now"), F.struct("cents", "units").alias("before"))
    both = (now.unionByName(before).where((F.col("month") > first) & (F.col("month") <= last))
            .groupBy("category", "product_id", "month").agg(F.max("now").alias("now"), F.max("before").alias("before")))
    volume = F.coalesce((F.col("now.units") - F.col("before.units")) * F.try_divide("before.cents", F.nullif("before.units", F.lit(0.0))), F.lit(0.0))
    stays = F.col("now").isNotNull() & F.col("before").isNotNull()
    total = lambda value: half_up(F.coalesce(F.sum(value), F.lit(0.0)) / 100.0, 2)
    return both.groupBy("category", F.date_format("month", "yyyy-MM").alias("month")).agg(
        total(F.col("before.cents")).alias("prev_revenue"), total(F.col("now.cents")).alias("revenue"),
        total(F.when(F.col("before").isNull(), F.col("now.cents"))).alias("new_products"),
        total(F.when(F.col("now").isNull(), -F.col("before.cents"))).alias("lost_products"),
        total(F.when(stays, volume)).alias("volume_effect"),
        total(F.when(stays, F.col("now.cents") - F.col("before.cents") - volume)).alias("price_effect"))


# -------------------------------------------------------------- time series

def _monthly_cents(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("order_yearmonth").isNotNull())
            .groupBy(F.col("order_yearmonth").alias("month")).agg(sum_cents("revenue").alias("c")))


def running_revenue(orders: DataFrame) -> DataFrame:
    """Monthly, year-to-date and all-time revenue. The windows run over one
    row per month."""
    m = _monthly_cents(orders)
    ytd = Window.partitionBy(F.substring("month", 1, 4)).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    allt = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return m.select("month", _money(F.col("c")).alias("monthly_revenue"),
                    _money(F.sum("c").over(ytd)).alias("ytd_revenue"),
                    _money(F.sum("c").over(allt)).alias("cumulative_revenue"))


def _month_calendar(monthly: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last month present."""
    bounds = monthly.agg(F.to_date(F.min("month"), "yyyy-MM").alias("lo"), F.to_date(F.max("month"), "yyyy-MM").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("d"))
    return days.select(F.date_format("d", "yyyy-MM").alias("month"))


def rolling_three_months(orders: DataFrame) -> DataFrame:
    m = _monthly_cents(orders)
    filled = _month_calendar(m).join(m, "month", "left").withColumn("c", F.coalesce("c", F.lit(0)))
    w = Window.orderBy("month").rowsBetween(-2, 0)
    return filled.select("month", _money(F.col("c")).alias("monthly_revenue"),
                         _money(F.sum("c").over(w)).alias("rolling_3m_revenue"),
                         F.count(F.lit(1)).over(w).cast("int").alias("months_in_window"),
                         half_up(F.sum("c").over(w) / F.count(F.lit(1)).over(w) / 100.0, 2).alias("rolling_3m_avg"))


def year_over_year(orders: DataFrame) -> DataFrame:
    m = _monthly_cents(orders).select("month", _money(F.col("c")).alias("monthly_revenue"))
    prev = m.select(F.date_format(F.add_months(F.to_date("month", "yyyy-MM"), 12), "yyyy-MM").alias("month"),
                    F.col("monthly_revenue").alias("prev_year_revenue"))
    growth = F.try_divide(F.col("monthly_revenue") - F.col("prev_year_revenue"), F.nullif("prev_year_revenue", F.lit(0.0)))
    return (m.join(prev, "month", "left")
            .select("month", "monthly_revenue", "prev_year_revenue", half_up(growth * 100.0, 2).alias("yoy_growth_pct")))


def quarter_over_quarter(orders: DataFrame) -> DataFrame:
    q = (orders.filter(F.col("order_year").isNotNull()).groupBy("order_year", "order_quarter")
         .agg(_money(sum_cents("revenue")).alias("revenue")))
    idx = F.col("order_year") * 4 + F.col("order_quarter")
    prev = q.select((idx + 1).alias("_idx"), F.col("revenue").alias("prev_quarter_revenue"))
    growth = F.try_divide(F.col("revenue") - F.col("prev_quarter_revenue"), F.nullif("prev_quarter_revenue", F.lit(0.0)))
    return (q.withColumn("_idx", idx).join(prev, "_idx", "left")
            .select("order_year", "order_quarter", "revenue", "prev_quarter_revenue",
                    half_up(growth * 100.0, 2).alias("qoq_growth_pct")))


def daily_volume(orders: DataFrame) -> DataFrame:
    dated = orders.filter(F.col("order_date").isNotNull())
    per_day = dated.groupBy("order_date").agg(F.count("order_id").alias("orders"), F.sum("quantity").alias("units"),
                                              sum_cents("revenue").alias("c"))
    days = dated.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("order_date"))
    return (days.join(per_day, "order_date", "left")
            .select("order_date", F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("units", F.lit(0.0)).alias("units"), _money(F.coalesce("c", F.lit(0))).alias("revenue")))


def weekdays(orders: DataFrame) -> DataFrame:
    dated = orders.filter(F.col("order_date").isNotNull())
    wd = (F.dayofweek("order_date") + 5) % 7 + 1
    per = dated.groupBy(wd.alias("weekday")).agg(F.count("order_id").alias("orders"), sum_cents("revenue").alias("c"))
    total = per.agg(F.sum("c")).scalar()
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return (per
            .select(F.col("weekday").cast("int").alias("weekday"), F.element_at(names, F.col("weekday").cast("int")).alias("weekday_name"),
                    "orders", (F.col("c") / 100.0).alias("revenue"),
                    pct(F.col("c"), total, 2).alias("revenue_share_pct")))


def revenue_as_of(orders_with_lineage: DataFrame, delays=AS_OF_DELAYS) -> DataFrame:
    """Revenue of each month as known at fixed delays after month end: one
    conditional sum per delay in a single aggregation, then unpivoted."""
    dated = orders_with_lineage.filter(F.col("order_date").isNotNull())
    month_end = F.last_day("order_date")
    load_day = F.to_date("loaded_at")
    per = dated.groupBy(F.col("order_yearmonth").alias("month")).agg(
        sum_cents("revenue").alias("final_c"),
        *[F.coalesce(sum_cents(F.when(load_day <= F.date_add(month_end, d), F.col("revenue"))), F.lit(0.0)).alias(f"d{d}")
          for d in delays])
    stacked = per.select("month", "final_c", F.explode(F.array(*[
        F.struct(F.lit(d).alias("delay_days"), F.col(f"d{d}").alias("as_of_c")) for d in delays])).alias("x"))
    return stacked.select("month", F.col("x.delay_days").cast("int").alias("delay_days"),
                          _money(F.col("x.as_of_c")).alias("revenue_as_of"), _money(F.col("final_c")).alias("final_revenue"),
                          pct(F.col("x.as_of_c"), F.col("final_c"), 2).alias("pct_of_final"))


def smoothed_category_revenue(orders: DataFrame, alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    """Exponential smoothing of monthly revenue per category.

    Revenue is first reduced to one row per (category, month). Each
    category's months (bounded by its date span, gaps filled with 0) are then
    folded in calendar order by ``aggregate`` inside the JVM."""
    m = (orders.filter(F.col("category").isNotNull() & F.col("order_yearmonth").isNotNull())
         .groupBy("category", F.col("order_yearmonth").alias("month")).agg(sum_cents("revenue").alias("c")))
    per_cat = m.groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("month"), F.col("c")))).alias("by_month"),
        F.to_date(F.min("month"), "yyyy-MM").alias("lo"), F.to_date(F.max("month"), "yyyy-MM").alias("hi"))
    months = F.transform(F.sequence("lo", "hi", F.expr("interval 1 month")), lambda d: F.date_format(d, "yyyy-MM"))
    series = per_cat.select("category", F.transform(months, lambda mo: F.struct(
        mo.alias("month"), (F.coalesce(F.element_at("by_month", mo), F.lit(0.0)) / 100.0).alias("revenue"))).alias("s"))
    empty = F.array().cast("array<struct<month:string,revenue:double,smoothed:double,forecast_next:double>>")

    def step(acc, x):
        prev = F.element_at(acc, -1)
        smoothed = F.when(F.size(acc) == 0, x["revenue"]).otherwise(
            F.lit(alpha) * x["revenue"] + F.lit(1.0 - alpha) * prev["smoothed"])
        forecast = F.when(F.size(acc) == 0, F.lit(None).cast("double")).otherwise(prev["smoothed"])
        return F.concat(acc, F.array(F.struct(x["month"].alias("month"), x["revenue"].alias("revenue"),
                                              smoothed.alias("smoothed"), forecast.alias("forecast_next"))))

    folded = series.select("category", F.aggregate("s", empty, step).alias("rows"))
    return folded.select("category", F.inline("rows"))


# ------------------------------------------------------------ added reports

def lead_time_drift(orders: DataFrame) -> DataFrame:
    """Per supplier and calendar quarter: mean delivery variance of orders
    with a known delivery, that of the supplier's preceding calendar quarter
    (null when it had none) and the change between the two rounded means."""
    known = orders.filter(F.col("supplier").isNotNull() & F.col("order_year").isNotNull()
                          & F.col("delivery_variance").isNotNull())
    q = (known.groupBy("supplier", "order_year", "order_quarter")
         .agg(F.count(F.lit(1)).alias("orders"), half_up(F.avg("delivery_variance"), 2).alias("avg_delivery_variance"))
         .withColumn("_idx", F.col("order_year") * 4 + F.col("order_quarter")))
    prev = q.select("supplier", (F.col("_idx") + 1).alias("_idx"), F.col("avg_delivery_variance").alias("prev_quarter_avg"))
    return (q.join(prev, ["supplier", "_idx"], "left")
            .select("supplier", "order_year", "order_quarter", "orders", "avg_delivery_variance", "prev_quarter_avg",
                    half_up(F.col("avg_delivery_variance") - F.col("prev_quarter_avg"), 2).alias("drift_days")))


def reorder_suggestions(current: DataFrame, orders: DataFrame, days: int = STOCK_COVER_DAYS) -> DataFrame:
    """Products below their reorder level (known stock), with the units to
    order so that stock reaches both the reorder level and the units sold in
    the last ``days`` days of order dates."""
    cover = stock_cover(current, orders, days).select("product_id", "units_90d")
    below = current.filter((F.col("below_reorder") == 1) & F.col("stock_on_hand").isNotNull())
    target = F.greatest(F.col("reorder_level"), F.ceil("units_90d"))
    return (below.join(cover, "product_id", "left")
            .select("product_id", "category", "stock_on_hand", "reorder_level", "units_90d",
                    (target - F.col("stock_on_hand")).cast("long").alias("suggested_order_units")))


def supplier_warehouse_delays(orders: DataFrame) -> DataFrame:
    """Late rate and mean delay per (supplier, warehouse) pair, to tell
    delays of a shipping lane from delays of a supplier."""
    return (orders.filter(F.col("supplier").isNotNull() & F.col("warehouse").isNotNull())
            .groupBy("supplier", "warehouse")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("is_late") == 1).alias("late_orders"),
                 half_up(F.avg("delivery_variance"), 2).alias("avg_delivery_variance"))
            .select("supplier", "warehouse", "orders", "late_orders",
                    pct(F.col("late_orders"), F.col("orders"), 1).alias("late_rate_pct"), "avg_delivery_variance"))


CHURN_DAYS = 180


def churned_buyers(orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Buyers whose last dated order is more than ``days`` days before the
    latest order date of all cleaned orders, with their lifetime revenue."""
    latest = orders.agg(F.max("order_date")).scalar()
    per = (_buyers(orders).groupBy("buyer")
           .agg(F.max("order_date").alias("last_order_date"), F.count("order_id").alias("orders"),
                half_up(exact_sum("revenue"), 2).alias("lifetime_revenue")))
    gap = F.datediff(latest, F.col("last_order_date"))
    return (per.filter(gap > days)
            .select("buyer", "last_order_date", gap.cast("int").alias("days_since_last_order"), "orders",
                    "lifetime_revenue"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per first-order month (cohort) and each month in which any of its
    buyers ordered: how many of the cohort's buyers ordered that month and
    their share of the cohort. Works on distinct (buyer, month) pairs; each
    window partition is one buyer's months."""
    pairs = (_buyers(orders).filter(F.col("order_yearmonth").isNotNull())
             .select("buyer", F.col("order_yearmonth").alias("month")).distinct())
    with_cohort = pairs.withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer")))
    active = with_cohort.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("buyers"))
    sizes = active.filter(F.col("month") == F.col("cohort_month")).select("cohort_month", F.col("buyers").alias("cohort_size"))
    since = F.months_between(F.to_date("month", "yyyy-MM"), F.to_date("cohort_month", "yyyy-MM")).cast("int")
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month", since.alias("months_since_first"), "buyers", "cohort_size",
                    pct(F.col("buyers"), F.col("cohort_size"), 2).alias("retention_pct")))


# ------------------------------------------------------------------ runners

def delivery_variance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return variance_histogram(cleaned_orders(spark, data_dir, ('supplier', 'delivery_variance')))


def delivery_variance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return variance_percentiles(cleaned_orders(spark, data_dir, ('supplier', 'delivery_variance')))


def supplier_month_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rate_by_supplier_month(cleaned_orders(spark, data_dir, ('supplier', 'order_yearmonth', 'is_late', 'delivery_variance')))


def supplier_scorecard_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly supplier ranks and their moves."""
    return scorecard_trend(cleaned_orders(spark, data_dir, ("supplier", "order_year", "order_quarter", "is_late")))


def warehouse_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when orders pile up, by the latest copy of each order."""
    columns = ["warehouse", "status", "order_date", "promised_delivery_days", "actual_delivery_days"]
    return backlog(latest_copies(orders_raw(spark, data_dir), columns))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moved each category's revenue from month to month."""
    return change_drivers(cleaned_orders(spark, data_dir, ("category", "product_id", "order_date", "quantity", "revenue")))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations(cleaned_orders(spark, data_dir, ('supplier', 'order_year', 'order_quarter', 'status')))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return abc_classes(cleaned_orders(spark, data_dir, ('product_id', 'revenue')))


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_per_group(cleaned_orders(spark, data_dir, ('order_yearmonth', 'product_id', 'order_id', 'revenue')), "order_yearmonth", "month", with_units=False)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_per_group(cleaned_orders(spark, data_dir, ('category', 'product_id', 'order_id', 'quantity', 'revenue')), "category", "category", with_units=True)


def quantity_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return robust_quantity_scores(cleaned_orders(spark, data_dir, ('order_id', 'product_id', 'quantity')))


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return unsold(products(spark, data_dir), cleaned_orders(spark, data_dir, ("product_id",)),
                  current_inventory(spark, data_dir))


def buyer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers(cleaned_orders(spark, data_dir, ('contact_email', 'order_id', 'revenue', 'product_id', 'order_date')))


def repeat_buyer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_buyers(cleaned_orders(spark, data_dir, ('contact_email', 'order_yearmonth')))


def email_domain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return email_domains(cleaned_orders(spark, data_dir, ('contact_email', 'order_id', 'revenue')))


def discount_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_bands(cleaned_orders(spark, data_dir, ('discount', 'order_id', 'quantity', 'revenue')))


def product_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_cover(current_inventory(spark, data_dir),
                       cleaned_orders(spark, data_dir, ("product_id", "order_date", "quantity")))


def stale_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_stock(current_inventory(spark, data_dir))


def inventory_value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_value_by_category(current_inventory(spark, data_dir))


def inventory_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_changes(cleaned_inventory(spark, data_dir))


def warehouse_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_category_totals(cleaned_orders(spark, data_dir, ('warehouse', 'category', 'order_id', 'revenue')))


def revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_revenue(cleaned_orders(spark, data_dir, ('order_yearmonth', 'revenue')))


def rolling_3_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_three_months(cleaned_orders(spark, data_dir, ('order_yearmonth', 'revenue')))


def yoy_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_over_year(cleaned_orders(spark, data_dir, ('order_yearmonth', 'revenue')))


def qoq_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_over_quarter(cleaned_orders(spark, data_dir, ('order_year', 'order_quarter', 'revenue')))


def daily_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_volume(cleaned_orders(spark, data_dir, ('order_date', 'order_id', 'quantity', 'revenue')))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekdays(cleaned_orders(spark, data_dir, ('order_date', 'order_id', 'revenue')))


def monthly_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_as_of(cleaned_orders_with_lineage(
        spark, data_dir, ("order_date", "order_yearmonth", "revenue", "loaded_at")))


def revenue_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return smoothed_category_revenue(cleaned_orders(spark, data_dir, ('category', 'order_yearmonth', 'revenue')))


def supplier_lead_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return lead_time_drift(cleaned_orders(spark, data_dir, ("supplier", "order_year", "order_quarter",
                                                            "delivery_variance")))


def stock_reorder_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reorder_suggestions(current_inventory(spark, data_dir),
                               cleaned_orders(spark, data_dir, ("product_id", "order_date", "quantity")))


def supplier_delay_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return supplier_warehouse_delays(cleaned_orders(spark, data_dir, ("supplier", "warehouse", "is_late",
                                                                      "delivery_variance")))


def buyer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return churned_buyers(cleaned_orders(spark, data_dir, ("contact_email", "order_date", "order_id", "revenue")))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(cleaned_orders(spark, data_dir, ("contact_email", "order_yearmonth")))


# ------------------------------------------------------------------------
# DuckDB statements computing the same reports over the raw views; the
# tests compare each report with its statement.


_C = "CAST(round(revenue * 100) AS BIGINT)"
_BUYER = r"lower(regexp_replace(contact_email, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'))"
_BUYERS = f", b AS (SELECT *, {_BUYER} AS buyer FROM clean_orders WHERE {_BUYER} <> 'unknown@client.com')\n"

DELIVERY_VARIANCE_HISTOGRAM_SQL = _with_clean(f"""
, d AS (SELECT supplier, delivery_variance, count(*) AS orders FROM clean_orders
        WHERE supplier IS NOT NULL AND delivery_variance IS NOT NULL GROUP BY ALL)
SELECT supplier, delivery_variance, orders,
       {_hu('orders / sum(orders) OVER (PARTITION BY supplier) * 100', 2)} AS share_pct FROM d
""")

DELIVERY_VARIANCE_PERCENTILES_SQL = _with_clean("""
, v AS (SELECT supplier, delivery_variance AS x,
               row_number() OVER (PARTITION BY supplier ORDER BY delivery_variance) AS r,
               count(*) OVER (PARTITION BY supplier) AS n
        FROM clean_orders WHERE supplier IS NOT NULL AND delivery_variance IS NOT NULL)
SELECT supplier, max(n) AS n, min(CASE WHEN r * 100 >= n * 50 THEN x END) AS p50,
       min(CASE WHEN r * 100 >= n * 90 THEN x END) AS p90, min(CASE WHEN r * 100 >= n * 99 THEN x END) AS p99
FROM v GROUP BY supplier
""")

SUPPLIER_MONTH_LATE_RATE_SQL = _with_clean(f"""
SELECT supplier, order_yearmonth AS month, count(*) AS orders, count_if(is_late = 1) AS late_orders,
       {_pct('count_if(is_late = 1)', 'count(*)', 1)} AS late_rate_pct,
       {_hu('avg(delivery_variance)', 2)} AS avg_delivery_variance
FROM clean_orders WHERE supplier IS NOT NULL AND order_yearmonth IS NOT NULL GROUP BY ALL
""")

CANCELLATION_RATES_SQL = _with_clean(f"""
SELECT supplier, order_year, order_quarter, count(*) AS orders, count_if(status = 'Cancelled') AS cancelled,
       {_pct("count_if(status = 'Cancelled')", 'count(*)', 1)} AS cancel_rate_pct
FROM clean_orders WHERE supplier IS NOT NULL AND order_year IS NOT NULL AND order_quarter IS NOT NULL GROUP BY ALL
""")

TOP_PRODUCTS_PER_MONTH_SQL = _with_clean(f"""
, p AS (SELECT order_yearmonth AS month, product_id, sum({_C}) AS c, count(order_id) AS orders
        FROM clean_orders WHERE order_yearmonth IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY c DESC, product_id) AS rk FROM p)
SELECT month, CAST(rk AS INTEGER) AS rank, product_id, {_hu('c / 100.0', 2)} AS revenue, orders FROM r WHERE rk <= 3
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _with_clean(f"""
, p AS (SELECT category, product_id, sum({_C}) AS c, sum(quantity) AS units, count(order_id) AS orders
        FROM clean_orders WHERE category IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY c DESC, product_id) AS rk FROM p)
SELECT category, CAST(rk AS INTEGER) AS rank, product_id, {_hu('c / 100.0', 2)} AS revenue, units, orders
FROM r WHERE rk <= 3
""")

BUYER_SUMMARY_SQL = _with_clean(_BUYERS + f"""
SELECT buyer, count(DISTINCT order_id) AS orders, {_hu(f'sum({_C}) / 100.0', 2)} AS revenue,
       count(DISTINCT product_id) AS products, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM b GROUP BY buyer
""")

REPEAT_BUYER_RATE_SQL = _with_clean(_BUYERS + f"""
, pairs AS (SELECT DISTINCT buyer, order_yearmonth AS month FROM b WHERE order_yearmonth IS NOT NULL),
f AS (SELECT *, min(month) OVER (PARTITION BY buyer) AS first_month FROM pairs)
SELECT month, count(*) AS buyers, CAST(count_if(month > first_month) AS BIGINT) AS repeat_buyers,
       {_pct('count_if(month > first_month)', 'count(*)', 2)} AS repeat_rate_pct
FROM f GROUP BY month
""")

EMAIL_DOMAIN_SUMMARY_SQL = _with_clean(_BUYERS + f"""
SELECT regexp_extract(buyer, '@([^@]*)$', 1) AS domain, count(DISTINCT buyer) AS buyers,
       count(DISTINCT order_id) AS orders, {_hu(f'sum({_C}) / 100.0', 2)} AS revenue
FROM b WHERE contains(buyer, '@') GROUP BY 1
""")

DISCOUNT_BAND_SUMMARY_SQL = _with_clean(f"""
SELECT {_he('discount', 4)} AS discount, count(order_id) AS orders, sum(quantity) AS units,
       sum({_C}) / 100.0 AS revenue, {_hu('avg(quantity)', 2)} AS avg_quantity
FROM clean_orders GROUP BY 1
""")

STALE_INVENTORY_SQL = _with_clean("""
SELECT product_id, snapshot_date, last_restocked,
       CAST(date_diff('day', last_restocked, snapshot_date) AS INTEGER) AS days_since_restock,
       stock_on_hand, inventory_value
FROM inventory_current WHERE last_restocked IS NOT NULL AND date_diff('day', last_restocked, snapshot_date) > 90
""")

INVENTORY_VALUE_BY_CATEGORY_SQL = _with_clean(f"""
SELECT category, count(*) AS products, CAST(sum(below_reorder) AS BIGINT) AS below_reorder_products,
       CAST(sum(stock_on_hand) AS BIGINT) AS stock_units,
       {_hu('sum(CAST(round(inventory_value * 100) AS BIGINT)) / 100.0', 2)} AS inventory_value
FROM inventory_current GROUP BY category
""")

WAREHOUSE_CATEGORY_ROLLUP_SQL = _with_clean(f"""
SELECT CASE grouping(warehouse, category) WHEN 0 THEN 'detail' WHEN 1 THEN 'warehouse' ELSE 'total' END AS level,
       warehouse, category, count(order_id) AS orders, {_hu(f'sum({_C}) / 100.0', 2)} AS revenue
FROM clean_orders GROUP BY ROLLUP (warehouse, category)
""")

_MONTHLY = f", m AS (SELECT order_yearmonth AS month, sum({_C}) AS c FROM clean_orders WHERE order_yearmonth IS NOT NULL GROUP BY 1)\n"

REVENUE_RUNNING_TOTAL_SQL = _with_clean(_MONTHLY + f"""
SELECT month, {_hu('c / 100.0', 2)} AS monthly_revenue,
  {_hu('sum(c) OVER (PARTITION BY left(month, 4) ORDER BY month ROWS UNBOUNDED PRECEDING) / 100.0', 2)} AS ytd_revenue,
  {_hu('sum(c) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) / 100.0', 2)} AS cumulative_revenue
FROM m
""")

ROLLING_3_MONTH_REVENUE_SQL = _with_clean(_MONTHLY + f"""
, cal AS (SELECT strftime(d, '%Y-%m') AS month FROM (
    SELECT unnest(generate_series(min(strptime(month, '%Y-%m')), max(strptime(month, '%Y-%m')), INTERVAL 1 MONTH)) AS d
    FROM m)),
f AS (SELECT cal.month, coalesce(m.c, 0) AS c FROM cal LEFT JOIN m USING (month))
SELECT month, {_hu('c / 100.0', 2)} AS monthly_revenue,
  {_hu('sum(c) OVER w / 100.0', 2)} AS rolling_3m_revenue,
  CAST(count(*) OVER w AS INTEGER) AS months_in_window,
  {_hu('sum(c) OVER w / count(*) OVER w / 100.0', 2)} AS rolling_3m_avg
FROM f WINDOW w AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
""")

YOY_MONTHLY_GROWTH_SQL = _with_clean(_MONTHLY + f"""
, r AS (SELECT month, {_hu('c / 100.0', 2)} AS monthly_revenue FROM m),
p AS (SELECT strftime(strptime(month, '%Y-%m') + INTERVAL 12 MONTH, '%Y-%m') AS month,
             monthly_revenue AS prev_year_revenue FROM r)
SELECT month, monthly_revenue, prev_year_revenue,
  {_hu('(monthly_revenue - prev_year_revenue) / NULLIF(prev_year_revenue, 0) * 100', 2)} AS yoy_growth_pct
FROM r LEFT JOIN p USING (month)
""")

QOQ_GROWTH_SQL = _with_clean(f"""
, q AS (SELECT order_year, order_quarter, {_hu(f'sum({_C}) / 100.0', 2)} AS revenue
        FROM clean_orders WHERE order_year IS NOT NULL GROUP BY 1, 2)
SELECT q.order_year, q.order_quarter, q.revenue, p.revenue AS prev_quarter_revenue,
  {_hu('(q.revenue - p.revenue) / NULLIF(p.revenue, 0) * 100', 2)} AS qoq_growth_pct
FROM q LEFT JOIN q AS p ON p.order_year * 4 + p.order_quarter + 1 = q.order_year * 4 + q.order_quarter
""")

DAILY_ORDER_VOLUME_SQL = _with_clean(f"""
, d AS (SELECT order_date, count(order_id) AS orders, sum(quantity) AS units, sum({_C}) AS c
        FROM clean_orders WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date FROM d)
SELECT cal.order_date, coalesce(d.orders, 0) AS orders, coalesce(d.units, 0.0) AS units,
       {_hu('coalesce(d.c, 0) / 100.0', 2)} AS revenue
FROM cal LEFT JOIN d USING (order_date)
""")

WEEKDAY_PROFILE_SQL = _with_clean(f"""
, w AS (SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, count(order_id) AS orders, sum({_C}) AS c
        FROM clean_orders WHERE order_date IS NOT NULL GROUP BY 1)
SELECT weekday, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][weekday] AS weekday_name, orders,
       c / 100.0 AS revenue, {_pct('c', 'sum(c) OVER ()', 2)} AS revenue_share_pct
FROM w
""")

MONTHLY_REVENUE_AS_OF_SQL = _with_clean(f"""
, l AS (SELECT order_yearmonth AS month, last_day(order_date) AS month_end, CAST(loaded_at AS DATE) AS load_day,
               {_C} AS c FROM clean_orders_lineage WHERE order_date IS NOT NULL),
d AS (SELECT * FROM (VALUES (0), (7), (30), (90)) AS t(delay_days)),
a AS (SELECT month, delay_days, sum(CASE WHEN load_day <= month_end + delay_days THEN c ELSE 0 END) AS as_of,
             sum(c) AS final FROM l, d GROUP BY 1, 2)
SELECT month, CAST(delay_days AS INTEGER) AS delay_days, {_hu('as_of / 100.0', 2)} AS revenue_as_of,
       {_hu('final / 100.0', 2)} AS final_revenue, {_pct('as_of', 'final', 2)} AS pct_of_final
FROM a
""")

PRODUCT_ABC_CLASSES_SQL = _with_clean(f"""
, p AS (SELECT product_id, sum({_C}) AS c FROM clean_orders WHERE product_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER w AS rk, sum(c) OVER (w ROWS UNBOUNDED PRECEDING) AS cum, sum(c) OVER () AS total
      FROM p WINDOW w AS (ORDER BY c DESC, product_id))
SELECT product_id, {_hu('c / 100.0', 2)} AS revenue, CAST(rk AS INTEGER) AS revenue_rank,
       {_hu('cum / total', 6)} AS cumulative_share,
       CASE WHEN (cum - c) / total < 0.8 THEN 'A' WHEN (cum - c) / total < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
""")

UNSOLD_PRODUCTS_SQL = _with_clean("""
SELECT p.product_id, p.category, p.unit_price, i.stock_on_hand, i.inventory_value
FROM products p LEFT JOIN inventory_current i USING (product_id)
WHERE p.product_id NOT IN (SELECT product_id FROM clean_orders WHERE product_id IS NOT NULL)
""")

PRODUCT_STOCK_COVER_SQL = _with_clean(f"""
, e AS (SELECT max(order_date) AS end_day FROM clean_orders),
u AS (SELECT product_id, sum(quantity) AS units FROM clean_orders, e
      WHERE product_id IS NOT NULL AND order_date > end_day - 90 AND order_date <= end_day GROUP BY 1),
j AS (SELECT i.product_id, i.stock_on_hand, coalesce(u.units, 0.0) AS units_90d
      FROM inventory_current i LEFT JOIN u USING (product_id))
SELECT product_id, stock_on_hand, units_90d, {_hu('units_90d / 90.0', 4)} AS avg_daily_units,
       CASE WHEN stock_on_hand IS NOT NULL AND {_hu('units_90d / 90.0', 4)} > 0
            THEN {_hu(f"stock_on_hand / {_hu('units_90d / 90.0', 4)}", 1)} END AS days_of_cover
FROM j
""")

INVENTORY_SNAPSHOT_CHANGES_SQL = _with_clean("""
, s AS (SELECT DISTINCT product_id, snapshot_date, source_file, line_no, stock_on_hand, category, reorder_level,
               unit_cost, last_restocked FROM clean_inventory),
w AS (SELECT *, lag(stock_on_hand) OVER o AS prev_stock,
             lag(year(snapshot_date) * 12 + month(snapshot_date)) OVER o AS prev_idx
      FROM s WINDOW o AS (PARTITION BY product_id ORDER BY snapshot_date, source_file, line_no))
SELECT product_id, snapshot_date, stock_on_hand, prev_stock, stock_on_hand - prev_stock AS stock_change,
       CAST(year(snapshot_date) * 12 + month(snapshot_date) - prev_idx AS INTEGER) AS months_since_prev
FROM w
""")

SUPPLIER_LEAD_TIME_DRIFT_SQL = _with_clean(f"""
, q AS (SELECT supplier, order_year, order_quarter, count(*) AS orders,
               {_hu('avg(delivery_variance)', 2)} AS avg_delivery_variance
        FROM clean_orders WHERE supplier IS NOT NULL AND order_year IS NOT NULL AND delivery_variance IS NOT NULL
        GROUP BY 1, 2, 3)
SELECT q.supplier, q.order_year, q.order_quarter, q.orders, q.avg_delivery_variance,
       p.avg_delivery_variance AS prev_quarter_avg,
       {_hu('q.avg_delivery_variance - p.avg_delivery_variance', 2)} AS drift_days
FROM q LEFT JOIN q AS p ON p.supplier = q.supplier
  AND p.order_year * 4 + p.order_quarter + 1 = q.order_year * 4 + q.order_quarter
""")

STOCK_REORDER_SUGGESTIONS_SQL = _with_clean("""
, e AS (SELECT max(order_date) AS end_day FROM clean_orders),
u AS (SELECT product_id, sum(quantity) AS units FROM clean_orders, e
      WHERE product_id IS NOT NULL AND order_date > end_day - 90 AND order_date <= end_day GROUP BY 1)
SELECT i.product_id, i.category, i.stock_on_hand, i.reorder_level, coalesce(u.units, 0.0) AS units_90d,
       CAST(greatest(i.reorder_level, ceil(coalesce(u.units, 0.0))) - i.stock_on_hand AS BIGINT) AS suggested_order_units
FROM inventory_current i LEFT JOIN u USING (product_id)
WHERE i.below_reorder = 1 AND i.stock_on_hand IS NOT NULL
""")

SUPPLIER_DELAY_BY_WAREHOUSE_SQL = _with_clean(f"""
SELECT supplier, warehouse, count(*) AS orders, count_if(is_late = 1) AS late_orders,
       {_pct('count_if(is_late = 1)', 'count(*)', 1)} AS late_rate_pct,
       {_hu('avg(delivery_variance)', 2)} AS avg_delivery_variance
FROM clean_orders WHERE supplier IS NOT NULL AND warehouse IS NOT NULL GROUP BY ALL
""")

BUYER_CHURN_SQL = _with_clean(_BUYERS + f"""
, latest AS (SELECT max(order_date) AS d FROM clean_orders),
per AS (SELECT buyer, max(order_date) AS last_order_date, count(order_id) AS orders,
               {_hu(f'sum({_C}) / 100.0', 2)} AS lifetime_revenue FROM b GROUP BY buyer)
SELECT buyer, last_order_date, CAST(date_diff('day', last_order_date, latest.d) AS INTEGER) AS days_since_last_order,
       orders, lifetime_revenue
FROM per, latest WHERE date_diff('day', last_order_date, latest.d) > 180
""")

BUYER_COHORT_RETENTION_SQL = _with_clean(_BUYERS + f"""
, pairs AS (SELECT DISTINCT buyer, order_yearmonth AS month FROM b WHERE order_yearmonth IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY buyer) AS cohort_month FROM pairs),
a AS (SELECT cohort_month, month, count(*) AS buyers FROM c GROUP BY 1, 2),
z AS (SELECT cohort_month, buyers AS cohort_size FROM a WHERE month = cohort_month)
SELECT a.cohort_month, a.month,
       CAST(date_diff('month', strptime(a.cohort_month, '%Y-%m'), strptime(a.month, '%Y-%m')) AS INTEGER)
         AS months_since_first,
       a.buyers, z.cohort_size, {_pct('a.buyers', 'z.cohort_size', 2)} AS retention_pct
FROM a JOIN z USING (cohort_month)
""")
