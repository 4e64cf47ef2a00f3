"""How many rows cleaning, erasing and writing send over the network."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderkpi.operators.cleaning import missing_to_null
from orderkpi.operators.dedupe import split_by_keys, split_repeated
from orderkpi.plans import jobs, quality
from orderkpi.sources.schemas import ORDERS_RAW_SCHEMA
from orderkpi.sources.sinks import write_partitioned


def shuffled_bytes(spark, df) -> int:
    """Bytes that the plan of ``df`` writes to shuffles when it runs."""
    def written(node) -> int:
        metric = node.metrics().get("shuffleBytesWritten")
        own = metric.get().value() if metric.isDefined() and node.nodeName() == "Exchange" else 0
        return own + sum(written(node.children().apply(i)) for i in range(node.children().size()))

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
        return written(df._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def single_orders(spark, count: int = 20000):
    """Complete order lines, each of its own order, made up for the test."""
    made = {"order_id": F.concat(F.lit("O"), "id"), "quantity": F.lit("1"), "unit_price": F.lit("2"), "line_no": F.col("id"),
            "category": F.sha2(F.col("id").cast("string"), 512), "source_file": F.sha2((F.col("id") % 7).cast("string"), 256)}
    return spark.range(0, count, 1, 4).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ORDERS_RAW_SCHEMA])


def test_only_rows_of_repeated_orders_need_comparing(spark):
    ids = spark.range(2000).select(F.concat(F.lit("O"), "id").alias("order_id"), F.lit("1").alias("quantity"))
    more = spark.createDataFrame([("O7", "2"), ("O7", "3"), ("NA", "1"), (None, "1"), ("X", None)], "order_id string, quantity string")
    alone, others = split_repeated(ids.unionByName(more), missing_to_null("order_id"), F.col("quantity").isNotNull())
    left = [tuple(r) for r in others.collect()]
    assert {("O7", "1"), ("O7", "2"), ("O7", "3"), ("NA", "1"), (None, "1"), ("X", None)} <= set(left)
    assert len(left) < 20 and alone.count() + len(left) == 2005


def test_months_are_written_without_gathering_their_rows(spark, tmp_path):
    rows = spark.range(0, 100, 1, 2).withColumn("month", F.concat(F.lit("m"), F.col("id") % 3))
    write_partitioned(rows, str(tmp_path / "months"), "month")
    assert [len(list((tmp_path / "months" / f"month=m{n}").glob("*.parquet"))) for n in range(3)] == [2, 2, 2]
    assert spark.read.parquet(str(tmp_path / "months")).count() == 100


def test_only_rows_with_given_keys_need_joining(spark):
    rows = spark.range(2000).select(F.concat(F.lit("b"), "id").alias("buyer")).unionByName(spark.createDataFrame([(None,)], "buyer string"))
    found, others = split_by_keys(rows, F.col("buyer"), spark.createDataFrame([("b7",), ("b9",), ("x",)], "asked string"))
    left = [r.buyer for r in found.collect()]
    assert {"b7", "b9"} <= set(left) and len(left) < 20 and others.count() + len(left) == 2001


def test_lines_that_no_other_equals_are_not_sent(spark):
    lines = single_orders(spark)
    found = quality.repeated_lines_per_file(lines.unionByName(lines.where("line_no = 7")))
    assert shuffled_bytes(spark, found) < 20000 * 40
    assert [(r.repeated_rows, r.distinct_rows) for r in found.collect()] == [(1, 2858)]


def test_orders_with_one_line_are_not_compared(spark):
    lines = single_orders(spark)
    other = lines.where("line_no = 7").withColumn("category", F.lit("other"))
    found = quality.conflicting_copies(lines.unionByName(other))
    assert shuffled_bytes(spark, found) < 20000 * 40
    assert [tuple(r) for r in found.collect()] == [("O7", 2, 2, ["category"])]


def test_orders_with_one_line_are_not_searched_for_copies_to_quarantine(spark):
    lines = single_orders(spark).withColumn("order_id", F.concat("order_id", "category"))
    held = jobs.quarantined_rows(lines.unionByName(lines.where("line_no = 7")))
    assert shuffled_bytes(spark, held) < 20000 * 80
    assert [(r.line_no, r.reason) for r in held.collect()] == [(7, "duplicate")]
