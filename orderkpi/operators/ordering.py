"""Running totals over a global order without a single-partition window.

A window ordered over the whole table moves every row into one task. Here
the rows are range-partitioned on the ordering (Spark samples the keys to
pick the boundaries), the partitioned rows are checkpointed so that their
partition ids are fixed, each partition's total is computed (one row per
partition), the totals are turned into offsets over that small table, and
every row adds its partition's offset to a running sum inside its own
partition. Only the offsets table, whose size is the partition count, is
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderkpi.session import checkpoint_dir

_PART = "_range_part"


def running_totals(df: DataFrame, order: Sequence[Column], values: dict[str, Column], within: Sequence[str] = (),
                   num_partitions: int | None = None) -> DataFrame:
    """Add, for each name in ``values``, the sum of that value over all rows
    up to and including this one in ``order`` (which must be a total order
    for the result to be unique).

    With ``within``, sums start anew for each value of these columns. Rows of
    one value may still fill many partitions."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = df.withColumns({f"_v_{k}": v for k, v in values.items()})
    ranged = (staged.repartitionByRange(n, *within, *order)
              .withColumn(_PART, F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy(_PART, *within).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    before = Window.partitionBy(*within).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col(_PART).alias("_before"), *[F.col(c).alias(f"_w_{c}") for c in within],
                            *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in values])
    same = F.col(_PART) == F.col("_before")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"_w_{c}"))
    upto = Window.partitionBy(_PART, *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(offsets if within else F.broadcast(offsets), same)
    out = out.withColumns({k: F.col(f"_o_{k}") + F.sum(f"_v_{k}").over(upto) for k in values})
    return out.select(*df.columns, *values)
