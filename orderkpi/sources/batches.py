"""Tables that are built up from batches of landed files.

A ledger beside the data has one row per batch, written as one file after the
batch's data. So a batch is recorded whole or not at all. Readers only see what
is recorded, files of recorded batches are skipped when they come again, and a
batch that was stopped is simply written anew.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderkpi.sources.sinks import write_partitioned

LEDGER_SCHEMA = "batch int, files array<string>, buckets array<int>"
#: Buckets that a table's keys are hashed to, unless it is given another number.
BUCKETS = 32


class Ledger:
    """The recorded batches of the table at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, os.path.join(root, "_recorded")

    def rows(self) -> DataFrame:
        """``batch``, its ``files`` and the ``buckets`` that it rewrote."""
        try:
            rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)
            rows.schema
            return rows
        except AnalysisException:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def unseen(self, rows: DataFrame, file: str = "source_file") -> DataFrame:
        """The rows whose ``file`` is in no recorded batch."""
        seen = self.rows().select(F.explode("files").alias(file))
        return rows.join(F.broadcast(seen), file, "left_anti").select(*rows.columns)

    def record(self, batch: int, files: list[str], buckets: list[int]) -> None:
        self.spark.createDataFrame([(batch, files, buckets)], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


class AppendedTable:
    """A table to which every batch of files adds its rows.

    ``merge`` makes one state of rows that belong together, such as copies of an
    order, whenever the table is read. So a batch costs as much as its own rows
    do, however large the table is.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str,
                 merge: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.data, self.merge = spark, os.path.join(root, "appended"), merge
        self.schema = T.DataType.fromDDL(schema) if isinstance(schema, str) else schema
        self.ledger = Ledger(spark, root)

    def add(self, rows: DataFrame) -> None:
        """Add the rows of files that aren't in the table yet."""
        new = self.ledger.unseen(rows)
        files = new.agg(F.collect_set("source_file")).first()[0]
        if files:
            batch = self.ledger.rows().count()
            new.write.mode("overwrite").parquet(os.path.join(self.data, f"batch={batch}"))
            self.ledger.record(batch, files, [])

    def read(self) -> DataFrame:
        batches = self.ledger.rows().count()
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.IntegerType())])
        return self.merge(self.spark.read.schema(schema).parquet(self.data).where(F.col("batch") < batches).drop("batch"))


class BucketedTable:
    """A table of keyed rows that a batch changes by rewriting the buckets of
    its keys.

    Each bucket has two places. A batch writes the one that isn't in use, which
    replaces what was left there, and recording the batch makes it the one in
    use. How often a bucket was rewritten tells which one that is. The number
    of buckets has to stay the same for a table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, buckets: int = BUCKETS):
        self.spark, self.data, self.schema = spark, os.path.join(root, "buckets"), T.DataType.fromDDL(schema)
        self.bucket = F.pmod(F.hash(key), F.lit(buckets)).cast("int")
        self.ledger = Ledger(spark, root)

    def _places(self) -> dict[int, int]:
        """The place in use of each bucket that has been written."""
        times = self.ledger.rows().select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
        return {row["bucket"]: row["count"] % 2 for row in times.collect()}

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The table, or some of its buckets."""
        places = self._places()
        paths = [os.path.join(self.data, f"place={place}", f"bucket={bucket}") for bucket, place in places.items()
                 if buckets is None or bucket in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``."""
        return [row[0] for row in rows.select(self.bucket).distinct().collect()]

    def update(self, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], file: str = "source_file") -> bool:
        """Change the table by the rows of files that aren't in it yet; ``file``
        is the column that names them.

        ``merge`` gets the buckets of their keys and the rows, and returns what
        these buckets hold from now on: a row at least for each key that has
        one or is new. Returns whether there was anything new.
        """
        new = self.ledger.unseen(rows, file)
        files, buckets = new.agg(F.collect_set(file), F.collect_set(self.bucket)).first()
        if not files:
            return False
        places = self._places()
        following = F.create_map(*[F.lit(n) for b in buckets for n in (b, 1 - places.get(b, 0))])
        merged = merge(self.read(buckets), new).select(*self.schema.names, self.bucket.alias("bucket"))
        write_partitioned(merged.withColumn("place", following[F.col("bucket")]), self.data, "place", "bucket")
        self.ledger.record(self.ledger.rows().count(), files, buckets)
        return True
