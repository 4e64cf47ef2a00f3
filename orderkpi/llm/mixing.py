"""Mix sources to target weights and deal the result to output shards.

The documents of a source are permuted by a hash and cut into ``BLOCKS``
blocks. A source's target is met by whole passes over its blocks and one last
pass that stops before the target, which gives an exact number of block draws
for each source; the document whose size is nearest to what is then missing
tops it up. A splitting tree then halves the shards
again and again; at each node the draws of every source are divided as if the
left half had drawn its share of all blocks blindly (a multivariate
hypergeometric draw). Shards take disjoint draws, and each shard orders its
documents by itself.

Only tables with a row for each source or block are planned with. Documents
are joined to the plan by source and block, so a source that holds a third of
all rows spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderkpi.llm.texts import WORD
from orderkpi.session import checkpoint_dir

#: Blocks of each source, as a power of two.
BLOCK_BITS = 10
BLOCKS = 1 << BLOCK_BITS
#: Times that a document can be taken.
MOST_COPIES = 3
#: Output shards, a power of two.
SHARDS = 16
#: Parts that each shard is written in at most, as a power of two.
PART_BITS = 8


def cycled_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the column ``source`` in code point order,
    null last. The table has one row for each source."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return sources.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))


def mix(documents: DataFrame, weigh=cycled_weights, shards: int = SHARDS) -> DataFrame:
    """The documents with ``size`` in words, ``source_size``, ``target``,
    ``taken`` words and the ``shards`` that get a copy.

    ``weigh`` adds a ``weight`` to a table of sources. Targets share the size
    of all documents by weight; none is above ``MOST_COPIES`` times its
    source's size, and what exceeds that goes to the others. A null text has
    size zero, null is a source like any other, and rows that repeat an id are
    taken together. The same documents always give the same mix. Other columns
    stay as they are, whatever their names, but for those that the mix adds.
    """
    checkpoint_dir(documents.sparkSession)
    columns = [F.col("row")[c].alias(c) for c in documents.columns if c not in _ADDED]
    documents = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"), "doc_id", "text", "source")
    sized = _placed(documents).select("source", "size", "order", "block").checkpoint()
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("words")).checkpoint()
    sources = _targets(weigh(blocks.groupBy("source").agg(F.sum("words").alias("source_size"))))
    plan = _last_pass(sized, blocks, sources).checkpoint()
    draws = _dealt(plan, shards)
    at_block = _by_source(blocks.select("source", "block"), plan.drop("draws"))
    at_block = _join(_by_source(at_block, _top_up(_join(sized, at_block, "inner"))), draws, "left")
    extra = F.when((F.col("order") <= F.col("last_order")) | F.coalesce(F.col("order") == F.col("top_up"), F.lit(False)), 1).otherwise(0)
    given = F.concat(F.coalesce("draws", F.array().cast("array<int>")), F.array(F.pmod("order", F.lit(shards)).cast("int")))
    return (_join(_placed(documents), at_block, "inner").withColumn("copies", F.col("passes") + extra)
            .select(*columns, "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    F.slice(given, F.lit(1), F.col("copies")).alias("shards")))


_ADDED = ("size", "source_size", "target", "taken", "shards")


def write_order(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each copy that a shard gets, in random order in each shard.

    Ranges of that order go to tasks of their own, so shards of any size are
    sorted and written in parts."""
    row = F.struct(*[mixed[c] for c in columns]).alias("row")
    copies = mixed.select(row, F.explode("shards").alias("shard")).withColumn("order", F.xxhash64("row.doc_id", "shard"))
    return (copies.withColumn("part", F.shiftright("order", 64 - PART_BITS)).repartition("shard", "part")
            .sortWithinPartitions("shard", "part", "order").select("row.*"))


def _placed(documents: DataFrame) -> DataFrame:
    """Add each document's size, its place in the permutation and its block."""
    order = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.withColumns({"size": size, "order": order}).withColumn(
        "block", F.shiftright("order", 63 - BLOCK_BITS).cast("int"))


def _join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on source and block, null sources included."""
    other = right.withColumnsRenamed({"source": "_source", "block": "_block"})
    return (left.join(other, left["source"].eqNullSafe(other["_source"]) & (left["block"] == other["_block"]), how)
            .drop("_source", "_block"))


def _by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add the columns of a table with at most one row for each source."""
    other = right.withColumnRenamed("source", "_source")
    return left.join(other, left["source"].eqNullSafe(other["_source"]), "left").drop("_source")


def _targets(sources: DataFrame) -> DataFrame:
    """Share the whole size by weight among the sources that aren't full.

    In order of the level at which a source is full, it is full if the level
    that the remaining size reaches among it and all later ones is as high.
    """
    full = F.lit(float(MOST_COPIES)) * F.col("source_size")
    order = Window.orderBy("full_at", F.asc_nulls_last("source"))
    whole, before = Window.partitionBy(), order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    is_full = F.col("full_at") <= F.col("level")
    levels = (sources.withColumn("full_at", full / F.col("weight")).withColumn("level", left / weight)
              .withColumn("last_level", F.min(F.when(~is_full, F.struct("full_at", "level"))).over(whole)["level"]))
    return levels.select("source", "source_size", F.when(is_full, full).otherwise(F.col("weight") * F.col("last_level")).alias("target"))


def _last_pass(sized: DataFrame, blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source the number of whole passes, the last document that one
    more pass takes, the words then missing and the number of block draws."""
    passes = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("int")
    wanted = sources.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    up_to = Window.partitionBy("source").orderBy("block")
    sums = blocks.select("source", "block", (F.sum("words").over(up_to) - F.col("words")).alias("before"), "words")
    edge = (_by_source(sums, wanted.select("source", "rest")).where("before < rest AND rest <= before + words")
            .select("source", "block", "before", "rest"))
    so_far = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("order"))
    fits = F.col("so_far") <= F.col("rest")
    last = (_join(sized, edge, "inner").withColumn("so_far", so_far).groupBy("source")
            .agg(F.coalesce(F.max(F.when(fits, F.col("order"))), F.shiftleft(F.min("block").cast("long"), 63 - BLOCK_BITS) - 1)
                 .alias("last_order"),
                 (F.min("rest") - F.coalesce(F.max(F.when(fits, F.col("so_far"))), F.min("before"))).alias("missing")))
    last_order = F.coalesce("last_order", F.lit(-1))
    partial = F.when(last_order >= 0, F.shiftright(last_order, 63 - BLOCK_BITS) + 1).otherwise(0)
    return _by_source(wanted, last).select(
        "source", "source_size", "target", "passes", last_order.alias("last_order"), F.coalesce("missing", F.lit(0.0)).alias("missing"),
        (F.col("passes") * BLOCKS + partial).cast("int").alias("draws"))


def _top_up(planned: DataFrame) -> DataFrame:
    """For each source the place of the document, among those that the last
    pass leaves out, that comes nearest to what is missing, if any helps."""
    off = F.abs(F.col("missing") - F.col("size"))
    return (planned.where((F.col("order") > F.col("last_order")) & (off < F.col("missing")))
            .groupBy("source").agg(F.min(F.struct(off.alias("off"), "order"))["order"].alias("top_up")))


def _dealt(plan: DataFrame, shards: int) -> DataFrame:
    """``source``, ``block`` and the shards of its ``draws``, pass by pass."""
    quotas = plan.where("draws > 0").select(F.lit(0).alias("node"), "source", "draws")
    for level in range(shards.bit_length() - 1):
        halves = quotas.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("source", "draws"))).alias("quotas"))
        quotas = (halves.select("node", F.explode(_left_half(level)).alias("half"))
                  .select(F.inline(F.array(F.struct((F.col("node") * 2).alias("node"), "half.source", F.col("half.left").alias("draws")),
                                           F.struct((F.col("node") * 2 + 1).alias("node"), "half.source",
                                                    F.col("half.right").alias("draws")))))
                  .where("draws > 0"))
    by_shard = Window.partitionBy("source").orderBy("node")
    until = F.sum("draws").over(by_shard).cast("int")
    return (quotas.select("source", F.col("node").alias("shard"), "draws", until.alias("until"))
            .select("source", "shard", F.explode(F.sequence(F.col("until") - F.col("draws"), F.col("until") - 1)).alias("draw"))
            .groupBy("source", (F.col("draw") % BLOCKS).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("draw", "shard")))["shard"].alias("draws")))


def _left_half(level: int) -> Column:
    """Divide a node's quotas: its left half takes half of all draws, one by
    one without looking, and each source gives as many as were drawn from it."""
    pool = F.aggregate("quotas", F.lit(0), lambda total, quota: total + quota["draws"])
    halves = "array<struct<source: string, left: int, right: int>>"

    def draw(state: Column, at: Column, quota: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(level), F.col("node"), quota["source"], at), F.lit(1 << 30)) / (1 << 30)
        taken = F.when(chance * state["pool"] < state["wanted"], 1).otherwise(0)
        return F.struct((state["pool"] - 1).alias("pool"), (state["wanted"] - taken).alias("wanted"))

    def visit(state: Column, quota: Column) -> Column:
        after = F.aggregate(F.sequence(F.lit(1), quota["draws"]), F.struct(state["pool"].alias("pool"), state["wanted"].alias("wanted")),
                            lambda inner, at: draw(inner, at, quota))
        return F.transform(F.array(after), lambda rest: F.struct(
            rest["pool"].alias("pool"), rest["wanted"].alias("wanted"),
            F.concat(state["halves"], F.array(F.struct(
                quota["source"].alias("source"), (state["wanted"] - rest["wanted"]).alias("left"),
                (quota["draws"] - state["wanted"] + rest["wanted"]).alias("right")))).alias("halves")))[0]

    start = F.struct(pool.alias("pool"), (pool / 2).cast("int").alias("wanted"), F.array().cast(halves).alias("halves"))
    return F.aggregate("quotas", start, visit, lambda state: state["halves"])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document the mix of all sources takes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix(documents.select("doc_id", "text", "source")).select("doc_id", "size", "source_size", "target", "taken", "shards")
