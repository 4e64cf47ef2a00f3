"""Near duplicates by SimHash, joined through counts of bits.

A fingerprint is cut into 32 segments of two bits. The number of bits set in
each segment places it in a space where the Manhattan distance never exceeds
the number of differing bits, so a range join there loses no pair. The grid
for that join comes from six bands of segments: a difference of three touches
at most three bands, so two fingerprints in range agree on all counts of some
three bands and meet in that cell. Every pair that meets is verified exactly.

Copies of a popular text have many fingerprints close together, whose pairs
would grow with the square of their number. So fingerprints within two bits
are linked first, through the value between them, which takes 65 rows for each
fingerprint whatever its surroundings. The grid then only compares what is
not yet linked to the most frequent group of a cell.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderkpi.llm.components import connected_components
from orderkpi.llm.texts import ascii_words, byte_values
from orderkpi.session import checkpoint_dir

#: Fingerprints link at this many differing bits or fewer.
MAX_BITS = 3
#: Widths in bits of the bands that the grid is made of.
BANDS = (12, 12, 10, 10, 10, 10)


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included."""
    words = ascii_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-1]))
    count = max(1, len(words) - shingle + 1)
    last = (ends - 1)[min(shingle, len(words)) - 1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(starts[:count].tolist(), last.tolist())),
                         "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 14):
        block = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a long; null counts as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in byte_values(texts)], np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


def find_near_duplicates(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that links lead to.

    Texts without words have fingerprint zero and link like any other. Rows
    that repeat an id stay; a null id counts only where a whole component has
    no other. An empty table gives an empty result.
    """
    checkpoint_dir(documents.sparkSession)
    marks = documents.select("doc_id", fingerprints(F.col("text"), shingle).alias("bits")).checkpoint()
    values = marks.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = link_fingerprints(values.select("bits"))
    grouped = values.join(linked, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_value = grouped.join(first, "component").select("bits", "component_id")
    return marks.join(by_value, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """One document of each component, with all its columns: the one with the
    smallest id, a missing id last. Rows that repeat an id are told apart by
    their values, so each component keeps exactly one row."""
    checkpoint_dir(documents.sparkSession)
    row, values = F.struct(*[documents[c] for c in documents.columns]).alias("row"), F.xxhash64(*[documents[c] for c in documents.columns])
    key = F.struct(documents["doc_id"].isNull().alias("unnamed"), documents["doc_id"].alias("id"), values.alias("values"))
    marks = documents.select(key.alias("key"), fingerprints(documents["text"], shingle).alias("bits")).checkpoint()
    firsts = marks.groupBy("bits").agg(F.min("key").alias("key")).checkpoint()
    linked = link_fingerprints(firsts.select("bits"))
    kept = (firsts.join(linked, "bits", "left").groupBy(F.coalesce("component", "bits").alias("component"))
            .agg(F.min("key").alias("first")).select("first", F.col("first.values").alias("values")))
    same = Window.partitionBy("first").orderBy("values")
    return (documents.select(row, key.alias("key"), values.alias("values")).join(kept, "values").where("key <=> first")
            .withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*"))


def link_fingerprints(values: DataFrame) -> DataFrame:
    """``bits`` and ``component`` of each distinct fingerprint that has another
    one within ``MAX_BITS`` bits."""
    close = connected_components(_within_two_bits(values)).withColumnRenamed("node", "bits")
    labelled = values.join(close, "bits", "left").withColumn("component", F.coalesce("component", "bits")).checkpoint()
    far = _across_components(labelled)
    joined = connected_components(far).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return (labelled.join(joined, "component", "left")
            .select("bits", F.coalesce("joined", "component").alias("component")))


def _within_two_bits(values: DataFrame) -> DataFrame:
    """Edges that connect all fingerprints at one or two differing bits."""
    near = F.array(F.col("bits"), *[F.col("bits").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)])
    around = Window.partitionBy("middle").orderBy("bits")
    return (values.select(F.explode(near).alias("middle"), "bits")
            .select(F.first("bits").over(around).alias("a"), F.col("bits").alias("b")).where("a != b"))


def _across_components(labelled: DataFrame) -> DataFrame:
    """Edges between components that have fingerprints within ``MAX_BITS`` bits."""
    counts = _sorted_segments(F.col("bits"))
    masks = [sum(band) for band in combinations(_band_masks(), len(BANDS) - MAX_BITS)]
    cells = F.array(*[F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(_signed(mask))).alias("cell"))
                      for i, mask in enumerate(masks)])
    placed = labelled.select(F.explode(cells).alias("at"), "bits", "component").select("at.*", "bits", "component")
    mixed = (placed.groupBy("grid", "cell").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                F.mode("component").alias("usual"))
             .where("low < high").select("grid", "cell", "usual"))
    rare = (placed.join(mixed, ["grid", "cell"]).where("component != usual")
            .select("grid", "cell", F.col("bits").alias("other"), F.col("component").alias("b")))
    return (placed.withColumnRenamed("component", "a").join(rare, ["grid", "cell"])
            .where((F.col("a") != F.col("b"))
                   & (F.bit_count(_sorted_segments(F.col("bits")).bitwiseXOR(_sorted_segments(F.col("other")))) <= MAX_BITS)
                   & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= MAX_BITS))
            .select("a", "b").distinct())


def _sorted_segments(bits: Column) -> Column:
    """The two bits of every segment in order, which writes its count of ones
    in unary: the Manhattan distance of counts is then the bits that differ."""
    even = F.lit(0x5555555555555555)
    upper = F.shiftrightunsigned(bits, 1)
    return F.shiftleft(bits.bitwiseAND(upper).bitwiseAND(even), 1).bitwiseOR(bits.bitwiseOR(upper).bitwiseAND(even))


def _band_masks() -> list[int]:
    starts = [sum(BANDS[:i]) for i in range(len(BANDS))]
    return [((1 << width) - 1) << start for width, start in zip(BANDS, starts)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return find_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
