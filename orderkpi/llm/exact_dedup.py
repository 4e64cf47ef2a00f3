"""Exact duplicates: group documents by a 128-bit content hash.

Only hashes and ids are shuffled. The bytes inside the groups are compared in
a second pass that sends on only the texts of possible duplicates, one copy
of each per task, so a text that fills a third of the table costs no more than
any other. Should a hash cover different texts, groups are divided.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderkpi.llm.texts import byte_values
from orderkpi.session import checkpoint_dir

#: Bits of the map of repeated hashes that every task gets (1 MB).
MAP_BITS = 23


def find_duplicates(documents: DataFrame, keep: str = "smallest", hash_bytes: int = 16) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The row with the smallest or largest id stays, as ``keep`` says; an
    id outranks a null id. Of rows that repeat id and text, one stays. Other
    columns are ignored and an empty table gives an empty result.
    """
    checkpoint_dir(documents.sparkSession)
    marks = documents.select("doc_id", _digests(hash_bytes)(F.col("text").cast("binary")).alias("mark"))
    copies = marks.select("doc_id", "mark.*").groupBy("doc_id", "content", "text_sha256").agg(
        F.count("*").alias("copies")).checkpoint()
    key = ["content", "text_sha256"] if _collide(documents, copies, hash_bytes) else ["content"]
    best = F.min("doc_id") if keep == "smallest" else F.max("doc_id")
    groups = (copies.groupBy(*key).agg(best.alias("best_id"), F.sum("copies").alias("size"))
              .where("size > 1").checkpoint())
    alone = F.col("size").isNull()
    return (copies.join(groups, key, "left")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
                    F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                    ((F.col("copy") == 1) & (alone | F.col("doc_id").eqNullSafe(F.col("best_id")))).alias("kept"),
                    "text_sha256"))


def drop_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents that ``find_duplicates`` keeps, with all their columns."""
    row = F.struct(*[documents[c] for c in documents.columns]).alias("row")
    digest = _digests(16)(documents["text"].cast("binary"))["text_sha256"]
    stay = find_duplicates(documents, keep).where("kept").select(_row_key(F.col("doc_id"), F.col("text_sha256")))
    return (documents.select(row, _row_key(documents["doc_id"], digest))
            .join(stay, "row_key", "left_semi")
            .withColumn("copy", F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")))
            .where("copy = 1").select("row.*"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents; the newest copy stays."""
    return find_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), keep="largest")


def _row_key(doc_id: Column, digest: Column) -> Column:
    """One key for a document's id and text, so that copies of a text spread out."""
    return F.concat_ws("/", digest, doc_id.cast("string")).alias("row_key")


def _digests(hash_bytes: int):
    """A function of a binary text giving its content hash and its SHA-256."""

    @F.arrow_udf("struct<content: binary, text_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        lowered = [text.lower() for text in byte_values(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([_content(text, hash_bytes) for text in lowered], pa.binary()),
             pa.array([hashlib.sha256(text).hexdigest() for text in lowered], pa.string())],
            names=["content", "text_sha256"])

    return digests


def _content(text: bytes, hash_bytes: int) -> bytes:
    return hashlib.md5(text, usedforsecurity=False).digest()[:hash_bytes]


def _collide(documents: DataFrame, copies: DataFrame, hash_bytes: int) -> bool:
    """Whether any content hash covers texts whose bytes differ."""
    slot = F.shiftright(F.conv(F.hex(F.substring("content", 1, 3)), 16, 10).cast("int"), 24 - MAP_BITS)
    repeated = (copies.groupBy("content").agg(F.sum("copies").alias("n")).where("n > 1")
                .groupBy(F.shiftright(slot, 5).alias("word"))
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), slot.bitwiseAND(31))).alias("bits"))
                .toArrow())
    found = np.zeros(1 << (MAP_BITS - 5), np.uint32)
    found[repeated["word"].to_numpy()] = repeated["bits"].to_numpy().astype(np.int64) & 0xFFFFFFFF

    def candidates(batches):
        for batch in batches:
            texts = set()
            for value in byte_values(batch.column(0)):
                content = _content(text := value.lower(), hash_bytes)
                at = int.from_bytes(content[:3], "big") >> (24 - MAP_BITS)
                if found[at >> 5] >> (at & 31) & 1:
                    texts.add((content, text))
            yield pa.RecordBatch.from_pylist([{"content": c, "text": t} for c, t in texts],
                                             pa.schema([("content", pa.binary()), ("text", pa.binary())]))

    texts = documents.select(F.col("text").cast("binary")).mapInArrow(candidates, "content binary, text binary")
    return not texts.distinct().groupBy("content").count().where("count > 1").isEmpty()
