"""From raw documents to token ids: drop documents of poor quality, exact and
near copies, mix the sources by weight, and encode the result.

``run`` applies the stages one after the other. Each stage is written as
Parquet to the session's checkpoint folder and read again by the next one, so
a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderkpi.llm import byte_bpe, exact_dedup, mixing, quality_trees, simhash
from orderkpi.session import checkpoint_dir
from orderkpi.sources.stores import store_and_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_trees.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The newest of equal documents."""
    return exact_dedup.drop_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in training order."""
    return mixing.write_order(mixing.mix(docs), docs.columns)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, where each token starts, and the text that
    the ids give back."""
    ranks = byte_bpe.multilingual_ranks()
    encoded = byte_bpe.encode_documents(docs, ranks).withColumn("tokens", F.col("ids"))
    return byte_bpe.decode_documents(encoded, ranks).select("doc_id", "tokens", "offsets", F.col("text").cast("string"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of all documents of a data folder that pass the stages.
    What a stage wrote is removed once the next one has finished."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            store, path = store_and_path(f"{folder}/{number - 1}")
            store.delete_dir(path)
    return docs
