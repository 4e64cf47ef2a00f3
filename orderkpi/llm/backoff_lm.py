"""Language-model scores from a weighted backoff automaton over words.

The model is a smoothed bigram model of all training texts. Each word is a
state; its arcs are the words that follow it, and its failure arc leads to the
root, which knows every word of the training texts.

The way through a text is a sum, so it needs no single place that knows the
whole automaton. Each token starts out as unknown. A known word then gains the
difference to its weight at the root and its own failure weight, and a known
pair gains the difference between its arc and the way over the root. Gains of
words and pairs that make up at least ``SHARE`` of all training tokens go to
every task; there can be no more than 1 / SHARE of either, however large the
corpus. All other gains are added by a join, which none of them is frequent
enough to make uneven. Words and pairs are known by 64-bit hashes.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderkpi.llm.texts import ascii_words, byte_values
from orderkpi.session import checkpoint_dir

#: Least share of the training tokens for a word or pair to go to every task.
SHARE = 2e-6
#: Tokens that a task counts or looks up at once, and hashes that it remembers.
PORTION = 1 << 19


@dataclass
class Totals:
    """Tokens and distinct tokens of the training texts, and the discount."""

    tokens: int
    distinct: int
    discount: float

    def base(self, count: Column) -> Column:
        """Log-probability of a token by counts with a half added."""
        return F.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))

    def root(self, count: Column) -> Column:
        """Log-probability of a known token at the root."""
        return F.log10((count - self.discount) / max(1, self.tokens))

    def unknown(self) -> tuple[float, float]:
        """Both log-probabilities of an unknown token; at the root, all of them
        share the probability that the discount takes from the known ones."""
        base = log10(0.5 / (self.tokens + 0.5 * (self.distinct + 1)))
        return base, log10(self.discount * self.distinct / self.tokens) if self.tokens else 0.0


def word_key(word: bytes) -> int:
    """A word's 64-bit hash as a signed integer."""
    value = xxhash.xxh64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


#: The token after the last word of a text, and the state before its first.
END = word_key(b"")


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of pairs of words: the first word's, rotated, with the second's."""
    turned = first.view(np.uint64)
    return (turned << np.uint64(1) | turned >> np.uint64(63)).view(np.int64) ^ second


class _Keys(dict):
    """Hashes of the words met last."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= PORTION:
            self.clear()
        value = self[word] = word_key(word)
        return value


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some rows at a time, with the hashes of all words of their ``text``, an
    end before the first text and after each, and the tokens of each text."""
    keys = _Keys()
    for batch in batches:
        start, tokens, sizes = 0, array("q", [END]), []
        for row, text in enumerate(byte_values(batch.column("text")), 1):
            before = len(tokens)
            tokens.extend(map(keys.__getitem__, ascii_words(text)))
            tokens.append(END)
            sizes.append(len(tokens) - before)
            if len(tokens) >= PORTION or row == batch.num_rows:
                yield batch.slice(start, row - start), np.frombuffer(tokens, np.int64), np.array(sizes)
                start, tokens, sizes = row, array("q", [END]), []


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and its ``count`` in all texts, the end of texts included."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _portions(batches):
            words, counts = np.unique(tokens[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "count"])

    return (texts.select(F.col("text").cast("binary")).mapInArrow(counted, "word long, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def count_pairs(texts: DataFrame) -> DataFrame:
    """How often the word ``second`` follows the word ``first``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _portions(batches):
            first, second = tokens[:-1], tokens[1:]
            _, places, counts = np.unique(pair_keys(first, second), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(first[places]), pa.array(second[places]), pa.array(counts)],
                                             names=["first", "second", "count"])

    return (texts.select(F.col("text").cast("binary")).mapInArrow(counted, "first long, second long, count long")
            .groupBy("first", "second").agg(F.sum("count").alias("count")))


def find_gains(arcs: DataFrame, totals: Totals) -> DataFrame:
    """What each word and pair adds to the scores of a text that has it:
    ``key``, its ``count`` in training, ``known`` tokens, ``base``, ``score``.

    ``arcs`` has all pairs with their counts and the ``second_count`` of the
    second word. Each word's failure weight comes from all its arcs.
    """
    lost = totals.discount * F.count("*")
    left = F.greatest(lost / F.sum("count"), F.lit(1e-9))
    reachable = F.greatest(1 - (F.sum("second_count") - lost) / max(1, totals.tokens), F.lit(1e-9))
    states = (arcs.groupBy("first").agg(F.sum("count").alias("first_count"), F.log10(left / reachable).alias("failure"))
              .checkpoint())
    base, root = totals.unknown()
    count = F.col("first_count")
    words = states.select(F.col("first").alias("key"), count.alias("count"), F.lit(1).alias("known"),
                          (totals.base(count) - base).alias("base"), (totals.root(count) + F.col("failure") - root).alias("score"))
    turned = F.shiftleft("first", 1).bitwiseOR(F.shiftrightunsigned("first", 63))
    arc = F.log10((F.col("count") - totals.discount) / count)
    pairs = arcs.join(states, "first").select(
        turned.bitwiseXOR(F.col("second")).alias("key"), "count", F.lit(0).alias("known"), F.lit(0.0).alias("base"),
        (arc - F.col("failure") - totals.root(F.col("second_count"))).alias("score"))
    return words.unionByName(pairs)


def score_documents(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens`` (words and
    the end), ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from all documents that aren't held out. A null text
    counts as empty. Without training texts both scores are zero.
    """
    spark = documents.sparkSession
    folder = f"{checkpoint_dir(spark)}/pairs-{uuid.uuid4()}"
    training = documents.where(~held_out(F.col("doc_id")))
    counts = count_words(training).checkpoint()
    row = counts.agg(F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first()
    totals = Totals(row[0] or 0, row[1], min(0.95, max(0.05, row[2] / max(1, row[2] + 2 * row[3]))))
    seconds = counts.select(F.col("word").alias("second"), F.col("count").alias("second_count"))
    count_pairs(training).join(seconds, "second").write.parquet(folder)
    gains = find_gains(spark.read.parquet(folder), totals)
    often = F.col("count") >= SHARE * totals.tokens
    return _add_up(_looked_up(documents, totals, gains.where(often).toArrow()), gains.where(~often), totals)


def _looked_up(documents: DataFrame, totals: Totals, often: pa.Table) -> DataFrame:
    """For each row one record of what is known in every task (``whole``) and
    one for each word and pair that isn't, all under a hash of the row's id
    and text. That hash is also the ``key`` of the first record, so that those
    records spread."""
    often = often.sort_by("key")
    last = np.iinfo(np.int64).max
    table = [np.append(often[name].to_numpy(), end) for name, end in (("key", last), ("known", 0), ("base", 0.0), ("score", 0.0))]
    shared = documents.sparkSession.sparkContext.broadcast(table)
    base, root = totals.unknown()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_keys, *gains = shared.value
        for rows, tokens, sizes in _portions(batches):
            docs = np.array([word_key(b"%s %s" % (str(doc_id).encode(), text)) for doc_id, text in
                             zip(rows.column("doc_id").to_pylist(), byte_values(rows.column("text")))], np.int64)
            keys = np.concatenate([tokens[1:], pair_keys(tokens[:-1], tokens[1:])])
            owners = np.tile(np.repeat(np.arange(len(sizes)), sizes), 2)
            places = np.searchsorted(known_keys, keys)
            found = known_keys[places] == keys
            known, plain, score = (np.bincount(owners[found], gain[places[found]], len(sizes)) for gain in gains)
            whole = pa.StructArray.from_arrays(
                [rows.column("doc_id"), pa.array(sizes), pa.array(known.astype(np.int64)), pa.array(plain + sizes * base),
                 pa.array(score + sizes * root)], ["doc_id", "tokens", "known", "base", "score"])
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(docs), whole], names=["doc", "key", "whole"])
            rest = ~found
            yield pa.RecordBatch.from_arrays([pa.array(docs[owners[rest]]), pa.array(keys[rest]), pa.nulls(int(rest.sum()), whole.type)],
                                             names=["doc", "key", "whole"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc long, key long, whole struct<doc_id: long, tokens: long, known: long, base: double, score: double>")


def _add_up(parts: DataFrame, gains: DataFrame, totals: Totals) -> DataFrame:
    """Add the other gains and sum each document's records. Rows that repeat id
    and text are summed together and then told apart again."""
    total = lambda name: F.sum(F.coalesce(F.col(f"whole.{name}"), F.col(name), F.lit(0))).alias(name)
    summed = (parts.join(gains.drop("count"), "key", "left").groupBy("doc")
              .agg(F.max("whole.doc_id").alias("doc_id"), F.count("whole").alias("rows"), F.sum("whole.tokens").alias("tokens"),
                   *map(total, ("known", "base", "score"))))
    each = lambda name: F.col(name) / F.col("rows")
    return (summed.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), each("tokens").cast("long").alias("n_tokens"),
                    each("known").cast("long").alias("n_known"), F.lit(totals.tokens).cast("long").alias("train_tokens"),
                    each("base").alias("base_score"), each("score").alias("score")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
