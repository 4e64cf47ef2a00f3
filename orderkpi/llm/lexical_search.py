"""Ranked lexical search with upper bounds from hashed maxima.

What a term adds to a document's score is its weight, which depends on the
corpus, times its impact, which depends on the document alone. A document's
sketch has a row of cells, about two for each of its terms; terms are hashed to
cells, and a cell keeps the largest impact of its terms. Looking up the terms
of a query there gives a score that the document can't exceed.

Every task looks up all queries in the sketches of some documents at a time.
For each query it scores the documents exactly by descending bound, and stops
where the bounds fall below the last of the best scores so far. Each task
passes on its best documents for each query, and the best of those stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderkpi.llm.texts import byte_values

#: Signs that part terms, and the space that each becomes.
SIGNS = bytes(i for i in range(128) if not chr(i).isalnum())
TO_TERMS = bytes.maketrans(SIGNS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(SIGNS) + b"abcdefghijklmnopqrstuvwxyz")
#: Bytes of query texts that are searched for in one pass over the documents.
QUERY_BYTES = 1 << 22
#: Terms that a task counts at once, and terms whose numbers it remembers.
PORTION = 1 << 19
#: Bits of a term's number. Terms of the queries have the smallest numbers.
BITS, ASKED = 44, 1 << 22
#: A row number that stands for a missing document id; it sorts last.
NO_ID = np.iinfo(np.int64).max
#: Documents that are scored exactly before bounds are looked at again.
STEP = 32


@dataclass
class Queries:
    """Some queries: the distinct terms of all, and for each query its id and
    the numbers of its terms."""

    terms: list[bytes]
    ids: list
    numbers: list[np.ndarray]


@dataclass
class Weights:
    """Documents with a term and terms in the corpus, and each term's weight."""

    documents: int
    total: int
    terms: np.ndarray


def split_terms(text: bytes) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and all characters
    beyond ASCII, with A-Z lower-cased."""
    return text.translate(TO_TERMS).split()


class _Numbers(dict):
    """Numbers of terms. Those of the queries have one each. Others share
    hashes; when two of a document meet, its bounds only rise."""

    def __init__(self, asked: list[bytes]):
        super().__init__(zip(asked, range(len(asked))))
        self.asked = asked

    def __missing__(self, term: bytes) -> int:
        if len(self) >= PORTION + len(self.asked):
            self.clear()
            self.update(zip(self.asked, range(len(self.asked))))
        value = self[term] = ASKED + xxhash.xxh64_intdigest(term) % ((1 << BITS) - ASKED)
        return value


def _counted(batches: Iterator[pa.RecordBatch], asked: list[bytes]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows at a time, the terms of each row's text and how often each
    distinct one occurs. A term's key is its row's number and its own."""
    numbers = _Numbers(asked)
    for batch in batches:
        start, terms, sizes = 0, [], []
        for row, text in enumerate(byte_values(batch.column("text")), 1):
            before = len(terms)
            terms.extend(map(numbers.__getitem__, split_terms(text)))
            sizes.append(len(terms) - before)
            if len(terms) >= PORTION or row == batch.num_rows:
                owners = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes)
                keys, counts = np.unique(owners << BITS | np.array(terms, np.int64), return_counts=True)
                yield batch.slice(start, row - start), np.array(sizes), keys, counts
                start, terms, sizes = row, [], []


def read_queries(queries: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of a bounded size. Rows that repeat an ``item_id``
    are one query with the terms of all its texts."""
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / QUERY_BYTES))
    texts = queries.select("item_id", F.col("text").cast("binary").alias("text"))
    for block in range(blocks):
        found: dict = {}
        for row in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            found.setdefault(row.item_id, set()).update(split_terms(bytes(row.text or b"")))
        terms = sorted(set().union(*found.values()))
        place = {term: i for i, term in enumerate(terms)}
        yield Queries(terms, list(found), [np.array(sorted(map(place.__getitem__, own)), np.int64) for own in found.values()])


def weigh_terms(documents: DataFrame, terms: list[bytes]) -> Weights:
    """Count all terms of the corpus and the documents that hold each of ``terms``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, holding = np.zeros(2, np.int64), np.zeros(len(terms), np.int64)
        for _, sizes, keys, _ in _counted(batches, terms):
            totals += (np.count_nonzero(sizes), sizes.sum())
            numbers = keys & (1 << BITS) - 1
            holding += np.bincount(numbers[numbers < len(terms)], minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(terms))), pa.array(np.append(totals, holding))], names=["term", "n"])

    found = dict(documents.select(F.col("text").cast("binary")).mapInArrow(count, "term long, n long")
                 .groupBy("term").agg(F.sum("n")).toLocalIterator())
    n = found.get(-2, 0)
    weights = [floor(1000 * log((2 * n + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(terms))]
    return Weights(n, found.get(-1, 0), np.array(weights, np.int64))


def _cells(numbers: np.ndarray, bits: int) -> np.ndarray:
    """The cells of terms in a sketch of 2 ** ``bits`` cells."""
    mixed = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def _bounds(keys: np.ndarray, impacts: np.ndarray, rows: int, queries: Queries, weights: Weights) -> np.ndarray:
    """For each row and query, a score that the row can't exceed."""
    owners, numbers = keys >> BITS, keys & (1 << BITS) - 1
    widths = np.ceil(np.log2(np.maximum(2 * np.bincount(owners, minlength=rows), 2))).astype(np.int64)
    asked = np.arange(len(queries.terms))
    lookups = np.concatenate(queries.numbers)
    starts = np.cumsum([0, *map(len, queries.numbers[:-1])])
    bounds = np.zeros((rows, len(queries.ids)), np.int64)
    for bits in np.unique(widths).tolist():
        members = np.flatnonzero(widths == bits)
        place = np.full(rows, -1)
        place[members] = np.arange(len(members))
        own = place[owners] >= 0
        sketch = np.zeros((len(members), 1 << bits), np.int64)
        np.maximum.at(sketch.reshape(-1), place[owners[own]] << bits | _cells(numbers[own], bits), impacts[own])
        for at in range(0, len(members), STEP):
            found = sketch[at:at + STEP, _cells(asked, bits)] * weights.terms
            bounds[members[at:at + STEP]] = np.add.reduceat(found[:, lookups], starts, axis=1)
    return bounds


def _exact(rows: np.ndarray, terms: np.ndarray, keys: np.ndarray, impacts: np.ndarray, weights: Weights) -> np.ndarray:
    """The scores of some rows for the terms of one query."""
    wanted = rows[:, None] << BITS | terms
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, impacts[places] * weights.terms[terms], 0).sum(axis=1)


def _search_block(documents: DataFrame, queries: Queries, best: int) -> DataFrame:
    """``query`` (its number), ``doc_id`` and ``score`` of each task's best documents."""
    weights = weigh_terms(documents, queries.terms)
    shared = documents.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        asked = [i for i, terms in enumerate(queries.numbers) if len(terms)]
        used = Queries(queries.terms, asked, [queries.numbers[i] for i in asked])
        scores, ids = ([np.zeros(0, np.int64) for _ in asked] for _ in range(2))
        for batch, sizes, keys, counts in _counted(batches, queries.terms):
            if not len(keys) or not asked:
                continue
            lengths = 10 + 90 * sizes * weights.documents // weights.total
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * lengths[keys >> BITS])
            doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            bounds = _bounds(keys, impacts, len(sizes), used, weights)
            for i, terms in enumerate(used.numbers):
                last = lambda: max(1, scores[i][-1]) if len(scores[i]) == best else 1
                rows = np.flatnonzero(bounds[:, i] >= last())
                rows = rows[np.argsort(-bounds[rows, i], kind="stable")]
                for at in range(0, len(rows), STEP):
                    step = rows[at:at + STEP]
                    if bounds[step[0], i] < last():
                        break
                    found = _exact(step, terms, keys, impacts, weights)
                    all_scores, all_ids = np.append(scores[i], found[found > 0]), np.append(ids[i], doc_ids[step[found > 0]])
                    order = np.lexsort((all_ids, -all_scores))[:best]
                    scores[i], ids[i] = all_scores[order], all_ids[order]
        if asked:
            doc_ids = np.concatenate(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(asked, list(map(len, ids))), pa.int32()), pa.array(doc_ids, mask=doc_ids == NO_ID),
                 pa.array(np.concatenate(scores))], names=["query", "doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        search, "query int, doc_id long, score long")


def search(documents: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents for each query by falling ``score``: ``item_id``,
    ``rank``, ``doc_id``, ``score``.

    Equal scores are ranked by ``doc_id``, a missing id last; rows that repeat
    an id are ranked one by one. Texts that are null have no terms. Documents
    that share no term with a query aren't returned, so a query without terms
    and an empty corpus give no rows. Other columns are left out.
    """
    spark = documents.sparkSession
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    with_result = T.StructType([*queries.select("item_id").schema, *T.DataType.fromDDL("rank int, doc_id long, score long")])
    found = spark.createDataFrame([], with_result)
    for block in read_queries(queries):
        names = spark.createDataFrame(list(enumerate(block.ids)), queries.select(F.lit(0).alias("query"), "item_id").schema)
        ranked = (_search_block(documents, block, best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
                  .join(F.broadcast(names), "query"))
        found = found.unionByName(ranked.select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return search(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
