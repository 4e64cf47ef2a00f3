"""Passages that a text repeats back to back, found in its suffix array.

A run is a stretch of words in which every word equals the one a period
later, as far as that holds. Its last two rounds are a square: a passage twice
in a row, which the next word doesn't continue. The suffixes at the two halves
then agree on exactly one period of words. So they meet in the interval of the
suffix array whose common prefix has that length, on different sides of a
place where two neighbours agree on just that many words.

For each such place the suffixes of its smaller side are gone through, and the
inverse suffix array tells whether the suffix one period further on, or back,
lies on the other side. That finds the squares; turning one back word by word
as long as it stays a square gives the whole run. Squares of two or more rounds
lead to the same stretch as the run's own, and the shortest period wins.

All documents that a task has at hand go through one suffix array; a word of
one document never equals a word of another there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderkpi.llm.texts import byte_values

#: Words from which a task stops gathering documents and searches them.
PORTION = 1 << 18
RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed binary"


class _Numbers(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The starts of all suffixes in order, and ranks that are equal for
    suffixes with the same first 1, 2, 4, ... words. The last ranks are the
    suffixes' places; each list ends with the rank of the empty suffix."""
    size = len(words)
    order = np.argsort(words)
    ranks = np.full(size + 1, -1, np.int64)
    place, keys, step, levels = np.arange(size), words[order], 1, []
    while True:
        begins = np.append(True, keys[1:] != keys[:-1])
        ranks[order[place]] = np.maximum.accumulate(np.where(begins, place, 0))
        levels.append(ranks.astype(np.int32))
        alone = begins & np.append(begins[1:], True)
        place = place[~alone]
        if not len(place):
            return order, levels
        starts = order[place]
        keys = ranks[starts] * (size + 1) + ranks[np.minimum(starts + step, size)] + 1
        turn = np.argsort(keys)
        order[place], keys = starts[turn], keys[turn]
        step *= 2


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` on, or before them."""
    agreed, last = np.zeros(len(a), np.int64), len(levels[0]) - 1
    for level in range(len(levels) - 1, -1, -1):
        step = 1 << level
        at, to = (a - agreed - step, b - agreed - step) if back else (a + agreed, b + agreed)
        same = levels[level][np.clip(at, 0, last)] == levels[level][np.clip(to, 0, last)]
        agreed += np.where(same & (at >= 0) & (to >= 0), step, 0)
    return agreed


def _sides(shared: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first suffix on the left side of each place and the last on its
    right side. Both end where neighbours share fewer words than at the place,
    the left one also where they share as many."""
    own = shared[places]
    gaps = np.flatnonzero(np.append(shared, 0) == 0)
    reach = max(1, int(np.diff(gaps).max(initial=1))).bit_length()
    lows = [np.concatenate([np.zeros(1 << reach, np.int64), shared, np.zeros(1 << reach, np.int64)])]
    for level in range(reach - 1):
        lows.append(np.minimum(lows[-1], np.append(np.zeros(1 << level, np.int64), lows[-1][:-(1 << level)])))
    left, right = places - 1 + (1 << reach), places + 1 + (1 << reach)
    for level in range(reach - 1, -1, -1):
        left -= np.where(lows[level][left] > own, 1 << level, 0)
        right += np.where(lows[level][np.minimum(right + (1 << level) - 1, len(lows[0]) - 1)] >= own, 1 << level, 0)
    return left - (1 << reach), right - 1 - (1 << reach)


def find_runs(words: np.ndarray, shortest: int, rounds: int) -> np.ndarray:
    """Start, length and smallest period of each run in rows, by start and
    period. ``words`` are numbers; runs have ``shortest`` words or more and
    hold their period ``rounds`` times, twice at least."""
    if len(words) < 2:
        return np.zeros((0, 3), np.int64)
    order, levels = sort_suffixes(words)
    near = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    shared = np.zeros(len(words), np.int64)
    shared[near] = _common(levels, order[near - 1], order[near])
    left, right = _sides(shared, near)
    smaller = near - left <= right - near + 1
    sizes = np.where(smaller, near - left, right - near + 1)
    first, other, end = np.where(smaller, left, near), np.where(smaller, near, left), np.where(smaller, right, near - 1)
    node = np.repeat(np.arange(len(near)), sizes)
    member = order[np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[node]]
    period, found = shared[near][node], []
    for partner in (member + period, member - period):
        place = levels[-1][np.clip(partner, -1, len(words))]
        hit = (place >= other[node]) & (place <= end[node]) & (partner >= 0)
        found.append(np.stack([np.minimum(member, partner)[hit], period[hit]]))
    start, period = np.concatenate(found, axis=1)
    length = 2 * period + (turned := _common(levels, start, start + period, back=True))
    runs = np.stack([start - turned, length, period], axis=1)[length >= np.maximum(shortest, rounds * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _described(texts: list[list[bytes]], shortest: int, rounds: int) -> Iterator[tuple[list[dict], bytes]]:
    """The runs of each text and what is left of it without their repeats."""
    numbers = _Numbers()
    bounds = np.cumsum([0, *map(len, texts)])
    words = np.array([numbers[word] for text in texts for word in text], np.int64)
    runs = find_runs(np.repeat(np.arange(len(texts)), np.diff(bounds)) << 32 | words, shortest, rounds)
    cuts = np.searchsorted(runs[:, 0], bounds)
    for text, begin, a, b in zip(texts, bounds.tolist(), cuts, cuts[1:]):
        own = [{"start": start - begin, "length": length, "period": period} for start, length, period in runs[a:b].tolist()]
        if own:
            kept = np.ones(len(text), bool)
            for run in own:
                kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
            text = [text[i] for i in np.flatnonzero(kept).tolist()]
        yield own, b" ".join(text)


def repeated_passages(documents: DataFrame, shortest: int = 6, rounds: int = 4) -> DataFrame:
    """``doc_id``, its ``runs`` (word number of the start, length and smallest
    period in words, by start, then period), and the ``collapsed`` text.

    A run is at least ``shortest`` words long and repeats its passage
    ``rounds`` times or more. The collapsed text has the words that are in no
    run or only in a first round, one space between them. A null text counts as
    empty and has neither; rows that repeat an id are described one by one.
    Other columns are left out.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, texts, size = 0, [], 0
            for row, text in enumerate(byte_values(batch.column("text")), 1):
                texts.append(text.split())
                size += len(texts[-1])
                if size >= PORTION or row == batch.num_rows:
                    runs, collapsed = zip(*_described(texts, shortest, rounds))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(start, row - start), pa.array(runs, kind), pa.array(collapsed, pa.binary())],
                        names=["doc_id", "runs", "collapsed"])
                    start, texts, size = row, [], 0

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    schema = T.StructType([*documents.select("doc_id").schema, *T.DataType.fromDDL(RUNS)])
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(describe, schema)


def strongest(runs: Column) -> Column:
    """The run that repeats its passage most often, by exact fractions; the
    first of equals, null without runs."""
    more = lambda best, run: best["length"] * run["period"] >= run["length"] * best["period"]
    rest = F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0)))
    return F.reduce(rest, F.try_element_at(runs, F.lit(1)), lambda best, run: F.when(more(best, run), best).otherwise(run))


def run_summary(documents: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the strongest one, and
    digests of all runs and of the collapsed text."""
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return repeated_passages(documents).withColumn("best", strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
