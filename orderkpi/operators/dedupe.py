"""Deterministic deduplication by key.

Spark rows have no order, so "first" and "latest" are defined by explicit
ordering columns. Both operators are aggregations (``min_by`` / ``max_by`` of
the whole row), which Spark runs in two phases: every map task first reduces
its own rows to one per key, then only those survivors are shuffled. A key
holding a large share of the rows (or the single group of null keys) never
reaches one task whole.

Where most keys occur once, as order ids do, that still sends every row over
the network to learn that it stays. ``split_repeated`` tells the rows of
repeated keys from the others first, so that only those need to be sent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW, _HASH, _BLOCK, _WORDS = "_kept_row", "_key_hash", "_map_block", "_map_words"

#: Bits of the map of repeated keys that every task gets (16 MB when all are in
#: use), and how many 64-bit words of it make up one row.
MAP_BITS, MAP_WORDS = 27, 16


def _look_up(df: DataFrame, key: Column, hashes: DataFrame) -> tuple[DataFrame, Column]:
    """``df`` beside a map in which each of ``hashes`` has set the bit that it
    points to, and whether the bit of ``key`` is set. Few other keys share one."""
    bit = lambda h: h.bitwiseAND(F.lit(63)).cast("int")
    word = lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(MAP_WORDS - 1)).cast("int")
    block = lambda h: F.shiftright(h.bitwiseAND(F.lit((1 << MAP_BITS) - 1)), 6 + MAP_WORDS.bit_length() - 1)
    found, none = F.col(_HASH), F.lit(0).cast("long")
    set_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit(found))
    words = [F.coalesce(F.bit_or(F.when(word(found) == n, set_bit)), none) for n in range(MAP_WORDS)]
    bits = hashes.groupBy(block(found).alias(_BLOCK)).agg(F.array(*words).alias(_WORDS))
    marked = df.withColumn(_HASH, F.xxhash64(key)).join(F.broadcast(bits), block(found) == F.col(_BLOCK), "left")
    return marked, F.coalesce(F.getbit(F.get(_WORDS, word(found)), bit(found)), F.lit(0)) == 1


def split_repeated(df: DataFrame, key: Column, where: Column) -> tuple[DataFrame, DataFrame]:
    """The rows that meet ``where`` and whose key no other row has, and all
    other rows.

    Each repeated key sets the bit that its hash points to. A key that only
    shares such a bit counts as repeated: its row is among the others, where a
    deduplication keeps it all the same.
    """
    marked, repeated = _look_up(df, key, df.groupBy(F.xxhash64(key).alias(_HASH)).count().where("count > 1"))
    alone = ~repeated & F.coalesce(where, F.lit(False))
    columns = [F.col(f"`{c}`") for c in df.columns]
    return marked.where(alone).select(*columns), marked.where(~alone).select(*columns)


def split_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` is in the only column of ``keys``, with a few
    others among them, and the rows that surely have none of these keys. Only
    the first need to be sent to a join with ``keys``."""
    marked, found = _look_up(df, key, keys.select(F.xxhash64(keys.columns[0]).alias(_HASH)))
    columns = [F.col(f"`{c}`") for c in df.columns]
    return marked.where(found).select(*columns), marked.where(~found).select(*columns)


def _pick(df: DataFrame, keys: str | Sequence[str], order_cols: Sequence[str], latest: bool,
          where: Column | None = None) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    ordering = F.struct(*[F.col(f"`{c}`") for c in order_cols])
    if where is not None:
        ordering = F.when(where, ordering)
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    pick = F.max_by if latest else F.min_by
    # The hash comes first in the sort that the aggregation needs: it tells keys
    # apart by their first bytes, where ids often all begin alike.
    out = df.groupBy(F.xxhash64(*keys).alias(_HASH), *keys).agg(pick(row, ordering).alias(_ROW))
    if where is not None:
        out = out.filter(F.col(_ROW).isNotNull())
    return out.select(f"{_ROW}.*")


def keep_first(df: DataFrame, keys: str | Sequence[str], order_cols: Sequence[str],
               where: Column | None = None) -> DataFrame:
    """One row per key: the row that sorts first on ``order_cols``.
    Null keys form one group.

    With ``where``, only rows meeting the condition can be kept (others get
    no ordering, which ``min_by`` skips), and keys with no such row vanish.
    Unlike a filter before the aggregation, the condition cannot be pushed
    below an earlier repartition into the scan, so its work stays spread.
    """
    return _pick(df, keys, order_cols, latest=False, where=where)


def keep_latest(df: DataFrame, keys: str | Sequence[str], order_cols: Sequence[str],
                where: Column | None = None) -> DataFrame:
    """One row per key: the row that sorts last on ``order_cols``. ``where``
    works as in keep_first."""
    return _pick(df, keys, order_cols, latest=True, where=where)
