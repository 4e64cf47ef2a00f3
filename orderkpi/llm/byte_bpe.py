"""Byte-level byte-pair encoding and decoding with a given vocabulary.

Texts are cut into pieces the way the vocabulary's split pattern does it:
contractions such as ``'s``; runs of letters, of numbers or of other signs,
each with one space before it; and runs of white space. No regular expression
runs. Every character gets a class from a table, and an automaton of eight
states reads the classes. What a stretch of text does to the state is a
function of eight values, and such functions can be combined in any grouping,
so all stretches of a batch are scanned side by side. Pieces then go through
pair merging, whose results are cached.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from orderkpi.llm.texts import byte_values

#: Characters that one scan takes together; a longer text is scanned alone.
SCAN_CHARS = 1 << 19
#: Pieces whose merges a worker remembers, and the longest piece among them.
CACHED_PIECES, CACHED_CHARS = 3 << 18, 64
#: Bytes from which a piece's pairs are kept in a heap instead of a list.
LONG_PIECE = 200
#: Documents whose decoded texts a task passes on together.
DECODED_ROWS = 1000
#: Stands for a pair that isn't in the vocabulary.
NO_RANK = 1 << 31

#: Classes of characters. Contractions start with an apostrophe and have one
#: or two letters; GLUE is a space and BREAK another white space before a
#: character that isn't one; all other white space is BLANK; END closes a text.
LETTER, NUMBER, SIGN, SHORT, LONG, GLUE, BREAK, BLANK, END = range(9)
#: White space as the split pattern sees it.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: States after a character: at the end of a piece; inside letters, numbers,
#: signs or blanks; after a glued space; one or two letters before the end of
#: a contraction.
CLOSED, LETTERS, NUMBERS, SIGNS, BLANKS, GLUED, ONE_LEFT, TWO_LEFT = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """For each class and state, the next state and whether a piece begins."""
    state, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    runs = {LETTER: LETTERS, NUMBER: NUMBERS, SIGN: SIGNS, BLANK: BLANKS}
    for kind, run in runs.items():
        state[kind] = run
        begins[kind, [run, GLUED]] = False
    for kind, rest in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
        state[kind] = rest
        state[kind, [SIGNS, GLUED]] = SIGNS
        begins[kind, [SIGNS, GLUED]] = False
    state[GLUE] = GLUED
    state[:END, ONE_LEFT], state[:END, TWO_LEFT] = CLOSED, ONE_LEFT
    begins[:END, [ONE_LEFT, TWO_LEFT]] = False
    return state, begins


NEXT_STATE, BEGINS = _automaton()


@cache
def _class_table() -> np.ndarray:
    """The class of each code point; white space counts as blank."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    table[SPACES] = BLANK
    return table


def _classes(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Classes of the code points of texts that each end at one of ``ends``."""
    kinds = _class_table()[points]
    solid = np.append(kinds[1:] != BLANK, False)
    blank = kinds == BLANK
    kinds[blank & solid] = BREAK
    kinds[(points == 0x20) & solid] = GLUE
    quotes = np.flatnonzero(points == 0x27)
    after = np.append(points, [0, 0]).astype(np.uint32)
    first, second = after[quotes + 1], after[quotes + 2]
    kinds[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    kinds[quotes[np.any([(first == a) & (second == b) for a, b in pairs], axis=0)]] = LONG
    kinds[ends] = END
    return kinds


def _scan(kinds: np.ndarray) -> np.ndarray:
    """The automaton's state before each character."""
    width = max(16, int(len(kinds) ** 0.5) // 4)
    rows = -(-len(kinds) // width)
    steps = np.full(rows * width, END, np.uint8)
    steps[:len(kinds)] = kinds
    steps = np.ascontiguousarray(steps.reshape(rows, width).T).astype(np.intp) * 8
    table = NEXT_STATE.ravel()
    whole = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for step in steps:
        whole = table.take(step[:, None] + whole)
    shift = 1
    while shift < rows:
        whole[shift:] = np.take_along_axis(whole[shift:], whole[:-shift], axis=1)
        shift *= 2
    states = np.empty((width, rows), np.uint8)
    states[0, 0], states[0, 1:] = CLOSED, whole[:-1, CLOSED]
    for i in range(width - 1):
        states[i + 1] = table.take(steps[i] + states[i])
    return states.T.ravel()[:len(kinds)]


def split(texts: list[str]) -> Iterator[list[str]]:
    """The pieces of each text."""
    joined = "\n".join([*texts, ""])
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    kinds = _classes(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends)
    starts = np.flatnonzero(BEGINS[kinds, _scan(kinds)])
    upto = np.searchsorted(starts, ends)
    bounds, first = starts.tolist(), 0
    for last in upto.tolist():
        yield [joined[i:j] for i, j in pairwise(bounds[first:last + 1])]
        first = last + 1


class Merges(dict):
    """Ids of pieces by the piece, found by merging pairs when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.merge(piece.encode())
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Join the two neighbours of lowest rank, the leftmost first, until
        no two neighbours are in the vocabulary together."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        return self._merge_long(piece) if len(piece) > LONG_PIECE else self._merge_short(piece)

    def _merge_short(self, piece: bytes) -> tuple[int, ...]:
        rank = self.ranks.get
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i:i + 2], NO_RANK) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) < NO_RANK:
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], NO_RANK)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], NO_RANK)
        return tuple(map(self.ranks.__getitem__, parts))

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        ranks, size = self.ranks, len(piece)
        ends, before = [*range(1, size + 1), 0], list(range(-1, size))
        heap = [(ranks[pair], i, i + 2) for i in range(size - 1) if (pair := piece[i:i + 2]) in ranks]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or middle == size or ends[middle] != end:
                continue
            ends[start], ends[middle], before[end] = end, 0, start
            for i, j in ((start, ends[end]), (before[start], end)):
                if i >= 0 and j and (joined := piece[i:j]) in ranks:
                    heapq.heappush(heap, (ranks[joined], i, j))
        ids, start = [], 0
        while start < size:
            ids.append(ranks[piece[start:ends[start]]])
            start = ends[start]
        return tuple(ids)


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_MERGES: dict[str, Merges] = {}


def _known_merges(name: str, shared: Broadcast) -> Merges:
    """The merges that earlier tasks of this worker left for a vocabulary."""
    if name not in _MERGES:
        _MERGES.clear()
        _MERGES[name] = Merges(shared.value)
    return _MERGES[name]


def _fingerprint(ranks: dict[bytes, int]) -> str:
    return hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()


def encode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the ``ids`` of each whole text, and for each id the
    ``offsets`` of its first byte in the UTF-8 text. Null counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    name = _fingerprint(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _known_merges(name, shared)
        lengths = np.zeros(max(merges.ranks.values()) + 1, np.int32)
        lengths[list(merges.ranks.values())] = list(map(len, merges.ranks))
        for batch in batches:
            done = 0
            for texts in _portions(batch.column(1)):
                ids = [np.fromiter(chain.from_iterable(map(merges.__getitem__, pieces)), np.int32) for pieces in split(texts)]
                offsets = [np.cumsum(lengths[row]) - lengths[row] for row in ids]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), _lists(ids), _lists(offsets)],
                                                 names=["doc_id", "ids", "offsets"])
                done += len(texts)

    schema = documents.select("doc_id").schema.add("ids", ArrayType(IntegerType())).add("offsets", ArrayType(IntegerType()))
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace the column ``ids`` by ``text``, the bytes that they stand for.
    Only the ids go to Python; the other columns wait beside it."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _tokens(shared.value)
        for ids in batches:
            for at in range(0, len(ids), DECODED_ROWS):
                yield _joined_tokens(tokens, ids.slice(at, DECODED_ROWS))

    return encoded.select(*[c for c in encoded.columns if c != "ids"], decode("ids").alias("text"))


def _tokens(ranks: dict[bytes, int]) -> pa.Array:
    """The vocabulary's tokens, each at the place of its rank."""
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def _joined_tokens(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    """The text of each list of ids; empty for null. Tokens taken in order lie
    side by side in memory, so a text is a stretch of that."""
    taken = tokens.take(ids.flatten())
    starts = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset:taken.offset + len(taken) + 1]
    bounds = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts[bounds].copy()), taken.buffers()[2]])


def _portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of a batch in lists of about SCAN_CHARS characters."""
    portion, size = [], 0
    for value in byte_values(texts):
        portion.append(value.decode("utf-8", "replace"))
        size += len(portion[-1])
        if size >= SCAN_CHARS:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def _lists(rows: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.int32), *rows]).astype(np.int32))


def round_trip(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode each document, decode its ids again, and give digests of both:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256``."""
    decimal = F.array_join(F.col("ids").cast("array<string>"), ",")
    encoded = encode_documents(documents, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"), "ids")
    return decode_documents(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents through the multilingual vocabulary and back."""
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), multilingual_ranks())


def multilingual_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual vocabulary in ``folder``, by default TOKENIZER_DIR."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
