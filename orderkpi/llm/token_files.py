"""Token ids of a corpus in binary files of fixed-width numbers.

An id takes as many bits as the largest id of the vocabulary needs. Documents
lie in order, and whole documents form blocks that start at a byte of their
own. An index table keeps each document's file, block offset and place in the
block, so any document is read by one seek, and whole blocks unpack as arrays.

Each task writes one file under a new name. The index is a Spark table that
only lists files of tasks that succeeded, so a repeated task leaves at most a
file that nobody reads.

Texts are encoded word by word with the tokenizer's own library: a cut before
a word never changes its tokens, and words met before are looked up.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from orderkpi.llm.texts import byte_values
from orderkpi.session import checkpoint_dir
from orderkpi.sources.stores import store_and_path

#: Ids from which a block is full.
BLOCK = 1 << 16
#: Characters of the pieces that a worker remembers.
KNOWN_CHARS = 1 << 23
#: White space as byte-level vocabularies see it.
SPACES = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches of text whose tokens don't depend on what is around them.
PIECES = re.compile(rf" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]")

#: What the index says of a document besides its id: the number and name of its
#: file, the byte that its block starts at, its first id's place in that block
#: and in the file, and its ids.
PLACE = "part int, file string, block long, first long, start long, n_tokens long"


class Encoder:
    """A byte-level tokenizer that remembers the ids of pieces.

    Special tokens written out in a text are ordinary text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.chars = 0
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        pieces = [PIECES.findall(text) for text in texts]
        met = set().union(*pieces)
        new = [piece for piece in met if piece not in self.known]
        self.chars += sum(map(len, new))
        if self.chars > KNOWN_CHARS:
            self.known.clear()
            new, self.chars = list(met), sum(map(len, met))
        self._learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, row)), "<u4") for row in pieces]

    def _learn(self, new: list[str]) -> None:
        """Encode words together, a line each, and white space piece by piece."""
        words = [piece for piece in new if not piece.isspace()]
        (line_end,), *spaces = self._ids(["\n", *(blank := [piece for piece in new if piece.isspace()])])
        self.known.update(zip(blank, (ids.tobytes() for ids in spaces)))
        if words:
            ids, = self._ids(["\n".join(words) + "\n"])
            ends = np.flatnonzero(ids == line_end)
            data, bounds = ids.tobytes(), [0, *(4 * ends + 4).tolist()]
            self.known.update((word, data[a:b - 4]) for word, a, b in zip(words, bounds, bounds[1:], strict=False))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(1)
def _encoder(definition: str) -> Encoder:
    """The encoder that earlier tasks of this worker left."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2 ** ``bits``, lowest bit first, without gaps."""
    each = np.unpackbits(ids.astype("<u4", copy=False).view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, skip: int, count: int, bits: int) -> np.ndarray:
    """``count`` packed ids, the first one ``skip`` bits after the start."""
    each = np.zeros((count, 32), np.uint8)
    flat = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")
    each[:, :bits] = flat[skip:skip + count * bits].reshape(-1, bits)
    return np.packbits(each, bitorder="little").view("<u4")


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of some documents at a time."""
    for batch in batches:
        start, texts, size = 0, [], 0
        for row, value in enumerate(byte_values(batch.column("text")), 1):
            texts.append(value.decode("utf-8", "replace"))
            size += len(value)
            if size >= 4 * BLOCK or row == batch.num_rows:
                yield batch.column("doc_id").slice(start, row - start), texts
                start, texts, size = row, [], 0


def write_token_files(documents: DataFrame, folder: str, definition: str, end_id: int = 0) -> None:
    """Encode the ``text`` of all documents and store the ids under ``folder``.

    ``definition`` is a tokenizer's JSON text. Documents are stored by
    ascending ``doc_id``, null first, rows that repeat an id by their text, and
    each ends with ``end_id``. A null text counts as empty. Other columns are
    left out. ``folder`` needs an address that all executors reach: a shared
    path or an object store.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stream, block, start = _encoder(shared.value), None, 0, 0
        part = TaskContext.get().partitionId()
        store, root = store_and_path(folder)
        name = f"tokens-{part:06d}-{uuid.uuid4()}.bin"
        for doc_ids, texts in _portions(batches):
            if stream is None:
                store.create_dir(root, recursive=True)
                stream = store.open_output_stream(f"{root}/{name}")
            rows = [np.append(row, np.uint32(end_id)) for row in encoder.encode(texts)]
            sizes = np.array(list(map(len, rows)))
            first = np.cumsum(sizes) - sizes
            same = lambda value, kind: pa.array([value] * len(rows), kind)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, same(part, pa.int32()), same(name, pa.string()), same(block, pa.int64()), pa.array(first),
                 pa.array(start + first), pa.array(sizes)],
                names=["doc_id", "part", "file", "block", "first", "start", "n_tokens"])
            block += stream.write(pack(np.concatenate(rows), encoder.bits))
            start += int(sizes.sum())
        if stream is not None:
            stream.close()

    schema = T.StructType([*documents.select("doc_id").schema, *T.DataType.fromDDL(PLACE)])
    text = F.coalesce("text", F.lit(""))
    order = ["doc_id", "hash", "row"]
    (documents.select("doc_id", text.cast("binary").alias("text"), F.xxhash64(text).alias("hash"),
                      F.monotonically_increasing_id().alias("row"))
     .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(write, schema).write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str, bits: int) -> DataFrame:
    """The documents stored under ``folder``: ``doc_id``, ``start`` (ids of all
    documents before it) and ``ids``, little-endian numbers of 32 bits.

    ``bits`` is the width of the stored ids, as ``id_bits`` gives it.
    """
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = files.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (index.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"),
                                                             "file", "block", "first", "n_tokens")
              .repartition(tasks, "file", "block").sortWithinPartitions("file", "block", "first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_and_path(folder)
        for batch in batches:
            keys = list(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()))
            first, sizes = batch.column("first").to_numpy(), batch.column("n_tokens").to_numpy()
            bounds = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for a, b in zip(bounds, bounds[1:]):
                name, block = keys[a]
                at, count = int(first[a]), int(first[b - 1] + sizes[b - 1] - first[a])
                with store.open_input_file(f"{root}/{name}") as stream:
                    data = stream.read_at(((at + count) * bits + 7 >> 3) - (at * bits >> 3), block + (at * bits >> 3))
                ids = unpack(data, at * bits % 8, count, bits)
                cuts = first[a:b] - at
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), batch.column("start").slice(a, b - a),
                     pa.array([ids[i:i + n].tobytes() for i, n in zip(cuts.tolist(), sizes[a:b].tolist())], pa.binary())],
                    names=["doc_id", "start", "ids"])

    schema = T.StructType([*index.select("doc_id").schema, *T.DataType.fromDDL("start long, ids binary")])
    return placed.mapInArrow(read, schema)


def id_bits(definition: str) -> int:
    """Bits that the largest id of a tokenizer needs."""
    return Encoder(definition).bits


def english_tokenizer(folder: str | None = None) -> str:
    """The definition of the English vocabulary in ``folder``, by default
    TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as text:
        return text.read()


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ids of all documents, read them back, and give each
    document's place and a checksum of its ids."""
    folder = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4()}"
    definition = english_tokenizer()
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, definition)
    return read_token_files(spark, folder, id_bits(definition)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
