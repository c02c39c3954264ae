"""Texts as files of token ids, in order of their keys, coded with :mod:`range_coder`.

The files form a Parquet table, so that Spark commits them whole and any store can
hold them. A row is a frame: the keys and sizes of texts that follow each other,
and their ids in independently coded, checksummed blocks. A frame holds at least
one text and ends with the first text that reaches ``FRAME`` ids.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewatch.llm import range_coder
from lanewatch.llm.arrow_text import steps

FRAME = 6_000_000
#: Text bytes of one output file, about.
FILE_BYTES = 32 << 20
#: Words whose ids a task remembers.
REMEMBERED = 300_000
#: Words that the tokenizer takes at once.
ENCODED = 10_000
_MARKS = string.punctuation.replace("'", "")
_ODD = re.compile("[\x1c-\x1fΣİ]")
BLOCKS = "array<struct<size:int,crc32:long,code:binary>>"


class WordEncoder:
    """Ids of texts from a tokenizer whose pieces never cross white space.

    Words are encoded once and remembered. A word's closing marks are pieces of
    their own, so it is looked up without them and in lower case where the
    tokenizer lower-cases. Texts with characters that would make this unsafe are
    encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.lower = self._ids(["Ab"]) == self._ids(["ab"])
        self.by_word = self._ids(["a b"])[0] == list(chain(*self._ids(["a", "b"])))
        self.ids: dict[str, bytes] = {}  # as 32-bit numbers: lists would take several times the memory

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        parts = {}
        for word in words:
            stem = word.rstrip(_MARKS)
            plain = stem and stem[-1].isalpha()
            parts[word] = (stem.lower() if self.lower else stem, word[len(stem):]) if plain else (word, "")
        new = sorted({p for pair in parts.values() for p in pair if p} - self.ids.keys())
        for start in range(0, len(new), ENCODED):
            some = new[start:start + ENCODED]
            self.ids.update(zip(some, (array("I", ids).tobytes() for ids in self._ids(some))))
        for word, (stem, marks) in parts.items():
            self.ids[word] = self.ids[stem] + self.ids[marks] if marks else self.ids.get(stem, b"")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [None if not self.by_word or _ODD.search(t) else t.replace("\n", " ").split(" ") for t in texts]
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        if unknown := set(chain.from_iterable(w for w in split if w)) - self.ids.keys():
            self._learn(unknown)
        return [np.array(self._ids([text])[0], np.uint32) if words is None
                else np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.uint32)
                for text, words in zip(texts, split)]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text",
                      order: str | None = None) -> None:
    """Encode each whole text, append ``end``, and write all ids to ``path`` in ascending order of ``order``, or else of ``key``.

    Null and empty texts have only the end id. Rows that share a key stand next to
    each other. ``tokenizer`` is a file that every executor can open.
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)  # of this task, as a worker outlives its tasks
        part, number, before, waiting = TaskContext.get().partitionId(), 0, 0, 0
        keys, ids = [], []

        def frame() -> pa.RecordBatch:
            sizes, flat = [len(x) for x in ids], np.concatenate(ids)
            ids.clear()
            ranked, blocks = range_coder.encode(flat)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([before], pa.int64()),
                pa.ListArray.from_arrays([0, sum(map(len, keys))], pa.concat_arrays(keys)),
                pa.array([sizes], pa.list_(pa.int32())), pa.array([ranked], pa.binary()),
                pa.array([[{"size": n, "crc32": c, "code": b} for n, c, b in blocks]],
                         pa.list_(pa.struct([("size", pa.int32()), ("crc32", pa.int64()), ("code", pa.binary())])))],
                ["part", "frame", "before", "keys", "sizes", "ranked", "blocks"])

        for batch in steps(batches, "text"):
            keys.append(batch.column("key"))
            for x in encoder.encode([t or "" for t in batch.column("text").to_pylist()]):
                ids.append(np.append(x, np.uint32(end)))
                waiting += len(x) + 1
            if waiting >= FRAME:
                yield frame()
                number, before, waiting, keys, ids = number + 1, before + waiting, 0, [], []
        if ids:
            yield frame()

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(order or key).alias("order"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    kind = rows.schema["key"].dataType.simpleString()
    (rows.repartitionByRange(1 + size // FILE_BYTES, "order").sortWithinPartitions("order").select("key", "text")
     .mapInArrow(frames, f"part int, frame int, before long, keys array<{kind}>, sizes array<int>, ranked binary, blocks {BLOCKS}")
     .write.option("compression", "none").parquet(path))


def _texts(frame: dict) -> tuple[list, np.ndarray, np.ndarray]:
    """Keys, ids and bounds of a frame's texts."""
    ids = range_coder.decode(frame["ranked"], [(b["size"], b["crc32"], b["code"]) for b in frame["blocks"]])
    return frame["keys"], ids, np.concatenate([[0], np.cumsum(frame["sizes"], dtype=np.int64)])


def read_token_ids(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, ids) of each text in the files at ``path``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in (f for i in range(batch.num_rows) for f in batch.slice(i, 1).to_pylist()):
                keys, ids, bounds = _texts(frame)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, batch.schema.field("keys").type.value_type),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))], ["key", "ids"])

    files = spark.read.parquet(path)
    kind = files.schema["keys"].dataType.elementType.simpleString()
    return files.mapInArrow(read, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def token_index(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of each text, from the ids read back from the files at ``path``.

    ``start`` counts the ids of all texts before it; ``ids_crc32`` covers its ids
    as little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in (f for i in range(batch.num_rows) for f in batch.slice(i, 1).to_pylist()):
                keys, ids, bounds = _texts(frame)
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, batch.schema.field("keys").type.value_type), pa.array([frame["part"]] * len(keys), pa.int32()),
                     pa.array(bounds[:-1] + frame["before"]), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                    ["key", "part", "start", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    kind = files.schema["keys"].dataType.elementType.simpleString()
    texts = files.mapInArrow(read, f"key {kind}, part int, start long, n_tokens long, ids_crc32 long")
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    parts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("earlier"))
    return texts.join(parts, "part").select(F.col("key").alias(key), (F.col("start") + F.col("earlier")).alias("start"),
                                            "n_tokens", "ids_crc32")
