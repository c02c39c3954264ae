"""Quality scores by a vote of the nearest labelled texts.

A text is described by counts of what it looks like: pairs of neighbouring
character kinds, word lengths, and words that repeat the ones before them. The
labelled texts' weighted counts are reduced to their main directions (latent
semantic analysis). Every text is compared with all labelled ones by exact
cosine products in blocks, and its nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.arrow_text import steps, text_bytes

#: Learning uses at most this many labelled texts, chosen by a hash of their ids.
LABELLED = 4000
DIRECTIONS = 48
NEIGHBOURS = 15
BLOCK = 256

LETTER, UPPER, DIGIT, SPACE, BREAK, OTHER = range(6)
MARKS = b"!#$%&'()*+,-./:;<=>?@[]_|~\""
KINDS = 6 + len(MARKS)
LENGTHS = 16
WIDTH = KINDS * KINDS + LENGTHS + 3

_KIND = np.full(256, OTHER, np.uint16)
_KIND[list(range(97, 123)) + list(range(128, 256))] = LETTER
_KIND[65:91], _KIND[48:58], _KIND[[32, 9, 11, 12, 13]], _KIND[10] = UPPER, DIGIT, SPACE, BREAK
for _i, _mark in enumerate(MARKS):
    _KIND[_mark] = 6 + _i
#: A fixed random number for each byte, to hash words with.
_MIX = np.random.default_rng(7).integers(1, 1 << 62, 256, np.int64)


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of counts for each text; zeros for empty and null ones."""
    flat, bounds = text_bytes(texts)
    out = np.zeros((len(texts), WIDTH), np.float32)
    if not len(flat):
        return out
    kinds = _KIND[flat]
    pairs = kinds[:-1] * KINDS + kinds[1:]
    solid = (kinds != SPACE) & (kinds != BREAK)
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[inner] = solid[inner]
    starts = np.flatnonzero(first)
    if len(starts):
        # A word's hash adds up its bytes, each turned by its place in the word.
        place = np.arange(len(flat), dtype=np.int64)
        place -= np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(flat)]])))
        mixed = np.where(solid, _MIX[flat] * (2 * place + 1), 0)
        words = np.add.reduceat(mixed, starts)
        size = np.add.reduceat(solid, starts, dtype=np.int64)
        owner = np.searchsorted(bounds, starts, "right") - 1
    for i in range(len(texts)):
        a, b = bounds[i], bounds[i + 1]
        if b - a > 1:
            out[i, :KINDS * KINDS] = np.bincount(pairs[a:b - 1], minlength=KINDS * KINDS)
    if len(starts):
        tail = out[:, KINDS * KINDS:]
        np.add.at(tail, (owner, np.minimum(size, LENGTHS) - 1), 1)
        for back in (1, 2):
            again = (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
            tail[:, LENGTHS + back - 1] = np.bincount(owner[back:][again], minlength=len(texts))
        tail[:, LENGTHS + 2] = np.bincount(owner, minlength=len(texts))
    return out


class NeighbourVote:
    """Labelled vectors and the projection that made them; its size is bounded by ``LABELLED``."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, directions: int = DIRECTIONS,
                 neighbours: int = NEIGHBOURS):
        self.rarity = np.log((1 + len(features)) / (1 + (features > 0).sum(axis=0))).astype(np.float32) + 1
        self.axes = np.eye(WIDTH, dtype=np.float32)
        values, axes = np.linalg.eigh((m := self._weighted(features)).T.astype(np.float64) @ m)
        self.axes = axes[:, np.argsort(-values)[:directions]].astype(np.float32)
        self.vectors, self.labels = self._place(features).T.copy(), labels.astype(np.float32)
        self.neighbours = min(neighbours, len(labels))
        self.share = float(labels.mean())

    def _weighted(self, features: np.ndarray) -> np.ndarray:
        share = features / np.maximum(features[:, -1:], 1)  # per word, so that length does not count
        rows = np.sqrt(share) * self.rarity
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def _place(self, features: np.ndarray) -> np.ndarray:
        rows = self._weighted(features) @ self.axes
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The share of the nearest labelled texts with label 1; their overall share for a text without words."""
        out = np.full(len(features), self.share)
        for start in range(0, len(features), BLOCK):
            block = features[start:start + BLOCK]
            near = self._place(block) @ self.vectors
            best = np.argpartition(-near, self.neighbours - 1, axis=1)[:, :self.neighbours]
            weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6) ** 8
            vote = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
            out[start:start + BLOCK] = np.where(block[:, -1] > 0, vote, self.share)
        return np.clip(out, 0, 1)


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  most: int = LABELLED) -> NeighbourVote | None:
    """Learn from the texts of at most ``most`` rows of ``labels`` with a label of 0 or 1; None if there is none."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([r.tobytes() for r in text_features(batch.column("text"))], pa.binary())],
                ["label", "features"])

    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("k"), F.col(label).cast("int").alias("label"))
    chosen = F.broadcast(marked.orderBy(F.xxhash64("k"), "k", "label").limit(most))
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, F.col("key") == F.col("k"))
    found = chosen.select("text", "label").mapInArrow(describe, "label int, features binary").toArrow()
    if not found.num_rows:
        return None
    features = np.frombuffer(b"".join(found["features"].to_pylist()), np.float32).reshape(-1, WIDTH)
    labels = found["label"].to_numpy()
    order = np.lexsort((*features.T[-8:], labels))  # rows come in no set order
    return NeighbourVote(features[order], labels[order])


def score_quality(docs: DataFrame, vote: NeighbourVote | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for every row, from its whole text. Without any labelled text the score is 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(vote)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            scores = (shared.value.score(text_features(batch.column("text"))) if shared.value
                      else np.full(batch.num_rows, 0.5))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(scores, pa.float64())], ["key", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, score double").withColumnRenamed("key", key)
