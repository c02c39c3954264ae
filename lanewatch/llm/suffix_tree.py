"""Language-model scores from a probabilistic suffix tree over the bytes of words.

A text is its lower-cased words with single spaces between them and an end mark.
Counts of what follows each context of up to ``DEPTH`` bytes come from all
training texts. A context stays in the tree if what follows it differs enough
from what follows the shorter context inside it. Each context's distribution is
smoothed with the shorter one's. A text is scored by the distribution of the
longest context in the tree before each byte, found by an automaton.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.arrow_text import steps, written

DEPTH = 6
#: A context must make up this share of all symbols, so there are at most 1 / LEAST_SHARE of each length.
LEAST_SHARE = 2e-6
#: Least divergence from the shorter context, in nats a symbol, and its least weight over all occurrences.
LEAST_DIVERGENCE, LEAST_EVIDENCE = 0.003, 30.0
#: Most frequent words whose counts every worker gets; the counts of all others are joined.
FREQUENT_WORDS = 200_000
#: Words or contexts that a task counts before it passes them on.
COUNTED = 400_000
LANES = 2048
END = b"\n"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_LOWER).split() if text else []


def _stream(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes, each after ``DEPTH`` zeros and with its end mark, and where each begins."""
    rows = [b"\0" * DEPTH + b" ".join(words).replace(b"\0", b"\1") + END for words in texts]
    return np.frombuffer(b"".join(rows), np.uint8), np.cumsum([0, *map(len, rows)])[:-1]


def _grams(stream: np.ndarray) -> np.ndarray:
    """Each symbol in the lowest byte, with the DEPTH before it above."""
    wide = np.concatenate([stream, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(stream) - DEPTH,), ">u8", wide, strides=(1,))
    return (eight >> np.uint64(8 * (7 - DEPTH))).astype(np.int64)[stream[DEPTH:] != 0]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (word, null, n) and of (null, gram, n)."""
    words, grams = Counter(), []

    def found(keys, n, kind) -> pa.RecordBatch:
        none = pa.nulls(len(n), pa.int64() if kind == "word" else pa.binary())
        columns = (pa.array(keys, pa.binary()), none) if kind == "word" else (none, pa.array(keys, pa.int64()))
        return pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64())], ["word", "gram", "n"])

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([k for k, _ in grams]), return_inverse=True)
        return keys, np.bincount(place, np.concatenate([n for _, n in grams])).astype(np.int64)

    for batch in steps(batches, "text"):
        texts = [words_of(t) for t in batch.column("text").to_pylist()]
        for text in texts:
            words.update(text)
        grams.append(np.unique(_grams(_stream(texts)[0]), return_counts=True))
        if len(grams) == 8:
            grams = [merged()]
        if len(grams[0][0]) > 4 * COUNTED:
            yield found(*merged(), "gram")
            grams = []
        if len(words) > COUNTED:
            yield found(list(words), list(words.values()), "word")
            words = Counter()
    if grams:
        yield found(*merged(), "gram")
    yield found(list(words), list(words.values()), "word")


class SuffixTree:
    """The tree as an automaton: for each state and symbol, the next state and the log10 probability.

    Built from rows (depth, context, symbol, n) of contexts frequent enough.
    """

    def __init__(self, depth: np.ndarray, context: np.ndarray, symbol: np.ndarray, n: np.ndarray):
        used = np.unique(symbol[depth == 0])
        self.column = np.full(256, len(used) + 1, np.int32)  # of bytes never seen
        self.column[used], self.column[0] = np.arange(len(used)), len(used)
        width = len(used) + 2
        unseen = max(1, 255 - len(used))
        names, place = np.unique(np.stack([depth, context]), axis=1, return_inverse=True)
        order = np.argsort(place.ravel(), kind="stable")
        bounds = np.searchsorted(place.ravel()[order], np.arange(names.shape[1] + 1))
        root = np.full(width, 1 / 255)
        root[len(used)], root[-1] = 0, unseen / 255
        spread = {b"": root}  # smoothed distribution of each context kept
        for i, (d, c) in enumerate(names.T):  # shorter contexts first
            rows = order[bounds[i]:bounds[i + 1]]
            name = int(c).to_bytes(8, "big")[8 - d:]
            shorter = next(spread[name[k:]] for k in range(min(1, d), d + 1) if name[k:] in spread)
            seen = np.bincount(self.column[symbol[rows]], n[rows], width)
            total = seen.sum()
            if d:
                share, at = seen / total, seen > 0
                divergence = (share[at] * np.log(share[at] / shorter[at])).sum()
                if divergence < LEAST_DIVERGENCE or divergence * total < LEAST_EVIDENCE:
                    continue
            kinds = (seen > 0).sum()
            spread[name] = (seen + kinds * shorter) / (total + kinds)
        states = sorted({name[:k] for name in spread for k in range(len(name) + 1)}, key=lambda s: (len(s), s))
        number = {s: i for i, s in enumerate(states)}
        self.next, self.score = np.zeros((len(states), width), np.int32), np.zeros((len(states), width), np.float32)
        back = [0] * len(states)  # state of the longest proper suffix
        for i, s in enumerate(states):
            if s:
                back[i] = int(self.next[back[number[s[:-1]]], self.column[s[-1]]]) if len(s) > 1 else 0
                self.next[i] = self.next[back[i]]
            if s in spread:
                self.score[i] = np.log10(np.maximum(spread[s], 1e-12))
                self.score[i, -1] -= np.log10(unseen)
            else:
                self.score[i] = self.score[back[i]]
            self.score[i, len(used)] = 0  # the zeros before a text are no part of it
            for byte in map(int, np.append(used, 0)):
                if (child := number.get(s + bytes([byte]))) is not None:
                    self.next[i, self.column[byte]] = child
            if i and len(s) == 1:
                back[i] = 0

    def scores(self, texts: list[list[bytes]]) -> np.ndarray:
        """log10 probability of each text. The stream is cut into lanes that go on side by side."""
        stream, starts = _stream(texts)
        if not len(starts):
            return np.zeros(0)
        size = -(-len(stream) // LANES) + DEPTH
        lanes = -(-len(stream) // size)
        symbols = np.full(lanes * size, self.column[0], np.int32)
        symbols[:len(stream)] = self.column[stream]
        symbols = np.ascontiguousarray(symbols.reshape(lanes, size).T)
        width, following, score = self.next.shape[1], self.next.ravel(), self.score.ravel()
        state = np.zeros(lanes, np.int32)
        for t in range(size - DEPTH, size):  # a lane starts in the state that the one before it ends in
            state[1:] = following.take(state[1:] * width + symbols[t, :-1])
        out = np.empty((size, lanes), np.float32)
        for t in range(size):
            at = state * width + symbols[t]
            out[t] = score.take(at)
            state = following.take(at)
        return np.add.reduceat(np.ascontiguousarray(out.T).ravel()[:len(stream)], starts, dtype=np.float64)


def learn_tree(grams: DataFrame) -> SuffixTree:
    """Learn from a table of (gram, n) over all training texts."""
    total = grams.agg(F.sum("n")).first()[0] or 0
    ends = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), F.col("gram").bitwiseAND((1 << (8 * d + 8)) - 1).alias("tail"))
                               for d in range(DEPTH + 1)]))
    tails = grams.select("n", ends.alias("e")).groupBy("e.depth", "e.tail").agg(F.sum("n").alias("n"))
    tails = written(tails.withColumn("context", F.shiftright("tail", 8)), "contexts")
    frequent = tails.groupBy("depth", "context").agg(F.sum("n").alias("all")).where(F.col("all") >= max(2, total * LEAST_SHARE))
    rows = tails.join(frequent, ["depth", "context"]).select("depth", "context", F.col("tail").bitwiseAND(255).alias("symbol"), "n").toArrow()
    return SuffixTree(*[rows[c].to_numpy().astype(np.int64) for c in ("depth", "context", "symbol", "n")])


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) for each text of ``docs``.

    Tokens are words and one end. ``base_score`` is the text's log10 probability
    by add-one word frequencies in ``training``, ``score`` by the suffix tree.
    n_known counts tokens that occur in ``training``. Null and empty texts have
    only the end.
    """
    spark = docs.sparkSession
    counts = written(training.select(F.col(text).alias("text")).mapInArrow(_count, "word binary, gram long, n long"), "counts")
    vocabulary = written(counts.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    grams = written(counts.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    n_texts = training.count()
    n_words, n_distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    all_tokens, distinct = n_words + n_texts, n_distinct + (n_texts > 0)
    top = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent = dict(zip(top["word"].to_pylist(), np.log10(top["n"].to_numpy() + 1.0).tolist()))
    shared = spark.sparkContext.broadcast((learn_tree(grams), frequent))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, known = shared.value
        numbers = count(TaskContext.get().partitionId() << 33)
        for batch in steps(batches, "text"):
            texts = [words_of(t) for t in batch.column("text").to_pylist()]
            logs = [[known.get(w) for w in words] for words in texts]
            rare = [Counter(w for w, x in zip(words, found) if x is None) if None in found else {}
                    for words, found in zip(texts, logs)]
            sizes = np.cumsum([0, *map(len, rare)])
            entries = pa.StructArray.from_arrays(
                [pa.array([w for r in rare for w in r], pa.binary()), pa.array([n for r in rare for n in r.values()], pa.int64())], ["word", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(numbers) for _ in texts], pa.int64()), batch.column("key"),
                 pa.array([len(w) + 1 for w in texts], pa.int64()),
                 pa.array([len(w) - sum(r.values()) for w, r in zip(texts, rare)], pa.int64()),
                 pa.array([sum(x for x in found if x is not None) for found in logs], pa.float64()),
                 pa.array(tree.scores(texts), pa.float64()), pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), entries)],
                ["row", "key", "n_tokens", "n_frequent", "log_frequent", "score", "rare"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    scored = written(rows.mapInArrow(score, f"row long, key {kind}, n_tokens long, n_frequent long, log_frequent double, "
                                            "score double, rare array<struct<word:binary,n:long>>"), "scored")
    rare = (scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", F.col("r.n").alias("times"))
            .join(vocabulary, "word").groupBy("row")
            .agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("log_rare")))
    end = float(np.log10(n_texts + 1.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("log_frequent") + F.coalesce("log_rare", F.lit(0.0)) + end
         - F.col("n_tokens") * float(np.log10(all_tokens + distinct + 1.0))).alias("base_score"), "score")
