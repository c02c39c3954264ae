"""Language identification with interpolated Kneser-Ney character models.

Each language gets a 4-gram model over letters and word breaks. Its n-grams are
kept as sorted arrays of packed letter codes, which serve as collision-free
hashes. A text is given the language whose model needs the fewest bits a
symbol. Texts that are far less likely under that model than its own held-out
texts were, or that have no letter, are rejected.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.llm.arrow_text import steps

ORDER = 4
BITS = 6
OTHER_LETTER = (1 << BITS) - 1
UNDETERMINED = "und"
#: Learning uses at most this many texts of a language, chosen by a hash of their ids.
TEXTS_PER_LANGUAGE = 1000
#: Standard errors above a language's usual bits a symbol at which a text is rejected.
REJECT_AT = 8.0


def _letter_codes(letters: list[str]) -> np.ndarray:
    """Code of each code point: 0 for a word break, 1.. for ``letters`` in either case."""
    codes = np.fromiter((OTHER_LETTER if unicodedata.category(chr(c))[0] in "LM" else 0 for c in range(0x110000)),
                        np.uint8, 0x110000)
    for i, letter in enumerate(letters[:OTHER_LETTER - 1], 1):
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                codes[ord(form)] = i
    return codes


def _grams(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed 4-grams that end at each symbol of each text, and where each text's start.

    Runs of other characters count as one break. A text's first gram is the break
    before it, which is no symbol of the text.
    """
    rows = [t or "" for t in texts.to_pylist()]
    points = np.frombuffer(("\n" + "\n".join(rows)).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0] + [len(t) + 1 for t in rows[:-1]])
    symbols = codes[points]
    keep = symbols != 0
    keep[1:] |= symbols[:-1] != 0
    keep[starts] = True
    starts = np.cumsum(keep)[starts] - 1
    symbols = symbols[keep].astype(np.int32)
    grams = symbols.copy()
    for back in range(1, ORDER):
        grams[back:] |= symbols[:-back] << (BITS * back)
    for ahead in range(ORDER - 1):  # nothing reaches back into the text before
        at = starts + ahead
        at = at[at < len(grams)]
        grams[at] &= (1 << (BITS * (ahead + 1))) - 1
    return grams, starts


def _kneser_ney(grams: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For orders 1 to 4: sorted grams, their discounted shares, sorted contexts, what each leaves to the order below."""
    levels = []
    for order in range(ORDER, 0, -1):
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = min(max(once / (once + 2 * twice) if once else 0.5, 0.1), 0.9)
        contexts, group = np.unique(grams >> BITS, return_inverse=True)
        totals = np.bincount(group, counts)
        levels.append((grams, (counts - discount) / totals[group], contexts, discount * np.bincount(group) / totals))
        grams, counts = np.unique(grams & ((1 << (BITS * (order - 1))) - 1), return_counts=True)
    return levels[::-1]


def _find(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = Counter(c for c in "".join(batch.column("text").to_pylist()).lower() if c.isalpha())
        yield pa.RecordBatch.from_pydict({"letter": list(found), "n": list(found.values())},
                                         pa.schema([("letter", pa.string()), ("n", pa.int64())]))


class LanguageModels:
    """The learned models. Small enough to broadcast: a bounded sample of texts went into them."""

    def __init__(self, codes: np.ndarray, models: dict[str, list[tuple[np.ndarray, ...]]]):
        self.codes, self.names, self.models = codes, sorted(models), models
        self.usual = np.zeros((len(models), 2))  # mean and spread of bits a symbol, by language
        self.sharpness = 1.0

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("slots", "known")}

    @contextmanager
    def for_task(self) -> Iterator[LanguageModels]:
        """The models for one task. Grams looked up are forgotten at its end, as a worker outlives its tasks."""
        try:
            yield self
        finally:
            self.__dict__ = self.__getstate__()

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each language's model needs for the last symbol of each gram."""
        out = np.empty((len(grams), len(self.names)), np.float32)
        for i, name in enumerate(self.names):
            share = np.full(len(grams), 1 / (1 << BITS))
            for order, (keys, shares, contexts, rest) in enumerate(self.models[name], 1):
                part = grams & ((1 << (BITS * order)) - 1)
                share = _find(keys, part, shares, 0.0) + _find(contexts, part >> BITS, rest, 1.0) * share
            out[:, i] = -np.log2(share)
        return out

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols and letters of each text, and its bits a symbol under each model."""
        if not hasattr(self, "slots"):  # grams met by this process, looked up once
            self.slots, self.known = np.zeros(1 << (BITS * ORDER), np.int32), np.zeros((1, len(self.names)), np.float32)
        grams, starts = _grams(texts, self.codes)
        slots = self.slots[grams]
        if not slots.all():
            new = np.unique(grams[slots == 0])
            self.slots[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known = np.concatenate([self.known, self.bits(new)])
            slots = self.slots[grams]
        bits = self.known[slots]
        bits[starts] = 0
        symbols = np.diff(np.append(starts, len(grams))) - 1
        letters = np.add.reduceat((grams & ((1 << BITS) - 1)) != 0, starts, dtype=np.int64)
        return symbols, letters, np.add.reduceat(bits, starts, axis=0, dtype=np.float64) / np.maximum(symbols, 1)[:, None]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence from 0 to 1, and whether the text is rejected."""
        symbols, letters, bits = self.entropies(texts)
        best = bits.argmin(axis=1)
        low = bits[np.arange(len(bits)), best]
        score = 1 / np.exp2(-self.sharpness * np.sqrt(symbols)[:, None] * (bits - low[:, None])).sum(axis=1)
        mean, spread = self.usual[best].T
        rejected = (letters == 0) | (low > mean + REJECT_AT * spread * (0.05 + 2 / np.sqrt(np.maximum(symbols, 1))))
        names = [self.names[i] if n else UNDETERMINED for i, n in zip(best, letters)]
        return names, np.where(letters == 0, 0.0, score), rejected


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels | None:
    """Learn a model for each value of ``lang``; None if no row has a text and a language.

    A fifth of the chosen texts is kept out of the counts and sets the usual
    bits a symbol and the sharpness of the confidence.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("key").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    chosen = (rows.select("key", "lang").withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= texts_per_language))
    sample = (rows.where(F.col("text").isNotNull()).join(F.broadcast(chosen), ["key", "lang"])
              .select("lang", "text", (F.col("rank") % 5 == 0).alias("kept_out")).persist())
    letters = (sample.select("text").mapInArrow(_letters, "letter string, n long").groupBy("letter")
               .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "letter").limit(OTHER_LETTER - 1).collect())
    codes = _letter_codes([r.letter for r in letters])
    shared = spark.sparkContext.broadcast(codes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            grams, starts = _grams(batch.column("text"), shared.value)
            owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(grams))))
            names, group = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            symbol = np.ones(len(grams), bool)
            symbol[starts] = False
            pairs, n = np.unique((group[owner[symbol]].astype(np.int64) << 32) | grams[symbol], return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": pa.array(names[pairs >> 32], pa.string()),
                                              "gram": (pairs & 0xFFFFFFFF).astype(np.int32), "n": n.astype(np.int64)})

    counts = (sample.where(~F.col("kept_out")).select("lang", "text").mapInArrow(count, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    models = {}
    for name, group in counts.groupby("lang"):
        group = group.sort_values("gram")
        models[name] = _kneser_ney(group.gram.to_numpy(np.int32), group.n.to_numpy(np.float64))
    if not models:
        sample.unpersist()
        return None
    learned = LanguageModels(codes, models)
    draft = spark.sparkContext.broadcast(learned)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with draft.value.for_task() as models:
            for batch in steps(batches, "text"):
                symbols, _, bits = models.entropies(batch.column("text"))
                yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "symbols": symbols.astype(np.int64),
                                                  "bits": pa.array(list(bits), pa.list_(pa.float64()))})

    tried = (sample.where("kept_out").select("lang", "text")
             .mapInArrow(measure, "lang string, symbols long, bits array<double>").where("symbols > 0").toPandas())
    sample.unpersist()
    _calibrate(learned, tried)
    return learned


def _calibrate(learned: LanguageModels, tried) -> None:
    """Set the usual bits a symbol of each language, and the sharpness with the least log loss."""
    tried = tried[tried.lang.isin(learned.names)]
    if not len(tried):
        learned.usual[:] = (BITS, BITS)
        return
    bits, own = np.stack(tried.bits), tried.lang.map(learned.names.index).to_numpy()
    right = bits[np.arange(len(bits)), own]
    for i in range(len(learned.names)):
        mine = right[own == i] if (own == i).any() else right
        weight = np.sqrt(tried.symbols.to_numpy()[own == i]) if (own == i).any() else np.ones(len(mine))
        mean = np.median(mine)
        learned.usual[i] = mean, max(0.2, float(np.sqrt(np.mean(((mine - mean) * weight) ** 2))))
    gaps = (bits - right[:, None]) * np.sqrt(tried.symbols.to_numpy())[:, None]
    losses = {s: np.log2(np.exp2(np.minimum(-s * gaps, 60)).sum(axis=1)).mean() for s in (0.25, 0.5, 1.0, 2.0, 4.0)}
    learned.sharpness = min(losses, key=losses.get)


def identify_languages(docs: DataFrame, models: LanguageModels | None, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """(key, lang_pred, score, rejected) for every row, from its whole text.

    A null text, or one without a letter, is ``und`` with score 0 and rejected.
    Without any model the same holds for every row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _for_task(shared.value) as own:
            for batch in steps(batches, "text"):
                yield pa.RecordBatch.from_arrays([batch.column("key"), *_verdicts(own, batch.column("text"))],
                                                 ["key", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(predict, f"key {kind}, lang_pred string, score double, rejected boolean")
            .withColumnRenamed("key", key))


def keep_identified(docs: DataFrame, models: LanguageModels | None, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language is not rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _for_task(shared.value) as own:
            for batch in steps(batches, text):
                yield batch.filter(pa.array(~np.array(_verdicts(own, batch.column(text))[2].to_pylist(), bool)))

    return docs.mapInArrow(keep, docs.schema)


def _for_task(models: LanguageModels | None):
    return nullcontext() if models is None else models.for_task()


def _verdicts(models: LanguageModels | None, texts: pa.Array) -> list[pa.Array]:
    if models is None:
        n = len(texts)
        return [pa.array([UNDETERMINED] * n), pa.array([0.0] * n), pa.array([True] * n)]
    names, score, rejected = models.predict(texts)
    return [pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())]
