"""Phrases whose words belong together, grown from their prefixes, best first.

The score of a phrase is the square of its count over the counts of its two parts, at the cut where
that is lowest. A phrase occurs no more often than its first two words do, and these no more often
than the first one. So count(first two) / count(first) bounds the score of every phrase that starts
with the two. Prefixes are grown by one word in descending order of this bound, in waves: each wave
reads the texts once and counts only the phrases that start with a prefix of the wave. It ends once
as many phrases as wanted, ties included, score at least as high as the bound of any prefix left.

Counts are exact, per language, and taken over all texts. Words are lower-cased (A to Z only);
``.,;:!?`` and line breaks end a phrase. A null text has no words, a null language is ``und``,
repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.llm.arrow_text import steps, text_bytes, written

LEAST = 10            # occurrences that a phrase needs
KEEP = 2000           # phrases returned for each language
SCALE = 1_000_000     # the score of words that never occur apart
# Prefixes up to this size are sent to every executor, larger sets are joined by shuffling counts.
BROADCAST_BYTES = 64 << 20

# What each byte of a text becomes: A to Z lower case, marks that end a phrase a line break, a tab a space.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32
FOLD[list(b".,;:!?\n\x0b\x0c\r")] = ord("\n")
FOLD[ord("\t")] = ord(" ")

PREFIX = ["lang", "w1", "w2"]
PHRASE = ["lang", "w1", "w2", "w3", "a", "l", "r", "score"]


def split_pieces(texts: pa.Array, langs: pa.Array) -> pa.RecordBatch:
    """(lang, words) for the pieces of ``texts`` that have a word."""
    flat, bounds = text_bytes(texts)
    folded = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(FOLD[flat]))
    cut = pc.split_pattern(folded, "\n")
    words = pc.split_pattern(cut.flatten(), " ")
    # Spaces in a row leave empty words.
    kept = pc.not_equal(words.flatten(), "")
    before = np.concatenate([[0], np.cumsum(kept.to_numpy(zero_copy_only=False), dtype=np.int32)]).astype(np.int32)
    ends = before[words.offsets.to_numpy()]
    some = np.flatnonzero(np.diff(ends))
    lists = pa.ListArray.from_arrays(np.append(ends[some], ends[-1]), words.flatten().filter(kept).cast(pa.string()))
    return pa.RecordBatch.from_arrays([langs.take(pc.list_parent_indices(cut).take(pa.array(some))), lists], ["lang", "words"])


def pieces(docs: DataFrame) -> DataFrame:
    """(lang, words) for each stretch of text between marks that end a phrase."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            yield split_pieces(batch.column("text"), batch.column("lang"))

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(run, "lang string, words array<string>")


def windows(texts: DataFrame, n: int) -> DataFrame:
    """(lang, w1 .. wn) for each place where ``n`` words follow each other in a piece."""
    shifted = [F.slice("words", i + 1, F.size("words")) for i in range(n)]
    rows = texts.where(F.size("words") >= n).select("lang", F.inline(F.arrays_zip(*shifted)).alias(*[f"w{i + 1}" for i in range(n)]))
    return rows.where(f"w{n} is not null")


def cut_score(a: str, left: str, right: str) -> Column:
    """SCALE * a * a / (left * right) rounded down, exactly, as products of counts may pass 64 bits."""
    a, left, right = (f"cast({c} as decimal(15, 0))" for c in (a, left, right))
    return F.expr(f"{a} * {a} * cast({SCALE} as decimal(7, 0)) div ({left} * {right})")


def scored_pairs(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Frequent pairs of words with their score, and the bound of all phrases that start with them."""
    pairs = windows(texts, 2).groupBy("lang", "w1", "w2").agg(F.count("*").alias("a")).where(F.col("a") >= LEAST)
    known = words.where(F.col("n") >= LEAST)
    first, second = (known.select("lang", F.col("word").alias(w), F.col("n").alias(c)) for w, c in (("w1", "l"), ("w2", "r")))
    joined = pairs.join(first, ["lang", "w1"]).join(second, ["lang", "w2"])
    return joined.select(*PREFIX, F.lit(None).cast("string").alias("w3"), "a", "l", "r", cut_score("a", "l", "r").alias("score"),
                         F.expr(f"a * {SCALE} div l").alias("bound"))


def grow(texts: DataFrame, prefixes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Frequent phrases of three words that start with one of ``prefixes``, with their scores."""
    size = prefixes.agg(F.sum(F.octet_length("lang") + F.octet_length("w1") + F.octet_length("w2") + 32)).first()[0] or 0
    triples = windows(texts, 3)
    if size <= BROADCAST_BYTES:
        triples = triples.join(F.broadcast(prefixes), PREFIX, "left_semi")
    counts = triples.groupBy(*PREFIX, "w3").agg(F.count("*").alias("a")).where(F.col("a") >= LEAST)
    if size > BROADCAST_BYTES:
        counts = counts.join(prefixes, PREFIX, "left_semi")
    head = pairs.select(*PREFIX, F.col("a").alias("head"), F.col("l").alias("first"))
    tail = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("tail"), F.col("r").alias("last"))
    joined = counts.join(head, PREFIX).join(tail, ["lang", "w2", "w3"])
    early = F.struct(cut_score("a", "first", "tail").alias("score"), F.lit(1).alias("cut"), F.col("first").alias("l"), F.col("tail").alias("r"))
    late = F.struct(cut_score("a", "head", "last").alias("score"), F.lit(2).alias("cut"), F.col("head").alias("l"), F.col("last").alias("r"))
    return joined.withColumn("lowest", F.least(early, late)).select(*PREFIX, "w3", "a", "lowest.l", "lowest.r", "lowest.score")


def surviving_pairs(pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """Pairs without a known longer phrase around them that makes up at least half of their count."""
    inner = triples.select(*PREFIX, "a").union(triples.select("lang", "w2", "w3", "a")).groupBy(*PREFIX).agg(F.max("a").alias("longer"))
    return pairs.join(inner, PREFIX, "left").where("longer is null or 2 * longer < a").drop("longer")


def score_floors(phrases: DataFrame, wanted: int) -> DataFrame:
    """(lang, floor): the ``wanted``-th highest score of a language, 0 if it has fewer phrases.

    Scores are whole numbers up to SCALE, so the sorted rows are bounded, however many phrases there are.
    """
    counts = phrases.groupBy("lang", "score").agg(F.count("*").alias("n"))
    running = counts.withColumn("up_to", F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("score"))))
    return running.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("up_to") >= wanted, F.col("score"))), F.lit(0)).alias("floor"))


def open_prefixes(pairs: DataFrame, floors: DataFrame) -> DataFrame:
    """Prefixes that may start a phrase at or above its language's floor, or one that displaces such a pair."""
    ranked = pairs.join(floors, "lang")
    contending = ranked.where("score >= floor").groupBy("lang", F.col("w1").alias("w2")).agg(F.min("a").alias("least"))
    before = pairs.join(contending, ["lang", "w2"]).where("2 * a >= least")
    return ranked.where("bound >= floor").select(*PREFIX).union(before.select(*PREFIX)).distinct()


def mine_collocations(docs: DataFrame, keep: int = KEEP) -> DataFrame:
    """The ``keep`` best phrases of two or three words of each language.

    Returns (lang, rank, phrase, a, l, r, n, score): ``a`` is the phrase's count, ``l`` and ``r`` those of its
    parts, ``n`` the language's words. Ties are ranked by count, then by phrase. A language without such phrases,
    or an empty table, gives no rows.
    """
    texts = pieces(docs)
    words = written(texts.select("lang", F.explode("words").alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")), "words")
    pairs = written(scored_pairs(texts, words), "pairs")
    grown: list[DataFrame] = []
    done: list[DataFrame] = []
    unsettled = pairs.select("lang").distinct()
    alive, wanted = pairs, 2 * keep
    while True:
        pool = reduce(DataFrame.union, [x.select(PHRASE) for x in (alive, *grown)])
        floors = written(score_floors(pool.join(unsettled, "lang", "left_semi"), wanted), "floors")
        prefixes = open_prefixes(pairs, floors)
        for earlier in done:
            prefixes = prefixes.join(earlier, PREFIX, "left_anti")
        done.append(written(prefixes, "prefixes"))
        grown.append(written(grow(texts, done[-1], pairs), "phrases"))
        alive = written(surviving_pairs(pairs, reduce(DataFrame.union, grown)), "pairs")
        pool = reduce(DataFrame.union, [x.select(PHRASE) for x in (alive, *grown)])
        above = pool.join(floors, "lang").where("score >= floor").groupBy("lang").agg(F.count("*").alias("found"))
        short = floors.join(above, "lang", "left").where(F.coalesce("found", F.lit(0)) < keep).where("floor > 0")
        unsettled = written(short.select("lang"), "unsettled")
        if not unsettled.limit(1).count():
            break
        wanted *= 2
    best = pool.join(written(score_floors(pool, keep), "floors"), "lang").where("score >= floor")
    best = best.withColumn("phrase", F.concat_ws(" ", "w1", "w2", "w3"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
