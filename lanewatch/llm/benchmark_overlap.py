"""Benchmark passages in training texts, found with a positional inverted index.

Benchmark items are cut into windows of consecutive words. The index holds
postings (term, text, place) for the terms that are rarest in the corpus in each
window, with the words around each place. A window's lists are shifted by the
term's offset in the window and intersected: where all agree on a start, the
words around it decide whether the whole window stands there. Items with words
changed here and there are found by the same terms: where two of them stand about
as far apart as in the item, its words are looked for in order.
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

WINDOW = 10
#: Lists that are intersected for each window, rarest terms first.
PROBES = 3
#: An item counts as nearly held if this share of its words stands in order in a stretch of text about as long.
NEAR_SHARE = 0.6
#: Words of benchmark text searched for at once; more are searched in further passes.
BLOCK_WORDS = 2_000_000
#: Lower-case letters, digits and all bytes beyond ASCII make words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

PLACES = "array<struct<term:int,place:int,before:int,around:array<int>>>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split() if text else []


class Phrases:
    """Distinct windows of one block of items, with the items that hold each. Bounded by ``BLOCK_WORDS``."""

    def __init__(self, items: list[tuple[str, str]]):
        self.terms: dict[bytes, int] = {}
        self.holders: dict[tuple[int, ...], set[str]] = {}
        self.items: list[tuple[str, list[bytes]]] = []
        for item, text in items:
            words = words_of(text)
            ids = tuple(self.terms.setdefault(w, len(self.terms)) for w in words)
            self.items += [(item, words)] if ids else []
            for start in range(max(1, len(ids) - WINDOW + 1) if ids else 0):
                self.holders.setdefault(ids[start:start + WINDOW], set()).add(item)

    def probes(self, frequency: dict[int, int]) -> list[tuple]:
        """(phrase, number of lists, term, offset, words, items) for the rarest terms of each phrase."""
        rows = []
        for phrase, (ids, items) in enumerate(self.holders.items()):
            rarest = sorted(range(len(ids)), key=lambda i: (frequency.get(ids[i], 0), i))[:PROBES]
            if all(frequency.get(ids[i], 0) for i in rarest):  # else a term stands in no text
                rows += [(phrase, len(rarest), ids[i], i, list(ids), sorted(items)) for i in rarest]
        return rows


def word_bits(words: list[bytes]) -> dict[bytes, int]:
    """For each word a number with a bit at each of its places."""
    bits: dict[bytes, int] = {}
    for i, w in enumerate(words):
        bits[w] = bits.get(w, 0) | 1 << i
    return bits


def words_in_order(length: int, bits: list[int]) -> int:
    """How many of an item's ``length`` words follow each other in a text, given the :func:`word_bits` of its words."""
    full = free = (1 << length) - 1
    for b in bits:
        here = free & b
        free = (free + here | free - here) & full
    return length - free.bit_count()


class NearItems:
    """Finds items in a text though words are changed, by the rarest terms of each window that stand in any text.

    All items stand in a row. A term's place in a text less its place in the row
    says where the item would begin in the text.
    """

    def __init__(self, phrases: Phrases, frequency: dict[int, int]):
        self.items = phrases.items
        self.bits: dict[int, dict[bytes, int]] = {}  # of items tried so far
        self.starts = np.cumsum([0, *(len(words) for _, words in self.items)])
        rare = set()
        for (_, words), first in zip(self.items, self.starts.tolist()):
            ids = [phrases.terms[w] for w in words]
            for start in range(max(1, len(ids) - WINDOW + 1)):
                present = [i for i in range(start, min(start + WINDOW, len(ids))) if frequency.get(ids[i], 0)]
                rare.update((ids[i], first + i) for i in sorted(present, key=lambda i: (frequency[ids[i]], i))[:PROBES])
        terms, self.places = np.array(sorted(rare), np.int64).reshape(-1, 2).T
        self.bounds = np.searchsorted(terms, np.arange(terms.max(initial=-1) + 2))
        self.terms = set(terms.tolist())
        self.rare = np.bincount(np.searchsorted(self.starts, self.places, "right") - 1, minlength=len(self.items))

    def find(self, found: list[tuple[int, int]], words: list[bytes]) -> list[str]:
        """Items nearly held by a text of ``words``, given (term, place) of the rare terms in it."""
        if not found:
            return []
        term, place = np.array(found, np.int64).T
        sizes = self.bounds[term + 1] - self.bounds[term]
        at = self.places[np.repeat(self.bounds[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        item = np.searchsorted(self.starts, at, "right") - 1
        begin = np.repeat(place, sizes) - at + self.starts[item]
        order = np.lexsort((begin, item))
        item, begin = item[order], begin[order]
        # Two rare terms have to agree on the beginning but for a few words, if the item has two.
        close = (item[1:] == item[:-1]) & (begin[1:] - begin[:-1] <= WINDOW)
        near = np.append(close, False) | np.append(False, close) | (self.rare[item] < 2)
        held, tried = set(), (-1, 0)
        for i, start in zip(item[near].tolist(), begin[near].tolist()):
            if i in held or (i, start) == tried:
                continue
            tried, length = (i, start), len(self.items[i][1])
            if i not in self.bits:
                self.bits[i] = word_bits(self.items[i][1])
            stretch = words[max(0, start - length // 5):max(0, start + length + length // 5)]
            shared = [b for b in map(self.bits[i].get, stretch) if b]
            if len(shared) >= NEAR_SHARE * length and words_in_order(length, shared) >= NEAR_SHARE * length:
                held.add(i)
        return sorted({self.items[i][0] for i in held})


def _frequencies(docs: DataFrame, text: str, terms: dict[bytes, int]) -> dict[int, int]:
    """How often each benchmark term stands in the corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, known = Counter(), shared.value
        for batch in batches:
            for t in batch.column(0).to_pylist():
                found.update([w for w in words_of(t) if w in known])
        yield pa.RecordBatch.from_pydict({"term": pa.array([known[w] for w in found], pa.int32()),
                                          "n": pa.array(found.values(), pa.int64())})

    rows = docs.select(text).mapInArrow(tally, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    return {r.term: r.n for r in rows}


def build_index(docs: DataFrame, key: str, text: str, terms: dict[bytes, int], indexed: set[int], near: NearItems) -> DataFrame:
    """Stored postings: (row, key, n_words, near, places) for each text; ``row`` is unique even if keys repeat.

    ``near`` names the items that the text holds at least nearly.
    """
    shared = docs.sparkSession.sparkContext.broadcast((terms, {w for w, i in terms.items() if i in near.terms}, indexed, near))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, wanted, exact, items = shared.value
        numbers = count(TaskContext.get().partitionId() << 33)
        for batch in steps(batches, "text"):
            sizes, places, held = [], [], []
            for t in batch.column("text").to_pylist():
                words = words_of(t)
                sizes.append(len(words))
                found = [(known[w], i) for i, w in enumerate(words) if w in wanted]
                held.append(items.find(found, words))
                places.append([{"term": term, "place": i, "before": min(i, WINDOW - 1),
                                "around": [known.get(x, -1) for x in words[max(0, i - WINDOW + 1):i + WINDOW]]}
                               for term, i in found if term in exact])
            kind = pa.list_(pa.struct([("term", pa.int32()), ("place", pa.int32()), ("before", pa.int32()),
                                       ("around", pa.list_(pa.int32()))]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(numbers) for _ in sizes], pa.int64()), batch.column("key"), pa.array(sizes, pa.int64()),
                 pa.array(held, pa.list_(pa.string())), pa.array(places, kind)], ["row", "key", "n_words", "near", "places"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return written(rows.mapInArrow(post, f"row long, key {kind}, n_words long, near array<string>, places {PLACES}"), "postings")


def _aligned(index: DataFrame, probes: DataFrame) -> DataFrame:
    """Each posting under each window that its term probes, as the start it gives the window."""
    lists = index.select("row", F.explode("places").alias("p")).select("row", "p.*")
    return lists.join(F.broadcast(probes), "term").withColumn("start", F.col("place") - F.col("offset"))


def phrase_matches(index: DataFrame, probes: DataFrame) -> DataFrame:
    """(row, start, end, items): where a whole window stands in a text."""
    length = F.size("words")
    here = F.slice("around", F.greatest(F.col("before") - F.col("offset") + 1, F.lit(1)), length) == F.col("words")
    # The words around a place already rule most starts out, before the lists are brought together.
    agreed = (_aligned(index, probes).where((F.col("start") >= 0) & here)
              .select("row", "phrase", "start", "n_lists", length.alias("length")).groupBy("row", "phrase", "start")
              .agg(F.count("*").alias("lists"), F.max("n_lists").alias("n_lists"), F.max("length").alias("length")))
    held = F.broadcast(probes.select("phrase", "items").distinct())
    return agreed.where("lists = n_lists").join(held, "phrase").select("row", "start", (F.col("start") + F.col("length")).alias("end"), "items")


def find_overlap(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, n_words, n_hit, n_items, items_sha256, contaminated, near_items) for each text.

    n_hit counts words inside any benchmark window, n_items the items with such a
    window, and items_sha256 is the digest of their sorted, comma-joined ids.
    near_items names the items of which most words stand in the text in order,
    even if no whole window does. Null texts have no words. Items without words or id match nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.length("text")).alias("n")).first().n or 0
    blocks = 1 + int(size) // (4 * BLOCK_WORDS)
    kind = "phrase int, n_lists int, term int, offset int, words array<int>, items array<string>"
    if blocks > 1:  # a stored table has its rows in the same order in each pass, and so the same row numbers
        docs = written(docs.select(key, text), "texts")
    texts, matches = None, None
    for block in range(blocks):
        phrases = Phrases([(r.item, r.text) for r in items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()])
        frequency = _frequencies(docs, text, phrases.terms) if phrases.terms else {}
        rows = phrases.probes(frequency)
        index = build_index(docs, key, text, phrases.terms, {r[2] for r in rows}, NearItems(phrases, frequency))
        found = phrase_matches(index, spark.createDataFrame(rows, kind))
        own = index.select("row", "key", "n_words", "near")
        texts = own if texts is None else texts.join(own.select("row", F.col("near").alias("more")), "row").select(
            "row", "key", "n_words", F.array_union("near", "more").alias("near"))
        matches = found if matches is None else matches.unionByName(found)
    reach = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", "end"))), F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n")),
        lambda s, m: F.struct(F.greatest(s["reach"], m["end"]).alias("reach"),
                              (s["n"] + F.greatest(m["end"] - F.greatest(s["reach"], m["start"]), F.lit(0))).alias("n")),
        lambda s: s["n"])
    hits = matches.groupBy("row").agg(reach.cast("long").alias("n_hit"),
                                      F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    none = F.array().cast("array<string>")
    return (texts.join(hits, "row", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        F.sort_array("near").alias("near_items")))
