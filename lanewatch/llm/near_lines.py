"""Lines repeated across texts, exactly or but for a few edits.

Lines are first joined by a 64-bit hash. How many edits are allowed grows with the
line: one word in ten, or in shorter lines one word of which few characters change.
Lines of up to ``HALVED`` words are indexed by their halves, one of which an edit
leaves unchanged. In longer ones some words in a row stay unchanged, so they are
indexed by phrases, chosen so that the same words lead to the same phrases.

Lines with a key in common form a list, and each is compared with the list's leader,
the line with most copies. Only lines that are not linked to their leader by then are
compared with others of the list, if the words of both allow it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.llm.arrow_text import steps, written
from lanewatch.llm.components import connected_components
from lanewatch.llm.near_duplicates import word_hashes

#: One edit is allowed for so many words, or characters.
FOR_EDIT = 10
#: In lines of fewer words only a single character may change.
LEAST_WORDS = 4
#: Longer lines are indexed by phrases of PHRASE words, up to this length by halves.
HALVED, PHRASE = 2 * FOR_EDIT, 5
BROADCAST_ROWS = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def _lines(text: str | None) -> list[tuple[int, str]]:
    """Numbered lines that hold a word, without white space around them."""
    return [(i, s) for i, line in enumerate((text or "").split("\n")) if (s := line.strip(" \t\r\x0b\x0c"))]


class _Parts:
    """Hashes of parts of a sequence of numbers, wherever they stand."""

    def __init__(self, points: np.ndarray):
        powers, self.back = _powers(_ODD, len(points) + 1), _powers(_INVERSE, len(points) + 1)
        self.sums = np.append(np.uint64(0), np.cumsum((points + np.uint64(1)) * powers[:-1]))

    def hash(self, start: np.ndarray, size: np.ndarray, kind: np.ndarray) -> np.ndarray:
        return _mix((self.sums[start + size] - self.sums[start]) * self.back[start] + kind.astype(np.uint64) * _ODD)


def _characters(lines: list[str]) -> tuple[_Parts, np.ndarray, np.ndarray, np.ndarray]:
    """The code points of all lines, where each line starts, its length and its hash."""
    sizes = np.array([len(x) for x in lines], np.int64)
    points = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    starts = np.cumsum(np.append(0, sizes))[:-1]
    parts = _Parts(points)
    return parts, starts, sizes, parts.hash(starts, sizes, sizes).view(np.int64)


def _halves(parts: _Parts, starts: np.ndarray, sizes: np.ndarray, least: int, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Owners and hashes of the halves of each wanted sequence, and of what would be those of one that is shorter by one."""
    for shorter in (0, 1):
        who = np.flatnonzero(wanted & (sizes - shorter >= least))
        length = sizes[who] - shorter
        for half in (0, 1):
            at, until = length * half // 2, length * (half + 1) // 2
            yield who, parts.hash(starts[who] + at + shorter * half, until - at, 4 * length + 2 * half + (least == LEAST_WORDS))


def _phrases(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Owners and hashes of the phrases that are smallest among some that follow each other.

    A line of n words and one within its edits share ceil(9n / (n + 11)) words in a row
    or more, and so all phrases of one such stretch, the smallest of which both have.
    """
    hashes = np.zeros(max(len(words) - PHRASE + 1, 0), np.uint64)
    for k in range(PHRASE):
        hashes = _mix(hashes * _ODD + words[k:len(hashes) + k])
    stretch = -(-9 * sizes // (sizes + 11)) - PHRASE + 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(starts + sizes, sizes) - np.arange(len(words))  # words up to the line's end
    smallest = hashes
    for n in range(1, 11 - PHRASE):  # a stretch of nine words has so many phrases
        if n > 1:
            smallest = np.minimum(smallest[:-1], hashes[n - 1:])
        at = np.flatnonzero((stretch[owner] == n) & (sizes[owner] >= HALVED) & (left >= PHRASE + n - 1))
        who, keys = owner[at], smallest[at]
        new = np.append(True, (who[1:] != who[:-1]) | (keys[1:] != keys[:-1]))[:len(keys)]
        yield who[new], keys[new]


def line_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lines and keys: each line comes with all its keys, one at a time. Lines that are :func:`near` have one in common."""
    parts, starts, sizes, hashes = _characters(lines)
    words, bounds = word_hashes(pa.array(lines, pa.string()))
    first, n = bounds[:-1], np.diff(bounds)
    found = [*_halves(parts, starts, sizes, FOR_EDIT, n <= HALVED), *_halves(_Parts(words), first, n, LEAST_WORDS, n <= HALVED),
             *_phrases(words, first, n)]
    owner, keys = (np.concatenate([x[i] for x in found]) for i in (0, 1))
    return hashes[owner], keys.view(np.int64)


def _word_bits(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each line, and two bitmaps of them."""
    words, bounds = word_hashes(pa.array(lines, pa.string()))
    if not lines:
        return np.diff(bounds), np.zeros(0, np.int64), np.zeros(0, np.int64)
    bit, half = np.uint64(1) << (words & np.uint64(63)), words >> np.uint64(6) & np.uint64(1)
    return np.diff(bounds), *(np.bitwise_or.reduceat(np.where(half == h, bit, np.uint64(0)), bounds[:-1]).view(np.int64) for h in (0, 1))


def within_edits(a: Sequence, b: Sequence, most: int) -> bool:
    """Whether ``most`` edits turn one text, or list of words, into the other.

    Of the table of distances only a band around the diagonal is kept, as bits that
    say where neighbouring cells differ.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return False
    if len(a) <= most:
        return True
    width = max(64, 2 * most + 2)
    full, top = (1 << width) - 1, 1 << (width - 1)
    places: dict = {}  # bits of the pattern's characters, the newest at the top
    seen: dict = {}
    for i in range(most):
        places[a[i]] = places.get(a[i], 0) >> (i - seen.get(a[i], i)) | top
        seen[a[i]] = i
    up, down, distance, edge = full << (width - 1 - most) & full, 0, most, top >> 1
    for j, c in enumerate(b):
        i = j + most
        if i < len(a):
            places[a[i]] = places.get(a[i], 0) >> (i - seen.get(a[i], i)) | top
            seen[a[i]] = i
        match = places.get(c, 0) >> (i - seen.get(c, i))
        same = ((((match & up) + up) & full) ^ up) | match | down
        right_up, right_down = down | (~(same | up) & full), same & up
        if i < len(a):
            distance += not same & top
        else:
            distance += bool(right_up & edge) - bool(right_down & edge)
            edge >>= 1
        up, down = right_down | (~((same >> 1) | right_up) & full), (same >> 1) & right_up
        if distance > 2 * most + len(a) - len(b):
            return False
    return distance <= most


def near(a: str, b: str) -> bool:
    """Whether few enough edits turn one line into the other.

    One word in FOR_EDIT may be edited. In lines of fewer words it is one word, of which
    one character in FOR_EDIT of the line may change. In lines of up to HALVED words
    one character may always change, also a space, if there are FOR_EDIT characters.
    """
    x, y = a.encode().split(), b.encode().split()
    words, characters = min(len(x), len(y)), min(len(a), len(b))
    if words >= HALVED:
        return within_edits(x, y, words // FOR_EDIT)
    if characters >= FOR_EDIT and within_edits(a, b, 1):
        return True
    return words >= LEAST_WORDS and within_edits(x, y, 1) and (words >= FOR_EDIT or within_edits(a, b, characters // FOR_EDIT))


def _describe(docs: DataFrame) -> DataFrame:
    """(row, key, mark, lines) with number, hash and words of each line, stored."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 33)
        for batch in steps(batches, "text"):
            lines = [_lines(t) for t in batch.column("text").to_pylist()]
            every = [s for found in lines for _, s in found]
            words, low, high = _word_bits(every)
            entries = pa.StructArray.from_arrays(
                [pa.array([i for found in lines for i, _ in found], pa.int32()), pa.array(_characters(every)[3]), pa.array(words.astype(np.int32)),
                 pa.array(low), pa.array(high)], ["number", "line", "words", "low", "high"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(numbers) for _ in lines], pa.int64()), batch.column("key"), batch.column("mark"),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, lines)]), pa.int32()), entries)], ["row", "key", "mark", "lines"])

    kind = docs.schema["key"].dataType.simpleString()
    return written(docs.mapInArrow(describe, f"row long, key {kind}, mark long, "
                                             "lines array<struct<number:int,line:long,words:int,low:long,high:long>>"), "lines")


def _repeated_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sorted by key, whose key is that of another row too."""
    last, matched = [], False  # the last row so far, and whether its key is that of the one before it
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([*last, batch]).combine_chunks().to_batches()[0]
            keys = rows.column("key").to_numpy()
            same = keys[1:] == keys[:-1]
            keep = np.append(same, False) | np.append(matched, same)
            yield rows.slice(0, len(keys) - 1).filter(pa.array(keep[:-1]))
            last, matched = [rows.slice(len(keys) - 1)], bool(keep[-1])
    if matched:
        yield last[0]


def _lists(docs: DataFrame, first: DataFrame) -> DataFrame:
    """(key, line, leader) for the lines that have a key in common with others, stored."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in line_keys([s for t in batch.column("text").to_pylist() for _, s in _lines(t)])],
                                             ["line", "key"])

    entries = docs.select("text").mapInArrow(keys, "line long, key long").repartition("key").sortWithinPartitions("key")
    entries = entries.mapInArrow(_repeated_keys, "line long, key long").distinct().join(first.select("line", "n"), "line")
    same = Window.partitionBy("key")
    listed = entries.withColumns({"size": F.count("*").over(same), "leader": F.min(F.struct(-F.col("n"), "line")).over(same)})
    return written(listed.where("size > 1").select("key", "line", F.col("leader.line").alias("leader")), "lists")


def _possible(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose numbers of words and bitmaps of words allow a link."""
    for side in ("a", "b"):
        pairs = pairs.join(known.select(F.col("line").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("words", "low", "high")]), side)
    return pairs.where(_alike()).select("a", "b")


def _alike() -> Column:
    """Whether lines of (a_words, a_low, a_high) and (b_words, b_low, b_high) can be near. Editing a space changes two words."""
    most = F.greatest(F.lit(2), F.floor(F.least("a_words", "b_words") / FOR_EDIT))
    lacks = lambda x, y: sum(F.bit_count(F.col(f"{x}_{bits}").bitwiseAND(F.bitwise_not(f"{y}_{bits}"))) for bits in ("low", "high"))
    return (F.abs(F.col("a_words") - F.col("b_words")) <= most) & (lacks("a", "b") <= most) & (lacks("b", "a") <= most)


def _apart(lists: DataFrame, groups: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs (a, b) that share a list and may be near, but are not in one group yet."""
    leading = groups.select(F.col("id").alias("leader"), F.col("component").alias("lead_group"))
    placed = (lists.join(groups, lists.line == groups.id, "left").join(leading, "leader", "left")
              .select("key", "line", F.coalesce("component", "line").alias("group"), F.coalesce("lead_group", "leader").alias("lead_group"),
                      (F.col("line") == F.col("leader")).alias("leads")))
    placed = written(placed, "placed")
    apart = placed.where("group != lead_group")
    placed = written(placed.where("not leads").join(apart.select("key").distinct(), "key", "left_semi").join(known, "line"), "open")
    side = lambda rows, name: rows.select("key", *[F.col(c).alias(f"{name}_{c}") for c in ("line", "group", "words", "low", "high")])
    return (side(placed, "a").join(side(placed.where("group != lead_group"), "b"), "key").where((F.col("a_group") != F.col("b_group")) & _alike())
            .select(F.least("a_line", "b_line").alias("a"), F.greatest("a_line", "b_line").alias("b")).distinct())


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, text) for the wanted lines: rows (k, m, wanted) say which texts hold them."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            found = {}
            for text, lines in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                own = [s for _, s in _lines(text)]
                wanted_here = set(lines)
                found.update((h, s) for h, s in zip(_characters(own)[3].tolist(), own) if h in wanted_here)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.string())], ["line", "text"])

    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    found = docs.join(wanted, F.col("key").eqNullSafe(F.col("k")) & (F.col("mark") == F.col("m")))
    return written(found.select("text", "wanted").mapInArrow(pick, "line long, text string").dropDuplicates(["line"]), "texts")


def _near(docs: DataFrame, described: DataFrame, first: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that are :func:`near` each other, stored."""
    pairs = written(pairs, "pairs")
    wanted = (first.join(pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct(), "line")
              .groupBy("place.row").agg(F.collect_list("line").alias("wanted")))
    wanted = written(described.select("row", F.col("key").alias("k"), F.col("mark").alias("m")).join(wanted, "row").drop("row"), "wanted")
    texts = _texts(docs, wanted)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [near(x, y) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return written(pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("x")), "a")
                   .join(texts.select(F.col("line").alias("b"), F.col("text").alias("y")), "b").select("a", "b", "x", "y")
                   .mapInArrow(compare, "a long, b long"), "similar")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_lines, n_repeated, repeated) for each text.

    ``repeated`` holds the numbers, from 0, of lines that repeat one that comes
    earlier, in this text or in one stored before it: lines are equal, or each step
    from line to line is :func:`near`. Lines without a word are not counted. Null and
    empty texts have no lines.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("mark"))
    described = _describe(docs)
    lines = described.select("row", F.explode("lines").alias("l")).select(F.struct("row", "l.number").alias("place"), "l.*").drop("number")
    first = written(lines.groupBy("line").agg(
        F.min("place").alias("place"), F.count("*").alias("n"), *[F.min(c).alias(c) for c in ("words", "low", "high")]), "first")
    known = first.select("line", "words", "low", "high")
    lists = _lists(docs, first)
    led = lists.where("line != leader").select(F.col("leader").alias("a"), F.col("line").alias("b")).distinct()
    links = _near(docs, described, first, _possible(led, known))
    groups = connected_components(links)
    more = _near(docs, described, first, _apart(lists, groups, known))
    if more.limit(1).count():
        groups = connected_components(links.union(more))
    named = written(first.join(groups, first.line == groups.id, "left").select("line", "place", "n", F.coalesce("component", "line").alias("group")), "groups")
    kept = named.groupBy("group").agg(F.min("place").alias("kept"), F.sum("n").alias("lines")).where("lines > 1")
    again = (lines.select("place", "line").join(named.select("line", "group").join(kept, "group").select("line", "kept"), "line")
             .where("place != kept").groupBy("place.row").agg(F.sort_array(F.collect_list("place.number")).alias("repeated")))
    return (described.select("row", "key", F.size("lines").cast("long").alias("n_lines")).join(again, "row", "left")
            .select(F.col("key").alias(key), "n_lines", F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_repeated"),
                    F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")))


def drop_repeated_lines(docs: DataFrame, repeated: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` names; keys must be unique."""
    found = repeated.select(F.col(key).alias("__key"), F.col("repeated").alias("__repeated"))
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("__repeated", i))
    joined = docs.join(found, docs[key].eqNullSafe(F.col("__key")), "left")
    return joined.withColumn(text, F.when(F.size("__repeated") > 0, F.array_join(kept, "\n")).otherwise(F.col(text))).select(*docs.columns)
