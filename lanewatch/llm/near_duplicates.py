"""Groups of near-duplicate texts: an exact Jaccard join on word shingles.

Texts with equal sets are joined first and only one of them goes on. Two sets can
only be similar enough if they agree on a signature of their prefixes, which take
rare shingles first. A rare shingle is a signature by itself; frequent ones, and
common ones that too many texts would have as signatures, are dealt into classes,
and pairs from a class are. Prefixes are extended so that each
class can lose one shingle.

Texts that share a signature form a list, and each is compared in full with the
list's leader. If two texts of a list are linked, but one of them not to the leader,
then they share a shingle that the leader lacks, or the other is shorter than the
leader. So long lists are divided by such shingles until they are short, and only the
texts of short lists are compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.llm.arrow_text import steps, text_bytes, written
from lanewatch.llm.components import connected_components

SHINGLE = 5
#: Similarity in hundredths from which two texts are linked.
SIMILAR = 80
#: A shingle in this share of all texts is frequent. At most (shingles a text) / FREQUENT of them exist.
FREQUENT = 0.0005
#: A shingle that is a signature of so many texts is common, and others take its place, as texts that share it need not be alike.
COMMON_LIST = 6
#: So many common shingles are known at most: those of the longest lists.
MOST_COMMON = 2_000_000
#: Shingles that a task counts at a time.
COUNTED = 2_500_000
#: A text's row number lies below these bits; its rare shingles, counted up to a limit, lie above them.
ROW_BITS, MOST_RARE = 48, (1 << 15) - 1
#: Texts in lists up to this length are compared with each other; longer lists are divided first.
SHORT_LIST = 128
#: Tables of ids up to this size go to every executor; larger ones are joined by shuffling.
BROADCAST_ROWS = 2_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each number."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word, and the number of words up to each text's end."""
    flat, bounds = text_bytes(texts)
    flat = _LOWER[flat]
    solid = ~_SPACE[flat]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begin = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[begin] = solid[begin]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    # A polynomial in the bytes: each one times a power of an odd number for its place in the word.
    place = np.arange(len(flat)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(flat)]])))
    powers = np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    terms = np.where(solid, (flat.astype(np.uint64) + np.uint64(1)) * powers[place], np.uint64(0))
    return _mix(np.add.reduceat(terms, starts)), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than a shingle make one of all."""
    words, bounds = word_hashes(texts)
    turned = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        turned = _mix(turned + words[k:len(turned) + k])
    out = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(turned[a:b - SHINGLE + 1].view(np.int64)))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for word in words[a:b]:
                whole = _mix(whole + word)
            out.append(_mix(whole + np.uint64(b - a)).view(np.int64))
        else:
            out.append(np.zeros(0, np.int64))
    return out


def _frequent(docs: DataFrame) -> np.ndarray:
    """Shingles in at least a share FREQUENT of all texts. A task passes on those it meets often itself."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, texts = [], 0

        def often(least: int) -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(np.concatenate([k for k, _ in kept]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n for _, n in kept])).astype(np.int64)
            return keys[n >= least], n[n >= least]

        def count() -> None:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            kept.append((found[n > 1], n[n > 1]))
            waiting.clear()

        waiting: list[np.ndarray] = []
        for batch in steps(batches, "text"):
            texts += batch.num_rows
            waiting.append(np.concatenate(shingle_sets(batch.column("text"))))
            if sum(map(len, waiting)) > COUNTED:
                count()
        if waiting:
            count()
        if kept:
            keys, n = often(max(2, int(FREQUENT / 2 * texts)))
            yield pa.RecordBatch.from_pydict({"shingle": np.append(keys, 0), "n": np.append(n, 0), "texts": np.append(np.zeros(len(keys), np.int64), texts)})

    found = written(docs.select("text").mapInArrow(tally, "shingle long, n long, texts long"), "frequent")
    texts = found.agg(F.sum("texts")).first()[0] or 0
    rows = found.where("texts = 0").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= max(20, FREQUENT * texts))
    return np.sort(rows.select("shingle").toArrow()["shingle"].to_numpy())


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int]:
    """Signatures of a set, even ones of rare shingles and odd ones of frequent pairs, and its number of rare shingles.

    A similar set lacks at most ``lost`` of these shingles. Classes depend on the
    magnitude of a set's size, so a set near a boundary has signatures for both sides.
    """
    n = len(shingles)
    lost = n - -(-SIMILAR * n // 100)
    common = np.zeros(n, bool)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        common = frequent[at] == shingles
    rare = shingles[~common]
    if len(rare) > lost or n < 2:
        return rare[:lost + 1] & ~1, len(rare)
    found, rest = [rare & ~1], shingles[common]
    for level in {int(n * SIMILAR / 100).bit_length(), n.bit_length(), int(n * 100 / SIMILAR).bit_length()}:
        classes = max(1, (1 << level) // 32)
        group = (rest.view(np.uint64) >> np.uint64(7)) % np.uint64(classes)
        seen: dict[int, list[int]] = {}
        covered = len(rare)
        for shingle, g in zip(rest.tolist(), group.tolist()):
            covered += g in seen
            seen.setdefault(g, []).append(shingle)
            if covered > lost:
                break
        pairs = np.array([p for members in seen.values() for p in combinations(members, 2)], np.int64).view(np.uint64).reshape(-1, 2)
        found.append(_mix(_mix(pairs[:, 0] + np.uint64(level)) + pairs[:, 1]).view(np.int64) | 1)
    return np.concatenate(found), len(rare)


def _with_common(docs: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """``frequent`` and the shingles that would be signatures of many different texts.

    Without them the lists of phrases that unrelated texts share would grow with the number of texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            found = [f[f & 1 == 0] for f, _ in (signatures(s, shared.value) for s in shingle_sets(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.repeat(batch.column("mark").to_numpy(), [len(f) for f in found]))],
                                             ["signature", "mark"])

    lists = docs.select("mark", "text").mapInArrow(sign, "signature long, mark long").groupBy("signature").agg(
        F.count("*").alias("n"), F.min("mark").alias("low"), F.max("mark").alias("high"))
    common = lists.where((F.col("n") >= COMMON_LIST) & (F.col("low") != F.col("high"))).orderBy(F.desc("n")).limit(MOST_COMMON)
    common = common.select("signature").toArrow()["signature"].to_numpy()
    return np.unique(np.concatenate([frequent, common, common | 1]))  # a signature stands for two shingles


def _bits(shingles: np.ndarray) -> bytes:
    """A bitmap of a set, with two to four bits for each shingle."""
    width = 1 << max(6, (2 * len(shingles)).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(shingles.view(np.uint64) >> np.uint64(20)) & np.uint64(width - 1)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _may_be_similar(x: bytes, y: bytes, n: int, m: int) -> bool:
    """False if bitmaps prove that sets of ``n`` and ``m`` shingles differ too much.

    A bit that only one of them has stands for at least one shingle that the other lacks.
    """
    size = min(len(x), len(y))
    a, b = (np.bitwise_or.reduce(np.frombuffer(z, np.uint8).reshape(-1, size)) for z in (x, y))
    most = min(n - int(np.bitwise_count(a & ~b).sum()), m - int(np.bitwise_count(b & ~a).sum()))
    return 100 * most >= SIMILAR * (n + m - most)


def _screen(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs (a, b) that bitmaps don't rule out, stored."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("x", "y", "n", "m")]
            yield batch.select(["a", "b"]).filter(pa.array([_may_be_similar(*pair) for pair in zip(*columns)], pa.bool_()))

    for side, bits, size in (("a", "x", "n"), ("b", "y", "m")):
        pairs = pairs.join(described.select(F.col("row").alias(side), F.col("bits").alias(bits), F.col("size").alias(size)), side)
    return written(pairs.select("a", "b", "x", "y", "n", "m").mapInArrow(keep, "a long, b long"), "pairs")


def _describe(docs: DataFrame) -> DataFrame:
    """(row, key, mark, size, digest, bits, rare, signatures) of each text, stored."""
    shared = docs.sparkSession.sparkContext.broadcast(_with_common(docs, _frequent(docs)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 28)
        for batch in steps(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            found = [signatures(s, shared.value) for s in sets]
            bounds = np.cumsum([0] + [len(f) for f, _ in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(numbers) for _ in sets], pa.int64()), batch.column("key"), batch.column("mark"),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([_bits(s) for s in sets], pa.binary()),
                 pa.array([rare for _, rare in found], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([f for f, _ in found])))],
                ["row", "key", "mark", "size", "digest", "bits", "rare", "signatures"])

    kind = docs.schema["key"].dataType.simpleString()
    return written(docs.mapInArrow(describe, f"row long, key {kind}, mark long, size long, digest binary, bits binary, rare long, "
                                             "signatures array<long>"), "signatures")


def _small(df: DataFrame) -> DataFrame:
    """``df``, a stored table of ids, marked for broadcast if it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(row, shingles) of the wanted rows (row, key, mark), stored.

    Half of each hash is kept. Two texts of a thousand words then seem to share one
    shingle too many in one of 4,000 comparisons, which matters only at the very limit.
    """
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()),
                                                               pa.array(np.concatenate(sets).astype(np.int32)))], ["row", "shingles"])

    wanted = wanted.select("row", F.col("key").alias("k"), F.col("mark").alias("m"))
    found = docs.join(_small(wanted), F.col("key").eqNullSafe(F.col("k")) & (F.col("mark") == F.col("m")))
    return written(found.select("row", "text").mapInArrow(shingle, "row long, shingles array<int>").dropDuplicates(["row"]), "sets")


def _similar(docs: DataFrame, ids: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the stored pairs (a, b) whose sets are similar enough, stored."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    sets = _sets(docs, written(ids.join(named, "row", "left_semi"), "wanted"))
    left = sets.select(F.col("row").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("row").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    close = 100 * shared >= SIMILAR * (F.size("x") + F.size("y") - shared)
    return written(pairs.join(right, "b").join(left, "a").where(close).select("a", "b"), "similar")


def _turn() -> Column:
    """Orders texts by rare shingles, then by row: the first of a list is most like the others."""
    return F.shiftleft(F.least("rare", F.lit(MOST_RARE)), ROW_BITS).bitwiseOR(F.col("row"))


def _lists(entries: DataFrame) -> DataFrame:
    """(signature, row, leader, n) for entries (turn, signature) of lists with two texts or more, stored."""
    same = Window.partitionBy("signature")
    listed = entries.withColumns({"n": F.count("*").over(same), "leader": F.min("turn").over(same)}).where("n > 1")
    row = lambda turn: F.col(turn).bitwiseAND((1 << ROW_BITS) - 1)
    return written(listed.select("signature", row("turn").alias("row"), row("leader").alias("leader"), "n"), "lists")


def _possible(signature: Column) -> Column:
    """Whether sizes allow a link of (size, common) and (b_size, b_common).

    Texts that meet only by frequent shingles share no rare one, as those of both are all listed.
    """
    size, other = F.col("size"), F.col("b_size")
    return ((100 * size >= SIMILAR * other) & (100 * other >= SIMILAR * size)
            & ((signature % 2 == 0) | ((100 + SIMILAR) * F.least("common", "b_common") >= SIMILAR * (size + other))))


def _sizes(described: DataFrame, row: str, prefix: str = "") -> DataFrame:
    return described.select(F.col("row").alias(row), F.col("size").alias(prefix + "size"), (F.col("size") - F.col("rare")).alias(prefix + "common"))


def _led(lists: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs (a, b) of each leader with the texts of its lists."""
    pairs = lists.where("row != leader").join(_sizes(described, "row"), "row").join(_sizes(described, "leader", "b_"), "leader")
    return pairs.where(_possible(F.col("signature"))).select(F.col("leader").alias("a"), F.col("row").alias("b")).distinct()


def _placed(lists: DataFrame, groups: DataFrame, described: DataFrame) -> DataFrame:
    """``lists`` with the groups of texts and leaders, and sizes, stored; without lists whose texts are all in one group."""
    leading = groups.select(F.col("id").alias("leader"), F.col("component").alias("lead_group"))
    placed = (lists.join(groups, lists.row == groups.id, "left").join(leading, "leader", "left")
              .select("signature", "row", "leader", "n", F.coalesce("component", "row").alias("group"), F.coalesce("lead_group", "leader").alias("lead_group")))
    placed = written(placed, "placed")
    open_lists = placed.where(F.col("group") != F.col("lead_group")).select("signature").distinct()
    return written(placed.join(open_lists, "signature", "left_semi").join(_sizes(described, "row"), "row"), "placed")


def _apart(placed: DataFrame) -> DataFrame:
    """The pairs (a, b) of short lists of which one text at least is not in its leader's group."""
    apart = placed.where(F.col("group") != F.col("lead_group")).select(
        "signature", F.col("row").alias("b"), F.col("group").alias("b_group"), F.col("size").alias("b_size"), F.col("common").alias("b_common"))
    others = placed.where("row != leader")
    return (others.join(apart, "signature").where((F.col("group") != F.col("b_group")) & _possible(F.col("signature")))
            .select(F.least("row", "b").alias("a"), F.greatest("row", "b").alias("b")).distinct())


def _divide(docs: DataFrame, described: DataFrame, placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New lists for the texts of long ones, and pairs (a, b) that may be linked without sharing one.

    A new list holds the texts that share a shingle which their leader lacks. Two
    linked texts that share none have all they share in the leader. Then one of them
    is in the leader's group already, or the other is shorter than the leader.
    """
    members = written(placed.select("leader", "row", "size", "group", (F.col("group") != F.col("lead_group")).alias("apart")).distinct(), "members")
    named = members.select(F.explode(F.array("leader", "row")).alias("row")).distinct()
    sets = _sets(docs, written(described.select("row", "key", "mark").join(named, "row", "left_semi"), "wanted"))
    leaders = sets.select(F.col("row").alias("leader"), F.col("shingles").alias("led"))
    outside = F.sort_array(F.array_except("shingles", "led"))
    # All but a fifth of a text is shared by any that is linked to it, so the first shared one is among these.
    added = F.slice("outside", 1, (F.col("size") - F.ceil(SIMILAR * F.col("size") / 100) + 1).cast("int"))
    members = written(members.where("row != leader").join(sets, "row").join(leaders, "leader")
                      .select("leader", "row", "size", "group", "apart", F.size("led").alias("lead_size"), outside.alias("outside"))
                      .withColumns({"within": F.col("size") - F.size("outside"), "added": added}).drop("outside"), "members")
    entries = members.select("row", "group", "apart", "leader", F.explode("added").alias("shingle"))
    entries = entries.select("row", "group", "apart", F.xxhash64("leader", "shingle").bitwiseAND(~1).alias("signature"))
    mixed = (entries.groupBy("signature").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max("apart").alias("apart"))
             .where("apart and low != high").select("signature"))
    entries = entries.select("row", "signature").join(mixed, "signature", "left_semi").join(described.select("row", "rare"), "row")
    within = members.select("leader", "row", "size", "group", "apart", "lead_size", "within")
    apart = within.where("apart").select("leader", F.col("row").alias("b"), F.col("size").alias("b_size"), F.col("group").alias("b_group"), F.col("within").alias("b_within"))
    inside = (100 + SIMILAR) * F.least("within", "b_within") >= SIMILAR * (F.col("size") + F.col("b_size"))
    shorter = (within.where("size < lead_size").join(apart, "leader").where((F.col("group") != F.col("b_group")) & inside)
               .select(F.least("row", "b").alias("a"), F.greatest("row", "b").alias("b")).distinct())
    return _lists(entries.select(_turn().alias("turn"), "signature")), shorter


def _compare(docs: DataFrame, described: DataFrame, pairs: DataFrame) -> DataFrame:
    """The linked ones of ``pairs`` (a, b), stored."""
    return _similar(docs, described.select("row", "key", "mark"), _screen(written(pairs, "pairs"), described))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for each text.

    Texts are linked if their sets of lower-cased five-word shingles have a Jaccard
    similarity of 0.8 or more; ``component_id`` is the smallest key that a text
    reaches by links. Null and empty texts have no shingles and no links.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("mark"))
    described = _describe(docs)
    copies = written(described.where("size > 0").groupBy("digest")
                     .agg(F.min(F.struct("rare", "row")).alias("first"), F.count("*").alias("n")).select("digest", "first.row"), "copies")
    single = described.where("size > 1").join(copies.select("row"), "row", "left_semi")
    lists = _lists(single.select(_turn().alias("turn"), F.explode(F.array_distinct("signatures")).alias("signature")))
    links = _compare(docs, described, _led(lists, described))
    groups = connected_components(links)
    while lists.limit(1).count():
        placed = _placed(lists, groups, described)
        lists, shorter = _divide(docs, described, placed.where(F.col("n") > SHORT_LIST))
        apart = _apart(placed.where(F.col("n") <= SHORT_LIST))
        more = _compare(docs, described, apart.union(shorter).union(_led(lists, described)).distinct())
        if more.limit(1).count():
            links = links.union(more)
            groups = connected_components(links)
    copies = copies.join(groups, copies.row == groups.id, "left").select("digest", F.coalesce("component", "row").alias("group"))
    members = described.select("row", "key", "size", "digest").join(copies, "digest", "left").select(
        "key", "size", F.when(F.col("size") > 0, F.col("group")).otherwise(-1 - F.col("row")).alias("group"))
    members = written(members, "members")
    names = members.groupBy("group").agg(F.min("key").alias("component_id"))
    return members.join(names, "group").select(F.col("key").alias(key), F.col("size").alias("n_shingles"), "component_id")
