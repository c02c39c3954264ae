"""Near-duplicate vectors through the order of the reference points around them.

Pivots are reference vectors. Each vector is described by its nearest pivots in order, and entered
in the lists of the first ``ENTRIES`` of them. Vectors that meet in a list and share at least ``SHARED`` of
their ``NEAREST`` pivots are compared by their exact cosine. Lists are cut into blocks of ``BLOCK`` rows,
and each pair of blocks is a task of its own, so no task grows with a list.

Equal vectors are compared once. Vectors so close to a pivot that any two of them must be similar
(within half the angle) are linked without being compared. So a large group of copies costs no more
than the rows it has.

The pivots come from a bounded sample of rows (at most ``PIVOTS``); every row is indexed. They only
decide which pairs are compared: of random pairs at a cosine of 0.93, 96% are found with 256 pivots, of pairs
at 0.98 99%.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.arrow_text import written
from lanewatch.llm.components import connected_components

COSINE = 0.93
PIVOTS = 4096
NEAREST, ENTRIES, SHARED = 12, 4, 2
BLOCK = 2000

KEY = ["label", "hash", "hash2"]


def unit_rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of length one in double precision, shorter ones filled up with zeros to ``width``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    # Scaled first, so that very large and very small components neither overflow nor vanish.
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """(label, hash, hash2, id, copies, embedding): each different vector of a label once, under its smallest id."""
    return vectors.groupBy(*KEY).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))


def choose_pivots(vectors: DataFrame, n: int, width: int, limit: int, cosine: float) -> np.ndarray:
    """About sqrt(n) reference vectors, at most ``limit``, none of which is a near-duplicate of another."""
    wanted = min(limit, math.isqrt(n) + 1)
    # A hash threshold keeps what reaches the driver in proportion to the pivots, not to the partitions.
    share = min(1.0, 3 * wanted / max(n, 1))
    picked = vectors.where(F.pmod(F.xxhash64("hash"), F.lit(1 << 30)) < int(share * (1 << 30))).select("id", "embedding").toArrow().sort_by("id")
    chosen = np.zeros((0, width))
    for row in unit_rows(picked.column("embedding"), width):
        if len(chosen) == wanted:
            break
        if not (chosen @ row >= cosine).any():
            chosen = np.vstack([chosen, row])
    return chosen


def describe(vectors: DataFrame, pivots: np.ndarray, cosine: float) -> DataFrame:
    """Adds ``near``, the nearest pivots in order, and ``ball``, the nearest one if it is within half the angle."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)
    half = math.cos(math.acos(cosine) / 2) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit_rows(batch.column("embedding"), shared.value.shape[1])
            likeness = rows @ shared.value.T
            order = np.argsort(-likeness, axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
            first = likeness[np.arange(len(rows)), order[:, 0]]
            ball = pa.array(order[:, 0], mask=first < half)
            near = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * order.shape[1], order.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("label", "id", "copies", "embedding")), near, ball],
                                             ["label", "id", "copies", "embedding", "near", "ball"])

    label = vectors.schema["label"].dataType.simpleString()
    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("label", "id", "copies", "embedding").mapInArrow(
        run, f"label {label}, id long, copies long, embedding {kind}, near array<int>, ball int")


def block_pairs(described: DataFrame) -> DataFrame:
    """Rows of each list, dealt to every pair of its blocks that has something to compare.

    A small list is one block. In a larger one each ball has blocks of its own, and blocks of one ball never meet.
    """
    entries = described.withColumn("list", F.explode(F.slice("near", 1, ENTRIES)))
    sizes = entries.groupBy("label", "list", "ball").agg(F.count("*").alias("n"))
    totals = sizes.groupBy("label", "list").agg(F.sum("n").alias("total"), F.count_if(F.col("ball").isNull()).alias("free"), F.count("*").alias("kinds"))
    sizes = sizes.join(totals, ["label", "list"]).where("total > 1 and (kinds > 1 or free > 0)")
    large = F.col("total") > BLOCK
    parts = F.when(large, F.ceil(F.col("n") / BLOCK)).otherwise(1).cast("int")
    blocks = written(sizes.select("label", "list", F.coalesce("ball", F.lit(-1)).alias("kind"), large.alias("large"), parts.alias("parts")), "lists")
    one = F.when(F.col("large"), F.col("kind")).otherwise(-1)
    cut = blocks.select("label", "list", one.alias("kind"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).distinct()
    left, right = cut.withColumnsRenamed({"kind": "kind_a", "part": "part_a"}), cut.withColumnsRenamed({"kind": "kind_b", "part": "part_b"})
    meets = left.join(right, ["label", "list"]).where(
        "struct(kind_a, part_a) <= struct(kind_b, part_b) and (kind_a != kind_b or kind_a = -1)")
    tasks = meets.withColumn("task", F.struct("kind_a", "part_a", "kind_b", "part_b"))
    a = tasks.select("label", "list", F.col("kind_a").alias("kind"), F.col("part_a").alias("part"), "task", F.lit(False).alias("right"))
    b = tasks.where("task.kind_a != task.kind_b or task.part_a != task.part_b").select(
        "label", "list", F.col("kind_b").alias("kind"), F.col("part_b").alias("part"), "task", F.lit(True).alias("right"))
    rows = entries.withColumn("whole", F.coalesce("ball", F.lit(-1))).join(
        blocks.withColumnRenamed("kind", "whole"), ["label", "list", "whole"])
    rows = rows.withColumns({"kind": F.when(F.col("large"), F.col("whole")).otherwise(-1), "part": F.pmod(F.xxhash64("id"), "parts").cast("int")})
    return rows.join(a.union(b), ["label", "list", "kind", "part"]).select(
        "label", "list", "task", "right", "id", "copies", "embedding", "near", F.coalesce("ball", F.lit(-1)).alias("ball"))


def compare(group: pa.Table, width: int, cosine: float) -> pa.Table:
    """(id, links, root) for the rows of two blocks that have links between them.

    ``links`` counts linked vectors with their copies. ``root`` is the smallest id that links lead to, so that
    one row for each vector tells which vectors hang together.
    """
    ids, copies, ball = (group.column(c).to_numpy() for c in ("id", "copies", "ball"))
    near = group.column("near").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    rows = unit_rows(group.column("embedding"), width)
    right = group.column("right").to_numpy()
    a, b = (np.flatnonzero(~right), np.flatnonzero(right)) if right.any() else (np.arange(len(ids)),) * 2
    here = group.column("list")[0].as_py()
    # One column for each pivot around these rows: products of such rows count shared pivots.
    names, columns = np.unique(near, return_inverse=True)
    columns = columns.reshape(near.shape)
    around, entered = np.zeros((len(ids), len(names)), np.float32), np.zeros((len(ids), len(names)), np.float32)
    np.put_along_axis(around, columns, 1, axis=1)
    np.put_along_axis(entered, columns[:, :ENTRIES], 1, axis=1)
    earlier = entered[:, names < here]
    linked = (rows[a] @ rows[b].T >= cosine) & (around[a] @ around[b].T >= min(SHARED, near.shape[1]))
    # Two vectors that meet in several lists count in the first of them.
    linked &= earlier[a] @ earlier[b].T == 0
    linked &= (ball[a][:, None] != ball[b][None, :]) | (ball[a] == -1)[:, None]
    links, root = np.zeros(len(ids), np.int64), ids.copy()
    if a is b:
        np.fill_diagonal(linked, False)
    links[a] += linked @ copies[b]
    if a is not b:
        links[b] += copies[a] @ linked
    some = linked.any(axis=1), linked.any(axis=0)
    a, b, linked = a[some[0]], b[some[1]], linked[np.ix_(*some)]
    while len(a):
        before = root.copy()
        root[a] = np.minimum(root[a], np.where(linked, root[b][None, :], np.iinfo(np.int64).max).min(axis=1))
        root[b] = np.minimum(root[b], np.where(linked, root[a][:, None], np.iinfo(np.int64).max).min(axis=0))
        if (before == root).all():
            break
    found = links > 0
    return pa.table({"id": ids[found], "links": links[found], "root": root[found]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, pivots: int = PIVOTS) -> DataFrame:
    """Links and groups of the vectors (vec_id, embedding, label) whose label is the same.

    Returns (vec_id, n_links, component_id, kept), one row for each row given. Vectors that are null, empty or zero or
    hold a null or non-finite component, and those without a label or id, have no links and are kept. Repeated rows
    are copies of each other; different vectors under one id share their links.
    """
    keyed = vectors.select("vec_id", "embedding", "label", F.xxhash64("embedding").alias("hash"),
                           F.xxhash64(F.lit(1), "embedding").alias("hash2"))
    valid = F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = keyed.where(valid & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    single = written(distinct_vectors(usable), "vectors")
    n, width = single.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    chosen = choose_pivots(single, n, width, pivots, cosine)
    described = written(describe(single, chosen, cosine), "described")
    compared = block_pairs(described).groupBy("label", "list", "task").applyInArrow(
        lambda group: compare(group, width, cosine), "id long, links long, root long")
    found = written(compared, "links")
    inside = described.where("ball is not null").select("label", "ball", "id", "copies")
    balls = inside.groupBy("label", "ball").agg(F.sum("copies").alias("members"), F.min("id").alias("root"))
    inside = inside.join(balls, ["label", "ball"]).select("id", (F.col("members") - F.col("copies")).alias("links"), "root")
    links = found.union(inside)
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")).where("a != b"))
    results = single.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left").select(
        *KEY, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    rows = keyed.select("vec_id", *KEY).join(results, KEY, "left")
    mine = rows.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("n_links")).alias("n_links"),
                       F.when(F.col("vec_id").isNotNull(), F.col("component_id")).alias("component_id"))
    return mine.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                       F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
                       F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
