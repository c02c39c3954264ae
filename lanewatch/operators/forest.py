"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fitting never moves the data: rows whose hash of (seed, key) lies below a
threshold form a pool of about trees x sample_size rows, and each tree takes
its own sample from the pool by another hash. A tree gets a uniform sample
without replacement, on small tables from all rows. Each tree is grown inside
``applyInPandas`` from its own seeded generator, so the forest depends only on
the seed and the data, never on partitioning.

Scoring broadcasts the forest as dense arrays (trees x 2**(depth+1) nodes,
bounded by the parameters, not the data) and descends all trees level by level
with NumPy inside ``mapInPandas``. Conventions follow the common library
implementation: a node picks a random non-constant feature and a uniform
threshold between that feature's minimum and maximum, rows at or below it go
left, the depth limit is ceil(log2 psi), and path length is leaf depth plus
c(leaf size). The raw score is -2 ** (-mean path / c(psi)); lower is more
unusual.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

EULER_GAMMA = 0.5772156649
ROWS_AT_ONCE = 256

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("path_length", T.DoubleType()),
])


def average_path_length(m):
    """c(m): mean path length of an unsuccessful search in a binary search tree of m keys."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


@dataclass
class Forest:
    """A fitted forest: node table plus the dense arrays used for scoring."""
    features: list[str]
    n_trees: int
    sample_size: int
    max_depth: int
    seed: int
    nodes: pd.DataFrame = field(repr=False)

    def arrays(self):
        width = 2 ** (self.max_depth + 1)
        feat = np.full((self.n_trees, width), -1, dtype=np.int16)
        thr = np.zeros((self.n_trees, width))
        val = np.zeros((self.n_trees, width))
        n = self.nodes
        t, k = n["tree_id"].to_numpy(), n["node_id"].to_numpy()
        feat[t, k] = n["feature"].to_numpy()
        thr[t, k] = n["threshold"].to_numpy()
        val[t, k] = n["path_length"].to_numpy()
        return feat, thr, val


def grow_tree(rows: np.ndarray, tree_id: int, seed: int, max_depth: int) -> list[tuple]:
    """One isolation tree over ``rows`` (psi x features); nodes numbered 1, 2k, 2k+1."""
    rng = np.random.default_rng([seed, tree_id])
    out = []
    stack = [(1, np.arange(len(rows)), 0)]
    while stack:
        node, idx, depth = stack.pop()
        size = len(idx)
        if size > 1 and depth < max_depth:
            part = rows[idx]
            lo, hi = part.min(axis=0), part.max(axis=0)
            usable = np.flatnonzero(hi > lo)
        else:
            usable = np.array([], dtype=int)
        if usable.size == 0:
            out.append((tree_id, node, depth, size, -1, 0.0,
                        float(depth + average_path_length([size])[0])))
            continue
        f = int(usable[rng.integers(usable.size)])
        threshold = float(rng.uniform(lo[f], hi[f]))
        if threshold >= hi[f]:
            threshold = float(lo[f])
        out.append((tree_id, node, depth, size, f, threshold, 0.0))
        go_left = rows[idx, f] <= threshold
        stack.append((2 * node + 1, idx[~go_left], depth + 1))
        stack.append((2 * node, idx[go_left], depth + 1))
    return out


def _below(value: Column, share: float) -> Column:
    """True for about ``share`` of all hash values."""
    steps = 1 << 40
    return F.lit(True) if share >= 1 else F.pmod(value, F.lit(steps)) < int(share * steps)


def _enough(wanted: int, n: int) -> float:
    """A share of ``n`` rows that yields ``wanted`` of them at least, but for one case in a thousand million."""
    return (wanted + 6 * math.sqrt(wanted) + 36) / n


def draw_tree_samples(df: DataFrame, key: str, features: list[str], n: int, n_trees: int,
                      sample_size: int, seed: int) -> DataFrame:
    """(tree_id, _pos, features...) rows: each tree's sample of ``sample_size`` rows, from one pass over the table.

    Thresholds on hashes decide alone, within each task, what is kept. So no task
    gathers more than one tree's sample, however many partitions the table has.
    """
    share = min(1.0, _enough(n_trees * sample_size, n))
    pool = df.select(key, *features).where(_below(F.xxhash64(F.lit(seed), F.col(key)), share))
    drawn = F.xxhash64(F.lit(seed), F.col("tree_id"), F.col(key))
    rows = (pool.withColumn("tree_id", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1)))).withColumn("_drawn", drawn)
            .where(_below(F.col("_drawn"), _enough(sample_size, n * share))))
    order = Window.partitionBy("tree_id").orderBy("_drawn", key)
    return rows.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= sample_size).select("tree_id", "_pos", *features)


def fit_forest(df: DataFrame, key: str, features: list[str], n_trees: int = 200, max_samples: int = 256,
               seed: int = 42, n: int | None = None) -> Forest | None:
    """Grow the trees on executors and bring back the node table (bounded by the parameters)."""
    n = df.count() if n is None else n
    if n == 0:
        return None
    psi = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    samples = draw_tree_samples(df, key, features, n, n_trees, psi, seed)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos")
        nodes = grow_tree(pdf[features].to_numpy(dtype=float), int(pdf["tree_id"].iloc[0]), seed, max_depth)
        return pd.DataFrame(nodes, columns=NODE_SCHEMA.fieldNames())

    # The sample is small, so adaptive execution would fold it into one task;
    # an explicit partition count keeps the trees growing in parallel.
    parts = max(1, min(n_trees, df.sparkSession.sparkContext.defaultParallelism))
    nodes = (samples.repartition(parts, "tree_id").groupBy("tree_id")
             .applyInPandas(grow, NODE_SCHEMA).toPandas())
    return Forest(features, n_trees, psi, max_depth, seed, nodes)


def forest_nodes(spark, forest: Forest) -> DataFrame:
    return spark.createDataFrame(forest.nodes, NODE_SCHEMA)


def _descent(feat: np.ndarray, thr: np.ndarray, val: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nodes of all trees in a row: feature, threshold, path length and left child, with its right one behind it.

    A leaf is its own left child, and no value lies above its threshold.
    """
    n_trees, width = feat.shape
    at = np.arange(n_trees * width)
    inner = feat.ravel() >= 0
    return (np.where(inner, feat.ravel(), 0).astype(np.int64), np.where(inner, thr.ravel(), np.inf), val.ravel(),
            np.where(inner, at + at % width, at), at[::width] + 1)


def mean_paths(x: np.ndarray, depth: int, feature: np.ndarray, threshold: np.ndarray, length: np.ndarray,
               left: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """The mean path length of each row over all trees; few rows at a time, so that their places stay in the cache."""
    out = np.empty(len(x))
    for start in range(0, len(x), ROWS_AT_ONCE):
        part = np.ascontiguousarray(x[start:start + ROWS_AT_ONCE])
        first = np.arange(len(part))[:, None] * x.shape[1]
        node = np.tile(roots, (len(part), 1))
        for _ in range(depth):
            above = part.ravel().take(feature.take(node) + first) > threshold.take(node)
            node = left.take(node) + above
        out[start:start + ROWS_AT_ONCE] = length.take(node).mean(axis=1)
    return out


def score_forest(df: DataFrame, forest: Forest | None, keep: list[str], score_col: str = "raw_score") -> DataFrame:
    """Append the raw isolation score and mean path length to every row."""
    spark = df.sparkSession
    out_schema = T.StructType([f for f in df.select(*keep).schema]
                              + [T.StructField("mean_path", T.DoubleType()), T.StructField(score_col, T.DoubleType())])
    if forest is None:
        return spark.createDataFrame([], out_schema)
    shared = spark.sparkContext.broadcast(_descent(*forest.arrays()))
    depth = forest.max_depth
    features = forest.features
    norm = float(average_path_length([forest.sample_size])[0])
    cols = list(dict.fromkeys(keep + features))

    def score(batches):
        for pdf in batches:
            mean_path = mean_paths(pdf[features].to_numpy(dtype=float), depth, *shared.value)
            raw = -np.power(2.0, -mean_path / norm) if norm > 0 else np.full(len(pdf), -0.5)
            out = pdf[keep].copy()
            out["mean_path"] = mean_path
            out[score_col] = raw
            yield out

    return df.select(*cols).mapInPandas(score, out_schema)
