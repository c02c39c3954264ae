"""Scaling, the forest, thresholds, tiers and result ids."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lanewatch.operators import anomaly as A
from lanewatch.operators.forest import average_path_length, fit_forest, score_forest

RUN = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
FEATURES = ["a", "b"]


def test_scaling_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0), (4, 4.0, 5.0)], "order_id long, a double, b double")
    stats = A.feature_stats(df, ["a", "b"])
    assert stats["a"][0] == 2.5 and math.isclose(stats["a"][1], 1.118034, rel_tol=1e-6)
    out = A.standardize(df, stats).collect()
    assert [r.b for r in out] == [0.0] * 4


def test_average_path_length():
    assert list(np.round(average_path_length([1, 2, 256]), 6)) == [0.0, 1.0, 10.244771]


def recursive_path(nodes, tree, x, node=1):
    row = nodes[(tree, node)]
    if row["feature"] < 0:
        return row["path_length"]
    child = 2 * node if x[int(row["feature"])] <= row["threshold"] else 2 * node + 1
    return recursive_path(nodes, tree, x, child)


def points(spark, n=400, outliers=()):
    rng = np.random.default_rng(1)
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(rng.normal(size=(n, 2)))]
    rows += [(n + j, float(a), float(b)) for j, (a, b) in enumerate(outliers)]
    return spark.createDataFrame(rows, "order_id long, a double, b double")


def test_vectorised_scores_match_a_recursive_walk(spark):
    df = points(spark, 300)
    forest = fit_forest(df, "order_id", FEATURES, n_trees=20, max_samples=64, seed=5)
    nodes = {(r.tree_id, r.node_id): r for _, r in forest.nodes.iterrows()}
    scored = {r.order_id: r for r in score_forest(df, forest, ["order_id", "a", "b"]).collect()}
    for oid in [0, 17, 299]:
        r = scored[oid]
        mean = np.mean([recursive_path(nodes, t, [r.a, r.b]) for t in range(20)])
        assert math.isclose(r.mean_path, mean, rel_tol=1e-12)
        assert math.isclose(r.raw_score, -2 ** (-mean / average_path_length([64])[0]), rel_tol=1e-12)


def test_forest_does_not_depend_on_partitioning(spark):
    df = points(spark, 500)
    a = fit_forest(df.coalesce(1), "order_id", FEATURES, n_trees=10, seed=9).nodes
    b = fit_forest(df.repartition(6), "order_id", FEATURES, n_trees=10, seed=9).nodes
    key = ["tree_id", "node_id"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))


def test_planted_outliers_are_flagged(spark):
    far = [(40.0 + i, -40.0 - i) for i in range(10)]
    df = points(spark, 1000, far)
    forest = fit_forest(df, "order_id", FEATURES, seed=42)
    scored = score_forest(df, forest, ["order_id"]).checkpoint(eager=True)
    flagged = A.flag_by_contamination(scored, "raw_score").where("is_anomaly = 1")
    ids = {r.order_id for r in flagged.collect()}
    assert set(range(1000, 1010)) <= ids
    assert len(ids) <= math.ceil(0.05 * (1010 - 1))


def test_identical_rows_flag_nothing(spark):
    df = spark.createDataFrame([(i, 1.0, 2.0) for i in range(50)], "order_id long, a double, b double")
    scored = score_forest(df, fit_forest(df, "order_id", FEATURES, n_trees=5), ["order_id"])
    flags = A.flag_by_contamination(scored, "raw_score").collect()
    assert all(r.score == 0 and r.is_anomaly == 0 for r in flags)


def test_tiers_and_cutoffs(spark):
    df = spark.createDataFrame([(1, -0.16, 1), (2, -0.15, 1), (3, -0.08, 1), (4, -0.01, 1), (5, 0.0, 0), (6, -0.5, 0)],
                               "order_id long, score double, is_anomaly int")
    got = [r.risk_level for r in A.classify_risk(df).orderBy("order_id").collect()]
    assert got == ["HIGH", "MEDIUM", "LOW", "LOW", "NORMAL", "NORMAL"]
    counts = {r.risk_level: r.orders for r in A.tier_counts(A.classify_risk(df).where("order_id > 1")).collect()}
    assert counts == {"HIGH": 0, "MEDIUM": 1, "LOW": 2, "NORMAL": 2}


def test_flag_count_follows_interpolated_percentile(spark):
    n = 1001
    df = spark.createDataFrame([(i, float(i)) for i in range(n)], "order_id long, raw_score double")
    flagged = A.flag_by_contamination(df, "raw_score").agg(F.sum("is_anomaly")).first()[0]
    assert flagged == math.ceil(0.05 * (n - 1))


def test_result_ids_unique_dense_and_partition_independent(spark):
    df = spark.range(1, 301).withColumnRenamed("id", "order_id")
    a = {r.order_id: r.result_id for r in A.assign_result_ids(df.coalesce(1), 1000, RUN).collect()}
    b = {r.order_id: r.result_id for r in A.assign_result_ids(df.repartition(5), 1000, RUN).collect()}
    assert a == b and sorted(a.values()) == list(range(1001, 1301))


def test_percentile_tiers_and_normalisation(spark):
    df = spark.createDataFrame([(i, float(-i) / 100) for i in range(1, 21)], "result_id long, anomaly_score double")
    tiers = {r.result_id: r.risk_level for r in A.percentile_tiers(df).collect()}
    assert tiers[20] == "HIGH" and tiers[17] == "MEDIUM" and tiers[1] == "LOW"
    norm = {r.result_id: r.normalized for r in A.normalize_scores(df).collect()}
    assert norm[20] == 1.0 and norm[1] == 0.0


def test_scoring_job_replaces_all_detections(spark, data_root):
    from lanewatch.plans.detect import detect_order_anomalies
    from lanewatch.sources.tables import read_table
    folder = f"{data_root}/sf0.001"
    old, orders = read_table(spark, folder, "detections"), read_table(spark, folder, "order_store")
    new = detect_order_anomalies(spark, folder, RUN).collect()
    assert 0 < len(new) <= math.ceil(0.05 * (orders.count() - 1))
    last = old.agg(F.max("result_id")).first()[0]
    assert sorted(r.result_id for r in new) == list(range(last + 1, last + 1 + len(new)))
    tier = lambda score: "HIGH" if score < -0.15 else "MEDIUM" if score < -0.08 else "LOW"
    assert all(r.risk_level == tier(r.anomaly_score) for r in new if abs(float(r.anomaly_score) % 0.01) > 1e-6)


def test_runs_with_one_seed_agree(spark, data_root):
    from lanewatch.plans.detect import detection_run_stability
    row = detection_run_stability(spark, f"{data_root}/sf0.001", seeds=(42, 7)).first()
    assert 0 < row.flagged_both <= min(row.flagged_a, row.flagged_b)
    assert row.jaccard == row.flagged_both / (row.flagged_a + row.flagged_b - row.flagged_both)


def test_mean_paths_equal_a_walk_down_each_tree():
    from lanewatch.operators import forest
    rows = np.random.default_rng(5).normal(size=(700, 3)).round(1)
    rows[:3] = [[np.inf, -np.inf, 0], [0, 0, 0], [np.nan, 1, 1]]
    nodes = [node for tree in range(7) for node in forest.grow_tree(rows[3 + tree * 90:][:64], tree, 1, 6)]
    arrays = forest.Forest(list("abc"), 7, 64, 6, 1, pd.DataFrame(nodes, columns=forest.NODE_SCHEMA.fieldNames())).arrays()
    places = {(tree, node): rest for tree, node, *rest in nodes}

    def walk(row, tree, node=1):
        _, _, feature, threshold, length = places[tree, node]
        return length if feature < 0 else walk(row, tree, 2 * node + int(row[feature] > threshold))

    want = [np.mean([walk(row, tree) for tree in range(7)]) for row in rows]
    assert forest.mean_paths(rows, 6, *forest._descent(*arrays)).tolist() == pytest.approx(want, abs=1e-12)
