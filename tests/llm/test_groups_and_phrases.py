"""Phrases, spelling variants and vector groups against plain Python versions. All rows are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewatch.llm import collocations, spelling_variants, vector_duplicates


# -- phrases ---------------------------------------------------------------------------------------

def best_phrases(docs, keep):
    """All phrases of all texts, counted, cut, thinned out and sorted."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < 10:
                continue
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and b >= 10 and 100 * b >= 50 * a for q, b in f.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:keep])]
    return sorted(out)


def made_up_texts(n, seed):
    """Texts with fixed phrases among random words, so that some phrases hold together and some displace shorter ones."""
    draw = random.Random(seed)
    words = [a + b for a in ("ba", "Ku", "ré", "do") for b in ("lin", "ma", "so", "tex", "é", "🙂")]
    phrases = ["New York", "new york city", "ad hoc", "rio de janeiro", "de facto"]
    for _ in range(n):
        yield "".join(draw.choice(words + phrases) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n", "! "]) for _ in range(draw.randrange(40)))


@pytest.mark.parametrize("keep", [3, 25, 2000])
def test_phrases_equal_full_enumeration(spark, keep):
    rows = [(t, random.Random(i).choice(["en", "en", "es", None])) for i, t in enumerate(made_up_texts(250, 1))]
    rows += [(None, "en"), ("", "en"), ("  ,. ", None), ("lonely words", "fr")] + [("one text many times", "de")] * 12
    docs = spark.createDataFrame(rows, "text string, lang string").withColumns({c: F.lit("x") for c in ("w1", "a", "score", "phrase", "words")})
    got = collocations.mine_collocations(docs, keep)
    assert sorted(map(tuple, got.collect())) == best_phrases(rows, keep)


def test_phrases_with_prefixes_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BROADCAST_BYTES", 0)
    rows = [(t, "en") for t in made_up_texts(150, 2)]
    got = collocations.mine_collocations(spark.createDataFrame(rows, "text string, lang string"), 10)
    assert sorted(map(tuple, got.collect())) == best_phrases(rows, 10)


def test_phrase_scores_pass_64_bits(spark):
    big = 10**13 + 7
    row = spark.createDataFrame([(big, big + 1, big + 2)], "a long, l long, r long").select(collocations.cut_score("a", "l", "r").alias("s")).first()
    assert row.s == 10**6 * big * big // ((big + 1) * (big + 2))


# -- spelling variants -----------------------------------------------------------------------------

def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_variants_equal_comparing_all_words(spark):
    draw = random.Random(3)
    words = Counter({"aaaaaaa": 2000, "aaaaaaaa": 150, "aaaaaaab": 15, "aaaaabab": 2, "colouré": 40, "colourè": 4, "colour÷": 2})
    while len(words) < 400:
        words["".join(draw.choice("abé") for _ in range(draw.randrange(7, 11)))] += draw.choice([2, 2, 3, 20, 30, 300])
    rows = spark.createDataFrame([*words.items(), (None, 3), ("shorter", 1), ("short", 9)], "word string, copies int")
    rows = rows.select("word", F.explode(F.sequence(F.lit(1), "copies")).alias("n"))
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.group_variants(rows).collect()}
    assert got == variants(dict(words))


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Über-ÉCLAIRS, naïveté2 Straßenbahn shortish"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling_variants.letter_runs(docs).collect()) == sorted(["Éclairs", "naïveté", "straßenbahn", "shortish"])


def test_no_words(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string")).count() == 0


# -- vectors ---------------------------------------------------------------------------------------

def vector_groups(rows, cosine=vector_duplicates.COSINE):
    """Links and smallest linked id by comparing every pair."""
    def direction(v):
        v = np.array([np.nan if x is None else x for x in v or []], float)
        return v / np.linalg.norm(v) if len(v) and np.isfinite(v).all() and v.any() else None
    units = [direction(v) if label is not None else None for _, v, label in rows]
    links = [[j for j, w in enumerate(units) if i != j and u is not None and w is not None and rows[i][2] == rows[j][2] and u @ w >= cosine]
             for i, u in enumerate(units)]
    out = {}
    for i, (key, *_) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        least = min(rows[j][0] for j in seen)
        out[key] = (len(links[i]), least, least == key)
    return out


def made_up_vectors(seed=4):
    """Tight and wide clusters of near copies, a chain, exact and scaled copies, lone vectors and vectors without direction."""
    draw = np.random.default_rng(seed)
    rows, centres = [], draw.normal(size=(30, 16))
    for size, spread in ((150, 0.02), (60, 0.09), (40, 0.15), (30, 0.0)):
        centre = draw.normal(size=16)
        rows += [(centre + spread * draw.normal(size=16) * np.linalg.norm(centre) / 2).tolist() for _ in range(size)]
    rows += centres.tolist() + [(3 * c).tolist() for c in centres[:5]]
    angles = np.arange(20) * np.arccos(0.95)
    rows += [[float(np.cos(x)), float(np.sin(x)), *[0.0] * 14] for x in angles[:12]]
    labelled = [(v, int(draw.integers(2))) for v in rows] + [(rows[0], None), (rows[0], 7)]
    labelled += [(None, 1), ([], 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([float("inf")] + [1.0] * 15, 1), ([None] + [1.0] * 15, 1)]
    return [(int(k), v, label) for k, (v, label) in zip(draw.permutation(len(labelled)), labelled)]


@pytest.mark.parametrize("block", [vector_duplicates.BLOCK, 25])
def test_vector_groups_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumns({c: F.lit("x") for c in ("id", "hash", "ball", "links")})
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates.near_duplicate_vectors(frame).collect()}
    want = vector_groups(rows)
    assert set(got) == set(want) and all(got[k][0] <= want[k][0] for k in want)
    assert sum(g[0] for g in got.values()) >= 0.9 * sum(w[0] for w in want.values())
    assert sum(got[k] == want[k] for k in want) >= 0.9 * len(want)


def test_vectors_in_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [2.0], 1), (None, [1.0, 0.0], 1), (3, None, None)]
    got = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True), (3, 0, 3, True)], key=str)
