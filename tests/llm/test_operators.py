"""Operators over small tables with nulls, empty texts, copies and clashing columns. All texts are made up."""

import os
import random
import tracemalloc
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from lanewatch.llm import (
    benchmark_overlap, language_id, near_duplicates, near_lines, quality_neighbours, quality_rules, source_mixing, suffix_tree, token_files)

WORDS = "the river runs past old mills and over stones where children used to play in summer until rain came".split()
TEXT = " ".join(WORDS)
ROWS = [(1, TEXT, "en", "a"), (2, TEXT, "en", "a"), (3, TEXT.replace("rain", "snow"), "en", "b"), (4, None, None, None), (5, "", "en", "b"),
        (6, "?! 12", "de", "b"), (7, "der fluss fliesst an alten muehlen vorbei", "de", "a"), (8, TEXT * 40, None, "a")]


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    # Names that the operators use themselves.
    return frame.withColumns({c: F.lit("x") for c in ("key", "row", "score", "n_words", "signature", "pass")})


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_benchmark_overlap(spark, docs):
    bench = spark.createDataFrame([(10, " ".join(WORDS[2:13])), (9, "summer until"), (8, None), (None, TEXT), (7, "not here")], "item_id long, text string")
    found = rows(benchmark_overlap.find_overlap(docs, bench))
    assert [found[i].n_hit for i in range(1, 8)] == [13 - 0, 13, 13, 0, 0, 0, 0]
    assert found[1].n_items == 2 and found[8].n_items == 2 and not found[4].contaminated


def test_benchmark_items_with_changed_words(spark):
    changed = " ".join("changed" if i % 7 == 3 else w for i, w in enumerate(WORDS))
    docs = spark.createDataFrame([(1, f"before it {changed} and after"), (2, " ".join(reversed(WORDS))), (3, None)], "doc_id long, text string")
    found = rows(benchmark_overlap.find_overlap(docs, spark.createDataFrame([(5, TEXT)], "item_id long, text string")))
    assert {k: (r.contaminated, r.near_items) for k, r in found.items()} == {1: (False, ["5"]), 2: (False, []), 3: (False, [])}


def test_near_duplicates(docs):
    found = rows(near_duplicates.near_duplicate_groups(docs))
    assert [found[i].component_id for i in range(1, 9)] == [1, 1, 3, 4, 5, 6, 7, 8]
    assert [found[i].n_shingles for i in (1, 4, 5, 6)] == [len(WORDS) - 4, 0, 0, 1]


def test_repeated_lines(spark):
    line = "a line that is long enough to be compared closely"
    docs = spark.createDataFrame([(1, f"{line}\nother"), (2, f"\n{line}!\nother"), (3, None), (4, "new\nnew")], "doc_id long, text string").coalesce(1)
    repeated = near_lines.repeated_lines(docs)
    assert {k: r.repeated for k, r in rows(repeated).items()} == {1: [], 2: [1, 2], 3: [], 4: [1]}
    assert rows(near_lines.drop_repeated_lines(docs, repeated))[2].text == ""


def test_lines_with_edited_words(spark, monkeypatch):
    """Groups of made-up lines are those of a comparison of all pairs, but few pairs are compared."""
    compared, compare = [], near_lines._near
    monkeypatch.setattr(near_lines, "_near", lambda *args: compared.append(args[3].count()) or compare(*args))
    random_ = random.Random(4)
    word = lambda: f"w{random_.randrange(10 ** 6)}"
    lines = []
    for size in (4, 8, 12, 19, 20, 21, 35, 60, 110):
        base = [word() for _ in range(size)]
        lines += [" ".join(base)] * 3
        for _ in range(25):
            edited = list(base)
            for _ in range(random_.randrange(1, size // 8 + 2)):
                at = random_.randrange(len(edited))
                edited[at:at + random_.choice((0, 1, 1, 1))] = random_.choice(([word()], [edited[at - 1] + "x"], []))
            lines.append(" ".join(edited))
    groups = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if groups[i] != groups[j] and (a == b or near_lines.near(a, b)):
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    assert len({*groups}) < 0.6 * len(lines)
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert rows(near_lines.repeated_lines(docs))[1].repeated == [i for i, g in enumerate(groups) if i != g]
    assert sum(compared) < 5 * len(lines)


def test_one_word_in_ten_may_differ():
    line = "this made up line has some more words than ten so that one of them may be another word and then it is near".split()
    edit = lambda *places: " ".join("changed" if i in places else w for i, w in enumerate(line))
    assert near_lines.near(edit(), edit(3, 15)) and not near_lines.near(edit(), edit(3, 9, 15))


def test_repeated_lines_in_late_partitions(spark, monkeypatch):
    describe = near_lines._describe
    monkeypatch.setattr(near_lines, "_describe", lambda docs: describe(docs).withColumn("row", F.col("row") + (5000 << 33)))
    docs = spark.createDataFrame([(1, "one\ntwo"), (2, "three\ntwo")], "doc_id long, text string").coalesce(1)
    assert {k: r.repeated for k, r in rows(near_lines.repeated_lines(docs)).items()} == {1: [], 2: [1]}


def test_quality(docs):
    rules = rows(quality_rules.apply_quality_rules(docs))
    assert rules[4].n_words == rules[5].n_words == 0 and not rules[1].kept and rules[8].base_failed
    labelled = docs.withColumn("quality", (F.col("doc_id") % 2).cast("int"))
    scores = rows(quality_neighbours.score_quality(docs, quality_neighbours.learn_quality(docs, labelled)))
    assert len(scores) == 8 and all(0 <= r.score <= 1 for r in scores.values())
    assert quality_neighbours.learn_quality(docs, labelled.limit(0)) is None


def test_languages(docs):
    many = docs.select("doc_id", "text", "lang", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("copy"))
    many = many.withColumn("doc_id", F.col("doc_id") + 10 * F.col("copy"))
    models = language_id.learn_languages(many)
    found = rows(language_id.identify_languages(docs, models))
    assert [found[i].lang_pred for i in (1, 7, 4, 5, 6)] == ["en", "de", "und", "und", "und"]
    assert {r.doc_id for r in language_id.keep_identified(docs, models).collect()} == {1, 2, 3, 7, 8}
    assert set(rows(language_id.identify_languages(docs, None))) == set(range(1, 9))


def test_suffix_tree_knows_its_training_texts(docs):
    training = docs.where("doc_id < 4").select("text", F.explode(F.sequence(F.lit(1), F.lit(100))))
    found = rows(suffix_tree.score_texts(docs, training))
    assert found[4].n_tokens == found[5].n_tokens == 1 and found[1].n_known == len(WORDS) + 1 and found[7].n_known == 1
    assert 0 > found[1].score > found[1].base_score and found[7].score < found[1].score / 2


def test_mix_keeps_all_and_repeats_small_sources(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit(TEXT).alias("text"), F.when(F.col("id") < 1800, "big").otherwise(None).alias("source"))
    found = {r.source: r for r in source_mixing.mix_sources(docs).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert found["big"].n == found["big"].d == 1800 and found[None].d == 200 and 200 < found[None].n <= 800


def test_token_files_round_trip(spark, docs, tmp_dir):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, f"{tmp_dir}/tokens", path, 1)
    encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    got = rows(token_files.read_token_ids(spark, f"{tmp_dir}/tokens"))
    assert {k: r.ids for k, r in got.items()} == {k: encode(t or "").ids + [1] for k, t, *_ in ROWS}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == near_lines.repeated_lines(none).count() == 0
    assert suffix_tree.score_texts(docs, none).count() == 8 and source_mixing.mix_sources(none).count() == 0


def test_remembered_words_take_little_memory():
    made_up = ["".join(letters) for letters in product("bcdfg", "aeiou", "klmnp", "aeiou", "rstvw", "aeiou")]
    encoder = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tracemalloc.start()
    encoder.encode([" ".join(made_up)])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(encoder.ids) == len(made_up) and held < 200 * len(made_up)
