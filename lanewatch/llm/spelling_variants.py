"""Groups spellings that differ by one character, through sorted rotations of the words.

Each word is marked at its end with ``$`` and turned so that any of its characters comes last:
``colour$`` gives ``r$colou``, ``ur$colo`` and so on. Two words that differ in one character only, turned to
that character, share all that stands before it. A word that lacks the character equals that shared part.
So rows sorted by a rotation without its last character bring all neighbours together, and no group
is larger than the alphabet.

Words are runs of letters (``A-Z``, ``a-z`` and U+00C0 to U+00FF) in all texts, lower-cased in A to Z only. A null
text has none; repeated rows count each time.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.llm.arrow_text import written

SHORTEST = 7      # code points of a word that is looked at
LEAST = 2         # occurrences that it needs
DOMINANCE = 10    # times as frequent as a variant is the form that it belongs to


def letter_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, word) for every run of at least ``shortest`` letters."""
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))


def word_counts(words: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    counts = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least)


def rotations(words: DataFrame) -> DataFrame:
    """(rest, last, first_of_run, n): each word turned to each of its characters, and to none.

    ``last`` is the character that ``rest`` leaves out, empty where ``rest`` is the whole word. ``first_of_run`` is
    false for a character that repeats the one before it: leaving out either gives the same word.
    """
    turned = words.select("word", "n", F.char_length("word").alias("size")).select(
        "word", "n", "size", F.explode(F.sequence(F.lit(0), 2 * F.col("size"))).alias("step"))
    at = F.when(F.col("step") < F.col("size"), F.col("step")).otherwise(F.col("step") - F.col("size"))
    turned = turned.select("word", "n", at.alias("at"), (F.col("step") < F.col("size")).alias("cut"))
    last = F.when(F.col("cut"), F.substring("word", F.col("at") + 1, F.lit(1))).otherwise("")
    behind = F.substring("word", F.col("at") + F.when(F.col("cut"), 2).otherwise(1), F.length("word"))
    before = F.when(F.col("at") > 0, F.substring("word", F.col("at"), F.lit(1))).otherwise("")
    return turned.select(F.concat(behind, F.lit("$"), F.left("word", F.col("at"))).alias("rest"), last.alias("last"),
                         (F.col("cut") & (before != last)).alias("first_of_run"), "n")


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near): how many words are one edit away, and the most frequent of them."""
    group = Window.partitionBy("rest")
    shared = rotations(words).withColumn("members", F.count("*").over(group)).where("members > 1")
    word = F.concat(F.substring_index("rest", "$", -1), "last", F.substring_index("rest", "$", 1))
    ranked = shared.withColumn("own", F.struct((-F.col("n")).alias("rarity"), word.alias("word")))
    order = group.orderBy("own")
    all_of = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = ranked.select(
        "own", "last", "first_of_run", F.count_if(F.col("last") != "").over(group).alias("cut"), F.count_if(F.col("last") == "").over(group).alias("whole"),
        F.count_if("first_of_run").over(group).alias("longer"), F.nth_value("own", 1).over(all_of).alias("top"), F.nth_value("own", 2).over(all_of).alias("second"))
    near = F.when(F.col("last") == "", F.col("longer")).otherwise(F.col("cut") - 1 + F.when(F.col("first_of_run"), F.col("whole")).otherwise(0))
    best = F.when(F.col("top") == F.col("own"), F.col("second")).otherwise(F.col("top"))
    return ranked.select("own.word", near.alias("near"), best.alias("best")).groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best")).select("word", "n_near", (-F.col("best.rarity")).alias("near_n"), F.col("best.word").alias("near"))


def follow_forms(forms: DataFrame, rounds: int) -> DataFrame:
    """(word, root) from (word, form): each round doubles the steps that a root lies ahead."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(rounds):
        ahead = roots.select(F.col("word").alias("passed"), F.col("root").alias("beyond"))
        roots = written(roots.join(ahead, roots.root == ahead.passed, "left").select("word", F.coalesce("beyond", "root").alias("root")), "roots")
    return roots


def group_variants(words: DataFrame, shortest: int = SHORTEST, least: int = LEAST, dominance: int = DOMINANCE) -> DataFrame:
    """Main spelling of each word in a table with one row for each occurrence.

    Returns (word, form, root, n, n_near, form_n). ``form`` is the most frequent word one edit away (ties: the first in
    code-point order) if it is at least ``dominance`` times as frequent, else null. ``root`` follows forms to
    the last. A null word counts as none, an empty table gives no rows.
    """
    counts = written(word_counts(words, shortest, least), "words")
    near = counts.join(neighbours(counts), "word", "left")
    leads = F.col("near_n") >= dominance * F.col("n")
    near = written(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("near")).alias("form"),
                               F.when(leads, F.col("near_n")).alias("form_n")), "near")
    # Every step multiplies the count, so the highest count limits the steps.
    most = counts.agg(F.max("n")).first()[0] or 1
    steps = max(1, int(math.log(most, dominance)) + 1)
    roots = follow_forms(near.where("form is not null"), math.ceil(math.log2(steps)))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
