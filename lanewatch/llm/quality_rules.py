"""Rule-based quality filter: a table of limits compiled into one projection.

Each limit names a measure of the text and the range it may have. Measures are
ratios over words or lines, so limits hold for texts of any length. Everything
is a Spark expression; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE, WHITE = r"[\x20\x09-\x0D]+", " \t\n\x0b\x0c\r"
WINDOW = 3
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in that is it was for on with as are be this by at or from "
    "der die und das den von zu mit sich des auf ist im dem nicht ein eine als auch es "
    "de la le et les des en un du une que est pour qui dans par pas au sur avec "
    "el y a los se del las por con no su para al lo o").split()
STOP_SPELLINGS = [spelling for word in STOP_WORDS for spelling in (word, word.title(), word.upper())]


@dataclass(frozen=True)
class Limit:
    """A text passes if ``measure`` lies within [low, high]; a missing bound is open."""

    measure: str
    low: float | None = None
    high: float | None = None


LIMITS = (
    Limit("word_length", 2, 12),
    Limit("symbols_per_word", high=0.25),
    Limit("exclamations_per_word", high=0.5),
    Limit("words_with_letters", low=0.7),
    Limit("stop_words", low=2),
    Limit("repeated_lines", high=0.5),
)


def _occurrences(text: Column, character_class: str) -> Column:
    return (F.size(F.split(text, character_class)) - 1).cast("long")


def text_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts over each whole text. A null text has no words.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_lines (with a word), n_dup_lines (equal to an earlier one), n_repeat_words
    (in three-word windows found more than once), n_exclamations, n_stop_words,
    n_letter_words (with a letter).
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(WHITE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select("key", "text", words.alias("words"), lines.alias("lines"))
    solid = reduce(lambda rest, mark: F.replace(rest, F.lit(mark), F.lit("")), WHITE, F.col("text"))
    count = lambda values: F.size(values).cast("long")
    # From here on only numbers are carried: the measures, and a hash of each word.
    rows = rows.select(
        "key", count("words").alias("n_words"), F.length(solid).cast("long").alias("word_chars"),
        _occurrences(F.col("text"), r"[#*$%&|<>]").alias("n_symbols"), count("lines").alias("n_lines"),
        (count("lines") - count(F.array_distinct("lines"))).alias("n_dup_lines"),
        _occurrences(F.col("text"), "!").alias("n_exclamations"),
        count(F.filter("words", lambda x: x.isin(*STOP_SPELLINGS))).alias("n_stop_words"),
        _occurrences(F.col("text"), r"\p{L}[^\x20\x09-\x0D]*").alias("n_letter_words"),
        F.transform("words", lambda x: F.xxhash64(x)).alias("hashes"),
        F.ceil(F.log2(F.size("words") + F.lit(2))).cast("int").alias("place_bits"))
    return _count_repeated(rows).select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
        "n_exclamations", "n_stop_words", "n_letter_words")


def _count_repeated(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words to rows with the ``hashes`` of words and the ``place_bits`` that number them.

    A window is one number, its hash above its place, so that a plain sort brings equal ones together.
    """
    h, bits = F.col("hashes"), F.coalesce("place_bits", F.lit(0))
    raised = lambda x: F.call_function("shiftleft", x, bits)
    lowered = lambda x: F.call_function("shiftright", x, bits)
    window = lambda x, i: raised(F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)])).bitwiseOR(i.cast("long"))
    starts = F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))
    rows = rows.withColumn("windows", F.transform(starts, window)).drop("hashes").withColumn("windows", F.sort_array("windows"))
    s = F.col("windows")
    same = lambda x, i: F.coalesce(lowered(F.get(s, i).bitwiseXOR(x)) == 0, F.lit(False))
    again = F.filter(s, lambda x, i: same(x, i + 1) | same(x, i - 1))
    rows = rows.withColumn("places", F.sort_array(F.transform(again, lambda x: x - raised(lowered(x))))).drop("windows")
    p, whole = F.col("places"), F.lit(WINDOW).cast("long")
    covered = F.transform(p, lambda x, i: F.least(whole, F.coalesce(F.get(p, i + 1) - x, whole)))
    return rows.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n))


def _measures() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "exclamations_per_word": F.col("n_exclamations") / words,
        "words_with_letters": F.col("n_letter_words") / words,
        "stop_words": F.col("n_stop_words"),
        "repeated_lines": F.col("n_dup_lines") / lines,
        "repeated_words": F.col("n_repeat_words") / words,
        "words": F.col("n_words"),
    }


def compile_limits(limits: tuple[Limit, ...] = LIMITS) -> Column:
    """The names of the limits that a row of :func:`text_measures` breaks."""
    measures = _measures()
    checks = []
    for limit in limits:
        value = measures[limit.measure]
        bounds = [value < limit.low] * (limit.low is not None) + [value > limit.high] * (limit.high is not None)
        checks.append(F.when(reduce(Column.__or__, bounds, F.lit(False)), F.lit(limit.measure)))
    return F.array_compact(F.array(*checks))


def apply_quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        limits: tuple[Limit, ...] = LIMITS) -> DataFrame:
    """The measures of each text, ``base_failed``, the limits it breaks, and whether it is kept.

    ``base_failed``: under 50 words, or over half of the words in repeated
    windows. Empty and null texts have 0 words and so fail.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (text_measures(docs, key, text).withColumns({"base_failed": failed, "broken_limits": compile_limits(limits)})
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_limits") == 0)))
