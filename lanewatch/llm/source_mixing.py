"""Mixing of sources by temperature.

A source's weight is its share of all tokens raised to an exponent from 0 (all
equal) to 1 (as they are). The exponent is searched for by bisection: as small as
the limit on repetitions allows, but no smaller than the target entropy needs.
The weights are realised by whole passes over each source and, for the rest, by
as many of its blocks, in random order, as its budget of tokens asks for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.llm.arrow_text import written
from lanewatch.llm.quality_rules import SPACE

#: Blocks that each source is divided into by a hash of its keys; budgets are met to within one.
BLOCKS = 4096
#: Exponents tried in each of the rounds that narrow the interval.
SECTIONS, ROUNDS = 16, 5


@dataclass(frozen=True)
class Mix:
    """``target_entropy``: share of the entropy of equal weights. ``budget``: tokens, or None for
    as many as give the least repeated source one whole pass, so that no text is left out."""

    target_entropy: float = 0.95
    max_repeats: float = 4.0
    budget: float | None = None
    seed: int = 17


def source_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(source, block, tokens): words in each block of each source; a null source is a source of its own."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(F.size(F.split(trimmed, SPACE)))
    return (docs.select(F.col(source).alias("source"), _block(F.col(key)).alias("block"), words.alias("tokens"))
            .groupBy("source", "block").agg(F.sum("tokens").alias("tokens")))


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def _turn(mix: Mix) -> Column:
    """The place of a block in the random order of its source."""
    return F.xxhash64(F.lit(mix.seed), "source", "block")


def choose_exponent(sources: DataFrame, mix: Mix) -> float:
    """The exponent for a table of (source, tokens). 1 if there are no tokens or the limits can't be met."""
    total, least, most, n = sources.where("tokens > 0").agg(F.sum("tokens"), F.min("tokens"), F.max("tokens"), F.count("*")).first()
    if not total or n < 2:
        return 1.0
    shares = sources.where("tokens > 0").select((F.col("tokens") / total).alias("p"))

    def enough(exponents: list[float]) -> list[bool]:
        """Whether each exponent is large enough: entropy at most the target, or repetitions over the limit below it."""
        sums = shares.agg(*[F.sum(F.pow("p", F.lit(a))).alias(f"z{i}") for i, a in enumerate(exponents)],
                          *[F.sum(F.pow("p", F.lit(a)) * F.log("p")).alias(f"l{i}") for i, a in enumerate(exponents)]).first()
        out = []
        for i, a in enumerate(exponents):
            z = sums[f"z{i}"]
            entropy = math.log(z) - a * sums[f"l{i}"] / z
            repeats = mix.budget * (least / total) ** a / z / least if mix.budget else (most / least) ** (1 - a)
            out.append(repeats <= mix.max_repeats and entropy <= mix.target_entropy * math.log(n))
        return out

    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        first = next((i for i, ok in enumerate(enough(tried)) if ok), SECTIONS)
        if not first:
            return tried[0]
        low, high = tried[first - 1], tried[first]
    return high


def plan_mix(blocks: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """(source, tokens, weight, repeats, passes, cut): how often each source is taken.

    Every text is taken ``passes`` times, and once more if its block's turn is at
    most ``cut``.
    """
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent = choose_exponent(sources, mix)
    raised = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent))).otherwise(0.0)
    sources = sources.withColumn("raised", raised)
    z, widest = sources.agg(F.sum("raised"), F.max(F.col("tokens") / F.nullif("raised", F.lit(0.0)))).first()
    budget = mix.budget if mix.budget else (widest or 0.0) * (z or 0.0)
    share = F.col("raised") / F.lit(z or 1.0)
    repeats = F.when(F.col("tokens") > 0, F.round(budget * share / F.col("tokens"), 9)).otherwise(1.0)
    sources = sources.select(F.col("source").alias("name"), F.col("tokens").alias("all_tokens"), share.alias("weight"),
                             repeats.alias("repeats")).withColumn("passes", F.floor("repeats").cast("int"))
    before = Window.partitionBy("source").orderBy("turn", "block").rowsBetween(Window.unboundedPreceding, -1)
    taken = (blocks.withColumn("turn", _turn(mix)).withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
             .join(sources, F.col("source").eqNullSafe(F.col("name")))
             .where(F.col("before") < (F.col("repeats") - F.col("passes")) * F.col("all_tokens"))
             .groupBy("source").agg(F.max("turn").alias("cut")).withColumnRenamed("source", "cut_source"))
    return (sources.join(taken, F.col("name").eqNullSafe(F.col("cut_source")), "left")
            .select(F.col("name").alias("source"), F.col("all_tokens").alias("tokens"), "weight", "repeats", "passes", "cut"))


def mix_sources(docs: DataFrame, mix: Mix = Mix(), key: str = "doc_id", text: str = "text",
                source: str = "source", number: str = "pass") -> DataFrame:
    """``docs``, with all columns, each row as often as its source's weight asks for, and a column ``number`` from 1."""
    plan = written(plan_mix(written(source_tokens(docs, key, text, source), "blocks"), mix), "mix")
    plan = plan.select(F.col("source").alias("__source"), F.col("passes").alias("__passes"), F.col("cut").alias("__cut"))
    turn = F.xxhash64(F.lit(mix.seed), F.col(source), _block(F.col(key)))
    copies = F.col("__passes") + F.coalesce((turn <= F.col("__cut")).cast("int"), F.lit(0))
    mixed = docs.join(plan, F.col(source).eqNullSafe(F.col("__source"))).withColumn("__copies", copies).where("__copies > 0")
    return mixed.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), "__copies")).alias(number))
