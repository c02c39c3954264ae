"""The operators applied to the tables of a folder, each over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm import (
    benchmark_overlap, collocations, language_id, main_text, near_duplicates, near_lines, quality_neighbours, quality_rules, source_mixing, suffix_tree, token_files, vector_duplicates)
from lanewatch.llm.arrow_text import fold, table
from lanewatch.session import run_dir

TOKENIZER, END = "word_bpe_49k.json", 1


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict of the rule table."""
    return quality_rules.apply_quality_rules(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four folds in five."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scores = quality_neighbours.score_quality(docs, quality_neighbours.learn_quality(docs, labels))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the marked ones of four folds in five."""
    docs = table(spark, data_dir, "documents")
    models = language_id.learn_languages(docs.where(fold("doc_id", 5) != 0))
    return language_id.identify_languages(docs, models).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark windows found in every document."""
    return benchmark_overlap.find_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the mix takes, in which pass over their source."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return source_mixing.mix_sources(docs).select("doc_id", "source", "pass")


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document written to token files, and what is read back from them."""
    path = run_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer, END)
    return token_files.token_index(spark, path)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from six folds in seven."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    scores = suffix_tree.score_texts(docs, docs.where(~held_out))
    return scores.withColumn("held_out", held_out)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier one, exactly or nearly."""
    return near_lines.repeated_lines(table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_collocations(table(spark, data_dir, "documents"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the group of every embedding."""
    return vector_duplicates.near_duplicate_vectors(table(spark, data_dir, "embeddings"))
