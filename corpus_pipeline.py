"""From raw documents to token files: the stages that prepare a training corpus, in order.

Each stage takes the session, the documents its predecessor kept and the folder of tables, and returns the
documents that go on with all their columns; the last one returns what the token files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.llm import decontamination, language_id, mixing, ngram_join, token_files
from gridflow.llm.corpus import Scratch, table
from gridflow.llm.jobs import piece_vocabulary, word_tokenizer


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language can be told."""
    return language_id.documents_with_language(docs, piece_vocabulary())


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return ngram_join.first_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.clean_documents(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents to their sources' target weights, in random order."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files in the mixed order and returns their index."""
    return token_files.tokenize_corpus(docs, word_tokenizer(), by_id=False)


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontaminate", decontaminate),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written and read again by the next stage."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = scratch.write(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
