"""The corpus operators as jobs over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm import decontamination, language_id, language_model, line_dedup, lsh_forest, mixing, ngram_join, source_audit, token_files, toxicity, url_filter, vector_search
from gridflow.llm.corpus import table

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def word_tokenizer() -> str:
    """The tokenizer file for token output, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_vocabulary() -> str:
    """The vocabulary of the language models, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 percent or more."""
    return ngram_join.similar_groups(table(spark, folder, "documents"))


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the character models."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated to temperature-smoothed source weights, in a global random order."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items lie inside which documents."""
    return decontamination.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_id_output(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of all documents in compressed files, summarised per document from the files."""
    return token_files.tokenize_corpus(table(spark, folder, "documents"), tokenizer or word_tokenizer())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def language_identification(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The language of each document."""
    return language_id.identify_languages(table(spark, folder, "documents"), vocabulary or piece_vocabulary())


def exact_top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.top_products(vectors, F.col("vec_id") % 50 == 0)


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of line runs of fifty words or more."""
    return line_dedup.without_repeated_lines(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a model of the corpus."""
    return language_model.score_documents(table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and what each says more often."""
    return source_audit.source_divergence(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies at 85 percent, and the one document of each that stays."""
    return lsh_forest.near_duplicates(table(spark, folder, "documents"))
