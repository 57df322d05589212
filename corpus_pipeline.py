"""Prepare a text corpus for training: from raw documents to token ids in five stages.

Every stage takes (spark, docs, corpus_dir) and returns the documents it keeps,
with the columns of ``documents``, further ones included; the last returns
token ids. Texts are worked on whole, however long. An empty table gives an
empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import contamination, language, near_duplicates, pieces, surrogates


def known_languages(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop texts in which no known language can be made out, null and empty ones among them."""
    return language.keep_known_languages(docs, language.learn_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates (80 % of 5-word shingles shared).

    Null and empty texts are nobody's duplicates and stay.
    """
    return near_duplicates.keep_one_of_each(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark; null and empty texts hold none."""
    return contamination.without_leaks(docs, spark.read.parquet(f"{corpus_dir}/benchmark.parquet"))


def surrogate_identities(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace personal data in the texts, under the session's private key; null texts stay null."""
    return surrogates.replace_personal_data(docs, surrogates.session_key(spark), count_as=None)


def token_ids(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Encode every text: doc_id, n_tokens and ids; null and empty texts have an end id only."""
    encoded = pieces.encode_pieces(docs, pieces.read_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark", no_benchmark_items),
    ("personal data", surrogate_identities),
    ("tokens", token_ids),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what a stage keeps is saved before the next begins."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, corpus_dir)
        if place < len(STAGES):
            docs = docs.checkpoint()
    return docs
