"""Named corpus queries: each takes the session and the folder of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import contamination, language, licenses, near_duplicates, neighbours, pieces, prefix_tokens, resampling, site_quality, surrogates, vector_codes


def _table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Component of near-duplicates (80 % of 2-word shingles shared) of every document."""
    return near_duplicates.near_duplicate_components(_table(spark, corpus_dir, "documents"), shingle_words=2)


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = _table(spark, corpus_dir, "documents")
    part = language.fold(docs["doc_id"], 3)
    model = language.learn_languages(docs.where(part != 1))
    found = language.predict_language(docs, model)
    return found.select("doc_id", (language.fold(found["doc_id"], 3) == 1).alias("held_out"), "lang_pred", "score")


def personal_data_surrogates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.replace_personal_data(_table(spark, corpus_dir, "documents"), surrogates.session_key(spark))


def piece_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the text decoded from them."""
    model = pieces.read_model()
    return pieces.piece_digests(pieces.encode_pieces(_table(spark, corpus_dir, "documents"), model), model)


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Benchmark items that documents hold, verbatim or with other numbers and names."""
    return contamination.leaked_items(_table(spark, corpus_dir, "documents"), _table(spark, corpus_dir, "benchmark"))


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Tokens of every document, and how much of it fits into 512."""
    return prefix_tokens.count_tokens(_table(spark, corpus_dir, "documents"), prefix_tokens.read_tokenizer(), limit=512)


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Quality of every document, with its source as host and the source's languages as paths."""
    docs = _table(spark, corpus_dir, "documents")
    return site_quality.judge_quality(docs, _table(spark, corpus_dir, "labels"), host=docs["source"], path=docs["lang"])


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, corpus_dir, "embeddings"), "vec_id % 100 = 0")


def compressed_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Four-byte code of every embedding, its error, the error of its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(_table(spark, corpus_dir, "embeddings"))
    found = vector_codes.with_label_errors(codes).select("vec_id", "code", "error", "label_error")
    return found.withColumn("codebooks_sha256", F.lit(vector_codes.codebook_digest(books)))


def benchmark_like_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Weight of every document, and the rank of the quarter drawn for resembling the benchmark's texts."""
    return resampling.resample(_table(spark, corpus_dir, "documents"), _table(spark, corpus_dir, "benchmark"))


def license_notices(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return licenses.license_labels(licenses.find_notices(_table(spark, corpus_dir, "documents")))
