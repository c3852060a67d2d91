"""Jobs over a folder of stored tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchmart.llm import contamination, copies, hosts, language, licenses, lines, near_copies, passages, phrases, quality, substrings, tokens


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def fold(folds: int, held_out: int) -> Column:
    """Is a document in the fold that models don't learn from?"""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from two of three folds of the labels."""
    docs = documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~fold(3, 1))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    coded = tokens.round_trip(documents(spark, sf_dir))
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = documents(spark, sf_dir)
    found = language.identify_language(docs, language.fit_language(docs.where(~fold(4, 2))))
    return found.select("doc_id", fold(4, 2).alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Of every document the copy that stays, and how many rows share its text."""
    return copies.find_copies(documents(spark, sf_dir))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and the reputation of its host."""
    return hosts.filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Of every document the words and items that it shares with the benchmark."""
    found = contamination.find_contamination(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return licenses.scan_licenses(documents(spark, sf_dir))


def near_copies_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near copies that every document belongs to, and the one that stays."""
    return near_copies.find_near_copies(documents(spark, sf_dir))


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    cleaned = passages.remove_shared_passages(documents(spark, sf_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's bytes without strings that occur earlier in the corpus."""
    cleaned = substrings.remove_repeated_strings(documents(spark, sf_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without lines that ten or more documents have."""
    cleaned = lines.drop_common_lines(documents(spark, sf_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(documents(spark, sf_dir))
