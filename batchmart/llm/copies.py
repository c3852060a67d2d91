"""Exact copies: documents whose texts are identical.

Texts are compared by SHA-256, a NULL text as an empty one. A few texts may make up a
large share of the corpus, so the job splits them off first: a Misra-Gries style sketch
finds candidates for frequent digests, exact counts verify them, and at most
``FREQUENT`` verified groups are broadcast and settled without a shuffle. Every other
digest is rare, by the sketch's guarantee, and goes through an ordinary shuffle.

Of equal texts the row with the largest ``doc_id`` stays; a NULL id counts as the
smallest. Rows that repeat the same id and text are copies too: exactly one stays. An
empty table gives an empty result. Other columns are never looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchmart.session import ensure_checkpoint_dir

#: Most groups that are settled by broadcast, and digests that the sketch tracks. A text
#: held by more than about one row in 3,000 is always among the tracked ones.
FREQUENT = 1000
TRACKED = 4096


def text_sha256():
    return F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)


def row_digests(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256 and a row number that tells repeated rows apart, written once."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", text_sha256().alias("text_sha256"), F.monotonically_increasing_id().alias("row")).checkpoint()


def frequent_copies(digests: DataFrame) -> DataFrame:
    """text_sha256, keep (doc_id and row that stay) and group_size of at most FREQUENT texts."""
    top = digests.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {TRACKED})").alias("top"))
    candidates = top.select(F.explode("top").alias("top")).select(F.col("top.item").alias("text_sha256"))
    return (
        digests.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    digests = row_digests(docs)
    marked = digests.join(F.broadcast(frequent_copies(digests)), "text_sha256", "left")
    same_text = Window.partitionBy("text_sha256")
    rare = (
        marked.where("group_size IS NULL")
        .withColumn("keep", F.max(F.struct("doc_id", "row")).over(same_text))
        .withColumn("group_size", F.count("*").over(same_text))
    )
    return marked.where("group_size IS NOT NULL").unionByName(rare).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents, all their columns, with one row of each text.

    Copies of frequent texts are removed before the shuffle, so no text is left that
    could fill a shuffle partition by its copies.
    """
    frequent = frequent_copies(row_digests(docs)).select("text_sha256", F.col("keep.doc_id").alias("keep_id"), F.lit(True).alias("frequent"))
    rows = docs.select(F.struct("*").alias("document"), "doc_id", text_sha256().alias("text_sha256"))
    left = rows.join(F.broadcast(frequent), "text_sha256", "left").where("frequent IS NULL OR doc_id <=> keep_id")
    newest = Window.partitionBy("text_sha256").orderBy(F.desc("doc_id"))
    return left.withColumn("place", F.row_number().over(newest)).where("place = 1").select("document.*")
