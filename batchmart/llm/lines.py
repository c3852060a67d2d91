"""Removal of lines that many documents share, such as menus, footers and notices.

Documents are taken in batches, as they would arrive. What earlier batches have taught is
kept in sorted runs of line digests, each with the number of documents that have the line:

* A new batch is merge-joined with the runs and leaves out lines that some run already
  knows to be common. What remains is counted and added as a run of its own.
* Runs have levels. ``FANOUT`` runs of one level are merged into one of the next, so there
  are never more than a few for each level, and each digest is rewritten once a level.

A run is a Parquet table in buckets sorted by digest, which Spark joins without moving it.
After the last batch the runs' counts are added up, and every line with at least
``min_documents`` leaves all documents, those of the first batch included.

Lines are compared without the white space around them and without regard to ASCII case.
A NULL text stays NULL and counts as one empty line. Several same lines in one document
count once; rows that repeat a document count as documents of their own. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from batchmart.llm.rows import free_name, stored
from batchmart.llm.text import WHITE_SPACE, text_chunks
from batchmart.session import run_folder, run_suffix

#: Documents that must have a line before it goes, and the shortest line (in characters) looked at.
MIN_DOCUMENTS = 10
MIN_CHARACTERS = 1
BATCHES = 8
FANOUT = 4


def line_digest(line: bytes, min_characters: int) -> bytes | None:
    """128 bits that stand for a line, or None for one that is too short to count."""
    key = line.strip(WHITE_SPACE).lower()
    long_enough = len(key) >= min_characters and len(key.decode(errors="replace")) >= min_characters
    return blake2b(key, digest_size=16).digest() if long_enough else None


class LineRuns:
    """How many documents have each line, over all batches added so far."""

    def __init__(self, spark: SparkSession, min_documents: int, fanout: int = FANOUT):
        self.spark, self.min_documents, self.fanout = spark, min_documents, fanout
        self.folder, self.prefix = run_folder(spark, "line-runs"), f"line_runs_{run_suffix()}"
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Count a batch's lines: ``line`` (digest), once for each document that has it."""
        fresh = lines.groupBy("line").agg(F.count("*").alias("documents"))
        for run in self.runs():
            common = self.spark.table(run).where(F.col("documents") >= self.min_documents)
            fresh = fresh.join(common.select("line").hint("merge"), "line", "left_anti")
        self.levels[0].append(self.write(fresh))
        self.compact()

    def compact(self) -> None:
        """Merge the runs of every full level into one of the next."""
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self.write(self.total(runs)))
                self.levels[level] = []
                self.forget(runs)

    def total(self, runs: list[str]) -> DataFrame:
        # Read as plain files: Spark 4.1 takes a union of tables in buckets for one table in
        # buckets, and then adds up each part by itself.
        every = self.spark.read.schema("line binary, documents long").parquet(*[f"{self.folder}/{run}" for run in runs])
        return every.groupBy("line").agg(F.sum("documents").alias("documents"))

    def write(self, counts: DataFrame) -> str:
        name = f"{self.prefix}_{self.written}"
        self.written += 1
        counts.write.bucketBy(self.buckets, "line").sortBy("line").option("path", f"{self.folder}/{name}").saveAsTable(name)
        return name

    def forget(self, runs: list[str]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")

    def common(self) -> DataFrame:
        """The lines (digests) of at least ``min_documents`` documents. Ends the use of the runs."""
        found = stored(self.total(self.runs()).where(F.col("documents") >= self.min_documents).select("line"), "common-lines")
        self.forget(self.runs())
        return found


def line_digests(min_characters: int):
    """A function that gives the digests of a text's different lines."""

    @F.arrow_udf("array<binary>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for text in texts.cast(pa.large_binary()):
                lines = set((text.as_py() or b"").split(b"\n"))
                found.append(list({line_digest(line, min_characters) for line in lines} - {None}))
            yield pa.array(found, pa.list_(pa.binary()))

    return digests


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS, batches: int = BATCHES) -> DataFrame:
    """The documents, all their columns, without the lines that many of them share, and
    n_lines (before) and n_dropped. Columns that have these two names are replaced."""
    docs = docs.drop("n_lines", "n_dropped")
    names = docs.columns
    row, keys, listed = (free_name(docs, name) for name in ("__row", "__lines", "__common"))
    rows = stored(docs.withColumns({row: F.monotonically_increasing_id(), keys: line_digests(min_characters)("text")}), "lines")
    runs = LineRuns(docs.sparkSession, min_documents)
    for number in range(batches):
        batch = rows.where(F.pmod(F.xxhash64(row), F.lit(batches)) == number)
        runs.add(batch.select(F.explode(keys).alias("line")))
    # A line that a third of the documents have fills one partition here; adaptive
    # execution splits it, since both sides come from a shuffle.
    found = rows.select(row, F.explode(keys).alias("line")).join(runs.common(), "line", "left_semi")
    common = found.groupBy(row).agg(F.collect_list("line").alias(listed))

    def clean(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, *_ in text_chunks(parts):
            kept, counts, dropped = [], [], []
            for text, digests in zip(chunk.column("text"), chunk.column(listed)):
                lines, gone = (text.as_py() or "").encode().split(b"\n"), set(digests.as_py() or ())
                left = [line for line in lines if line_digest(line, min_characters) not in gone] if gone else lines
                kept.append(b"\n".join(left).decode() if text.is_valid else None)
                counts.append(len(lines))
                dropped.append(len(lines) - len(left))
            columns = [pa.array(kept, pa.string()) if name == "text" else chunk.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())], [*names, "n_lines", "n_dropped"])

    schema = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return rows.drop(keys).join(common, row, "left").drop(row).mapInArrow(clean, schema)
