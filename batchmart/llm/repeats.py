"""Repeated windows: which stretches of a text occur elsewhere first.

A corpus has about as many windows of fixed length as bytes or words, far too many to
shuffle. So consecutive windows that share their least gram (hashed) travel as one run,
a tenth of the rows or fewer. Equal windows always have the same least gram, so:

* a run whose gram occurs once in the corpus has no repeated window;
* of equal runs only the first owner keeps its windows, the others repeat all of them;
* only where different runs share a gram, as at both ends of a repeated passage, single
  windows are compared, and of each run only the first owner's.

Nothing is sampled: the result is that of comparing every window with every other.
Documents are identified by id and text, so rows that repeat both count as one document,
and a NULL id comes before all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchmart.llm.rows import stored
from batchmart.llm.text import Prefixes, mixed, text_chunks, text_of, whole_starts, window_minima

#: Start and count of a run's windows share a long.
COUNT_BITS = 10
OWNER = ["doc_id", "text_key"]


@dataclass(frozen=True)
class Unit:
    """What windows are made of: ``cut`` gives the hashable items of a chunk of texts and
    the range of items of each text."""

    cut: Callable[[np.ndarray, np.ndarray], tuple[Prefixes, np.ndarray]]
    window: int
    gram: int


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def runs(docs: DataFrame, unit: Unit) -> DataFrame:
    """doc_id, text_key, place, gram, content and spread of every run of windows.

    Where a batch of documents has a gram several times, it is known to be repeated. Only
    one of its rows must then meet those of other batches; ``spread`` deals the rest out,
    so that a passage in every third document doesn't fill one task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, done = [], 0
            for rows, data, offsets in text_chunks(iter([batch])):
                sums, bounds = unit.cut(data, offsets)
                begins = whole_starts(bounds, unit.window)
                if len(begins):
                    grams = sums.grams(unit.gram)
                    owners = window_minima(grams, unit.window - unit.gram + 1)[begins]
                    edges = np.flatnonzero(np.concatenate(([True], owners[1:] != owners[:-1], [True])))
                    first, last = begins[edges[:-1]], begins[edges[1:] - 1]
                    texts = text_of(bounds, first)
                    place = ((first - bounds[texts]) << COUNT_BITS) | np.diff(edges)
                    parts.append((texts + done, place, grams[owners[edges[:-1]]], sums.spans(first, last + unit.window)))
                done += len(rows)
            if parts:
                texts, place, grams, content = map(np.concatenate, zip(*parts))
                _, first, which, counts = np.unique(grams, return_index=True, return_inverse=True, return_counts=True)
                spread = np.where(counts[which] > 1, mixed(np.arange(1, len(grams) + 1, dtype=np.uint64)) | np.uint64(2), np.uint64(0)).view(np.int64)
                spread[first[counts > 1]] = 1
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).take(pa.array(texts)) for name in OWNER), pa.array(place), pa.array(grams.view(np.int64)), pa.array(content.view(np.int64)), pa.array(spread)],
                    [*OWNER, "place", "gram", "content", "spread"],
                )

    return keyed(docs).mapInArrow(cut, f"doc_id {id_type(docs)}, text_key long, place long, gram long, content long, spread long")


def with_lists(docs: DataFrame, lists: DataFrame) -> DataFrame:
    """The documents as (doc_id, text_key, text) with the lists of those that have some."""
    lists = lists.withColumnRenamed("doc_id", "list_id").withColumnRenamed("text_key", "list_key")
    own = keyed(docs)
    return own.join(lists, own["doc_id"].eqNullSafe(lists["list_id"]) & (own["text_key"] == lists["list_key"]), "left").drop("list_id", "list_key")


def repeated_runs(docs: DataFrame, unit: Unit, within: bool) -> tuple[DataFrame, DataFrame]:
    """Stretches (doc_id, text_key, start, stop) that an earlier owner has as a whole, and
    the runs (doc_id, text_key, place, gram, runs) whose windows must be compared singly,
    with the number of different runs around their gram. Earlier means in a document with
    a smaller id, or, if ``within``, also further to the front of the same document."""
    met = Window.partitionBy("gram", F.when(F.col("spread") == 1, 0).otherwise(F.col("spread")))
    repeated = runs(docs, unit).withColumn("met", F.count("*").over(met)).where("spread <> 0 OR met > 1")
    repeated = stored(repeated.select(*OWNER, "place", "gram", "content"), "repeated-runs")

    firsts = repeated.groupBy("gram", "content").agg(F.min(owner("place", within)).alias("first")).checkpoint()
    placed = repeated.join(firsts, ["gram", "content"]).withColumn("later", owner("place", within) != F.col("first"))
    start = F.shiftright("place", COUNT_BITS)
    stop = start + F.col("place").bitwiseAND((1 << COUNT_BITS) - 1) + (unit.window - 1)
    branching = firsts.groupBy("gram").agg(F.count("*").alias("runs")).where("runs > 1")
    return placed.where("later").select(*OWNER, start.alias("start"), stop.alias("stop")), placed.where("NOT later").join(branching, "gram").select(*OWNER, "place", "gram", "runs")


def owner(at: str, within: bool):
    return F.struct(*OWNER, at) if within else F.struct("doc_id")


def later_windows(windows: DataFrame, size: int, within: bool) -> DataFrame:
    """Stretches of the windows (doc_id, text_key, start, window) that have an earlier owner."""
    sources = windows.groupBy("window").agg(F.min(owner("start", within)).alias("first"), F.count("*").alias("uses")).where("uses > 1").drop("uses")
    return windows.join(sources, "window").where(owner("start", within) != F.col("first")).select(*OWNER, "start", (F.col("start") + size).alias("stop"))


def collected(stretches: DataFrame) -> DataFrame:
    """doc_id, text_key, starts and stops: all stretches of a document in one row."""
    marks = stretches.groupBy(*OWNER).agg(F.collect_list(F.struct("start", "stop")).alias("marks"))
    return marks.select(*OWNER, F.col("marks.start").alias("starts"), F.col("marks.stop").alias("stops"))


def windows_at(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For places of runs, the run and the start of each of their windows."""
    counts = place & ((1 << COUNT_BITS) - 1)
    which = np.repeat(np.arange(len(place)), counts)
    return which, np.repeat((place >> COUNT_BITS) - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def marked(rows: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Which items of a chunk lie in one of its texts' stretches."""
    starts, stops = (rows.column(name) for name in ("starts", "stops"))
    base = np.repeat(bounds[:-1], np.nan_to_num(starts.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
    depth = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(depth, base + starts.flatten().to_numpy(), 1)
    np.add.at(depth, base + stops.flatten().to_numpy(), -1)
    return np.cumsum(depth[:-1]) > 0
