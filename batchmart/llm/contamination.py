"""Benchmark decontamination by winnowing.

Words are runs of digits, letters and non-ASCII characters, without regard to ASCII case.
Of every window of ``WINDOW`` words the least hash of its ``GRAM``-word grams is kept as
a fingerprint, so two texts that share a whole window always share its fingerprint.
Fingerprints of documents and benchmark items are joined, and each hit is extended: the
windows around it must equal windows of the item. An item with fewer words than a window
is a window by itself, which is searched at every word of the documents.

Few fingerprints travel: every task has a table of ``2**MARK_BITS`` bits that tells which
ones the benchmark can't have, and only the others are joined. The table has the same size
for any benchmark. A large one fills it, so that more rows reach the join, which decides.

Texts that are NULL or without words have no window. Rows that repeat a document are
judged one by one. An item whose id is NULL still marks words but isn't listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchmart.llm.rows import lasting_rows, numbered, without
from batchmart.llm.text import PUNCTUATION, Prefixes, lower_ascii, mixed, text_chunks, text_of, whole_starts, window_minima, word_hashes, words
from batchmart.session import ensure_checkpoint_dir

WINDOW = 10
GRAM = 4
#: Eight megabytes.
MARK_BITS = 26
SCHEMA = "row long, n_words long, length int, fingerprint long, start long, windows array<long>"


def fingerprints(batches: Iterator[pa.RecordBatch], lengths: list[int], items: bool, known: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """A row with n_words for each text, and a row for each fingerprint with the windows
    that it stands for: their length, the first one's start and their hashes.

    ``lengths`` has the sizes of short items, ``known`` the table of
    ``marked_places`` outside which no fingerprint is kept.
    """
    for rows, data, offsets in text_chunks(batches):
        low = lower_ascii(data)
        starts, ends, bounds = words(low, offsets, PUNCTUATION)
        sums, numbers, counts = Prefixes(word_hashes(low, starts, ends)), rows.column("row").to_numpy(), np.diff(bounds)
        # The texts' own rows get a hash that spreads them evenly over a shuffle.
        yield batch(numbers, mixed(numbers.astype(np.uint64)), n_words=counts)
        begins = whole_starts(bounds, WINDOW)
        if len(begins):
            grams = sums.grams(GRAM)
            owners = window_minima(grams, WINDOW - GRAM + 1)[begins]
            first = np.flatnonzero(np.concatenate(([True], owners[1:] != owners[:-1])))
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(begins)), pa.int32()), pa.array(sums.spans(begins, begins + WINDOW).view(np.int64)))
            yield from found(numbers, bounds, begins[first], grams[owners[first]], lists, WINDOW, known)
        for length in lengths:
            begins = bounds[:-1][counts == length] if items else whole_starts(bounds, length)
            hashes = sums.spans(begins, begins + length) + np.uint64(length)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(begins) + 1), pa.int32()), pa.array(hashes.view(np.int64)))
            yield from found(numbers, bounds, begins, hashes, lists, length, known)


def found(numbers, bounds, begins, hashes, lists, length, known) -> Iterator[pa.RecordBatch]:
    if known is not None:
        bits = 5 + len(known).bit_length()
        place = hashes >> np.uint64(64 - bits)
        kept = (known[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        begins, hashes, lists = begins[kept], hashes[kept], lists.filter(pa.array(kept))
    if len(begins):
        texts = text_of(bounds, begins)
        yield batch(numbers[texts], hashes, length=np.full(len(begins), length), start=begins - bounds[texts], windows=lists)


def batch(numbers, hashes, n_words=None, length=None, start=None, windows=None) -> pa.RecordBatch:
    column = lambda values, kind: pa.nulls(len(numbers), kind) if values is None else pa.array(values, kind)
    columns = [pa.array(numbers), column(n_words, pa.int64()), column(length, pa.int32()), pa.array(hashes.view(np.int64)), column(start, pa.int64())]
    return pa.RecordBatch.from_arrays([*columns, pa.nulls(len(numbers), pa.list_(pa.int64())) if windows is None else windows], ["row", "n_words", "length", "fingerprint", "start", "windows"])


def item_windows(benchmark: DataFrame) -> tuple[DataFrame, list[int]]:
    """item_id, length, fingerprint and window of the benchmark, and the short items' lengths."""
    rows = numbered(benchmark, "item_id", "text").checkpoint()
    every = list(range(1, WINDOW))
    cut = rows.select("row", "text").mapInArrow(lambda batches: fingerprints(batches, every, items=True), SCHEMA).where("length IS NOT NULL")
    windows = cut.select("row", "length", "fingerprint", F.explode("windows").alias("window")).distinct()
    windows = windows.join(rows.select("row", "item_id"), "row").select("item_id", "length", "fingerprint", "window").checkpoint()
    short = windows.where(F.col("length") < WINDOW).select("length").distinct().collect()
    return windows, sorted(row.length for row in short)


def marked_places(marks: DataFrame, bits: int) -> np.ndarray:
    """A table of ``2**bits`` bits, one set for the leading bits of every fingerprint. Its
    size is the same for any benchmark."""
    place = F.shiftrightunsigned("fingerprint", 64 - bits)
    bit = F.expr("shiftleft(1L, CAST(place % 64 AS INT))")
    found = marks.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def judged(docs: DataFrame, benchmark: DataFrame, mark_bits: int = MARK_BITS) -> DataFrame:
    """Per document (row, doc_id, text): row and the columns of ``find_contamination``."""
    ensure_checkpoint_dir(docs.sparkSession)
    windows, lengths = item_windows(benchmark)
    marks = windows.select("fingerprint").distinct()
    known = marked_places(marks, mark_bits)
    ids = docs.schema["doc_id"].dataType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            numbers = rows.column("row").to_numpy()
            order = np.argsort(numbers)
            for part in fingerprints(iter([rows]), lengths, items=False, known=known):
                at = order[np.searchsorted(numbers, part.column("row").to_numpy(), sorter=order)]
                yield part.append_column("doc_id", rows.column("doc_id").take(pa.array(at)))

    near = docs.mapInArrow(search, f"{SCHEMA}, doc_id {ids.simpleString()}").checkpoint()
    spread = near.where("n_words IS NULL").join(marks, "fingerprint", "left_semi").select("row", "length", "start", F.posexplode("windows").alias("place", "window"))
    hits = spread.join(windows.select("length", "window").distinct(), ["length", "window"], "left_semi")
    hits = hits.select("row", "length", "window", (F.col("start") + F.col("place")).alias("start")).checkpoint()

    end = F.col("start") + F.col("length")
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    covered = hits.withColumn("fresh", fresh).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    named = windows.where("item_id IS NOT NULL").select("length", "window", F.col("item_id").cast("string").alias("item_id")).distinct()
    pairs = hits.select("row", "length", "window").distinct().join(named, ["length", "window"]).select("row", "item_id").distinct()
    listed = pairs.groupBy("row").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    return near.where("n_words IS NOT NULL").join(covered, "row", "left").join(listed, "row", "left").select(
        "row", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, mark_bits: int = MARK_BITS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words in a shared window) and item_ids (sorted as text)."""
    return judged(numbered(docs, "doc_id", "text"), benchmark, mark_bits).drop("row")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all their columns, that share no window with the benchmark."""
    rows = lasting_rows(docs)
    return without(rows, judged(rows.select("doc_id", "text", F.col(rows.columns[-1]).alias("row")), benchmark).where("n_hit > 0"))
