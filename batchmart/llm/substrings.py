"""Removal of repeated byte strings with suffix arrays.

Of every string of ``WINDOW`` bytes that the corpus has more than once, the first
occurrence stays (smallest ``doc_id``, then the front of the document) and all bytes of
the others go, also where they overlap. Strings are judged on the input, and never cross
documents.

Runs of windows that are repeated as a whole are found by joins (see ``repeats``). What is
left are the places where a repetition begins or ends. Their bytes are dealt out by the
gram that all copies of a window share, so that equal windows meet in one task. There, a
suffix array over the distinct repeated pieces brings equal windows together exactly;
hashes only choose the pieces. Grams with more than
``MANY_RUNS`` different surroundings are no job for one task: their windows are combined
by hash before the shuffle and compared by Spark.

``doc_id`` is an integer. A NULL text is empty; a text shorter than a window stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmart.llm import repeats
from batchmart.llm.rows import stored
from batchmart.llm.suffixes import suffix_array
from batchmart.llm.text import Prefixes, byte_prefixes, text_chunks, text_of, whole_starts

WINDOW = 100
GRAM = 24
MANY_RUNS = 20_000


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[Prefixes, np.ndarray]:
    return byte_prefixes(data), offsets


def snippets(texts: DataFrame, window: int) -> DataFrame:
    """The bytes of the runs in ``places`` (place, gram, runs), from their first window's
    start on: doc_id, text_key, gram, runs, start, bytes."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            places = rows.column("places")
            owners, fields = np.repeat(np.arange(len(rows)), places.value_lengths().to_numpy()), places.flatten()
            place = fields.field("place").to_numpy()
            starts, counts = place >> repeats.COUNT_BITS, place & ((1 << repeats.COUNT_BITS) - 1)
            first, raw = offsets[owners] + starts, data.tobytes()
            pieces = [raw[a:b] for a, b in zip(first, first + counts + window - 1)]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(name).take(pa.array(owners)) for name in repeats.OWNER), fields.field("gram"), fields.field("runs"), pa.array(starts), pa.array(pieces, pa.binary())],
                [*repeats.OWNER, "gram", "runs", "start", "bytes"],
            )

    return texts.mapInArrow(take, f"doc_id {repeats.id_type(texts)}, text_key long, gram long, runs long, start long, bytes binary")


def windows_of(rows: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Snippet and first byte of every window, their hashes, and all bytes."""
    raw = b"".join(rows.column("bytes").to_pylist())
    bounds = np.concatenate(([0], np.cumsum(pc.binary_length(rows.column("bytes")).to_numpy())))
    begins = whole_starts(bounds, window)
    hashes = byte_prefixes(np.frombuffer(raw, np.uint8)).spans(begins, begins + window)
    return text_of(bounds, begins), begins, hashes, raw


def pieces(chosen: np.ndarray, owners: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last number of every series of chosen windows that follow each other."""
    at = np.flatnonzero(chosen)
    new = (np.diff(begins[at]) != 1) | (np.diff(owners[at]) != 0)
    edge = np.ones(min(1, len(at)), bool)
    return at[np.concatenate((edge, new))], at[np.concatenate((new, edge))]


def equal_windows(raw: bytes, starts: np.ndarray, stops: np.ndarray, window: int) -> np.ndarray:
    """For windows in the given pieces of ``raw``, in order, the same number for equal ones."""
    known: dict[bytes, int] = {}
    text, offsets = [], []
    for piece in (raw[a:b] for a, b in zip(starts, stops)):
        if piece not in known:
            known[piece] = known[text[-1]] + len(text[-1]) if text else 0
            text.append(piece)
        offsets.append(known[piece])
    joined = b"".join(text)
    inside = np.concatenate([np.arange(known[piece], known[piece] + len(piece) - window + 1) for piece in text])
    whole = np.zeros(len(joined), bool)
    whole[inside] = True
    numbers, number, previous = np.zeros(len(joined), np.int64), 0, None
    for start in (start for start in suffix_array(joined) if whole[start]):
        current = joined[start : start + window]
        number += current != previous
        numbers[start], previous = number, current
    return np.concatenate([numbers[offset : offset + b - a - window + 1] for offset, a, b in zip(offsets, starts, stops)])


def later_stretches(rows: pa.Table, window: int) -> pa.RecordBatch:
    """Stretches (doc_id, text_key, start, stop) of snippets whose windows have an earlier owner."""
    owners, begins, hashes, raw = windows_of(rows, window)
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    first, last = pieces(again, owners, begins)
    later = np.zeros(len(begins), bool)
    ids, keys, starts = (rows.column(name).fill_null(np.iinfo(np.int64).min).to_numpy() for name in ("doc_id", "text_key", "start"))
    base = np.concatenate(([0], np.cumsum(pc.binary_length(rows.column("bytes")).to_numpy())))[:-1]
    at = starts[owners] + begins - base[owners]
    if len(first):
        same, chosen = equal_windows(raw, begins[first], begins[last] + window, window), np.flatnonzero(again)
        order = np.lexsort((at[chosen], keys[owners[chosen]], ids[owners[chosen]], same))
        later[chosen[order[1:]]] = same[order[1:]] == same[order[:-1]]
        first, last = pieces(later, owners, begins)
    found = pa.array(owners[first])
    columns = [rows.column(name).combine_chunks().take(found) for name in repeats.OWNER]
    return pa.RecordBatch.from_arrays([*columns, pa.array(at[first]), pa.array(at[last] + window)], [*repeats.OWNER, "start", "stop"])


def compared(snips: DataFrame, window: int) -> DataFrame:
    """Compare the windows of all snippets around the same gram within one task."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            grams = rows.column("gram").to_numpy()
            # Snippets come sorted by gram; the last one's may go on in the next batch.
            whole = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0
            held = rows.slice(whole)
            if whole:
                yield later_stretches(rows.slice(0, whole), window)
        if held is not None and len(held):
            yield later_stretches(held, window)

    dealt = snips.select("doc_id", "text_key", "gram", "start", "bytes").repartition("gram").sortWithinPartitions("gram")
    return dealt.mapInArrow(compare, f"doc_id {repeats.id_type(snips)}, text_key long, start long, stop long")


def hashed_windows(snips: DataFrame, window: int) -> DataFrame:
    """doc_id, text_key, start and window (hash) of every window in the snippets."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            owners, begins, hashes, _ = windows_of(rows, window)
            base = np.concatenate(([0], np.cumsum(pc.binary_length(rows.column("bytes")).to_numpy())))[:-1]
            at, found = rows.column("start").to_numpy()[owners] + begins - base[owners], pa.array(owners)
            yield pa.RecordBatch.from_arrays([*(batch.column(name).take(found) for name in repeats.OWNER), pa.array(at), pa.array(hashes.view(np.int64))], [*repeats.OWNER, "start", "window"])

    return snips.mapInArrow(split, f"doc_id {repeats.id_type(snips)}, text_key long, start long, window long")


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW, many: int = MANY_RUNS) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept, the
    remaining bytes."""
    unit = repeats.Unit(cut, window, min(GRAM, window))
    whole, branching = repeats.repeated_runs(docs, unit, within=True)
    places = branching.groupBy(*repeats.OWNER).agg(F.collect_set(F.struct("place", "gram", "runs")).alias("places"))
    snips = stored(snippets(repeats.with_lists(docs, places).where("places IS NOT NULL"), window), "branching-strings")
    crowded = repeats.later_windows(hashed_windows(snips.where(F.col("runs") > many), window), window, within=True)
    marks = repeats.collected(whole.union(compared(snips.where(F.col("runs") <= many), window)).union(crowded))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            gone = repeats.marked(rows, offsets)
            begins = gone & np.concatenate(([True], ~gone[:-1]))
            heads = offsets[:-1][np.diff(offsets) > 0]
            begins[heads] = gone[heads]
            total = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(total(gone)), pa.array(total(begins)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return repeats.with_lists(docs, marks).mapInArrow(remove, f"doc_id {repeats.id_type(docs)}, n_bytes long, n_removed long, n_spans long, kept binary")
