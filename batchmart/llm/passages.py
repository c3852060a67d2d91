"""Removal of long passages that documents share, by a graph of word windows.

Every ``WINDOW`` consecutive words are an edge of a De Bruijn graph. Edges that follow each
other and share their least ``GRAM`` words travel as one piece (see ``repeats``). Spark
joins reduce equal pieces to one with its first source document, and open pieces up into
edges only where different ones share those words, as where a shared passage begins or
ends. Pieces are not joined into longer paths, and equality rests on 64-bit hashes.

Words are separated by ASCII white space and compared as they are. Passages repeated
within one document stay. Texts that are NULL or shorter than a window keep all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmart.llm import repeats
from batchmart.llm.rows import stored
from batchmart.llm.text import WHITE_SPACE, Prefixes, text_chunks, word_hashes, words

WINDOW = 13
GRAM = 4


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[Prefixes, np.ndarray]:
    starts, ends, bounds = words(data, offsets, WHITE_SPACE)
    return Prefixes(word_hashes(data, starts, ends)), bounds


def edges(texts: DataFrame, window: int) -> DataFrame:
    """doc_id, text_key, start and window (hash) of the edges of the paths at ``places``."""

    def open_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            sums, bounds = cut(data, offsets)
            places = rows.column("places")
            texts = np.repeat(np.arange(len(rows)), places.value_lengths().to_numpy())
            which, starts = repeats.windows_at(places.flatten().to_numpy())
            begins, owners = bounds[texts[which]] + starts, pa.array(texts[which])
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(name).take(owners) for name in repeats.OWNER), pa.array(starts), pa.array(sums.spans(begins, begins + window).view(np.int64))],
                [*repeats.OWNER, "start", "window"],
            )

    return texts.mapInArrow(open_up, f"doc_id {repeats.id_type(texts)}, text_key long, start long, window long")


def remove_shared_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept, the other words joined by a space."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            starts, ends, bounds = words(data, offsets, WHITE_SPACE)
            gone = repeats.marked(rows, bounds)
            raw, kept = data.tobytes(), []
            for first, last in zip(bounds[:-1], bounds[1:]):
                if gone[first:last].any():
                    kept.append(b" ".join(raw[starts[k] : ends[k]] for k in np.flatnonzero(~gone[first:last]) + first))
                else:
                    kept.append(b" ".join(raw[starts[first] : ends[last - 1]].split()) if first < last else b"")
            removed = np.concatenate(([0], np.cumsum(gone)))[bounds]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(removed)), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"]
            )

    unit = repeats.Unit(cut, window, min(GRAM, window))
    whole, branching = repeats.repeated_runs(docs, unit, within=False)
    places = branching.groupBy(*repeats.OWNER).agg(F.collect_set("place").alias("places"))
    opened = stored(edges(repeats.with_lists(docs, places).where("places IS NOT NULL"), window), "branching-edges")
    marks = repeats.collected(whole.union(repeats.later_windows(opened, window, within=False)))
    return repeats.with_lists(docs, marks).mapInArrow(remove, f"doc_id {repeats.id_type(docs)}, n_words long, n_removed long, kept string")
