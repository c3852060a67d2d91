"""License scan: phrases that name a license, and notices found by set similarity.

Words are runs of digits, letters and non-ASCII characters, without regard to ASCII case.
Two searches run over every text:

* Phrases such as "mit license" count wherever their words stand consecutively.
* Windows of consecutive words, as many as the longest notice has, are matched with
  license notices as sets of words, wherever lines break. A window matches if it has at
  least ``threshold`` of a notice's words, among them those that tell its license from
  others. The join is exact: words are ordered by
  how rare they are in the whole corpus; a match must have one of the notice's rarest
  words (prefix filter), enough known words (length filter), and enough words left
  behind the first shared one (positional filter). What remains is compared in full.

The notices are a parameter and few, so they are broadcast. Texts that are NULL or
without words match nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmart.llm.rows import numbered
from batchmart.llm.text import PUNCTUATION, lower_ascii, text_chunks, text_of, word_hashes, words

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences that license texts or the notices referring to them contain: a label, the
#: sentence, and its words that tell the license apart, which no match may lack.
NOTICES = (
    ("mit", "Released under the MIT License", "MIT"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("apache", "Licensed under the Apache License, Version 2.0", "Apache"),
    ("gpl", "licensed under the GNU General Public License, version 3", "GNU Public"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "CC NC"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("all-rights-reserved", "All rights reserved", ""),
)
THRESHOLD = 0.8
SCHEMA = "n_words long, n_base long, first_word long, last_word long, base array<string>, blocks array<array<int>>"


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the word range of each text."""
    low = lower_ascii(data)
    starts, ends, bounds = words(low, offsets, PUNCTUATION)
    return word_hashes(low, starts, ends), bounds


def word_codes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return cut(data, np.array([0, len(data)]))[0]


def places(codes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are in the sorted vocabulary, and where in it."""
    if not len(codes):
        return np.zeros(0, int), np.zeros(0, int)
    at = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == codes)
    return known, at[known]


def rarest_first(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Rank of each vocabulary word by how often the whole corpus has it, rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for _, data, offsets in text_chunks(batches):
            total += np.bincount(places(cut(data, offsets)[0], vocabulary)[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "uses"])

    sums = docs.select("text").mapInArrow(count, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses")).toArrow()
    uses = np.zeros(len(vocabulary), np.int64)
    uses[sums.column("word").to_numpy()] = sums.column("uses").to_numpy()
    ranks = np.empty(len(vocabulary), np.int64)
    ranks[np.argsort(uses, kind="stable")] = np.arange(len(vocabulary))
    return ranks


def phrase_places(codes: np.ndarray, bounds: np.ndarray, phrases: Mapping[str, str]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """For each phrase its label, and text and word number of every place that has it."""
    for phrase, label in phrases.items():
        wanted = word_codes(phrase)
        count = max(0, len(codes) - len(wanted) + 1)
        fits = np.logical_and.reduce([codes[i : i + count] == code for i, code in enumerate(wanted)])
        at = np.flatnonzero(fits)
        texts = text_of(bounds, at)
        whole = at + len(wanted) <= bounds[texts + 1]
        yield label, texts[whole], at[whole] - bounds[texts[whole]]


def window_words(bounds, known, ranks, size: int, least: int, rare: np.ndarray) -> list[list[tuple[int, ...]]]:
    """Per text, the vocabulary words (their ranks, sorted) of its windows of ``size`` words.

    Left out are windows with fewer than ``least`` of them or with none that is ``rare``,
    and those whose words another window has too.
    """
    texts = text_of(bounds, known)
    ends = np.searchsorted(known, np.minimum(known + size, bounds[texts + 1]))
    begins = np.arange(len(known))
    rares = np.concatenate(([0], np.cumsum(rare[ranks])))
    wider = np.concatenate(([True], ends[1:] > ends[:-1]))[: len(known)]
    found: list[dict[tuple[int, ...], None]] = [{} for _ in range(len(bounds) - 1)]
    for at in np.flatnonzero(wider & (ends - begins >= least) & (rares[ends] > rares[begins])):
        window = np.unique(ranks[at : ends[at]]).tolist()
        if len(window) >= least:
            found[texts[at]][tuple(window)] = None
    return [list(windows) for windows in found]


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[tuple[str, str, str]] = NOTICES, threshold: float = THRESHOLD
) -> DataFrame:
    """Per document: doc_id, n_words, n_base, first_word, last_word (phrases: number of
    places, first and last start), base_labels, labels (with those of notices) and score
    (1 for a phrase, else the largest share of a notice's words found, 0 for none)."""
    vocabulary = np.unique(np.concatenate([word_codes(text) for _, text, _ in notices]))
    order = rarest_first(docs, vocabulary)
    rows, least, rare = [], len(vocabulary), np.zeros(len(vocabulary), bool)
    longest = max(len(word_codes(text)) for _, text, _ in notices)
    for label, text, telling in notices:
        musts = order[places(word_codes(telling), vocabulary)[1]].tolist()
        ranks = sorted(order[places(np.unique(word_codes(text)), vocabulary)[1]].tolist())
        needed = math.ceil(threshold * len(ranks) - 1e-9)
        least = min(least, needed)
        rare[ranks[: len(ranks) - needed + 1]] = True
        rows += [(rank, place, ranks, needed, musts, label) for place, rank in enumerate(ranks[: len(ranks) - needed + 1])]
    prefixes = F.broadcast(docs.sparkSession.createDataFrame(rows, "word int, notice_place int, notice array<int>, needed int, musts array<int>, label string"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            codes, bounds = cut(data, offsets)
            texts = len(offsets) - 1
            number, labels = np.zeros(texts, np.int64), [[] for _ in range(texts)]
            first, last = np.full(texts, np.iinfo(np.int64).max), np.full(texts, -1)
            for label, owners, at in phrase_places(codes, bounds, phrases):
                np.add.at(number, owners, 1)
                np.minimum.at(first, owners, at)
                np.maximum.at(last, owners, at)
                for owner in np.unique(owners):
                    labels[owner].append(label)
            known, word = places(codes, vocabulary)
            blocks = window_words(bounds, known, order[word], longest, least, rare)
            none = number == 0
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("row"), pa.array(np.diff(bounds)), pa.array(number), pa.array(first, mask=none), pa.array(last, mask=none),
                 pa.array(labels, pa.list_(pa.string())), pa.array(blocks, pa.list_(pa.list_(pa.int32())))],
                ["doc_id", "row", "n_words", "n_base", "first_word", "last_word", "base", "blocks"],
            )

    ids = docs.schema["doc_id"].dataType.simpleString()
    scanned = numbered(docs, "doc_id", "text").mapInArrow(scan, f"doc_id {ids}, row long, {SCHEMA}")
    own = ["row", "doc_id", "n_words", "n_base", "first_word", "last_word", "base"]
    windows = scanned.select(*own, F.explode_outer("blocks").alias("window")).select(*own, "window", F.posexplode_outer("window").alias("place", "word"))
    # Equal words at these places leave room for so many shared words before and behind them.
    room = F.least("place", "notice_place") + F.least(F.size("window") - F.col("place"), F.size("notice") - F.col("notice_place"))
    shared = F.when(room >= F.col("needed"), F.size(F.array_intersect("window", "notice")))
    matched = windows.join(prefixes, "word", "left").withColumn("shared", shared)
    fits = (F.col("shared") >= F.col("needed")) & (F.size(F.array_except("musts", "window")) == 0)
    best = matched.groupBy(*own).agg(F.collect_set(F.when(fits, F.col("label"))).alias("found"), F.max(F.when(fits, F.col("shared") / F.size("notice"))).alias("share"))
    joined = lambda names: F.array_join(F.sort_array(F.array_distinct(names)), ",")
    return best.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        joined(F.col("base")).alias("base_labels"), joined(F.concat("base", "found")).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
