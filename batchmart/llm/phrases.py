"""Phrases whose words stand together more often than their own frequency explains.

Corpora repeat themselves, so texts are parsed into chunks first and equal chunks are
counted once:

* A chunk begins at every word where the hash of the next ``OVERLAP`` words is a multiple
  of ``CHUNK_WORDS``. Content decides, so the same passage is cut alike in all documents.
* A chunk ends with the ``OVERLAP`` words that begin the next one. Every phrase of up to
  ``OVERLAP`` + 1 words lies within a chunk, and the chunk in which its first word isn't
  overlap counts it, once.

Phrases are then counted inside the different chunks, each weighted by the chunk's
frequency. Most phrases are rare, so hashes are counted first: of words, then of pairs of
frequent words, then of longer phrases made of frequent pairs. What is frequent reaches the
tasks as a bit map of fixed size, and only phrases in it are counted as text. A hash or a
bit that several phrases share lets a rare one through to the exact count, which drops it,
so neither changes a result, however large the corpus.

Texts are lower-cased (A-Z) and phrases don't cross the marks in ``BREAKS``. Counts are
kept for each language, a NULL one as ``und``. Texts that are NULL or without words add
nothing, rows that repeat a document count again, and an empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchmart.llm.rows import stored
from batchmart.llm.text import Prefixes, lower_ascii, mixed, text_chunks, text_of, word_hashes, words
from batchmart.session import ensure_checkpoint_dir

BREAKS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
LONGEST = 5
OVERLAP = LONGEST - 1
CHUNK_WORDS = 32
MAP_BITS = 26

MIN_COUNT = 100
#: A phrase goes if a longer one has at least this share (in percent) of its occurrences.
SHARE = 100
TOP = 2000


def chunks(docs: DataFrame) -> DataFrame:
    """The different chunks of each language: lang, text, overlap and words (of its own), and uses."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            low = lower_ascii(data)
            starts, ends, bounds = words(low, offsets, BREAKS + SPACES)
            if not len(starts):
                continue
            begins = np.zeros(len(starts), bool)
            grams = Prefixes(word_hashes(low, starts, ends)).grams(OVERLAP)
            begins[: len(grams)] = grams % np.uint64(CHUNK_WORDS) == 0
            # Near the end of a text too few words are left to overlap with.
            begins &= np.arange(len(starts)) <= np.repeat(bounds[1:], np.diff(bounds)) - OVERLAP
            begins[bounds[:-1][np.diff(bounds) > 0]] = True
            first = np.flatnonzero(begins)
            texts = text_of(bounds, first)
            following = np.append(first[1:], len(starts))
            overlap = np.where(following < bounds[texts + 1], OVERLAP, 0)
            raw = low.tobytes()
            found = [raw[a:b] for a, b in zip(starts[first], ends[following + overlap - 1])]
            yield pa.RecordBatch.from_arrays([rows.column("lang").take(pa.array(texts)), pa.array(found, pa.binary()).cast(pa.string()), pa.array(overlap, pa.int32()), pa.array(following - first, pa.int32())], ["lang", "text", "overlap", "words"])

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(cut, "lang string, text string, overlap int, words int").groupBy("lang", "text", "overlap", "words").agg(F.count("*").alias("uses"))


def hashes(texts: pa.Array) -> np.ndarray:
    return pd.util.hash_array(texts.to_numpy(zero_copy_only=False), categorize=False)


class Chunk:
    """Some rows of the dictionary as words: their codes, languages, pieces and weights."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        starts, ends, bounds = words(data, offsets, BREAKS + SPACES)
        row = text_of(bounds, np.arange(len(starts)))
        breaks = np.concatenate(([0], np.cumsum(np.isin(data, np.frombuffer(BREAKS, np.uint8)))))
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts] += 1
        inside[ends] -= 1
        lengths = np.concatenate(([0], np.cumsum(ends - starts)))
        self.texts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(lengths), pa.py_buffer(data[np.cumsum(inside[:-1]) > 0]))
        coded, langs = self.texts.dictionary_encode(), rows.column("lang").dictionary_encode()
        self.word, self.lang = coded.indices.to_numpy().astype(np.int64), langs.indices.to_numpy().astype(np.int64)[row]
        self.langs, self.different = langs.dictionary, len(coded.dictionary)
        self.word_hash, self.lang_hash = hashes(coded.dictionary)[self.word], hashes(langs.dictionary)[self.lang]
        # Two words belong to one piece if their row and the breaks before them are the same.
        self.piece, self.uses = breaks[starts] + row, rows.column("uses").to_numpy()[row]
        self.owned = np.arange(len(starts)) < (bounds[1:] - rows.column("overlap").to_numpy())[row]

    def hashed(self, size: int) -> np.ndarray:
        """Hash of the phrase of ``size`` words at every word that has enough after it."""
        count = max(0, len(self.word) - size + 1)
        return reduce(lambda known, k: mixed(known * np.uint64(3) + self.word_hash[k : k + count]), range(size), self.lang_hash[:count])

    def begins(self, size: int, part: int, frequent: np.ndarray | None) -> np.ndarray:
        """Where phrases of ``size`` words begin whose parts of ``part`` words are all ``frequent``."""
        at = np.arange(max(0, len(self.word) - size + 1))
        at = at[self.owned[at] & (self.piece[at] == self.piece[at + size - 1])]
        if frequent is not None:
            place = self.hashed(part) >> np.uint64(64 - MAP_BITS)
            good = (frequent[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0
            for k in range(size - part + 1):
                at = at[good[at + k]]
        return at

    def total(self, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first place of each different key, and the uses of all its places."""
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        total = np.zeros(len(first), np.int64)
        np.add.at(total, which, self.uses[at])
        return first, total


def frequent_hashes(dictionary: DataFrame, sizes: tuple[int, ...], part: int, frequent: np.ndarray | None, min_count: int) -> np.ndarray:
    """A bit for every hash of phrases with ``sizes`` words that is met ``min_count`` times,
    added to those of their ``frequent`` parts: 8 MB, however many there are."""
    known = dictionary.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (Chunk(*part) for part in text_chunks(batches)):
            for size in sizes:
                at = chunk.begins(size, part, known.value)
                keys = chunk.hashed(size)[at]
                first, total = chunk.total(keys, at)
                yield pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(total)], ["hash", "uses"])

    met = dictionary.mapInArrow(count, "hash long, uses long").groupBy("hash").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= min_count)
    place = F.shiftrightunsigned("hash", 64 - MAP_BITS)
    cells = met.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(hash, {64 - MAP_BITS}) & 63))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), np.uint64) if frequent is None else frequent.copy()
    bits[cells.column("cell").to_numpy()] |= cells.column("bits").to_numpy().view(np.uint64)
    return bits


def count_phrases(dictionary: DataFrame, min_count: int) -> DataFrame:
    """lang, phrase, size and uses of all phrases that occur ``min_count`` times."""
    bits = frequent_hashes(dictionary, (1,), 1, None, min_count)
    bits = frequent_hashes(dictionary, (2,), 1, bits, min_count)
    bits = frequent_hashes(dictionary, tuple(range(3, LONGEST + 1)), 2, bits, min_count)
    known = dictionary.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (Chunk(*part) for part in text_chunks(batches)):
            for size in range(1, LONGEST + 1):
                at = chunk.begins(size, size, known.value)
                code = chunk.lang[at]
                for k in range(size):
                    code = np.unique(code * chunk.different + chunk.word[at + k], return_inverse=True)[1]
                first, total = chunk.total(code, at)
                one = at[first]
                phrase = pc.binary_join_element_wise(*[chunk.texts.take(pa.array(one + k)) for k in range(size)], pa.scalar(" ", pa.large_string()))
                yield pa.RecordBatch.from_arrays([chunk.langs.take(pa.array(chunk.lang[one])), phrase.cast(pa.string()), pa.array(np.full(len(one), size, np.int32)), pa.array(total)], ["lang", "phrase", "size", "uses"])

    counts = dictionary.mapInArrow(count, "lang string, phrase string, size int, uses long").groupBy("lang", "phrase", "size").agg(F.sum("uses").alias("uses"))
    return counts.where(F.col("uses") >= min_count)


def sub_phrases(size: Column, phrase: Column, least: int) -> Column:
    """All parts of a phrase with at least ``least`` words, without the phrase itself."""
    word = F.split(phrase, " ")
    return F.flatten(F.transform(F.sequence(F.lit(least), size - 1), lambda part: F.transform(
        F.sequence(F.lit(1), size - part + 1), lambda start: F.array_join(F.slice(word, start, part), " "))))


def scored(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """The phrases of several words with a, l, r, n, cut and score of their weakest cut."""
    known = counts.select("lang", F.col("phrase").alias("part"), F.col("uses").alias("part_uses"))
    word = F.split("phrase", " ")
    cuts = counts.where("size > 1").select("lang", "phrase", "size", F.col("uses").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.array_join(F.slice(word, 1, F.col("cut")), " "), "right": F.array_join(F.slice(word, F.col("cut") + 1, F.col("size")), " ")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.withColumnRenamed("part", side).withColumnRenamed("part_uses", name), ["lang", side])
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.join(totals, "lang").withColumns({"over": exact("a") * exact("n") * F.lit(1000).cast("decimal(4,0)"), "under": exact("l") * exact("r")})
    weakest = F.min(F.struct(F.expr("`over` div under").alias("score"), "cut", "l", "r", "n")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(weakest).select("lang", "phrase", "size", "a", "weakest.*")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, share: int = SHARE, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the parts before and after its weakest cut and
    ``n`` all words. The score is 1000 * a * n / (l * r), rounded down.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    dictionary = stored(chunks(docs), "chunks")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("words") * F.col("uses")).alias("n"))
    counts = count_phrases(dictionary, min_count).checkpoint()

    inner = counts.where("size > 2").select("lang", "uses", F.explode(sub_phrases(F.col("size"), F.col("phrase"), 2)).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("uses").alias("longer"))
    left = scored(counts, totals).join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may have most phrases, so its best are first picked in parts.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = left.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
