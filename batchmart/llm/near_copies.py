"""Near copies: documents whose sets of word shingles are at least 75 % alike.

Words are separated by ASCII white space and compared without regard to ASCII case. A
document's set has its distinct runs of ``SHINGLE`` words; a shorter text is one shingle
as a whole, and one without words has an empty set and no near copy.

1. Documents with equal sets form one class, so exact copies cost one row each.
2. Every class gets ``HASHES`` minima. Groups of ``BAND`` minima put it into buckets: two
   classes at the threshold share one except in a few cases of a million.
3. Only the low ``BITS`` bits of the minima are kept, packed in longs. Counting equal
   ones, corrected for chance, estimates how alike two classes are.
4. In each bucket every class is compared with one other first, the one that meets most
   classes in its buckets, and the most promising pair of each class is checked on the
   full sets. That joins most near copies by few pairs.
5. Classes of a bucket that are still apart are then all compared by their packed bits,
   within the join's condition. There, a map with one bit per hashed shingle also rules
   pairs out for certain: sets differ in at least as many shingles as their maps in bits.
   The rest is checked on the full sets. No cap applies, so a group needs no member that
   resembles all others.
6. Links become groups by connected components.

The estimate leaves out pairs more than five standard errors below the threshold, so it
loses fewer links than the buckets do. Of each group the document with the smallest ``doc_id`` is kept, a NULL id
counting as the largest; of rows that repeat a document one is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchmart.llm.components import components
from batchmart.llm.rows import lasting_rows, without
from batchmart.llm.text import WHITE_SPACE, Prefixes, lower_ascii, mixed, text_chunks, whole_starts, word_hashes, words
from batchmart.session import ensure_checkpoint_dir

SHINGLE = 5
ALIKE = 75
HASHES, BITS = 256, 4
BANDS, BAND = 32, 4
LIKELY = 0.6
COLUMNS_AT_ONCE = 512
MAP_BITS = 4096

_random = np.random.Generator(np.random.PCG64(11))
_FACTORS = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
_BAND_FACTORS = _random.integers(0, 1 << 63, BAND, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted hashes of every text's distinct shingles."""
    low = lower_ascii(data)
    starts, ends, bounds = words(low, offsets, WHITE_SPACE)
    sums = Prefixes(word_hashes(low, starts, ends))
    begins = whole_starts(bounds, SHINGLE)
    hashes = sums.spans(begins, begins + SHINGLE)
    counts = np.maximum(0, np.diff(bounds) - SHINGLE + 1)
    cuts = np.concatenate(([0], np.cumsum(counts)))
    for text, (first, last) in enumerate(zip(bounds[:-1], bounds[1:])):
        yield np.unique(hashes[cuts[text] : cuts[text + 1]]) if counts[text] else sums.spans(np.array([first]), np.array([last])) if first < last else hashes[:0]


def class_of(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    low, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(low), COLUMNS_AT_ONCE):
        values = low[first : first + COLUMNS_AT_ONCE] * _FACTORS
        values += _SHIFTS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def packed(least: np.ndarray) -> np.ndarray:
    """Low bits of scrambled minima: for every 64 minima, one long for each bit."""
    scrambled = (least ^ (least >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    bits = (scrambled >> np.arange(32 - BITS, 32, dtype=np.uint32)[:, None]) & np.uint32(1)
    planes = np.packbits(bits.astype(np.uint8), axis=1).view(np.int64)
    return planes.T.ravel()


def buckets(least: np.ndarray) -> np.ndarray:
    bands = least[: BANDS * BAND].reshape(BANDS, BAND).astype(np.uint64)
    return mixed((bands * _BAND_FACTORS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signatures(rows: DataFrame) -> DataFrame:
    """row, doc_id, n_shingles, class, bits and buckets of every document, written once."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            numbers = rows.column("row").to_numpy()
            sizes, classes, bits, bands = [], [], [], []
            for number, shingles in zip(numbers, shingle_sets(data, offsets)):
                sizes.append(len(shingles))
                # A document without words is a class of its own.
                classes.append(class_of(shingles) if len(shingles) else class_of(np.array([number, -1])))
                least = minima(shingles) if len(shingles) else None
                bits.append(packed(least) if len(shingles) else None)
                bands.append(buckets(least) if len(shingles) else None)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(bits, longs), pa.array(bands, longs)],
                ["row", "doc_id", "n_shingles", "class", "bits", "buckets"],
            )

    ids = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {ids}, n_shingles long, class long, bits array<long>, buckets array<long>"
    return rows.mapInArrow(sign, schema).checkpoint()


def alike(one: str, other: str) -> Column:
    """Estimated similarity from two columns of packed bits, corrected for chance."""
    planes = lambda group: [F.col(one)[group * BITS + bit].bitwiseXOR(F.col(other)[group * BITS + bit]) for bit in range(BITS)]
    differ = F.lit(0)
    for group in range(HASHES // 64):
        either = planes(group)
        joined = either[0]
        for plane in either[1:]:
            joined = joined.bitwiseOR(plane)
        differ = differ + F.bit_count(joined)
    chance = 2.0**-BITS
    return ((1 - differ / HASHES) - chance) / (1 - chance)


def bit_map(shingles: np.ndarray) -> np.ndarray:
    """A bit for every value that the shingles' leading bits take."""
    bits = np.zeros(MAP_BITS, np.uint8)
    bits[(shingles >> np.uint64(64 - MAP_BITS.bit_length() + 1)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def differing_bits(one: str, other: str) -> Column:
    counts = F.zip_with(one, other, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(counts, F.lit(0), lambda total, count: total + count)


def full_sets(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """class, shingles and map of the wanted documents (row, class), written once."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            found, longs = list(shingle_sets(data, offsets)), pa.list_(pa.int64())
            columns = [s.view(np.int64) for s in found], [bit_map(s) for s in found]
            yield pa.RecordBatch.from_arrays([rows.column("class"), *(pa.array(c, longs) for c in columns)], ["class", "shingles", "map"])

    return rows.select("row", "text").join(wanted, "row").select("text", "class").mapInArrow(sets, "class long, shingles array<long>, map array<long>").checkpoint()


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of classes a and b, with all their columns, whose full sets reach the threshold."""
    side = lambda name: sets.select(F.col("class").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    reaches = 100 * both >= ALIKE * (F.size("a_set") + F.size("b_set") - both)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(reaches).select(*pairs.columns)


def still_apart(members: DataFrame) -> DataFrame:
    """Pairs of classes a and b from one bucket that may link their components, from and to.

    ``members`` has bucket, main (the bucket's largest component), class, component,
    n_shingles, bits and map. Of every pair at least one is outside the main component.
    """
    names = ("class", "component", "n_shingles", "bits", "map")
    outside = members.where("component <> main").select(F.col("bucket").alias("a_bucket"), *(F.col(name).alias(f"a_{name}") for name in names))
    both = F.col("n_shingles") + F.col("a_n_shingles")
    condition = (
        (F.col("a_bucket") == F.col("bucket"))
        & (F.col("a_component") != F.col("component"))
        & ((F.col("component") == F.col("main")) | (F.col("a_class") < F.col("class")))
        & (100 * F.least("n_shingles", "a_n_shingles") >= ALIKE * F.greatest("n_shingles", "a_n_shingles"))
        & (alike("a_bits", "bits") >= LIKELY)
        & ((100 + ALIKE) * differing_bits("a_map", "map") <= (100 - ALIKE) * both)
    )
    names = {"a": "a_class", "b": "class", "from": "a_component", "to": "component"}
    return outside.join(members, condition).select(*(F.col(column).alias(name) for name, column in names.items()))


def judged(rows: DataFrame) -> DataFrame:
    """Per document (row, doc_id, text): row and the columns of ``find_near_copies``.

    Texts are read twice, so a row must keep its number (see ``lasting_rows``).
    """
    ensure_checkpoint_dir(rows.sparkSession)
    signed = signatures(rows)
    # Equal sets have equal bits, so any row can speak for its class.
    classes = signed.where("n_shingles > 0").groupBy("class").agg(F.min_by(F.struct("row", "n_shingles", "bits", "buckets"), "row").alias("one")).select("class", "one.*")
    spread = classes.select("class", F.explode("buckets").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count("*").alias("classes")).where("classes > 1").checkpoint()
    crowded = spread.join(shared, "bucket").checkpoint()
    # A class that meets many others is close to what its near copies have in common.
    met = crowded.join(crowded.groupBy("class").agg(F.sum("classes").alias("met")).checkpoint(), "class")
    hub = met.groupBy("bucket").agg(F.max_by("class", F.struct("met", "class")).alias("hub")).checkpoint()
    members = crowded.select("bucket", "class").join(hub, "bucket").checkpoint()
    near = members.select("class").distinct()
    traits = classes.join(near, "class").select("class", "row", "n_shingles", "bits").checkpoint()
    sets = full_sets(rows, traits.select("row", "class"))

    hubs = traits.select(F.col("class").alias("hub"), F.col("bits").alias("hub_bits"))
    tried = members.where("class <> hub").select("class", "hub").distinct().join(traits.select("class", "bits"), "class").join(hubs, "hub")
    best = tried.withColumn("alike", alike("bits", "hub_bits")).where(F.col("alike") >= LIKELY).groupBy(F.col("class").alias("a")).agg(F.max_by("hub", "alike").alias("b"))
    first = linked(best, sets).checkpoint()

    joined = components(first).withColumnRenamed("node", "class")
    apart = members.select("bucket", "class").join(joined, "class", "left").withColumn("component", F.coalesce("component", "class")).checkpoint()
    parts = apart.groupBy("bucket", "component").count()
    parts = parts.groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    known = traits.join(sets.select("class", "map"), "class").select("class", "n_shingles", "bits", "map")
    apart = apart.join(parts.select("bucket", "main").checkpoint(), "bucket").join(known, "class").checkpoint()
    late = linked(still_apart(apart).distinct(), sets)
    # The late links join whole components, a much smaller graph than that of all links.
    merged = components(late.select(F.col("from").alias("a"), F.col("to").alias("b"))).select(F.col("node").alias("component"), F.col("component").alias("whole"))

    named = signed.select("row", "doc_id", "n_shingles", "class").join(joined, "class", "left").withColumn("component", F.coalesce("component", "class"))
    groups = named.join(merged, "component", "left").select("row", "doc_id", "n_shingles", F.coalesce("whole", "component").alias("component")).checkpoint()
    keep = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("keep"))
    return groups.join(keep, "component").select(
        "row", "doc_id", "n_shingles", F.col("keep.doc_id").alias("component_id"), (F.col("row") == F.col("keep.row")).alias("kept")
    )


def find_near_copies(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id of its group), kept."""
    rows = lasting_rows(docs.select("doc_id", "text"))
    return judged(rows.withColumnRenamed(rows.columns[-1], "row")).drop("row")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents, all their columns, without near copies of another."""
    rows = lasting_rows(docs)
    return without(rows, judged(rows.select("doc_id", "text", F.col(rows.columns[-1]).alias("row"))).where("NOT kept"))
