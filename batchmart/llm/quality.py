"""Quality classifier: Naive Bayes support vectors over n-gram indicators.

Which byte n-grams a text has, hashed to ``BUCKETS`` columns, are its features, plus one
for a word written three times in a row. Each feature is scaled by the log ratio of its
smoothed counts in good and poor texts; a linear hinge-loss model is then fitted by dual
coordinate descent. Fitting uses at most ``max_texts`` labelled texts, drawn by a hash
of their id; scoring reads every text whole, in one pass without a shuffle.

NULL and empty texts have no feature and get the score of the model's offset alone.
Labels that are NULL are ignored; without labels of both kinds fitting raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmart.llm.text import CHUNK_TEXTS, WHITE_SPACE, gram_counts, text_chunks, word_hashes, words

SIZES = (1, 2, 3)
BUCKETS = 1 << 14
MAX_TEXTS = 6000


def indicators(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Text by feature: has it the n-gram, or at the end a word three times in a row?"""
    starts, ends, bounds = words(data, offsets, WHITE_SPACE)
    codes = word_hashes(data, starts, ends)
    thrice = np.flatnonzero((codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2])) if len(codes) > 2 else np.zeros(0, int)
    owners = np.searchsorted(bounds, thrice, "right") - 1
    repeats = np.zeros((len(offsets) - 1, 1), bool)
    repeats[owners[thrice + 2 < bounds[owners + 1]]] = True
    return np.hstack([gram_counts(data, offsets, SIZES, BUCKETS) > 0, repeats])


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    offset: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        sums = features.astype(np.float32) @ np.stack([self.ratios * self.weights, self.ratios**2], axis=1).astype(np.float32)
        margins = sums[:, 0] / np.sqrt(np.maximum(sums[:, 1], 1e-9)) + self.offset
        return 1 / (1 + np.exp(-np.clip(margins.astype(float) * 2, -30, 30)))


def fit_indicators(features: list[np.ndarray], good: np.ndarray, cost: float = 5.0, passes: int = 20, seed: int = 7) -> QualityModel:
    """Fit from the feature numbers of each text and whether it is a good one.

    Without any text, as in an empty corpus, every text scores 0.5. Texts of one kind only
    are an error.
    """
    size = BUCKETS + 1
    if not len(good):
        return QualityModel(np.zeros(size), np.zeros(size), 0.0)
    if good.all() or not good.any():
        raise ValueError("fitting needs both good and poor texts")
    counts = [np.bincount(np.concatenate([f for f, g in zip(features, good) if g == kind]), minlength=size) + 1.0 for kind in (True, False)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    signs = np.where(good, 1.0, -1.0)
    # Every text has unit length, so that long ones don't outweigh short ones.
    values = [ratios[f] / max(np.sqrt(ratios[f] @ ratios[f]), 1e-9) for f in features]
    weights, offset, duals = np.zeros(size), 0.0, np.zeros(len(features))
    norms = np.array([v @ v + 1 for v in values])
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(features)):
            slope = signs[i] * (values[i] @ weights[features[i]] + offset) - 1
            dual = min(max(duals[i] - slope / norms[i], 0.0), cost)
            step, duals[i] = (dual - duals[i]) * signs[i], dual
            if step:
                weights[features[i]] += step * values[i]
                offset += step
    return QualityModel(ratios, weights, float(offset))


def fit_quality(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> QualityModel:
    """Fit to documents whose labels row (doc_id, quality 0 or 1) is given."""
    drawn = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality").dropDuplicates(["doc_id"])
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, max_texts=CHUNK_TEXTS):
            found = [np.flatnonzero(row).astype(np.int32) for row in indicators(data, offsets)]
            yield pa.RecordBatch.from_arrays([rows.column("quality").cast(pa.int32()), pa.array(found, pa.list_(pa.int32()))], ["quality", "features"])

    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")
    rows = texts.mapInArrow(features, "quality int, features array<int>").toArrow()
    found = rows.column("features").combine_chunks()
    return fit_indicators([np.asarray(x.values) for x in found], rows.column("quality").to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, from 0 (poor) to 1 (good), of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, max_texts=CHUNK_TEXTS):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(model.scores(indicators(data, offsets)))], ["doc_id", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {ids}, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents, all their columns, whose score reaches the threshold."""

    @F.pandas_udf("double")
    def score(texts):
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        return texts.__class__(np.concatenate([np.zeros(0), *(model.scores(indicators(d, o)) for _, d, o in text_chunks(iter([batch]), max_texts=CHUNK_TEXTS))]))

    return docs.where(score("text") >= threshold)
