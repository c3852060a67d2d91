"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of character n-grams hashed to ``BUCKETS`` columns. Document
frequencies are counted over all texts given for learning. The model itself is fitted to
at most ``max_texts`` of them, drawn by a hash of their id, with follow-the-regularised-
leader steps and an elastic-net penalty that leaves most weights at zero. A temperature
fitted on texts set aside turns its scores into calibrated probabilities.

A text that is NULL or has no letter is ``und`` with score 0. Texts without a language
are not learned from; without any learnable text fitting raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchmart.llm.text import CHUNK_TEXTS, characters, gram_counts, lower_ascii, text_chunks

SIZES = (1, 2, 3)
BUCKETS = 1 << 13
MAX_TEXTS = 4000
UNKNOWN = "und"


def counts_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return gram_counts(*characters(lower_ascii(data), offsets), SIZES, BUCKETS)


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF rows of unit length."""
    rows = np.log1p(counts.astype(np.float32)) * rarity
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-9)


def probabilities(margins: np.ndarray) -> np.ndarray:
    grown = np.exp(margins - margins.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    temperature: float

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language and its probability, per text."""
        if not self.languages:
            return np.zeros(len(counts), np.int64), np.zeros(len(counts))
        chances = probabilities((weighted(counts, self.rarity) @ self.weights + self.offsets) / self.temperature)
        return chances.argmax(axis=1), chances.max(axis=1).astype(float)


class Leader:
    """Per-coordinate follow-the-regularised-leader with an elastic net."""

    def __init__(self, shape: tuple[int, ...], rate: float = 1.0, lasso: float = 0.02, ridge: float = 0.02):
        self.rate, self.lasso, self.ridge = rate, lasso, ridge
        self.gathered, self.squares = np.zeros(shape), np.zeros(shape)

    def weights(self, rows=slice(None)) -> np.ndarray:
        beyond = np.maximum(np.abs(self.gathered[rows]) - self.lasso, 0) * -np.sign(self.gathered[rows])
        return beyond / ((1 + np.sqrt(self.squares[rows])) / self.rate + self.ridge)

    def learn(self, rows, slopes: np.ndarray) -> None:
        squares = self.squares[rows] + slopes**2
        self.gathered[rows] += slopes - (np.sqrt(squares) - np.sqrt(self.squares[rows])) / self.rate * self.weights(rows)
        self.squares[rows] = squares


def fit_rows(rows: list[tuple[np.ndarray, np.ndarray]], kinds: np.ndarray, languages: list[str], rarity: np.ndarray, passes: int = 3, seed: int = 7) -> LanguageModel:
    """Fit to texts given as (feature numbers, TF-IDF weights) and their language's number."""
    model, offset = Leader((BUCKETS, len(languages))), Leader((1, len(languages)), lasso=0.0)
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    aside = order[: len(rows) // 5]
    margins = lambda i: rows[i][1] @ model.weights(rows[i][0]) + offset.weights()[0]
    for _ in range(passes):
        for i in random.permutation(order[len(aside) :]):
            slope = probabilities(margins(i)[None])[0]
            slope[kinds[i]] -= 1
            model.learn(rows[i][0], np.outer(rows[i][1], slope))
            offset.learn(slice(None), slope[None])
    temperature = 1.0
    if len(aside):
        found = np.array([margins(i) for i in aside])
        loss = lambda t: -np.log(probabilities(found / t)[np.arange(len(aside)), kinds[aside]] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
    return LanguageModel(languages, rarity, model.weights().astype(np.float32), offset.weights()[0].astype(np.float32), temperature)


def gram_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature over all the given texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(BUCKETS, np.int64), 0
        for _, data, offsets in text_chunks(batches, max_texts=CHUNK_TEXTS):
            total += (counts_of(data, offsets) > 0).sum(axis=0)
            texts += len(offsets) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(np.append(total, texts))], ["feature", "texts"])

    sums = docs.select("text").mapInArrow(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    texts = np.zeros(BUCKETS + 1)
    texts[sums.column("feature").to_numpy()] = sums.column("texts").to_numpy()
    return np.log((1 + texts[-1]) / (1 + texts[:-1])).astype(np.float32) + 1


def fit_language(docs: DataFrame, max_texts: int = MAX_TEXTS) -> LanguageModel:
    """Fit to documents with doc_id, text and lang. An empty corpus gives a model that knows
    no language; one in which no text has a language is an error."""
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    rarity = gram_rarity(known)
    drawn = F.broadcast(known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts).distinct())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, max_texts=CHUNK_TEXTS):
            texts = weighted(counts_of(data, offsets), rarity)
            found = [np.flatnonzero(text).astype(np.int32) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [rows.column("lang").cast(pa.string()), pa.array(found, pa.list_(pa.int32())), pa.array([t[f] for t, f in zip(texts, found)], pa.list_(pa.float32()))],
                ["lang", "features", "weights"],
            )

    rows = known.join(drawn, "doc_id").select("text", "lang").mapInArrow(features, "lang string, features array<int>, weights array<float>").toArrow()
    if not rows.num_rows:
        if not docs.isEmpty():
            raise ValueError("fitting needs texts with a language")
        return LanguageModel([], rarity, np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32), 1.0)
    languages, kinds = np.unique(np.array(rows.column("lang").to_pylist()), return_inverse=True)
    lists = (rows.column(name).combine_chunks() for name in ("features", "weights"))
    return fit_rows([(np.asarray(f.values), np.asarray(w.values, float)) for f, w in zip(*lists)], kinds, languages.tolist(), rarity)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for rows, data, offsets in text_chunks(batches, max_texts=CHUNK_TEXTS):
            kinds, chances = model.predict(counts_of(data, offsets))
            letters = rows.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            kinds, chances = np.where(letters, kinds, len(model.languages)), np.where(letters, chances, 0.0)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names[kinds], pa.string()), pa.array(chances)], ["doc_id", "lang_pred", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select("doc_id", "text", has_letter).mapInArrow(predict, f"doc_id {ids}, lang_pred string, score double")
