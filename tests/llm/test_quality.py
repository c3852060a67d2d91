import random

import pytest
from pyspark.sql import functions as F

from batchmart.llm import quality
from tests.llm.texts import by_id, odd_texts, sentence, table


def made_up(rng, good):
    """Made up: plain sentences are good, shouting advertisements are poor."""
    words = sentence(rng, 40).split(" ")
    return " ".join(words) + "." if good else " ".join(w.upper() + "!!" if k % 3 else "BUY BUY BUY" for k, w in enumerate(words))


def test_texts_not_learned_from_are_told_apart(spark):
    rng = random.Random(5)
    texts = [made_up(rng, k % 2 == 0) for k in range(300)] + odd_texts()
    docs = table(spark, texts)
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(200)] + [(200, None), (None, 1), (0, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = {k: row.score for k, row in by_id(quality.score_quality(docs, model)).items()}
    assert sorted(scores) == list(range(len(texts))) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] >= 0.5) == (k % 2 == 0) for k in range(200, 300))
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert sorted(by_id(kept)) == [k for k in sorted(scores) if scores[k] >= 0.5]
    assert quality.score_quality(docs.limit(0), model).count() == quality.keep_good(docs.limit(0), model).count() == 0


def test_labels_of_one_kind_are_an_error(spark):
    docs = table(spark, ["a b", "c d"])
    with pytest.raises(ValueError, match="good and poor"):
        quality.fit_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")))
