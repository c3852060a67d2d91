import random

import numpy as np
import pytest

from batchmart.llm import language, text
from tests.llm.texts import SCHEMA, by_id, odd_texts, table

# Made-up languages: each has its own syllables.
LANGUAGES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ber"], "cc": ["что", "при", "ны", "ов"]}


def text_in(rng, lang):
    return " ".join("".join(rng.choices(LANGUAGES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 40)))


def test_texts_not_learned_from_get_their_language(spark):
    rng = random.Random(2)
    rows = [(k, text_in(rng, lang), lang, None, None, None) for k, lang in enumerate(sorted(LANGUAGES) * 80)]
    docs = spark.createDataFrame([*rows, (900, "toka", None, None, None, None), (901, None, "aa", None, None, None)], SCHEMA)
    model = language.fit_language(docs.where("doc_id < 180 OR doc_id >= 900"))
    found = by_id(language.identify_language(docs, model))
    assert all(found[number].lang_pred == lang for number, _, lang, *_ in rows[180:])
    assert all(0 <= row.score <= 1 for row in found.values())
    texts = odd_texts() + ["1234 !?", "é", "\U0001f600"]
    odd = by_id(language.identify_language(table(spark, texts), model))
    for number, text in enumerate(texts):
        assert (odd[number].lang_pred == language.UNKNOWN) == (not any(c.isalpha() for c in text or ""))
    assert language.identify_language(docs.limit(0), model).count() == 0


def test_ngrams_are_of_characters():
    texts = ["héé", "", "日本日本", "ab\U0001f600"]
    raw = [t.encode() for t in texts]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    points, bounds = text.characters(data, offsets)
    assert ["".join(map(chr, points[a:b])) for a, b in zip(bounds[:-1], bounds[1:])] == texts
    counts = text.gram_counts(points, bounds, (2,), 1 << 13)
    assert [sorted(row[row > 0].tolist()) for row in counts] == [[1, 1], [], [1, 2], [1, 1]]


def test_no_learnable_text_is_an_error(spark):
    with pytest.raises(ValueError, match="language"):
        language.fit_language(spark.createDataFrame([(1, None, "aa"), (2, "a", None)], "doc_id long, text string, lang string"))
