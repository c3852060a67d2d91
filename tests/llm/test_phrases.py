import random
import re
from collections import Counter

import pytest

from batchmart.llm import phrases
from tests.llm.texts import SCHEMA, odd_texts, sentence

SMALL = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})


def plain(rows, least, share, top):
    uses, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(SMALL)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            uses.update((lang, tuple(words[a : a + k])) for k in range(1, 6) for a in range(len(words) - k + 1))
    often = {key: a for key, a in uses.items() if len(key[1]) > 1 and a >= least}
    inner = {(lang, words[i:j]) for (lang, words), f in often.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
             if j - i < len(words) and 100 * f >= share * often[lang, words[i:j]]}
    found = {}
    for (lang, words), a in often.items():
        if (lang, words) not in inner:
            cuts = [(uses[lang, words[:k]], uses[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    for lang, rows in found.items():
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("least, share, top", [(4, 100, 2000), (3, 60, 25), (12, 100, 3)])
def test_phrases_equal_a_plain_count(spark, least, share, top):
    rng = random.Random(5)
    parts = [sentence(rng, 9) for _ in range(12)] + ["New York", "of the, New York.", "\tof  the\n", "a a a a a a a", "é!é é"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(parts, k=rng.randint(1, 40)))) for _ in range(80)]
    rows += [("en", text) for text in odd_texts()] + [("", "x y")] * 5
    docs = spark.createDataFrame([(k, text, lang, None, None, None) for k, (lang, text) in enumerate(rows)], SCHEMA).repartition(6)
    assert sorted(map(tuple, phrases.mine_phrases(docs, least, share, top).collect())) == sorted(plain(rows, least, share, top))


def test_equal_passages_become_one_chunk(spark):
    passage = sentence(random.Random(2), 2000)
    docs = spark.createDataFrame([(k, f"{sentence(random.Random(k), 40)} {passage}", "en", None, None, None) for k in range(30)], SCHEMA)
    uses = [row.uses for row in phrases.chunks(docs).collect()]
    assert sum(count == 30 for count in uses) > 20 and sum(uses) > 4 * len(uses)


def test_scores_are_exact_beyond_64_bits_and_no_rows_give_none(spark):
    counts = spark.createDataFrame([("en", "a b", 2, 3 * 10**9 + 1), ("en", "a", 1, 7 * 10**9), ("en", "b", 1, 5 * 10**9 + 3)], "lang string, phrase string, size int, uses long")
    row = phrases.scored(counts, spark.createDataFrame([("en", 10**12 + 7)], "lang string, n long")).first()
    assert row.score == 1000 * (3 * 10**9 + 1) * (10**12 + 7) // (7 * 10**9 * (5 * 10**9 + 3))
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
