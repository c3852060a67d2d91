"""Made-up documents with odd cases, and a table builder for the corpus tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, score string"
SYLLABLES = ["an", "be", "ci", "dor", "el", "fa", "gri", "hu", "né", "ß"]


def sentence(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def odd_texts(seed=1):
    """Texts with copies, shared passages, odd white space, one long word, NULL and empty ones."""
    rng = random.Random(seed)
    base, passage = sentence(rng, 60), sentence(rng, 40)
    texts = [None, "", " \n\t ", "one", "One  one\x0bone", "a" * 300, base, base, base.upper(), "é" * 130, "!!! ... !!!"]
    texts += [f"{sentence(rng, rng.randint(0, 30))} {passage}\n{sentence(rng, rng.randint(0, 30))}" for _ in range(6)]
    for edits in range(1, 9):
        words = base.split(" ")
        for at in rng.sample(range(len(words)), edits):
            words[at] = "edited"
        texts.append(" ".join(words))
    texts += [passage[:150] + passage[:150], "ab " * 200, sentence(rng, 3000), sentence(rng, 12) + "\x00\u2003x"]
    return texts


def table(spark, texts, parts=5):
    """A documents table with columns whose names the operators use themselves."""
    rows = [(number, text, "en", "made up", None, "x") for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}
