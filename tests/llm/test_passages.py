import random
import re

from batchmart.llm import passages
from tests.llm.texts import by_id, odd_texts, table


def expected(texts, size):
    sources, result = {}, []
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    for number, words in enumerate(split):
        for at in range(len(words) - size + 1):
            sources.setdefault(tuple(words[at : at + size]), number)
    for number, words in enumerate(split):
        gone = {k for at in range(len(words) - size + 1) if sources[tuple(words[at : at + size])] < number for k in range(at, at + size)}
        result.append((len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return result


def test_removed_words_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = [*odd_texts(), *odd_texts()[5:20], *(" ".join(rng.choices("abc", k=40)) for _ in range(12))]
    for size in (13, 5):
        found = by_id(passages.remove_shared_passages(table(spark, texts), size))
        assert [(found[k].n_words, found[k].n_removed, found[k].kept) for k in range(len(texts))] == expected(texts, size)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "a b c d e f g h i j k l m n"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (2, "x " + text), (3, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in passages.remove_shared_passages(docs).collect()) == [(1, 0), (1, 0), (2, 14), (2, 14), (3, 0)]
    unnamed = spark.createDataFrame([(None, text), (1, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in passages.remove_shared_passages(unnamed).collect()} == {None: 0, 1: 14}
    assert passages.remove_shared_passages(docs.limit(0)).count() == 0
