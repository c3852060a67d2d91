import random

from batchmart.llm import substrings
from tests.llm.texts import by_id, odd_texts, table


def expected(texts, size):
    seen, result = set(), [(data, bytearray(len(data))) for data in ((text or "").encode() for text in texts)]
    for data, gone in result:
        for at in range(len(data) - size + 1):
            window = data[at : at + size]
            if window in seen:
                gone[at : at + size] = b"\x01" * size
            seen.add(window)
    spans = lambda gone: sum(flag and not (k and gone[k - 1]) for k, flag in enumerate(gone))
    return [(len(data), sum(gone), spans(gone), bytes(b for b, flag in zip(data, gone) if not flag)) for data, gone in result]


def test_removed_bytes_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = [*odd_texts(), *odd_texts()[5:20], *("".join(rng.choices("ab ", k=150)) for _ in range(12))]
    for size, many in ((100, substrings.MANY_RUNS), (100, 2), (30, substrings.MANY_RUNS)):
        found = by_id(substrings.remove_repeated_strings(table(spark, texts), size, many))
        assert [(found[k].n_bytes, found[k].n_removed, found[k].n_spans, bytes(found[k].kept)) for k in range(len(texts))] == expected(texts, size)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (3, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in substrings.remove_repeated_strings(docs).collect())
    assert found == [(0, 0), (1, len(text)), (1, len(text)), (3, 0)]
    assert substrings.remove_repeated_strings(docs.limit(0)).count() == 0
