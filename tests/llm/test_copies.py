import hashlib

from batchmart.llm import copies
from tests.llm.texts import by_id, odd_texts, table


def test_largest_id_of_equal_texts_stays(spark):
    texts = odd_texts() + ["copied often"] * 400 + ["copied twice"] * 2
    found = by_id(copies.find_copies(table(spark, texts)))
    for number, text in enumerate(texts):
        same = [k for k, other in enumerate(texts) if (other or "") == (text or "")]
        row = found[number]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), number == max(same))
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    docs = table(spark, texts)
    left = copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(by_id(left)) == sorted(k for k, row in found.items() if row.kept)


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text or "") for r in copies.drop_copies(docs).collect()) == [(0, "b"), (1, "a"), (2, "")]
    assert sum(r.kept for r in copies.find_copies(docs).collect()) == 3
    assert copies.find_copies(docs.limit(0)).count() == copies.drop_copies(docs.limit(0)).count() == 0
