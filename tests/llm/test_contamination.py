import re

from batchmart.llm import contamination
from tests.llm.texts import by_id, odd_texts, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items):
    found = {}
    for number, text in enumerate(texts):
        words, hit, ids = split(text), set(), set()
        for item, content in items:
            own = split(content)
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    ids.add(str(item))
        found[number] = (len(words), len(hit), sorted(ids))
    return found


def test_hits_equal_a_plain_search(spark):
    texts = odd_texts()
    long, short = split(texts[6]), split(texts[11])
    items = [(1, texts[6]), (2, " ".join(long[5:15])), (10, " ".join(long[20:23]).upper()), (11, texts[6]), (3, "one"), (4, None), (5, ""), (6, " ".join(short[-15:]))]
    benchmark = spark.createDataFrame([(*item, 0) for item in items], "item_id int, text string, doc_id int")
    # With a table of 64 bits nearly every fingerprint reaches the join.
    for mark_bits in (contamination.MARK_BITS, 6):
        found = by_id(contamination.find_contamination(table(spark, texts), benchmark, mark_bits))
        assert {k: (r.n_words, r.n_hit, r.item_ids) for k, r in found.items()} == expected(texts, items)
    assert sum(r.n_hit > 0 for r in found.values()) > 5


def test_documents_with_hits_are_dropped_and_columns_kept(spark):
    docs = table(spark, ["w1 w2 w3 w4", "w5 w6", None])
    benchmark = spark.createDataFrame([(1, "W2, w3")], "item_id int, text string")
    left = contamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(by_id(left)) == [1, 2]


def test_only_the_row_with_a_hit_is_dropped(spark):
    docs = spark.createDataFrame([(1, "w1 w2 w3"), (1, "w5 w6"), (None, "w2 w3"), (None, "w7"), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "w2 w3")], "item_id int, text string")
    left = contamination.drop_contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, ""), (0, "w7"), (1, "w5 w6")]


def test_empty_tables(spark):
    docs = table(spark, ["a b c"])
    none = spark.createDataFrame([], "item_id int, text string")
    assert by_id(contamination.find_contamination(docs, none))[0].n_hit == 0
    assert contamination.find_contamination(docs.limit(0), none).count() == 0
