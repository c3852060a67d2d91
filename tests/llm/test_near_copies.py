import math
import re

from batchmart.llm import near_copies
from batchmart.llm.components import components
from tests.llm.texts import by_id, odd_texts, table


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            both = len(one & sets[b])
            if both and 100 * both >= 75 * (len(one) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = [*odd_texts(), *odd_texts(2), *odd_texts(1)[6:30]]
    docs = table(spark, texts)
    found = by_id(near_copies.find_near_copies(docs))
    assert [(found[k].n_shingles, found[k].component_id) for k in range(len(texts))] == expected(texts)
    assert all(row.kept == (row.component_id == number) for number, row in found.items())
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(by_id(left)) == [k for k, row in sorted(found.items()) if row.kept]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "A b"), (None, None), (2, "")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.kept) for r in near_copies.find_near_copies(docs).collect()) == [(0, False), (0, True), (1, False), (1, True), (2, True)]
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in near_copies.drop_near_copies(docs).collect()) == [(0, ""), (1, "a b"), (2, "")]
    assert near_copies.find_near_copies(docs.limit(0)).count() == 0
    assert near_copies.drop_near_copies(docs.limit(0)).count() == 0


def test_many_rows_without_an_id(spark):
    """Made-up documents that share no id: each text is read once for its class."""
    docs = spark.createDataFrame([(None, " ".join(f"w{k % 40}x{j}" for j in range(20)) + f" end{k % 120}") for k in range(2000)], "doc_id long, text string")
    found = near_copies.find_near_copies(docs).collect()
    assert len(found) == 2000 and sum(row.kept for row in found) == 40


def test_components_of_a_long_chain_and_a_ring(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(1, 2), (2, 3), (3, 1), (9, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, 1: 1, 2: 1, 3: 1, 7: 7, 9: 7}


def test_estimate_loses_fewer_links_than_the_buckets():
    alike, chance = near_copies.ALIKE / 100, 2.0**-near_copies.BITS
    equal = alike + (1 - alike) * chance
    needed = math.ceil(near_copies.HASHES * (near_copies.LIKELY * (1 - chance) + chance))
    lost = sum(math.comb(near_copies.HASHES, k) * equal**k * (1 - equal) ** (near_copies.HASHES - k) for k in range(needed))
    assert lost < (1 - alike**near_copies.BAND) ** near_copies.BANDS
