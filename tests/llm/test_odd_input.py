"""Long words that differ in a regular pattern, empty corpora and clashing column names."""

import numpy as np
import pytest

from batchmart.llm import contamination, language, near_copies, passages, quality, text
from tests.llm.texts import SCHEMA, by_id, table


def woven(levels, a, b):
    """A word of two letters in an order that sums of powers can't tell from its mirror image."""
    for _ in range(levels):
        a, b = a + b, b + a
    return a


LEFT, RIGHT = woven(10, "a", "b"), woven(10, "b", "a")


def test_long_words_that_mirror_each_other_stay_apart(spark):
    rest = " ".join(f"w{k}" for k in range(12))
    docs = table(spark, [f"{LEFT} {rest}", f"{RIGHT} {rest}"])
    assert {k: row.n_removed for k, row in by_id(passages.remove_shared_passages(docs)).items()} == {0: 0, 1: 0}
    docs = table(spark, [" ".join([word] * 5) for word in (LEFT, RIGHT)])
    assert all(row.kept for row in by_id(near_copies.find_near_copies(docs)).values())
    item = spark.createDataFrame([(1, f"{LEFT} x")], "item_id long, text string")
    assert {k: row.n_hit for k, row in by_id(contamination.find_contamination(table(spark, [f"{RIGHT} x", f"{LEFT} x"]), item)).items()} == {0: 0, 1: 2}


@pytest.mark.parametrize("size", [1, 7, 8, 9, 63, 64, 65, 200])
def test_a_word_has_one_hash_wherever_it_stands(size):
    rng = np.random.default_rng(size)
    word = bytes(rng.integers(97, 123, size, np.uint8))
    data = np.frombuffer(b" " + word + b" x " + word + b"y " + word, np.uint8)
    found = text.word_hashes(data, *text.words(data, np.array([0, len(data)]), b" ")[:2])
    assert found[0] == found[3] and len(set(found.tolist())) == 3


def test_empty_corpora_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(docs, model).count() == quality.keep_good(docs, model).count() == 0
    assert language.identify_language(docs, language.fit_language(docs)).count() == 0
    unknown = language.identify_language(table(spark, ["some text"]), language.fit_language(docs)).first()
    assert (unknown.lang_pred, unknown.score) == ("und", 0.0)


def test_a_column_named_like_the_row_number_survives(spark):
    docs = spark.createDataFrame([(k, "one two three four five six", f"own {k}") for k in range(3)], "doc_id long, text string, __row string")
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns and [tuple(row) for row in left.collect()] == [(0, "one two three four five six", "own 0")]
    item = spark.createDataFrame([(1, "nothing like it")], "item_id long, text string")
    assert sorted(row["__row"] for row in contamination.drop_contaminated(docs, item).collect()) == ["own 0", "own 1", "own 2"]
