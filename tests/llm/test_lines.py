from collections import Counter

import pytest

from batchmart.llm.lines import drop_common_lines
from tests.llm.texts import SCHEMA, by_id, odd_texts, table

BLANK = " \t\n\x0b\x0c\r"
SMALL = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})


def plain(texts, least, characters):
    key = lambda line: line.strip(BLANK).translate(SMALL)
    uses = Counter(line for text in texts for line in {key(line) for line in (text or "").split("\n")})
    common = {line for line, count in uses.items() if count >= least and len(line) >= characters}
    for text in texts:
        lines = (text or "").split("\n")
        left = [line for line in lines if key(line) not in common]
        yield None if text is None else "\n".join(left), len(lines), len(lines) - len(left)


@pytest.mark.parametrize("least, characters, batches", [(10, 1, 8), (3, 1, 9), (10, 4, 1), (2, 0, 3)])
def test_common_lines_go_from_all_documents(spark, least, characters, batches):
    texts = odd_texts() + [f"Menu\n own {k}\n\t MENU \xa0\r\n\nÉÀ\n{'Terms' if k % 3 else 'terms '}\nrare {k % 11}" for k in range(40)]
    texts += ["menu", "\n", "éà\néà", "x\n" * 2000]
    docs = table(spark, texts)
    cleaned = drop_common_lines(docs, least, characters, batches)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    found = by_id(cleaned)
    for number, expected in enumerate(plain(texts, least, characters)):
        row = found[number]
        assert (row.text, row.n_lines, row.n_dropped) == expected
    assert found[0].source == "made up"


def test_repeated_rows_count_as_documents_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(1, "a\nb", 0)] * 10 + [(None, "b", 0)], "doc_id long, text string, n_lines int")
    rows = drop_common_lines(docs).collect()
    assert sorted((row.text, row.n_lines, row.n_dropped) for row in rows) == [("", 1, 1)] + [("", 2, 2)] * 10
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0
