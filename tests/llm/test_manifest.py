import hashlib

import pytest
from pyspark.sql import functions as F

from batchmart.llm.manifest import build_manifest, folded, proof_digest
from tests.llm.texts import odd_texts

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, digest string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes):
    """The top of a tree and each node's siblings, level by level."""
    paths, groups = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for own in run:
                for leaf in groups[own]:
                    paths[leaf].append("".join(nodes[k] for k in run if k != own))
        groups = [[leaf for k in run for leaf in groups[k]] for run in runs]
        nodes = [sha(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def plain(rows):
    """doc_id, leaf, subroot, root and digest of the siblings of every row."""
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha(*map(field, row[:5]))))
    found, order = [], sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = {source: grow([leaf for *_, leaf in sorted(trees[source])]) for source in order}
    root, upper = grow([tops[source][0] for source in order])
    for source, above in zip(order, upper):
        for (known, doc_id, leaf), path in zip(sorted(trees[source]), tops[source][1]):
            found.append((doc_id if known else None, leaf, tops[source][0], root, sha(*path, *above)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16}, {None: 17, "a": 300, "é": 1, "": 2, "z": 33}, {str(k): 1 + k % 3 for k in range(40)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    texts = odd_texts()
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [(k * 7 % 1000, source, [None, "en"][k % 2], [None, k][k % 3 > 0], texts[k % len(texts)], "x", "y") for k, source in enumerate(sources)]
    if len(sizes) == 5:  # rows without an id, and one row twice
        rows += [(None, "a", None, None, None, None, None), (None, None, "en", 1, "", None, None), rows[30], rows[30]]
    built = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(7))
    proof = F.col("proof")
    found = built.select("doc_id", "leaf", "subroot", "root", proof_digest(proof), folded(F.col("leaf"), proof).alias("folded")).collect()
    assert sorted((tuple(row)[:5] for row in found), key=repr) == plain(rows)
    assert all(row.folded == row.root for row in found)
    altered = built.select(folded(F.sha2("leaf", 256), proof).alias("folded"), "root").collect()
    assert not any(row.folded == row.root for row in altered)


def test_no_documents_no_manifest(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
