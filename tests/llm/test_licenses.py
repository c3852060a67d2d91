from batchmart.llm import licenses
from tests.llm.test_contamination import split
from tests.llm.texts import by_id, odd_texts, table

TEXTS = [
    "See the MIT\nlicense. Apache License!", "All rights reserved.", "rights all", "GNU General Public License and mit license mit license",
    "x\nLicensed under CC BY-NC 4.0, y\nz", "Licensed under CC\nBY-NC 4.0", "permission is hereby granted free of charge to any person obtaining a copy of this",
]


def expected(text):
    words = split(text)
    phrase = {tuple(p.split()): label for p, label in licenses.PHRASES.items()}
    places = [(i, label) for i in range(len(words)) for p, label in phrase.items() if tuple(words[i : i + len(p)]) == p]
    shares = {}
    size = max(len(split(notice)) for _, notice, _ in licenses.NOTICES)
    for window in (set(words[at : at + size]) for at in range(len(words))):
        for label, notice, telling in licenses.NOTICES:
            wanted = set(split(notice))
            share = len(wanted & window) / len(wanted)
            if share >= licenses.THRESHOLD - 1e-9 and set(split(telling)) <= window:
                shares[label] = max(share, shares.get(label, 0))
    base = {label for _, label in places}
    at = [i for i, _ in places]
    score = 1.0 if base else max(shares.values(), default=0.0)
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted(base | set(shares))), round(score, 6)


def test_scan_equals_a_plain_search(spark):
    texts = odd_texts() + TEXTS
    found = by_id(licenses.scan_licenses(table(spark, texts)))
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        row = found[number]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels, row.labels, round(row.score, 6)) == expected(text)
    assert found[len(texts) - 3].labels == "cc-by-nc"


def test_notices_may_wrap_over_lines(spark):
    texts = [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided", "x\nAll rights\nreserved", "Licensed under CC\nBY-NC 4.0",
        "Redistribution and use in source\nand binary forms, with or\nwithout modification, are permitted",
    ]
    found = by_id(licenses.scan_licenses(table(spark, texts)))
    assert [found[k].labels for k in range(len(texts))] == ["bsd", "all-rights-reserved", "cc-by-nc", "bsd"]


def test_notices_that_name_another_license_do_not_match(spark):
    texts = {
        "Released under the BSD License": "", "Released under the Apache License": "apache", "Licensed under the MIT License, Version 2.0": "mit",
        "Licensed under the Mozilla General Public License, version 3": "gpl", "licensed under the Mozilla Public License, version 3": "",
        "Licensed under CC BY 4.0": "", "Licensed under CC BY-SA 4.0": "", "Released under the MIT License": "mit",
    }
    found = by_id(licenses.scan_licenses(table(spark, list(texts))))
    assert [found[k].labels for k in range(len(texts))] == list(texts.values())


def test_empty_table(spark):
    assert licenses.scan_licenses(table(spark, ["x"]).limit(0)).count() == 0
