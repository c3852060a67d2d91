import hashlib
import random

import numpy as np

import corpus_pipeline
from batchmart.llm import tokens
from tests.llm.texts import by_id, odd_texts, table


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    texts = odd_texts() + ["x" * 5000 + " y", "word  " * 900, "\n \t" * 1500, "'s 12,5 " * 600, "日本語" * 1000, "a\x85b\x1cc" * 900]
    bpe = tokens.encoding(tokens.read_ranks(tokens.default_rank_file()))
    coded = by_id(tokens.detokenize(tokens.tokenize(table(spark, texts))))
    both_ways = by_id(tokens.round_trip(table(spark, texts)))
    for number, text in enumerate(texts):
        row = coded[number]
        assert (both_ways[number].token_ids, both_ways[number].decoded) == (row.token_ids, row.decoded)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == bpe.encode_ordinary(text or "")
        assert (row.n_tokens, bytes(row.decoded)) == (len(row.token_ids) // 4, (text or "").encode())


def test_last_stage_of_the_pipeline_decodes_its_ids(spark):
    texts = odd_texts()
    docs = table(spark, texts)
    found, plain = corpus_pipeline.tokenize(spark, docs, ""), by_id(tokens.tokenize(docs))
    assert found.columns[: len(docs.columns)] == docs.columns
    for number, row in by_id(found).items():
        assert row.decoded_sha256 == hashlib.sha256((texts[number] or "").encode()).hexdigest()
        assert (row.text, row.token_ids, row.n_tokens) == (texts[number], plain[number].token_ids, plain[number].n_tokens)


def test_texts_cut_anywhere_equal_the_library():
    """Made-up texts of the pieces that matches of the split pattern may begin or end with."""
    bpe = tokens.encoding(tokens.read_ranks(tokens.default_rank_file()))
    rng = random.Random(6)
    pieces = ["a", "word", " ", "  ", "\n", "'", "'ll", "s", "é", "1", "!", "\x85", "\u3000", "日"]
    for _ in range(300):
        text = "".join(rng.choices(pieces, k=rng.randint(400, 2500)))
        assert tokens.encode_text(bpe, text) == bpe.encode_ordinary(text)


def test_long_matches_joined_from_halves_equal_the_library():
    bpe = tokens.encoding(tokens.read_ranks(tokens.default_rank_file()))
    rng = random.Random(3)
    for alphabet in ("ab", "the ingoa", "aaaab", "0123456789", "éèñß"):
        for size in (65, 130, 999, 3000):
            text = "".join(rng.choices(alphabet, k=size)).replace(" ", "")
            assert tokens.encode_bytes(bpe, text.encode()) == bpe._encode_single_piece(text.encode())
