"""Byte-level BPE: texts to token ids and back.

A text is encoded as a tree. It is cut in halves, wherever the middle falls, down to
small leaves, which the tokenizer library encodes. Neighbours are joined on the way up by
encoding a window around the cut again:

* A single space between two characters that aren't white space always starts a new match
  of the split pattern, whatever stands before or behind. So the window grows on both
  sides to the nearest such space, and no token outside it can change.
* A stretch without such spaces is split into its matches. A match that is itself long (a
  run of letters, say) is cut in halves too. There the window is one of tokens. Once it
  begins and ends with the tokens it had before, every pair of neighbours is one that BPE
  leaves alone, and so nothing outside can change; else the window grows.

Decoding concatenates the bytes of the ids up the same kind of tree. Ids are kept as
little-endian unsigned 32-bit integers in a binary column, the layout that training
loaders map into memory. A NULL text is encoded like an empty one.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from batchmart.llm.text import text_chunks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARACTERS = 512
LEAF_BYTES = 64
#: White space as the tokenizer library's pattern engine defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
MATCH = regex.compile(PATTERN.replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]"))
CUT_BEHIND = regex.compile(f"(?<=[^{SPACE}]) (?=[^{SPACE}])")
CUT_BEFORE = regex.compile(f"(?r)(?<=[^{SPACE}]) (?=[^{SPACE}])")


def read_ranks(path: str) -> bytes:
    """The content of a rank file: base64 of a token's bytes and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={})


def join_ids(bpe: tiktoken.Encoding, left: list[int], right: list[int]) -> list[int]:
    """The ids of the joined bytes of two neighbours within one match."""
    size = 2
    while True:
        head, tail = left[-size:], right[:size]
        window = bpe._encode_single_piece(bpe.decode_bytes(head + tail))
        first_holds = size >= len(left) or window[0] == head[0]
        last_holds = size >= len(right) or window[-1] == tail[-1]
        if first_holds and last_holds:
            return left[:-size] + window + right[size:]
        size *= 2


def encode_bytes(bpe: tiktoken.Encoding, match: bytes) -> list[int]:
    """The ids of one match of the pattern, a long one by halves."""
    if len(match) <= LEAF_BYTES:
        return bpe._encode_single_piece(match)
    middle = len(match) // 2
    return join_ids(bpe, encode_bytes(bpe, match[:middle]), encode_bytes(bpe, match[middle:]))


def encode_unbroken(bpe: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text that may have no place to cut it, match by match."""
    if len(text) <= LEAF_CHARACTERS:
        return bpe.encode_ordinary(text)
    ids: list[int] = []
    for match in MATCH.finditer(text):
        ids += encode_bytes(bpe, match[0].encode())
    return ids


def tokens_of(bpe: tiktoken.Encoding, ids: Iterable[int], size: int) -> int:
    """How many of the ids make up the first ``size`` bytes."""
    count = 0
    for token in ids:
        if size <= 0:
            break
        size -= len(bpe.decode_single_token_bytes(token))
        count += 1
    return count


def encode_text(bpe: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text, by halves that are joined around the cut."""
    if len(text) <= LEAF_CHARACTERS:
        return bpe.encode_ordinary(text)
    middle = len(text) // 2
    before, behind = CUT_BEFORE.search(text, 0, middle), CUT_BEHIND.search(text, middle)
    if not before and not behind:
        return encode_unbroken(bpe, text)
    first, last = before.start() if before else 0, behind.start() if behind else len(text)
    left, right = encode_text(bpe, text[:middle]), encode_text(bpe, text[middle:])
    kept = len(left) - tokens_of(bpe, reversed(left), len(text[first:middle].encode()))
    return left[:kept] + encode_unbroken(bpe, text[first:last]) + right[tokens_of(bpe, right, len(text[middle:last].encode())) :]


def decode_ids(bpe: tiktoken.Encoding, ids: list[int]) -> bytes:
    if len(ids) <= LEAF_CHARACTERS:
        return bpe.decode_bytes(ids)
    middle = len(ids) // 2
    return decode_ids(bpe, ids[:middle]) + decode_ids(bpe, ids[middle:])


def encoded(text: Column, ranks: bytes) -> Column:
    """Token ids of a text column, packed."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoding(ranks)
        for texts in batches:
            yield texts.map(lambda text: np.array(encode_text(bpe, text), "<u4").tobytes())

    return encode(F.coalesce(text, F.lit("")))


def decoded(ids: Column, ranks: bytes) -> Column:
    """UTF-8 bytes of a column of packed ids."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoding(ranks)
        for packed in batches:
            yield packed.map(lambda ids: decode_ids(bpe, np.frombuffer(ids, "<u4").tolist()))

    return decode(ids)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def tokenize(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The documents with n_tokens and token_ids; columns of these names are replaced.

    The rank file is read where the job starts and travels with it (under a megabyte).
    """
    ranks = read_ranks(rank_file or default_rank_file())
    packed = docs.withColumn("token_ids", encoded(F.col("text"), ranks))
    return packed.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def detokenize(tokenized: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The rows with decoded, the UTF-8 bytes of token_ids."""
    return tokenized.withColumn("decoded", decoded(F.col("token_ids"), read_ranks(rank_file or default_rank_file())))


def coded_both_ways(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[tuple[pa.RecordBatch, list[bytes], list[bytes]]]:
    """Small chunks of rows with the packed ids of their texts and the bytes decoded from these."""
    bpe = encoding(ranks)
    for rows, data, offsets in text_chunks(batches):
        packed = [np.array(encode_text(bpe, data[a:b].tobytes().decode()), "<u4").tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        yield rows, packed, [decode_ids(bpe, np.frombuffer(ids, "<u4").tolist()) for ids in packed]


def round_trip(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per document: doc_id, token_ids and decoded, coded both ways in one pass over small
    chunks, to verify a vocabulary on a whole corpus."""
    ranks = read_ranks(rank_file or default_rank_file())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, *columns in coded_both_ways(batches, ranks):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(c, pa.binary()) for c in columns)], ["doc_id", "token_ids", "decoded"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(code, f"doc_id {ids}, token_ids binary, decoded binary")


def tokenize_and_verify(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Like ``tokenize``, with decoded_sha256 too: the digest of the bytes that the ids
    decode to, which equals the text's own if nothing was lost. Both in one pass."""
    ranks = read_ranks(rank_file or default_rank_file())
    docs = docs.drop("token_ids", "decoded_sha256")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, packed, decoded in coded_both_ways(batches, ranks):
            digests = [hashlib.sha256(text).hexdigest() for text in decoded]
            yield rows.append_column("token_ids", pa.array(packed, pa.binary())).append_column("decoded_sha256", pa.array(digests, pa.string()))

    schema = StructType([*docs.schema.fields, StructField("token_ids", BinaryType()), StructField("decoded_sha256", StringType())])
    return docs.mapInArrow(code, schema).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
