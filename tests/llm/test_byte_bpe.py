"""Byte-level BPE against the tokenizer libraries."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.byte_bpe import decode, encode, encode_and_decode_documents, load_ranks, merge_long, merge_short
from strata.llm.packing import PIECES


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path) -> tiktoken.Encoding:
    return tiktoken.Encoding("plain", pat_str=PIECES, mergeable_ranks=load_ranks(ranks_path), special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks_path, library):
    rng = random.Random(1)
    texts = ["".join(map(chr, range(first, first + 5_000))) for first in range(0, 0xD000, 5_000)]
    texts += [None, "", "a", "x\n\n\n  y  ", "It's 'LL <|endoftext|>", "aaaaa" * 500, "ab" * 64, "same", "same",
              "".join(rng.choices("abcdefghij", k=3_000)),
              " ".join("".join(rng.choices("etaoinshr'é漢", k=rng.randrange(1, 60))) for _ in range(2_000))]
    docs = spark.createDataFrame([(n, text, "kept out") for n, text in enumerate(texts)], "doc_id long, text string, ids string")
    for size in (8 << 20, 100):
        coded = encode(docs, ranks_path, size)
        found = coded.select("doc_id", "ids", decode(F.col("ids"), load_ranks(ranks_path)).alias("back")).collect()
        assert len(found) == len(texts)
        for row in found:
            assert row.ids == library.encode_ordinary(texts[row.doc_id] or "")
            assert bytes(row.back).decode() == (texts[row.doc_id] or "")
    assert encode(docs.limit(0), ranks_path).count() == 0


def test_very_long_white_space(spark, ranks_path):
    text = "a" + " " * 1_000_000 + "b"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = encode(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks_path).first()
    assert found.ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_words_merge_in_the_same_order(ranks_path, library):
    ranks, rng = load_ranks(ranks_path), random.Random(2)
    for _ in range(300):
        word = "".join(rng.choices("aaabetn", k=rng.randrange(1, 300)))
        for merge in (merge_long, merge_short):
            assert [ranks[part] for part in merge(word.encode(), ranks)] == library.encode_ordinary(word)


def test_every_column_of_the_documents_report(spark, small_dir, library):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = encode_and_decode_documents(spark, small_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
