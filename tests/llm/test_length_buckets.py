import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabsynth.llm.length_buckets import binary_lengths, bucket_by_length, rank_encoding

# Texts made up for this test: null, empty, repeated, one very long, and special tokens in both cases.
TEXTS = [(1, None), (2, ""), (3, "A plain sentence, with signs."), (3, "A plain sentence, with signs."), (None, "no id"), (4, "größere Wörter und 漢字 " * 900), (5, "x<|endoftext|>y <|ENDOFTEXT|>")]


def test_lengths_are_binary_digits_of_the_rest():
    assert binary_lengths(1, 8) == [1]
    assert binary_lengths(29, 8) == [8, 8, 8, 4, 1]
    assert binary_lengths(16, 8) == [8, 8]
    assert all(sum(binary_lengths(n, 64)) == n for n in range(1, 500))


def test_ranks_give_the_ids_of_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer, ranks, rng = Tokenizer.from_str(definition), rank_encoding(definition), random.Random(3)
    # Odd characters on purpose: white space of all kinds, marks, digits, case and special tokens.
    signs = [*" \n\t\x0b\x0c\r\x1c\x85\xa0\u2003\u200bab1²٣_-!\0éÉ漢", "e\u0301", "'s", "'S", "'ll", "word", "  ", "<|endoftext|>", "<|ENDOFTEXT|>", "😀"]
    texts = ["".join(rng.choices(signs, k=12)) for _ in range(5000)] + ["a" * 100_000, " " * 100_000]
    texts += ["x".join(map(chr, range(k, k + 256))) for k in [*range(0, 0xD800, 256), *range(0xE000, 0x20000, 256)]]
    for text in texts:
        assert ranks.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)
    parts = json.loads(definition)
    parts["model"]["merges"].reverse()
    assert rank_encoding(json.dumps(parts)) is None


def test_pieces_give_back_every_document(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in TEXTS], "doc_id long, text string, length string, part int")
    rows = bucket_by_length(docs, longest=64, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted((i or -1, *tokenizer.encode(t or "", add_special_tokens=False).ids, 0) for i, t in TEXTS)
    texts: dict = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.length == len(r.ids) <= 64 and r.length & (r.length - 1) == 0 and r.offset == 0
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4"))
        copies = texts.setdefault(r.doc_id, {})
        copies.setdefault(r.start, []).append(r)
    got = []
    for doc_id, starts in texts.items():
        for copy in range(len(starts[0])):
            ids = [i for s in sorted(starts) for i in starts[s][copy].ids]
            assert {starts[s][copy].doc_tokens for s in starts} == {len(ids)}
            got.append((doc_id or -1, *ids))
    assert sorted(got) == want
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_sequences_of_one_length_are_numbered_in_a_row(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('word ', int(id)) as text")
    rows = bucket_by_length(docs).collect()
    for length in {r.length for r in rows}:
        numbers = sorted(r.sequence_id for r in rows if r.length == length)
        assert numbers == list(range(numbers[0], numbers[0] + len(numbers)))


def test_empty_table_and_wrong_length(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bucket_by_length(docs).isEmpty()
    with pytest.raises(ValueError):
        bucket_by_length(docs, longest=1000)
