import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabsynth.llm.packing import WordTokenizer, best_two_fit, pack_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_pieces_hold_the_ids_of_whole_texts(spark, tokenizer):
    # Invented texts, odd characters on purpose.
    texts = [None, "", " \n", "Hello wörld's END", "a\x1cb c d e", "é ́x ΣΑΣ İ ǅ", "<|endoftext|> x", "don't  we'LL 12345\tx\x0by", "日本語 テキスト!!", "word " * 700, "Zq9 " * 30 + "!"]
    docs = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string").repartition(3)
    rows = pack_documents(docs, capacity=64, keep_ids=True, docs_per_task=4).collect()
    want = []
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        want += [(i % 9, k // 64, k, ids[k : k + 64], zlib.crc32(np.array(ids[k : k + 64], "<u4").tobytes())) for k in range(0, len(ids), 64)]
    assert sorted((r.doc_id, r.piece, r.start, r.ids, r.ids_crc32) for r in rows) == sorted(want)
    check_layout([(r.sequence_id, r.offset, r.length) for r in rows], 64)


@pytest.mark.parametrize("texts", [["<|endoftext|>", "<|ENDOFTEXT|>"], ["a<|ENDOFTEXT|>b c", "A<|endoftext|>B c", "x <|EndOfText|>"]])
def test_special_tokens_keep_their_case(tokenizer, texts):
    ours = WordTokenizer(tokenizer.to_str())
    for text in [*texts, *reversed(texts)]:
        assert ours.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    for text, ids in zip(texts, WordTokenizer(tokenizer.to_str()).encode(pa.array(texts))):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def check_layout(rows, capacity):
    held = defaultdict(list)
    for b, o, n in rows:
        held[b].append((o, n))
    for spans in held.values():
        at = 0
        for o, n in sorted(spans):
            assert o == at
            at += n
        assert at <= capacity
    return len(held)


@pytest.mark.parametrize("seed", range(4))
def test_bins_are_nearly_full(seed):
    rng = random.Random(seed)
    lengths = [min(4096, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(4000)]
    n = check_layout([(b, o, n) for (b, o), n in zip(best_two_fit(lengths, 4096), lengths)], 4096)
    assert n <= 1.01 * sum(lengths) / 4096 + 1


def test_two_pieces_replace_the_smallest():
    placed = best_two_fit([60, 30, 21, 19], 100)
    assert placed[0][0] == placed[2][0] == placed[3][0] != placed[1][0]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
