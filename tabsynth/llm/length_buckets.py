"""Training sequences that never cross documents, by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as many
of the greatest length as fit, then one for each binary digit of the rest.  Every
piece is a sequence of its own.  Sequences of equal length share a bucket, from
which batches are taken, so none needs padding.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabsynth.llm.word_arrays import slices

_PIECES = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))]


# How byte-level vocabularies split a text before they join bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_encoding(definition: str) -> tiktoken.Encoding | None:
    """The tokenizer of a ``tokenizers`` file as ranks of byte strings, which gives the same ids several times faster.

    None if the file's tokenizer can't be put that way: it must be a plain byte-level
    BPE whose token numbers rise in the order of its merges.
    """
    parts = json.loads(definition)
    model, split = parts["model"], parts["pre_tokenizer"] or {}
    plain = model.get("type") == "BPE" and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    if not plain or parts["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        return None
    added = {t["content"]: t["id"] for t in parts["added_tokens"]}
    if any(t[k] for t in parts["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        return None
    # Such files write bytes that don't print as the characters from 256 on.
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    value = {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(value[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, made once per Python worker."""
    ranks = rank_encoding(definition)
    if ranks:
        return lambda text: ranks.encode_to_numpy(text, allowed_special="all")
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two, the largest first, that add up to ``n``; none is above ``longest``, itself a power of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def _cut(definition: str, longest: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition)
        for batch in slices(batches, "text", 4 << 20):
            out: dict[str, list] = {name: [] for name, _ in _PIECES}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                start = 0
                for length in binary_lengths(len(ids), longest):
                    part = ids[start : start + length]
                    for column, value in zip(out.values(), (doc_id, start, length, zlib.crc32(part), len(ids), part.astype(np.int32) if keep_ids else None)):
                        column.append(value)
                    start += length
            yield pa.RecordBatch.from_pydict(out, pa.schema(_PIECES))

    return run


def bucket_by_length(docs: DataFrame, tokenizer_file: str | None = None, longest: int = 1024, end_id: int = 0, keep_ids: bool = False, part_bytes: int = 256 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and cut it into sequences whose lengths are powers of two.

    Returns one row per piece, which is also a whole sequence: ``doc_id``,
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of its
    ids as little-endian 32-bit numbers), ``doc_tokens``, ``ids`` (null unless
    ``keep_ids``), ``sequence_id`` and ``offset``, which is always 0.  Numbers of
    sequences of equal length follow one another within a part of the bucket; a part
    holds the pieces of about ``part_bytes`` of text.

    Null and empty texts hold the end token alone.  Texts of any length are encoded
    whole.  Repeated rows and rows with a null id are cut like any other, each into
    sequences of its own.  An empty table gives no rows.  Other columns are ignored.

    ``tokenizer_file`` is read by the calling process only; it defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the greatest length must be a power of two, not {longest}")
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1
    fields = ", ".join(f"{name} {'array<int>' if name == 'ids' else 'long'}" for name, _ in _PIECES)
    pieces = docs.mapInArrow(_cut(definition, longest, end_id, keep_ids), fields)
    part = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts))
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")).cast("long")
    bucket = F.log2("length").cast("long") * F.lit(parts) + F.col("part")
    numbered = pieces.withColumn("part", part).withColumn("sequence_id", F.shiftleft(bucket, 32) + place)
    return numbered.drop("part").withColumn("offset", F.lit(0).cast("long"))
