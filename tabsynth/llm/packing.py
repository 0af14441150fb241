"""Packing of tokenised documents into training sequences of a fixed length.

Best-two-fit: each sequence is filled greedily with the longest piece that still
fits; then its smallest piece is replaced by the two unpacked pieces that fill
the widened gap most tightly, if they fill it better.

Pieces are dealt at random to groups of a bounded size, each packed by one task.
A group leaves at most about one sequence partly empty, so the loss against one
global packing stays far below a percent.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabsynth.llm.word_arrays import slices, word_arrays

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
_WORDS_KEPT = 2_000_000  # then a worker starts its store of words anew


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    For a tokenizer that drops white space, ignores case, never joins letters
    with signs and marks the last token of a word with ``</w>``.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        added = (re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.added = re.compile(b"|".join(added) or b"(?!)", re.IGNORECASE)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.slot = np.zeros(0, dtype=np.int64)
        self.bounds = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words.  Those of letters only are encoded in long lines, which is faster, and told apart by their last tokens."""
        plain = np.array([w.isascii() or normalize("NFC", w.lower()).isalpha() for w in words]) & np.array([w.isalpha() for w in words])
        lines = [words[i] for i in np.flatnonzero(plain)]
        ids = np.array([i for line in self._encoded([" ".join(lines[k : k + 500]) for k in range(0, len(lines), 500)]) for i in line], dtype=np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(lines):  # a letter that the tokenizer's tables don't know as one
            plain[:] = False
            ids, ends = ids[:0], ends[:0]
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        others = self._encoded([words[i] for i in np.flatnonzero(~plain)])
        ends = np.concatenate([ends, len(ids) + np.cumsum([len(e) for e in others], dtype=np.int64)])
        base = len(self.bounds) - 1
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + ends.astype(np.int64)])
        self.ids = np.concatenate([self.ids, ids, np.array([i for e in others for i in e], dtype=np.uint32)])
        slot = np.empty(len(words), dtype=np.int64)
        slot[order] = np.arange(base, base + len(words))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.slot = np.insert(self.slot, at, slot)

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Token ids of each row; a null text has none."""
        words = word_arrays(column, fold_case=True, cut_signs=True)
        if not len(words.starts):
            return [self.ids[:0]] * len(column)
        hashes, raw = words.hashes, words.data.tobytes()
        if special := [m.start() for m in self.added.finditer(raw)]:  # only these tokens depend on case
            at = np.searchsorted(words.starts, special, side="right") - 1
            hashes[at] = word_arrays(column, cut_signs=True).hashes[at]
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > _WORDS_KEPT:
            self._clear()
        new = np.ones(len(distinct), dtype=bool)
        if len(self.known):
            new = self.known[np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)] != distinct
        if new.any():
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn(distinct[new], [raw[a:b].decode() for a, b in spans])
        slot = self.slot[np.searchsorted(self.known, distinct)][which]
        begins, sizes = self.bounds[slot], self.bounds[slot + 1] - self.bounds[slot]
        ends = np.cumsum(sizes)
        flat = self.ids[np.arange(ends[-1]) + np.repeat(begins - (ends - sizes), sizes)]
        return np.split(flat, np.concatenate([[0], ends])[words.first[1:-1]])


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, which keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def _cut(definition: str, capacity: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        kinds = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))]
        for batch in slices(batches, "text", 4 << 20):
            out: dict[str, list] = {name: [] for name, _ in kinds}
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text"))):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    for name, value in zip(out, (doc_id, piece, start, len(part), zlib.crc32(part), part.astype(np.int32) if keep_ids else None)):
                        out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, pa.schema(kinds))

    return run


def best_two_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each piece; every length lies between 1 and ``capacity``."""
    waiting: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        waiting.setdefault(n, []).append(i)
    sizes = 0  # bit n is set while a piece of length n waits
    for n in waiting:
        sizes |= 1 << n

    def largest(most: int) -> int:
        return (sizes & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1

    placed = [(0, 0)] * len(lengths)
    number = 0
    while sizes:
        held: list[int] = []
        gap = capacity
        while (n := largest(gap)) > 0:
            held.append(waiting[n].pop())
            gap -= n
            if not waiting[n]:
                sizes ^= 1 << n
        if gap:
            smallest = lengths[held[-1]]
            room, best, pair = gap + smallest, smallest, None
            a = largest(room - 1)
            while a > 0 and 2 * a > best and best < room:
                b = largest(min(a, room - a))
                if b == a and len(waiting[a]) < 2:
                    b = largest(a - 1)
                if b > 0 and a + b > best:
                    best, pair = a + b, (a, b)
                a = largest(a - 1)
            if pair:
                back = held.pop()
                for n in pair:
                    held.append(waiting[n].pop())
                    if not waiting[n]:
                        sizes ^= 1 << n
                waiting[smallest].append(back)
                sizes |= 1 << smallest
        offset = 0
        for i in held:
            placed[i] = (number, offset)
            offset += lengths[i]
        number += 1
    return placed


def _pack(capacity: int):
    def run(pieces: pa.Table) -> pa.Table:
        placed = best_two_fit(pieces.column("length").to_pylist(), capacity)
        group = pieces.column("part")[0].as_py()
        number = pa.array([(group << 32) + b for b, _ in placed], pa.int64())
        return pieces.drop_columns(["part"]).append_column("sequence_id", number).append_column("offset", pa.array([o for _, o in placed], pa.int64()))

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096, end_id: int = 1, keep_ids: bool = False, docs_per_task: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and pack all into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are cut, into pieces of that length
    and a last shorter one.  Returns one row per piece: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``ids`` (null unless ``keep_ids``), ``sequence_id`` and ``offset``.
    Null and empty texts hold the end token alone.  Repeated rows and rows with a
    null id are packed like any other.  Other columns are ignored.

    ``tokenizer_file`` is read by the calling process only; it defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = math.ceil(docs.count() / docs_per_task) or 1
    pieces = docs.mapInArrow(_cut(definition, capacity, end_id, keep_ids), _PIECES)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    return dealt.groupBy("part").applyInArrow(_pack(capacity), _PIECES + ", sequence_id long, offset long")
