"""Removal of passages that already occur in an earlier document.

Every window of ``width`` consecutive words gets a Rabin-Karp hash.  A window
whose hash also starts in a document with a smaller id is repeated; overlapping
repeated windows merge into maximal removal intervals.

The hashes travel packed: each slice of documents sends one row per hash range,
and keeps only the smallest document of a hash that occurs several times in the
slice, so a passage held by a third of all documents adds one entry per slice to
its range.  The number of ranges follows the measured size of the texts, so each
range fits in one task at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsynth.llm.word_arrays import slices, text_buffers, window_hashes, word_arrays

_PACKED = "part int, hashes binary, steps binary, doc_ids binary, tags binary, firsts binary"
_MARKS = "part int, doc_ids binary, tags binary, counts binary, steps binary"
_RESULT = "doc_id long, n_words long, n_removed long, removed array<struct<start:long,length:long>>, text string"


def _planes(values: np.ndarray, kind: str = "<u4") -> bytes:
    """Differences of neighbouring values, byte plane by byte plane, which compresses well."""
    steps = np.diff(values, prepend=values[:1] * 0).astype(kind)
    return steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()


def _unplanes(packed: bytes, kind: str = "<u4") -> np.ndarray:
    size = np.dtype(kind).itemsize
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind).astype(np.int64)


def _packed(part: int, hashes: bytes, at: np.ndarray, ids: np.ndarray, tags: np.ndarray, firsts: np.ndarray) -> dict:
    """Windows at word positions ``at`` of a slice, with the documents that hold them."""
    used = np.unique(np.searchsorted(firsts, at, side="right") - 1)
    return {"part": part, "hashes": hashes, "steps": _planes(at), "doc_ids": _planes(ids[used], "<i8"), "tags": tags[used].astype("<i4").tobytes(), "firsts": _planes(firsts[used])}


def _pack_windows(width: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("hashes", "steps", "doc_ids", "tags", "firsts"))])
        for piece in slices(batches, "text", 4 << 20):
            piece = piece.filter(piece.column("doc_id").is_valid())
            ids = piece.column("doc_id").to_numpy()
            if (np.diff(ids) < 0).any():
                piece = piece.take(pa.array(np.argsort(ids, kind="stable")))
                ids = piece.column("doc_id").to_numpy()
            words = word_arrays(piece.column("text"))
            hashes = window_hashes(words.hashes, width)
            firsts, sizes = words.first[:-1], np.diff(words.first)
            holds = sizes >= width
            if not holds.any():
                continue
            inside = np.zeros(len(words.hashes) + 1, dtype=np.int32)
            np.add.at(inside, firsts[holds], 1)
            np.add.at(inside, (words.first[1:] - width + 1)[holds], -1)
            at = np.flatnonzero(np.cumsum(inside[:-1]))
            ids, tags, firsts = ids[holds], piece.column("tag").to_numpy()[holds], firsts[holds]
            found = hashes[at]
            order = np.argsort(found, kind="stable")
            new = np.ones(len(order), dtype=bool)
            new[1:] = found[order][1:] != found[order][:-1]
            leader = order[np.flatnonzero(new)][np.cumsum(new) - 1]
            row = np.searchsorted(firsts, at, side="right") - 1
            doc = ids[row]
            later = np.sort(order[doc[order] > doc[leader]])
            rows = []
            if len(later):
                rows.append(_packed(int(found[later[0]] % np.uint64(parts)), b"", at[later], ids, tags, firsts))
            new[1:] |= (doc[order] == doc[leader])[1:] & (row[order][1:] != row[order][:-1])  # rows that share the smallest id
            sent = np.sort(order[new])
            part = (found[sent] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            by_part = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[by_part], np.arange(parts + 1))
            for k in np.flatnonzero(np.diff(edges)).tolist():
                own = sent[by_part[edges[k] : edges[k + 1]]]
                rows.append(_packed(k, found[own].tobytes(), at[own], ids, tags, firsts))
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _places(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document id, tag and word position within the document of each packed window."""
    at, firsts = _unplanes(row["steps"]), _unplanes(row["firsts"])
    which = np.searchsorted(firsts, at, side="right") - 1
    return _unplanes(row["doc_ids"], "<i8")[which], np.frombuffer(row["tags"], "<i4")[which], (at - firsts[which]).astype(np.int32)


def _find_repeats(text_parts: int):
    def run(table: pa.Table) -> pa.Table:
        hashes, places, decided = [], [], []
        for batch in table.to_batches(max_chunksize=64):
            for row in batch.to_pylist():
                if row["hashes"]:
                    hashes.append(np.frombuffer(row["hashes"], np.uint64))
                    places.append(_places(row))
                else:
                    decided.append(_places(row))
        if hashes:
            found = np.concatenate(hashes)
            ids, tags, at = (np.concatenate(x) for x in zip(*places))
            del hashes, places
            order = np.argsort(found)
            new = np.ones(len(order), dtype=bool)
            new[1:] = found[order][1:] != found[order][:-1]
            starts = np.flatnonzero(new)
            smallest = np.minimum.reduceat(ids[order], starts)
            later = order[ids[order] > smallest[np.cumsum(new) - 1]]
            decided.append((ids[later], tags[later], at[later]))
        ids, tags, at = (np.concatenate(x) for x in zip(*decided))
        order = np.lexsort((at, tags, ids))
        ids, tags, at = ids[order], tags[order], at[order]
        new = np.ones(len(ids), dtype=bool)
        new[1:] = (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(ids)))
        part = ids[starts] % text_parts
        rows = []
        for k in np.unique(part).tolist():
            own = part == k
            rows.append({"part": k, "doc_ids": _planes(ids[starts][own], "<i8"), "tags": tags[starts][own].tobytes(), "counts": _planes(counts[own]), "steps": _planes(at[np.repeat(own, counts)])})
        return pa.Table.from_pylist(rows, pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("doc_ids", "tags", "counts", "steps"))]))

    return run


def _covered(hashes: np.ndarray, n_words: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Words covered by the marked windows and by all equal windows of the same document."""
    marked = np.zeros(len(hashes), dtype=bool)
    marked[starts] = True
    if not marked.all():
        marked = np.isin(hashes, hashes[marked])
    change = np.zeros(n_words + 1, dtype=np.int32)
    change[: len(marked)] += marked
    change[width : width + len(marked)] -= marked
    return np.cumsum(change[:-1]) > 0


def _remove(width: int):
    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        starts: dict[tuple[int, int], list[np.ndarray]] = {}
        for row in marks.to_pylist():
            ids, tags = _unplanes(row["doc_ids"], "<i8"), np.frombuffer(row["tags"], "<i4")
            pieces = np.split(_unplanes(row["steps"]), np.cumsum(_unplanes(row["counts"]))[:-1])
            for key, piece in zip(zip(ids.tolist(), tags.tolist()), pieces):
                starts.setdefault(key, []).append(piece)
        out: dict[str, list] = {c: [] for c in ("doc_id", "n_words", "n_removed", "removed", "text")}
        for piece in slices(docs.to_batches(), "text"):
            ids, tags = piece.column("doc_id").to_pylist(), piece.column("tag").to_pylist()
            words = word_arrays(piece.column("text"))
            raw = text_buffers(piece.column("text"))[0].tobytes()
            begins, ends = words.starts.tolist(), words.ends.tolist()
            for r, key in enumerate(zip(ids, tags)):
                low, high = int(words.first[r]), int(words.first[r + 1])
                spans: list[dict] = []
                keep = range(low, high)
                if key in starts:
                    gone = _covered(window_hashes(words.hashes[low:high], width), high - low, np.concatenate(starts[key]), width)
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))).tolist()
                    spans = [{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2])]
                    keep = (np.flatnonzero(~gone) + low).tolist()
                out["doc_id"].append(key[0])
                out["n_words"].append(high - low)
                out["n_removed"].append(high - low - len(keep))
                out["removed"].append(spans)
                out["text"].append(b" ".join([raw[begins[i] : ends[i]] for i in keep]).decode())
        span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        return pa.table(out, pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("removed", span), ("text", pa.string())]))

    return run


def _prime(n: int) -> int:
    """The smallest prime of at least ``n``: ids in even steps spread over so many parts."""
    while n > 1 and any(n % k == 0 for k in range(2, math.isqrt(n) + 1)):
        n += 1
    return n


def remove_repeated_passages(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text", windows_per_task: int = 4_000_000, bytes_per_task: int = 16 << 20) -> DataFrame:
    """Remove every word covered by a ``width``-word window that also starts in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``removed`` (maximal intervals of word positions) and ``text`` (the kept words
    joined by one space).  Words are maximal runs of non-space bytes, compared
    unchanged.  Null and empty texts have no words; texts shorter than a window
    and rows with a null id stay whole and remove nothing elsewhere.  Rows that
    share an id never remove each other's words.  Other columns are ignored.

    ``windows_per_task`` and ``bytes_per_task`` bound what one task holds.  Two
    different windows are taken for equal with probability 2**-64.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hash_parts = math.ceil(size / 5 / windows_per_task) or 1
    text_parts = _prime(math.ceil(size / bytes_per_task) or 1)
    docs = docs.withColumn("tag", F.hash("text"))
    packed = docs.mapInArrow(_pack_windows(width, hash_parts), _PACKED)
    marks = packed.repartition(hash_parts, "part").groupBy("part").applyInArrow(_find_repeats(text_parts), _MARKS)
    placed = docs.withColumn("part", F.pmod(F.coalesce("doc_id", "tag"), F.lit(text_parts)).cast("int"))
    return placed.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(_remove(width), _RESULT)
