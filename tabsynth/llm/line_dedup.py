"""Removal of runs of lines that were already seen elsewhere in the corpus.

Texts are cut into chunks of about four lines.  Cuts are chosen by a rolling hash over the
hashes of neighbouring lines, so equal runs are cut alike wherever they stand.  A
chunk of several lines that occurs earlier is removed as a whole.  Shorter runs, and the
edges of long ones, don't fill a chunk: of all lines outside such chunks, every two
neighbours are looked up in the same way.  Whatever is removed was compared byte by
byte with its first place.

Only hashes travel for all lines, one row per chunk.  Bytes are fetched for what occurs
more than once, from the first place that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tabsynth.llm.stored import stored
from tabsynth.llm.word_arrays import line_arrays, mixed, slices, text_buffers, window_hashes

_MEAN_LINES = 4


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every chunk of a text, and the hashes of all pairs of neighbours that begin in it.

    A pair's hash covers the empty lines between; a chunk's hash follows from those of its pairs.
    """
    for batch in slices(batches, "text"):
        lines = line_arrays(batch.column("text"))
        ends = np.zeros(len(lines.hashes), dtype=bool)
        ends[lines.first[1:][np.diff(lines.first) > 0] - 1] = True
        at = np.flatnonzero(~ends)
        gaps = (lines.starts[at + 1] - lines.ends[at]).astype(np.uint64) if len(at) else np.zeros(0, dtype=np.uint64)
        pairs = mixed(window_hashes(lines.hashes, 2)[at] + gaps) if len(at) else gaps
        ends[at[pairs % np.uint64(_MEAN_LINES) == 0] + 1] = True
        begins = np.flatnonzero(np.concatenate([[True], ends[:-1]])) if len(ends) else np.zeros(0, dtype=np.int64)
        sizes = np.diff(np.append(begins, len(ends)))
        chunk = np.searchsorted(begins, at, side="right") - 1
        inside = ~ends[at]
        total = np.zeros(len(begins), dtype=np.uint64)
        np.add.at(total, chunk[inside], mixed(pairs + (at - begins[chunk]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[inside])
        row = np.searchsorted(lines.first, begins, side="right") - 1
        held = pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(at, begins), len(at)), pa.int32()), pa.array(pairs.view(np.int64)))
        ids = [batch.column(c).take(pa.array(row)) for c in ("doc_id", "tag")]
        columns = [pa.array(mixed(total + sizes.astype(np.uint64)).view(np.int64)), *ids, pa.array((begins - lines.first[row]).astype(np.int32)), pa.array(sizes.astype(np.int32)), held]
        yield pa.RecordBatch.from_arrays(columns, names=["hash", "doc_id", "tag", "place", "lines", "pairs"])


def _quote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted runs of lines of each text."""
    for batch in slices(batches, "text"):
        lines = line_arrays(batch.column("text"))
        raw, hashes, runs = lines.data.tobytes(), [], []
        for low, wanted in zip(lines.first.tolist(), batch.column("wanted").to_pylist()):
            for w in wanted:
                at = low + w["place"]
                hashes.append(w["hash"])
                runs.append(raw[lines.starts[at] : lines.ends[at + w["lines"] - 1]])
        yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(runs, pa.binary())], names=["hash", "run"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        lines = line_arrays(batch.column("text"))
        _, offsets = text_buffers(batch.column("text"))
        raw, starts, ends = lines.data.tobytes(), lines.starts, lines.ends
        texts, removed = batch.column("text").to_pylist(), [0] * batch.num_rows
        for r, marks in enumerate(batch.column("marks").to_pylist()):
            low, high = int(lines.first[r]), int(lines.first[r + 1])
            gone = np.zeros(high - low + 2, dtype=np.int8)
            for m in marks or ():
                at = low + m["place"]
                if raw[starts[at] : ends[at + m["lines"] - 1]] == m["run"]:
                    gone[m["place"] + 1 + m["overlaps"] : m["place"] + 1 + m["lines"]] = 1
            removed[r] = int(gone.sum())
            if removed[r]:
                edges = (np.flatnonzero(np.diff(gone)) + low).tolist()
                begin, kept = int(offsets[r]), []
                for a, b in zip(edges[::2], edges[1::2]):
                    kept.append(raw[begin : starts[a]])
                    begin = int(starts[b] if b < high else ends[b - 1])
                texts[r] = b"".join([*kept, raw[begin : int(offsets[r + 1])]]).decode()
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], names=["row", "text", "removed"])


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """Remove every run of two or more lines whose neighbouring lines occur together earlier in the corpus.

    Returns the rows and columns of ``docs`` with the remaining text, and the
    number of removed lines as ``count_col`` if that is given.  Earlier means: in
    a document with a smaller id, or further up in the same one.  Lines are
    compared as they were before any removal, byte by byte and with the empty
    lines between them; the first place of a line always stays.  Null texts stay
    null, empty ones empty; a text that is nothing but repeated lines becomes
    empty.  Rows with a null id stay whole and remove nothing elsewhere.  Equal
    rows count as one document, so they lose the same lines.
    """
    facts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.hash(text_col).alias("tag"), F.col(text_col).alias("text"))
    known = facts.where("doc_id is not null")
    here = F.struct("doc_id", "tag", "place")
    first_place = [F.count(F.lit(1)).alias("n"), F.min(here).alias("first")]

    chunks = stored(known.mapInArrow(_find, "hash long, doc_id long, tag int, place int, lines int, pairs array<long>"), "line-chunks")
    repeated = chunks.where("lines > 1").groupBy("hash", "lines").agg(*first_place).where("n > 1").drop("n")
    later = F.coalesce(here != F.col("first"), F.lit(False)).alias("later")
    chunks = stored(chunks.join(repeated, ["hash", "lines"], "left").select(*chunks.columns, later), "line-chunks")
    pairs = chunks.select("doc_id", "tag", "place", "lines", "later", F.posexplode("pairs").alias("step", "hash"))
    # Of a chunk that goes as a whole, only the pair across its end is looked up.
    pairs = pairs.where("not later or step = lines - 1").select("hash", "doc_id", "tag", (F.col("place") + F.col("step")).alias("place"))
    twice = pairs.groupBy("hash").agg(*first_place).where("n > 1").select("hash", F.lit(2).alias("lines"), "first")
    owners = stored(repeated.select("hash", "lines", "first").union(twice), "repeated-lines")

    wanted = owners.groupBy("first.doc_id", "first.tag").agg(F.collect_list(F.struct("hash", "first.place", "lines")).alias("wanted"))
    quoted = known.join(wanted, ["doc_id", "tag"]).select("text", "wanted").mapInArrow(_quote, "hash long, run binary")
    owners = stored(owners.join(quoted.groupBy("hash").agg(F.any_value("run").alias("run")), "hash"), "repeated-lines")

    places = pairs.union(chunks.where("later").select("hash", "doc_id", "tag", "place"))
    again = places.join(owners, "hash").where(here != F.col("first"))
    # Of three equal lines in a row, the first two stay as the first pair.
    overlaps = (F.struct("doc_id", "tag", F.col("place") - 1) == F.col("first")).cast("int")
    marks = again.groupBy("doc_id", "tag").agg(F.collect_set(F.struct("place", "lines", "run", overlaps.alias("overlaps"))).alias("marks"))

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.hash(text_col).alias("tag"), F.col(text_col).alias("text"))
    kept = rows.join(marks, ["doc_id", "tag"], "left").select("row", "text", "marks")
    kept = kept.mapInArrow(_remove, StructType([StructField("row", docs.schema), StructField("text", StringType()), StructField("removed", LongType())]))
    columns = [F.col("text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns]
    return kept.select(*columns, *([F.col("removed").alias(count_col)] if count_col else []))
