"""Search for benchmark items inside training documents.

An item counts as leaked when a document contains at least ``threshold`` of its
distinct word shingles.  Items are partitioned by size, and each is known by its
smallest shingle hashes under one permutation.  The number of hashes follows
from the partition: an item with ``n`` shingles that is contained to ``t`` lacks
at most ``(1 - t) n`` of them, so one more hash than that always finds it, in a
document of any length.  Candidates are then verified on the shingles themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsynth.llm.stored import stored


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, width: int, make) -> Column:
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: make(*[F.get(words, i + k) for k in range(width)]))


def find_leaks(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8, broadcast_hashes: int = 500_000, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of documents and benchmark items that they contain.

    Returns ``doc_id``, ``item_id``, ``n_shared``, ``n_shingles`` (of the item) and
    ``containment``.  Texts are compared as lower-case words of letters and
    digits.  An item of fewer than ``width`` words is one shingle of all its words.
    Texts without words, null texts and null ids are in no pair.  Of rows that
    share an id, the best match counts.

    The items' hashes are broadcast only if there are at most
    ``broadcast_hashes`` of them, about 12 bytes each; else they are shuffled.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null and text is not null")
    wanted = items.select(F.col(item_id_col).alias("item_id"), _words(F.col(item_text_col)).alias("words"))
    wanted = wanted.where("item_id is not null and size(words) > 0").withColumn("width", F.least(F.size("words"), F.lit(width)))
    widths = sorted(r.width for r in wanted.select("width").distinct().collect()) or [width]
    found = [_contained(texts, wanted.where(F.col("width") == w), w, threshold, broadcast_hashes) for w in widths]
    best = reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max(F.struct(F.col("n_shared") / F.col("n"), "n_shared", "n")).alias("best"))
    return best.select("doc_id", "item_id", "best.n_shared", F.col("best.n").cast("long").alias("n_shingles"), (F.col("best.n_shared") / F.col("best.n")).alias("containment"))


def _contained(texts: DataFrame, wanted: DataFrame, width: int, threshold: float, broadcast_hashes: int) -> DataFrame:
    """Items with shingles of ``width`` words that texts contain, with the numbers of shared and of all shingles."""
    wanted = wanted.select("item_id", F.array_distinct(_shingles("words", width, lambda *w: F.concat_ws(" ", *w))).alias("shingles"))
    wanted = wanted.withColumn("n", F.size("shingles")).withColumn("partition", F.ceil(F.log2("n")).cast("int"))

    largest = F.least(F.pow(F.lit(2.0), "partition"), F.lit(2.0**31))
    sketch_size = (largest - F.ceil(largest * threshold - 1e-9) + 1).cast("int")
    hashed = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(*[F.get(F.split(s, " "), k) for k in range(width)])))
    sketches = stored(wanted.select("item_id", F.explode(F.slice(hashed, F.lit(1), sketch_size)).alias("hash")), "item-sketches")
    known = sketches.select("hash").distinct()
    if known.count() <= broadcast_hashes:
        known = F.broadcast(known)

    hashes = texts.select("doc_id", _words(F.col("text")).alias("words")).select("doc_id", F.explode(_shingles("words", width, F.xxhash64)).alias("hash"))
    hits = hashes.join(known, "hash", "left_semi").distinct()
    candidates = stored(hits.join(sketches, "hash").select("doc_id", "item_id").distinct(), "leak-candidates")

    suspects = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi").distinct()
    parts = suspects.select("doc_id", F.hash("text").alias("tag"), _words(F.col("text")).alias("words"))
    parts = parts.select("doc_id", "tag", F.explode(F.array_distinct(_shingles("words", width, lambda *w: F.concat_ws(" ", *w)))).alias("shingle"))
    needed = wanted.select("item_id", "n", F.explode("shingles").alias("shingle"))
    shared = parts.join(needed, "shingle").groupBy("doc_id", "tag", "item_id", "n").agg(F.count(F.lit(1)).alias("n_shared"))
    found = shared.where(F.col("n_shared") >= F.col("n") * threshold - 1e-9)
    return found.join(candidates, ["doc_id", "item_id"], "left_semi").select("doc_id", "item_id", "n_shared", "n")
