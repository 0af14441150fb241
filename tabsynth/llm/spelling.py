"""Groups of words that differ by single letters, and the usual spelling of each.

Dense prefix-suffix tiling: words lie in padded matrices of characters, and every
row of one block is compared with every row of another.  Two words are one edit
apart where their common prefix and suffix together reach the length of the longer
word less one.

Only words that share their first or their second half can be one edit apart, so
blocks are made of words whose halves have equal hashes.  A half that very many
words share is spread over several blocks, each pair of which is a task's tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsynth.llm.stored import stored

_LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLOCK_WORDS, _BLOCK_CHARS, _TASK_WORDS = 512, 1 << 22, 20_000
_COUNTED = 1000  # longer words are too rare to need several buckets
_NEIGHBOURS = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case and all else as it is."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def letter_runs(text: Column, shortest: int = 1) -> Column:
    """Array of the maximal runs of Latin letters in ``text`` that have at least ``shortest`` letters."""
    return F.regexp_extract_all(text, F.lit(f"[{_LETTERS}]{{{shortest},}}"), F.lit(0))


def near_matrix(words: list[str], least: int, by_prefix: bool) -> np.ndarray:
    """Which of ``words``, all of ``least`` letters or one more, are one edit apart.

    Pairs of two longer words are left out.  With ``by_prefix`` only pairs that share
    their first half count, else only those that do not, so each pair counts once.
    """
    longer = np.array([len(w) > least for w in words])
    ahead = np.frombuffer("".join(w.ljust(least + 1, "\0") for w in words).encode("latin-1"), dtype=np.uint8).reshape(len(words), least + 1)
    behind = np.frombuffer("".join(w[::-1].ljust(least + 1, "\0") for w in words).encode("latin-1"), dtype=np.uint8).reshape(len(words), least + 1)
    shared, same_half = np.zeros((len(words), len(words)), dtype=np.int32), None
    for letters in (ahead, behind):
        alike = np.ones_like(shared, dtype=bool)
        for i, column in enumerate(np.ascontiguousarray(letters[:, :least].T)):
            alike &= column[:, None] == column[None, :]
            shared += alike
            if same_half is None and i + 1 == least // 2:
                same_half = alike.copy()
    near = shared >= least - 1 + (longer[:, None] | longer[None, :])
    near &= same_half if by_prefix else ~same_half
    near &= ~(longer[:, None] & longer[None, :])
    np.fill_diagonal(near, False)
    return near


def _compare(tile: pa.Table) -> pa.Table:
    """Number of near words of each word of a tile, and the most frequent of them."""
    first = {c: tile.column(c)[0].as_py() for c in ("least", "by_prefix", "low", "high")}
    rows = sorted(zip(tile.column("word").to_pylist(), tile.column("n").to_pylist(), tile.column("block").to_pylist()), key=lambda r: (-r[1], r[0]))
    words = [r[0] for r in rows]
    near = near_matrix(words, first["least"], first["by_prefix"])
    if first["low"] != first["high"]:
        block = np.array([r[2] for r in rows])
        near &= block[:, None] != block[None, :]
    found = np.flatnonzero(near.any(axis=1))
    best = near[found].argmax(axis=1).tolist()
    columns = [[words[i] for i in found], near[found].sum(axis=1), [words[i] for i in best], [rows[i][1] for i in best]]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NEIGHBOURS)], schema=_NEIGHBOURS)


def _tiles(words: DataFrame, shortest: int) -> DataFrame:
    """Deal words to tiles: each pair one edit apart meets in the tile of a half that it shares.

    A tile is named by ``least``, ``by_prefix``, ``bucket``, ``low`` and ``high``.
    """
    sizes = F.explode(F.sequence(F.greatest(F.lit(shortest), F.length("word") - 1), F.length("word")))
    halves = words.select("word", "n", sizes.alias("least")).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("by_prefix"))
    first = F.floor(F.col("least") / 2).cast("int")
    half = F.when(F.col("by_prefix"), F.substring("word", F.lit(1), first)).otherwise(F.right("word", F.col("least") - first))
    held = F.greatest(F.lit(2), F.least(F.lit(_BLOCK_WORDS), F.floor(F.lit(_BLOCK_CHARS) / F.col("least"))))
    buckets = halves.where(F.col("least") <= _COUNTED).groupBy("least").agg(F.ceil(F.count("*") / held).alias("buckets"))
    dealt = halves.join(F.broadcast(buckets), "least", "left").withColumn("bucket", F.pmod(F.xxhash64(half), F.coalesce("buckets", F.lit(1))))
    keys = ["least", "by_prefix", "bucket"]
    blocks = dealt.groupBy(*keys).agg(F.ceil(F.count("*") / 2 / held).alias("blocks"))
    cut = dealt.join(blocks, keys).withColumn("block", F.pmod(F.xxhash64("word", F.lit(1)), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return cut.withColumn("other", other).select("word", "n", *keys, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last, as ``root``; each pass doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def group_spellings(docs: DataFrame, text_col: str = "text", shortest: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Words of a corpus with their number of single-edit neighbours and their usual spelling.

    A word is a maximal run of Latin letters with A-Z in lower case, of at least
    ``shortest`` letters (3 or more) and seen at least ``min_count`` times.  Two words are near if
    one inserted, deleted or replaced letter turns one into the other.  The form of a
    word is its most frequent near word (of equally frequent ones the first by code
    point), if that is at least ``ratio`` times as frequent as the word.

    Returns one row per word: ``word``, ``form`` (null if none), ``root`` (the last
    word that forms lead to from here; the word itself if it has no form), ``n``,
    ``n_near`` and ``form_n`` (null if there is no form).  Null and empty texts hold no words; texts
    of any length are read whole; repeated rows count each time.  An empty table
    gives no rows.  Other columns are ignored.
    """
    if shortest < 3 or ratio < 2:
        raise ValueError("words need three letters or more, and forms must be at least twice as frequent")
    runs = docs.select(F.explode(letter_runs(F.col(text_col), shortest)).alias("run"))
    counts = runs.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.count("*").alias("n"))
    words = stored(counts.where(F.col("n") >= min_count), "spelling-words")
    tile = ["least", "by_prefix", "bucket", "low", "high"]
    tiles = _tiles(words, shortest).repartition(words.count() // _TASK_WORDS + 1, *tile)  # few bytes, but much to compare
    found = tiles.groupBy(*tile).applyInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    usual = -F.col("best.rank") >= F.col("n") * ratio
    joined = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.rank")).alias("form_n"),
    )
    joined = stored(joined, "spelling-forms")
    roots = _last_forms(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
