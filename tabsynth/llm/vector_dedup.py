"""Near-duplicate groups of embedding vectors.

Spherical k-means deals the vectors to cells, which are cut into blocks of alike
vectors.  Every block meets every other; by the triangle inequality of angles,
only vectors that can have a partner in the other block are compared with it.  So
no pair is lost, at a cost that grows with the square of the distinct vectors
where they lie too widely for this to spare work.  One vector of each connected
group is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsynth.llm.components import components
from tabsynth.llm.stored import stored

_BLOCK = "place long, keys binary, copies binary, vectors binary"
_SLACK = 1e-4  # more than single precision loses in a cosine


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square is too small or too large
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, k: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Spherical k-means on unit vectors; a cell that runs empty starts again from the worst-served vector."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:k]].copy()
    for _ in range(rounds):
        scores = sample @ centres.T
        home, best = scores.argmax(1), scores.max(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        empty = np.flatnonzero(np.linalg.norm(sums, axis=1) < 1e-9)
        sums[empty] = sample[np.argsort(best)[: len(empty)]]
        centres = _unit(sums)
    return centres


def _deal(centres: np.ndarray):
    """Add the cell whose centre is closest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _unit(np.stack(batch.column("vector").to_numpy(zero_copy_only=False)).astype(np.float64))
                cells = (vectors @ centres.T).argmax(1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], names=[*batch.schema.names, "cell"])

    return run


def _gather(table: pa.Table) -> pa.Table:
    """One row with all vectors of a block."""
    vectors = _unit(np.stack(table.column("vector").to_numpy()).astype(np.float64))
    columns = {"keys": table.column("key").to_numpy(), "copies": table.column("copies").to_numpy(), "vectors": vectors}
    return pa.table({"place": table.column("place")[:1]} | {name: pa.array([np.ascontiguousarray(x).tobytes()]) for name, x in columns.items()})


def _in_reach(rows: np.ndarray, others: np.ndarray, angle: float) -> np.ndarray:
    """Places of ``rows`` that can lie within ``angle`` of one of ``others``: no further from their middle than the furthest of them and ``angle``."""
    middle = others.sum(0)
    middle /= max(np.linalg.norm(middle), 1e-9)
    radius = math.acos(np.clip((others @ middle).min(), -1, 1))
    return np.flatnonzero(rows @ middle >= math.cos(min(radius + angle, math.pi)) - _SLACK)


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of all pairs of unit vectors with a cosine of at least ``threshold``."""
    angle = math.acos(np.clip(threshold, -1, 1))
    left = _in_reach(a, b, angle)
    right = _in_reach(b, a, angle)
    i, j = np.nonzero(a[left].astype(np.float32) @ b[right].astype(np.float32).T >= np.float32(threshold - _SLACK))
    i, j = left[i], right[j]
    exact = np.concatenate([np.einsum("nd,nd->n", a[i[k : k + 65536]], b[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)]) >= threshold
    return i[exact], j[exact]


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = {name: batch.column(name)[r] for name in batch.schema.names}
                keys, copies, vectors = ([np.frombuffer(row[side + name].as_buffer(), kind) for side in ("", "other_")] for name, kind in (("keys", np.int64), ("copies", np.int64), ("vectors", np.float64)))
                i, j = close_pairs(*(v.reshape(len(k), -1) for v, k in zip(vectors, keys)), threshold)
                if row["place"] == row["other_place"]:
                    i, j = i[i < j], j[i < j]
                if not len(i):
                    continue
                ends = np.concatenate([keys[0][i], keys[1][j]])
                others = np.concatenate([keys[1][j], keys[0][i]])
                weight = np.concatenate([copies[1][j], copies[0][i]])
                key, which = np.unique(ends, return_inverse=True)
                links, least = np.zeros(len(key), dtype=np.int64), key.copy()
                np.add.at(links, which, weight)
                np.minimum.at(least, which, others)
                # Within the block pair, labels settle here, so one link for each vector is enough.
                at = np.searchsorted(key, others)
                while True:
                    before = least.copy()
                    np.minimum.at(least, which, before[at])
                    if (least == before).all():
                        break
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(links), pa.array(least)], names=["a", "links", "b"])

    return run


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.9, fit_rows: int = 20_000, block_rows: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Group vectors whose cosine is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``.
    Vectors that are null, empty, all zero or hold a null or non-finite number
    link with nothing.  Equal vectors are compared once and counted as often as
    they occur.  Vectors of different lengths are compared within their length.

    All pairs are found.  The centres are fitted on at most ``fit_rows`` vectors;
    they only decide which vectors share a block of about ``block_rows``.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vector = F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0))
    usable = F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))
    ids = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.when(usable, F.xxhash64(vector)).alias("key"), F.when(usable, vector).alias("vector"))
    classes = ids.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("vec_id"), F.any_value("vector").alias("vector"))
    classes = stored(classes.withColumn("width", F.size("vector")), "vectors")

    found = None
    for width, n in sorted(map(tuple, classes.groupBy("width").count().collect())):
        own = classes.where(F.col("width") == width).select("key", "copies", "vector")
        sample = own.orderBy(F.xxhash64("key")).limit(fit_rows).select("vector").toPandas()
        centres = fit_centres(_unit(np.array(sample.vector.tolist(), dtype=np.float64)), math.ceil(math.sqrt(n) / 4))
        dealt = stored(own.mapInArrow(_deal(centres), "key long, copies long, vector array<double>, cell int"), "cells")
        blocks = dealt.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
        place = F.shiftleft(F.col("cell").cast("long"), 32) + F.pmod(F.xxhash64("key", F.lit(1)), "blocks")
        placed = dealt.join(F.broadcast(blocks), "cell").select(place.alias("place"), "key", "copies", "vector")
        packed = stored(placed.groupBy("place").applyInArrow(_gather, _BLOCK), "blocks")
        other = packed.select(*[F.col(c).alias(f"other_{c}") for c in packed.columns])
        # Of both orders of two blocks one is taken, in turn, so that all blocks have the same share of work.
        even = F.xxhash64("place").bitwiseXOR(F.xxhash64("other_place")).bitwiseAND(F.lit(1)) == 0
        once = F.when(F.col("place") == F.col("other_place"), True).otherwise((F.col("place") < F.col("other_place")) == even)
        pairs = packed.crossJoin(other).where(once).mapInArrow(_compare(threshold), "a long, links long, b long")
        found = pairs if found is None else found.union(pairs)
    if found is None:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    found = stored(found, "vector-links")
    labels = components(found)
    grouped = classes.select("key", "copies", "vec_id").join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
    smallest = stored(grouped.groupBy("label").agg(F.min("vec_id").alias("component_id")), "components")
    counts = found.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    told = grouped.join(smallest, "label").join(counts, "key", "left").select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = ids.select("vec_id", "key").join(stored(told, "vector-groups"), "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
