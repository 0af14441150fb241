"""Join of documents whose shingle sets are similar, exact, by groups.

Two sets with a Jaccard similarity of at least ``percent`` % share one of their
rarest shingles, so only those are matched at first.  Documents that share many
of them with the same centre form a group.  A group is stored with the union of
its members' rare shingles; a document of another group is compared with the
members only if enough of its own shingles lie in that union for a link to be
possible.  Groups are held in blocks of a bounded size, so a group may hold any
share of all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tabsynth.llm.components import components
from tabsynth.llm.stored import stored
from tabsynth.llm.word_arrays import mixed, shingle_sets, slices, word_arrays

_SLICES = 64


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit name for a set of shingle hashes."""
    total = np.bitwise_xor.reduce(mixed(shingles + np.uint64(0x5851F42D4C957F2D))) if len(shingles) else np.uint64(0)
    return int(mixed(np.array([total + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _count(width: int, slots: int):
    """How often shingles fall on each slot, in slices; a rough measure of how common they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(slots, dtype=np.uint16)
        for batch in slices(batches, "text"):
            for shingles in shingle_sets(word_arrays(batch.column("text"), fold_case=True), width):
                at = (shingles % np.uint64(slots)).astype(np.int64)
                seen[at] += seen[at] < 255
        yield pa.RecordBatch.from_pydict({"part": list(range(_SLICES)), "counts": [x.astype(np.uint8).tobytes() for x in np.split(seen, _SLICES)]}, pa.schema([("part", pa.int32()), ("counts", pa.binary())]))

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of one slice, batch by batch."""
    part, total = None, 0
    for batch in batches:
        part = batch.column("part")[0].as_py()
        for counts in batch.column("counts"):
            total = total + np.frombuffer(counts.as_py(), np.uint8).astype(np.int64)
    if part is not None:
        yield pa.RecordBatch.from_pydict({"part": [part], "counts": [np.minimum(total, 65535).astype(np.uint16).tobytes()]}, pa.schema([("part", pa.int32()), ("counts", pa.binary())]))


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Counts of hashed shingles over all documents, in 64 thousand to 16 million slots by the texts' size.

    They order the shingles from rare to common.  Any order gives the same links;
    a good one gives few candidates.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = 1 << min(24, max(16, math.ceil(math.log2(size / 100 + 1))))
    counted = docs.select("text").mapInArrow(_count(width, slots), "part int, counts binary")
    summed = counted.groupBy("part").applyInArrow(_add_up, "part int, counts binary")
    out = np.zeros(slots, dtype=np.uint16)
    for row in summed.toLocalIterator():
        step = slots // _SLICES
        out[row.part * step : (row.part + 1) * step] = np.frombuffer(row.counts, np.uint16)
    return out


def _name_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(word_arrays(batch.column("text"), fold_case=True), width)
            keys = pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), keys, pa.array([len(s) for s in sets], pa.int64())], names=["row", "key", "size"])

    return run


def _rarest(width: int, percent: int, common: np.ndarray):
    """The rarest shingles of each set: as many as a similar set may lack, and one more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, keys, sizes, places, done = [], [], [], [], set()
            for own in shingle_sets(word_arrays(batch.column("text"), fold_case=True), width):
                n = len(own)
                if n and (key := set_key(own)) not in done:
                    done.add(key)
                    most = n + (-percent * n // 100) + 1
                    shingles.append(own[np.lexsort((own, common[own % np.uint64(len(common))]))[:most]])
                    keys.append(np.full(most, key))
                    sizes.append(np.full(most, n, dtype=np.int32))
                    places.append(np.arange(most, dtype=np.int32))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)), *(pa.array(np.concatenate(x)) for x in (keys, sizes, places))], names=["shingle", "key", "size", "place"])

    return run


def _fetch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(word_arrays(batch.column("text"), fold_case=True), width)
            yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["key", "shingles"])

    return run


def _overlap(a: Column, b: Column, percent: int) -> Column:
    """Least number of shingles that similar sets of ``a`` and ``b`` shingles share."""
    return (a + b) * (percent / (100 + percent)) - 1e-6


def _needed(a: Column, b: Column, percent: int) -> Column:
    """Least number of rarest shingles that they share; only those beyond the rarest of one set may be left out."""
    return _overlap(a, b, percent) - F.greatest(a, b) * (percent / 100)


class _Members:
    """The sets of one block, by shingle."""

    def __init__(self, keys: np.ndarray, sets: list[np.ndarray]):
        self.keys, self.sizes = keys, np.array([len(s) for s in sets])
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(flat, kind="stable")
        self.owner = owner[order]
        self.union, self.first = np.unique(flat[order], return_index=True)
        self.first = np.append(self.first, len(flat))

    def links(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Members similar to ``query``; none is opened if the union holds too little of it."""
        at = np.minimum(np.searchsorted(self.union, query), len(self.union) - 1)
        at = at[self.union[at] == query]
        if 100 * len(at) < percent * len(query):
            return self.keys[:0]
        sizes = self.first[at + 1] - self.first[at]
        ends = np.cumsum(sizes)
        members = self.owner[np.arange(ends[-1]) + np.repeat(self.first[at] - (ends - sizes), sizes)]
        shared = np.bincount(members, minlength=len(self.keys))
        return self.keys[100 * shared >= percent * (len(query) + self.sizes - shared)]


def _sets(packed: bytes, sizes: bytes) -> list[np.ndarray]:
    return np.split(np.frombuffer(packed, np.uint64), np.cumsum(np.frombuffer(sizes, np.int64))[:-1])


def _pack(table: pa.Table) -> pa.Table:
    """One row with all sets of a block."""
    sets = [s.as_py() for s in table.column("shingles")]
    head = {name: table.column(name)[:1] for name in ("group", "block")}
    columns = {"keys": table.column("key").to_numpy().tobytes(), "sizes": np.array([len(s) // 8 for s in sets]).tobytes(), "shingles": b"".join(sets)}
    return pa.table(head | {name: pa.array([x]) for name, x in columns.items()})


def _compare(percent: int):
    """Links between the sets of two blocks, one for each set that has any and each member not linked before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                members = _Members(np.frombuffer(row["keys"], np.int64), _sets(row["shingles"], row["sizes"]))
                a, b, label = [], [], {}

                def root(x: int) -> int:
                    while label.setdefault(x, x) != x:
                        label[x] = x = label[label[x]]
                    return x

                for key, query in zip(np.frombuffer(row["asking_keys"], np.int64).tolist(), _sets(row["asking_shingles"], row["asking_sizes"])):
                    for other in members.links(query, percent).tolist():
                        if root(key) != root(other):
                            label[root(key)] = root(other)
                            a.append(key)
                            b.append(other)
                yield pa.RecordBatch.from_pydict({"a": a, "b": b}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def _links(docs: DataFrame, named: DataFrame, width: int, percent: int, block_rows: int, broadcast_ids: int) -> DataFrame:
    """Links that connect all similar sets, between set keys."""
    rare = docs.select("text").mapInArrow(_rarest(width, percent, _frequencies(docs, width)), "shingle long, key long, size int, place int")
    centres = stored(rare.groupBy("shingle").agg(F.min("key").alias("centre"), F.max("key").alias("last")).where("centre != last").select("shingle", "centre"), "shared-shingles")
    rare = stored(stored(rare.join(centres, "shingle"), "rare-shingles").distinct(), "rare-shingles")

    # Each set joins the centre with which it shares most, if that is a third of what links would need:
    # sets that are alike then meet in one group, whether the centre itself links with them or not.
    middle = rare.where("key = centre").select("shingle", F.col("size").alias("centre_size"), F.col("place").alias("centre_place"))
    shared = rare.where("key != centre").join(middle, "shingle").groupBy("key", "size", "centre", "centre_size").agg(F.count(F.lit(1)).alias("n"), F.max("place").alias("last"), F.max("centre_place").alias("centre_last"))
    # All that two sets share up to their last common rare shingle is counted; the rest is what may follow in both.
    rest = F.least(F.col("size") - F.col("last"), F.col("centre_size") - F.col("centre_last")) - 1
    alike = F.col("n") >= F.greatest(F.lit(3), _needed(F.col("size"), F.col("size"), percent) / 3)
    likely = shared.where(alike | (F.col("n") + rest >= _overlap(F.col("size"), F.col("centre_size"), percent)))
    joined = likely.groupBy("key").agg(F.max(F.struct("n", "centre")).alias("best")).select("key", F.col("best.centre").alias("group"))
    sizes = rare.select("key", "size").distinct()
    placed = stored(sizes.join(joined, "key", "left").withColumn("group", F.coalesce("group", "key")), "groups")
    groups = stored(placed.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.min("size").alias("low"), F.max("size").alias("high")), "group-sizes")
    placed = stored(placed.join(groups, "group"), "placed-sets")

    # Sets of the smaller group ask the larger one, if its union holds enough of their rarest shingles,
    # one of them early enough in both for all that must follow it.
    rows = stored(rare.select("shingle", "key", "place").join(placed, "key"), "group-shingles")
    union = rows.groupBy("shingle", F.col("group").alias("asked"), F.col("members").alias("asked_members"), F.col("low").alias("asked_low"), F.col("high").alias("asked_high")).agg(F.min("place").alias("asked_place"))
    share = percent / 100
    low, high = F.greatest("asked_low", F.ceil(F.col("size") * share - 1e-6)), F.least("asked_high", F.floor(F.col("size") / share + 1e-6))
    smaller = F.struct("members", "group") < F.struct("asked_members", "asked")
    early = (F.col("size") - F.col("place") >= _overlap(F.col("size"), low, percent)) & (high - F.col("asked_place") >= _overlap(F.col("size"), high, percent))
    met = rows.join(stored(union, "group-unions"), "shingle").where(smaller & (low <= high)).withColumns({"low": low, "high": high, "early": early})
    met = met.groupBy("key", "size", "asked", "low", "high").agg(F.count(F.lit(1)).alias("n"), F.max("early").alias("early"))
    enough = F.least(_needed(F.col("size"), F.col("low"), percent), _needed(F.col("size"), F.col("high"), percent))
    asks = stored(met.where(F.col("early") & (F.col("n") >= enough)).select("key", F.col("asked").alias("group")), "questions")

    # The sets themselves are read again from the texts, once for each key, where a comparison needs them.
    opened = placed.join(asks.select("group").distinct(), "group", "left_semi").select("key")
    wanted = opened.union(placed.where("members > 1").select("key")).union(placed.where("members > 1").select("group")).union(asks.select("key")).distinct()
    source = named.groupBy("key").agg(F.min(F.struct("doc_id", "tag")).alias("source")).join(wanted, "key").select("source.doc_id", "source.tag").distinct()
    source = stored(source, "set-sources")
    if source.count() <= broadcast_ids:
        source = F.broadcast(source)
    texts = docs.join(source, ["doc_id", "tag"], "left_semi").dropDuplicates(["doc_id", "tag"]).select("text")
    sets = stored(texts.mapInArrow(_fetch(width), "key long, shingles binary"), "sets")

    def packed(members: DataFrame, name: str) -> DataFrame:
        shape = "group long, block long, keys binary, sizes binary, shingles binary"
        return stored(sets.join(members, "key").groupBy("group", "block").applyInArrow(_pack, shape), name)

    block = lambda n: F.pmod(F.xxhash64("key", F.lit(1)), F.ceil(n / block_rows))
    held = packed(placed.select("key", "group", block(F.col("members")).alias("block")), "group-blocks")
    asking = lambda x: x.select("group", F.col("block").alias("asking_block"), *[F.col(c).alias(f"asking_{c}") for c in ("keys", "sizes", "shingles")])
    compare = lambda pairs: pairs.mapInArrow(_compare(percent), "a long, b long")

    # Within a group: each block with itself and, if there are more, with the centre.
    own = asking(held).withColumnRenamed("asking_block", "block")
    found = compare(held.join(own, ["group", "block"]))
    large = groups.where(F.col("members") > block_rows)
    if not large.isEmpty():
        centre = asking(packed(large.select(F.col("group").alias("key"), "group", F.lit(0).cast("long").alias("block")), "centres"))
        found = stored(found.union(compare(held.join(centre, "group"))), "inner-links")
        # What the centre doesn't reach asks all blocks of the group.
        label = lambda name: reached.select(F.col("node").alias(name), F.col("label").alias(f"{name}_label"))
        reached = components(found)
        split = placed.join(large.select("group"), "group", "left_semi").select("key", "group")
        apart = split.join(label("key"), "key", "left").join(label("group"), "group", "left").where(~F.coalesce(F.col("key_label") == F.col("group_label"), F.lit(False)))
        asks = stored(asks.union(apart.select("key", "group")), "all-questions")

    per_group = asks.groupBy("group").agg(F.count(F.lit(1)).alias("asking"))
    asked = asking(packed(asks.join(per_group, "group").select("key", "group", block(F.col("asking")).alias("block")), "question-blocks"))
    return found.union(compare(held.join(asked, "group")))


def join_similar_documents(docs: DataFrame, width: int = 4, percent: int = 85, block_rows: int = 512, broadcast_ids: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text", size_name: str = "n_shingles", component_name: str = "component_id") -> DataFrame:
    """Connect documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Returns the rows and columns of ``docs``, the size of each set and the
    smallest id that is reachable by links.  Words are runs of non-space bytes,
    A-Z lower-cased.  A text with fewer words has its whole sequence as one
    shingle; null, empty and blank texts have none and link with nothing.  Rows
    with a null id make no links; they only take the component of an equal set.

    All links count, whatever the size of a group.  Ids of documents to compare
    are broadcast if there are at most ``broadcast_ids``, else shuffled.  Sets are told apart by 64-bit
    hashes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.hash(text_col).alias("tag"), F.col(text_col).alias("text"))
    shape = StructType([StructField("row", StructType([StructField("doc_id", LongType()), StructField("tag", IntegerType())])), StructField("key", LongType()), StructField("size", LongType())])
    named = stored(texts.select(F.struct("doc_id", "tag").alias("row"), "text").mapInArrow(_name_sets(width), shape).select("row.*", "key", "size"), "named-sets")
    links = stored(_links(texts.where("doc_id is not null"), named.where("key is not null and doc_id is not null"), width, percent, block_rows, broadcast_ids), "set-links")
    labels = named.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first")).join(components(links).withColumnRenamed("node", "key"), "key", "left")
    labels = stored(labels.withColumn("label", F.coalesce("label", "key")), "set-labels")
    smallest = stored(labels.groupBy("label").agg(F.min("first").alias("component")), "components")
    told = stored(labels.join(smallest, "label").select("key", "component"), "set-components")
    facts = named.distinct().join(told, "key", "left").select("doc_id", "tag", "size", "component")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.hash(text_col).alias("tag"))
    same = (rows.doc_id.eqNullSafe(facts.doc_id)) & (rows.tag == facts.tag)
    return rows.join(facts, same).select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns], F.col("size").alias(size_name), F.coalesce("component", rows.doc_id).alias(component_name))
