"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsynth.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the smallest node it is connected to.

    Returns ``node`` and ``label``.  Each pass takes the smallest label among a
    node's neighbours and then follows that label once, so a chain shortens by
    half; passes go on until no label changes.  Nodes with very many links
    are pre-aggregated and joined as stored tables, which Spark can split.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        lower = stored(labels.union(seen).groupBy("node").agg(F.min("label").alias("label"), F.max("label").alias("most")), "labels")
        if lower.where("label != most").isEmpty():
            return lower.select("node", "label")
        labels = lower.select("node", "label")
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = stored(labels.join(onward, "label").select("node", F.col("next").alias("label")), "labels")
