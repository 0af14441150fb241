"""Tables written to the shared work folder, to cut lineage between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabsynth.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    A lost executor then costs a reread, not a recomputation of all that came before.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
