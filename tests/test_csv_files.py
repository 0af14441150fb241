import math
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabsynth.jobs import segments
from tabsynth.sources.brand_export import load_clean_brands

SHAPE = StructType().add("id", "long").add("name", "string").add("amount", "double").add("flag", "integer")


def test_segment_export_holds_every_clean_brand(spark, odd):
    got = segments.segment_export(spark, odd)
    clean = load_clean_brands(spark, odd)
    assert got.count() == clean.count()
    for column in ("company_name", "revenues", "electric_vehicles_percent"):
        value = F.nullif(F.col(column).cast("string"), F.lit(""))
        want = clean.select("brand_id", value.alias("v"))
        assert want.exceptAll(got.select("brand_id", value.alias("v"))).isEmpty()
    assert got.where("(cluster is null) != (segment_label is null)").isEmpty()
