import hashlib

import pytest

from tabsynth.llm.warc_archive import read_archive, write_archive
from tabsynth.session import scratch_path


def test_round_trip(spark):
    long, other = "<p>é</p>" * 200, "<b>" * 400  # made-up pages
    pages = [(1, "http://a/1", long), (2, None, long), (3, "http://a/3", long), (4, "x\r\nWARC-Type: fake", "short"), (5, "http://a/5", "short"), (6, "u", None), (7, "u", ""), (8, "u", other), (8, "u", other), (None, "u", "no id"), (None, "u", long)]
    folder = scratch_path(spark, "archive")
    write_archive(spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, address string").repartition(3), folder)
    rows = read_archive(spark, folder).collect()
    assert len(rows) == len(pages)
    assert spark.read.parquet(folder + "/payloads").count() == 5
    refers = {1: 3, 2: 3}
    want = []
    for i, _, html in pages:
        body = (html or "").encode()
        want.append((i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if i in refers else "response", refers.get(i)))
    assert sorted(map(str, want)) == sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in rows)
    for r in rows:
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n") and rest.endswith(b"\r\n\r\n")
        assert int(fields["Content-Length"]) == len(rest) - 4
        assert fields["WARC-Type"] == r.record_type
        assert r.record_type == "revisit" or rest[:-4] == bytes(r.payload)


def test_damage_is_noticed(spark):
    folder = scratch_path(spark, "archive")
    write_archive(spark.createDataFrame([(1, "u", "page")], "page_id long, url string, html string"), folder)
    spark.sql("select sha2('page', 256) address, binary('pagE') payload").write.mode("overwrite").parquet(folder + "/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, folder).collect()


def test_empty_table(spark):
    folder = scratch_path(spark, "archive")
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archive(spark, folder).count() == 0
