import pytest
from pyspark.sql import functions as F

from recobro.llm.warc import base32_sha1, page_id_of, read_pages, read_records, reassemble, write_archives

SCHEMA = "page_id long, url string, html string"


def test_round_trip(spark, tmp_path):
    long_page = "".join(f"<p>línea {k}\r\n\r\nWARC/1.1\n</p>" for k in range(9000))
    rows = [(1, "http://a/é b", "same"), (2, "http://b", "same"), (9, None, "same"), (3, "u", long_page), (4, "u", None), (5, "u", ""), (6, "u", "own\r\n")]
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/a")
    assert read_records(spark, f"{tmp_path}/a").where("record_type = 'continuation'").count() > 3
    got = read_pages(spark, f"{tmp_path}/a").withColumns({"page_id": page_id_of("record_id"), "refers": page_id_of("refers_to")}).collect()
    payload = {i: (html or "").encode() for i, _, html in rows}
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in got} == {i: (len(x), base32_sha1(x)) for i, x in payload.items()}
    assert {r.page_id: r.refers for r in got if r.record_type == "revisit"} == {1: 9, 2: 9, 4: 5}
    assert all(bytes(r.payload) == payload[r.page_id] for r in got if r.record_type == "response")


def test_missing_segment_is_noticed(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "u", "x" * 200_000)], SCHEMA), f"{tmp_path}/a")
    records = read_records(spark, f"{tmp_path}/a")
    assert reassemble(records).first().parts is not None
    assert reassemble(records.where(F.col("segment") != 2)).first().parts is None


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    rows = [(1, "u", "x"), (1, "u", "x"), (None, "v", "x"), (7, "w", "y")]
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/a")
    got = read_pages(spark, f"{tmp_path}/a").collect()
    assert len(got) == 4 and {r.record_type for r in got} == {"response"}


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/a")
    assert read_pages(spark, f"{tmp_path}/a").count() == 0
