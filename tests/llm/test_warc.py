import base64
import gzip
import hashlib
import itertools

import pytest
from pyspark.errors import PythonException

from riskloom.llm import queries
from riskloom.llm.warc import read_archives, write_archives
from riskloom.llm.warc_format import render_record
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Synthetic record to embed in other records' payloads, where it must not be parsed as a record.
FAKE_WARC_RECORD = render_record(
    {"WARC-Type": "response", "Page-Id": -1}, b"not a real record"
)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_duplicate_payloads_become_revisit_records_referring_to_max_id(spark, tmp_path):
    htmls = [
        "<p>é</p>",
        None,
        "<p>é</p>",
        "",
        generate_text(1, 60_000),
        "<p>é</p>",
        FAKE_WARC_RECORD.decode(),
    ]
    rows = [
        (n, None if n else "http://a.example/\r\nPage-Id: 9", h)
        for n, h in enumerate(htmls)
    ]
    rows += [rows[0], rows[5], (None, None, "")]
    with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    refers_to = {0: 5, 2: 5, 1: 3, None: 3}
    expected = [
        (
            n,
            len((h or "").encode()),
            digest(h),
            "revisit" if n in refers_to else "response",
        )
        + (refers_to.get(n),)
        for n, _, h in rows
    ]
    actual = map(tuple, queries.warc_round_trip(spark, str(tmp_path)).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "pack", [bytes, lambda record: gzip.compress(record, compresslevel=0)]
)
def test_ignores_records_embedded_in_payloads(spark, tmp_path, pack):
    payloads = [
        pack(FAKE_WARC_RECORD) * (i % 7) + b"WARC/1.1\r\n" * (i % 2) for i in range(12)
    ]
    records = [
        pack(render_record({"WARC-Type": "resource"}, payload)) for payload in payloads
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    actual = read_archives(spark, str(tmp_path), split_bytes=400).select(
        "offset", "payload"
    )
    offsets = itertools.accumulate(map(len, records[:-1]), initial=0)
    assert sorted(map(tuple, actual.collect())) == list(
        zip(offsets, payloads, strict=True)
    )


def test_reports_truncated_record(spark, tmp_path):
    # Deliberately truncated for the test.
    (tmp_path / "cut.warc").write_bytes(FAKE_WARC_RECORD + FAKE_WARC_RECORD[:-9])
    with pytest.raises(PythonException, match=f"at byte {len(FAKE_WARC_RECORD)}"):
        read_archives(spark, str(tmp_path)).collect()
    lenient_df = read_archives(spark, str(tmp_path), strict=False).select(
        "offset", "record_type"
    )
    assert sorted(map(tuple, lenient_df.collect())) == [
        (0, "response"),
        (len(FAKE_WARC_RECORD), "damaged"),
    ]


def test_skips_dedup_for_small_payloads_and_rejects_non_empty_output_dir(
    spark, tmp_path
):
    pages = spark.createDataFrame(
        [(1, "http://a.example/", "ab"), (2, None, "ab")], PAGE_SCHEMA
    )
    assert (
        write_archives(pages, str(tmp_path), min_revisit_bytes=3, compress=False) == 2
    )
    records = read_archives(spark, str(tmp_path)).select(
        "url", "record_type", "payload"
    )
    assert sorted(map(tuple, records.collect())) == [
        ("about:blank", "response", b"ab"),
        ("http://a.example/", "response", b"ab"),
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "none"))
        == 0
    )
    assert read_archives(spark, str(tmp_path / "none")).collect() == []
