import hashlib
import struct
from pathlib import Path

import pytest
import zstandard

from tests.llm.support import by_id, random_text
from tests.support import START_TIME, rows
from touchline.llm import queries, warc

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(
    body=b"hello",
    version=b"WARC/1.0",
    date=b"WARC-Date: 2024-08-01T00:00:00Z\r\n",
    length=None,
):
    length = length or b"%d" % len(body)
    headers = (
        b"WARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\n%scontent-length: %s"
        % (date, length)
    )
    return b"%s\r\n%s\r\n\r\n%s\r\n\r\n" % (version, headers, body)


def read(spark, folder, *frames, **options):
    Path(folder, "hand made.warc.zst").write_bytes(b"".join(frames))
    records = by_id(
        warc.read_archives(warc.list_archives(spark, str(folder)), **options), "offset"
    )
    return [row["error"] or row["payload"] for row in records]


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(spark, output):
    html_by_page_id = {
        9: "é" * 50,
        3: "é" * 50,
        5: "é" * 50,
        1: "x" * 99,
        2: "x" * 99,
        4: None,
        6: "",
        -7: "a\r\n\r\nWARC/1.1",
    }
    pages = spark.createDataFrame(
        [
            (page_id, None, html)
            for page_id, html in [*html_by_page_id.items(), (None, "z")]
        ]
        * 2,
        PAGES_SCHEMA,
    )
    pages.selectExpr("*", "1 AS digest", "2 AS payload", "3 AS original").write.parquet(
        f"{output}/pages.parquet"
    )
    revisits = dict.fromkeys((5, 9), ("revisit", 3))
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *revisits.get(page_id, ("response", None)),
        )
        for page_id, payload in sorted(
            (page_id, (html or "").encode())
            for page_id, html in html_by_page_id.items()
        )
    ]
    assert rows(queries.archive_report(spark, output)) == expected


def test_pages_round_trip_through_multiple_archives(spark, output):
    pages = [
        (page_id, f"http://a.example/{page_id}", random_text(page_id, 900))
        for page_id in range(600)
    ]
    pages += [(600, "http://a.example/é \r\nWARC-Type: x", "<p>" * 1_000_000)]
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1)
    manifest = warc.write_archives(pages_df, output, START_TIME, archive_bytes=1000)
    assert rows(
        warc.write_archives(pages_df, output, START_TIME, archive_bytes=1000)
    ) == rows(manifest)
    assert len(list(Path(output).iterdir())) == manifest.count() > 1
    assert Path(output, "pages-0.warc.zst").read_bytes()[:4] == bytes.fromhex(
        "5d2a4d18"
    )

    records = warc.read_archives(warc.list_archives(spark, output)).withColumn(
        "page_id", warc.extract_page_id("record_id")
    )
    assert rows(records, "page_id payload") == [
        (page_id, html.encode()) for page_id, _, html in pages
    ]
    assert rows(records.filter("page_id = 600"), "url date") == [
        ("http://a.example/%C3%A9%20%0D%0AWARC-Type:%20x", "2024-08-01T00:00:00Z")
    ]


def test_empty_input_produces_no_records(spark, output):
    assert (
        rows(
            warc.read_archives(
                warc.write_archives(
                    spark.createDataFrame([], PAGES_SCHEMA), output, START_TIME
                )
            )
        )
        == []
    )


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_plain_or_compressed_dictionary(spark, tmp_path, pack):
    bodies = [random_text(seed, 60).encode() for seed in range(100)]
    dictionary = zstandard.train_dictionary(2000, list(map(record, bodies)))
    dictionary_bytes = pack(dictionary.as_bytes())
    frames = [
        zstandard.ZstdCompressor(dict_data=dictionary).compress(record(body))
        for body in bodies
    ]
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    assert (
        read(
            spark,
            tmp_path,
            struct.pack("<II", 0x184D2A5D, len(dictionary_bytes)),
            dictionary_bytes,
            *frames,
            extension_frame,
        )
        == bodies
    )
    assert read(spark, tmp_path, *frames[:2]) == ["unreadable frame"] * 2


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    # These records are corrupted on purpose for the test.
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid_frame = compress(record())
    wrong_digest_header = b"WARC-Payload-Digest: sha256:%s\r\n" % (b"0" * 64)
    expected_by_frame = {
        struct.pack("<II", 0x184D2A5D, 9) + b"not a one": "unreadable dictionary",
        compress(record(length=b"4")): "wrong content length",
        compress(record(length=b"five")): "wrong content length",
        compress(record() * 2): "wrong content length",
        compress(record(date=b"")): "missing warc-date",
        compress(record(date=b"no colon\r\n")): "malformed headers",
        compress(
            record(date=b"WARC-Date: 1\r\n" + wrong_digest_header)
        ): "wrong payload digest",
        compress(record(version=b"WARC/9")): "unknown version",
        compress(record(b"x" * 2000)): "record too large",
        valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]): "unreadable frame",
        valid_frame: b"hello",
        valid_frame[:-9]: "truncated frame",
    }
    assert read(spark, tmp_path, *expected_by_frame, most_record_bytes=1000) == list(
        expected_by_frame.values()
    )


def test_translates_hadoop_uri_schemes_and_rejects_unsupported_ones():
    assert (
        warc.to_arrow_uri("s3a://bucket/my crawl/a.warc.zst")
        == "s3://bucket/my%20crawl/a.warc.zst"
    )
    assert warc.to_arrow_uri("hdfs://name:8020/crawl") == "hdfs://name:8020/crawl"
    with pytest.raises(ValueError, match="cannot be kept on ftp"):
        warc.to_arrow_uri("ftp://host/crawl")
