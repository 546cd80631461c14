"""The archives here are made up for the tests, some of them with deliberate damage."""

import gzip
import hashlib
import io
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col

from slackwater.llm.arc import CorruptRecord, parse_arc
from slackwater.llm.arc_conversion import convert_arc_to_warc
from slackwater.llm.warc import parse_warc, read_warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
LARGE_PAYLOAD = b"\xff\x00" * 500
HEADER_LIKE_PAYLOAD = (
    b"\nhttp://inner.example/ 0.0.0.0 20000101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
)


def record(version, url, block, date="20010203040506", media_type="text/html"):
    v2_fields = " 200 - - 0 test.arc" if version == 2 else ""
    header = f"{url} 192.0.2.1 {date} {media_type}{v2_fields} {len(block)}\n"
    return header.encode() + block + b"\n"


def make_filedesc_record(version):
    return record(
        version, "filedesc://test.arc", b"%d 0 test\nURL IP-address\n" % version
    )


@pytest.fixture(scope="module")
def legacy(tmp_path_factory):
    folder = tmp_path_factory.mktemp("legacy") / "old crawl"
    (folder / "later").mkdir(parents=True)
    v1_records = [
        make_filedesc_record(1),
        record(1, "http://a.example/copy", HTTP_HEADERS + LARGE_PAYLOAD),
        record(1, "http://a.example/copy", HTTP_HEADERS + LARGE_PAYLOAD),
        record(1, "http://a.example/with space", HTTP_HEADERS + HEADER_LIKE_PAYLOAD),
        b"stray\nlines\n",
        record(1, "http://a.example/small", HTTP_HEADERS + LARGE_PAYLOAD[1:]),
        record(1, "ftp://a.example/file", LARGE_PAYLOAD, media_type="no-type"),
    ]
    v2_records = [
        make_filedesc_record(2),
        record(
            2,
            "http://b.example/earliest",
            HTTP_HEADERS + LARGE_PAYLOAD,
            date="199912312359",
        ),
        record(2, "http://b.example/small", HTTP_HEADERS + LARGE_PAYLOAD[1:]),
        record(2, "http://b.example/empty", HTTP_HEADERS),
        record(2, "http://b.example/long", HTTP_HEADERS + LARGE_PAYLOAD * 6000),
    ]
    (folder / "first.arc").write_bytes(b"".join(v1_records))
    (folder / "later" / "second.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    return str(folder)


@pytest.mark.parametrize("version", [1, 2])
def test_splits_records_by_declared_length(version):
    _, parsed = parse_arc(
        io.BytesIO(
            make_filedesc_record(version) + record(version, "a b", HEADER_LIKE_PAYLOAD)
        )
    )
    assert (parsed.version, parsed.url, parsed.block) == (
        version,
        "a b",
        HEADER_LIKE_PAYLOAD,
    )
    assert parsed.position == len(make_filedesc_record(version))
    assert parsed.date == datetime(2001, 2, 3, 4, 5, 6, tzinfo=timezone.utc)


def test_reports_corrupt_records_and_continues_parsing():
    records = (
        record(1, "wrong", b"x")
        + record(2, "good", b"y")
        + record(2, "cut", LARGE_PAYLOAD)[:-9]
    )
    content = make_filedesc_record(2) + records
    actual = [
        getattr(item, "url", None) or item.reason
        for item in parse_arc(io.BytesIO(content))
    ]
    assert actual[1:] == ["malformed header", "good", "truncated record"]
    *_, last = parse_arc(
        gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(content)[:-20]))
    )
    assert isinstance(last, CorruptRecord) and last.reason == "broken compression"


def test_converts_archives_and_writes_large_duplicates_as_revisits(
    spark, legacy, tmp_path
):
    report_df = convert_arc_to_warc(spark, legacy, str(tmp_path / "new"))
    assert [row[2:] for row in sorted(report_df.collect())] == [(6, 2, 1), (5, 0, 0)]
    records = read_warc(spark, str(tmp_path / "new")).collect()
    assert (
        all(row.intact for row in records)
        and len({row.record_id for row in records}) == 11
    )
    assert sorted((r.url, r.record_type, r.payload) for r in records if r.url) == [
        ("ftp://a.example/file", "resource", LARGE_PAYLOAD),
        ("http://a.example/copy", "revisit", b""),
        ("http://a.example/copy", "revisit", b""),
        ("http://a.example/small", "response", LARGE_PAYLOAD[1:]),
        ("http://a.example/with%20space", "response", HEADER_LIKE_PAYLOAD),
        ("http://b.example/earliest", "response", LARGE_PAYLOAD),
        ("http://b.example/empty", "response", b""),
        ("http://b.example/long", "response", LARGE_PAYLOAD * 6000),
        ("http://b.example/small", "response", LARGE_PAYLOAD[1:]),
    ]
    original = next(row for row in records if row.url == "http://b.example/earliest")
    revisits = {(row.refers_to, row.payload_sha1) for row in records if row.refers_to}
    assert revisits == {(original.record_id, hashlib.sha1(LARGE_PAYLOAD).hexdigest())}

    with gzip.open(tmp_path / "new" / "first.arc.warc.gz") as stream:
        (warcinfo, _), (revisit, block), *_ = parse_warc(stream)
    assert warcinfo["warc-type"] == "warcinfo" and block == HTTP_HEADERS
    assert revisit["warc-date"] == "2001-02-03T04:05:06Z"
    assert revisit["warc-refers-to-date"] == "1999-12-31T23:59:00Z"
    assert revisit["warc-ip-address"] == "192.0.2.1"


def test_record_ids_are_deterministic_and_precedence_selects_response(
    spark, legacy, tmp_path
):
    convert_arc_to_warc(spark, legacy, str(tmp_path / "by-date"))
    convert_arc_to_warc(spark, legacy, str(tmp_path / "by-url"), precedence=col("url"))
    by_date, by_url = (
        read_warc(spark, str(tmp_path / name)).drop("payload").collect()
        for name in ("by-date", "by-url")
    )
    assert {row.record_id for row in by_date} == {row.record_id for row in by_url}
    revisit_urls = sorted(row.url for row in by_url if row.refers_to)
    assert revisit_urls == ["http://a.example/copy", "http://b.example/earliest"]


def test_identical_files_in_different_folders_get_distinct_record_ids(spark, tmp_path):
    content = make_filedesc_record(1) + record(
        1, "http://a.example/", HTTP_HEADERS + LARGE_PAYLOAD
    )
    for mirror in ("east", "west"):
        (tmp_path / "old" / mirror).mkdir(parents=True)
        (tmp_path / "old" / mirror / "crawl.arc").write_bytes(content)
    convert_arc_to_warc(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    records = read_warc(spark, str(tmp_path / "new")).collect()
    by_type = {row.record_type: row for row in records}
    assert len({row.record_id for row in records}) == len(records) == 4
    assert by_type["revisit"].refers_to == by_type["response"].record_id


def test_malformed_digest_invalidates_only_its_own_record(spark, tmp_path):
    template = (
        b"WARC/1.1\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    )
    digests = [b"0!", hashlib.sha1(b"x").hexdigest().encode()]
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(template % digest for digest in digests)
    )
    assert [row.intact for row in read_warc(spark, str(tmp_path)).collect()] == [
        False,
        True,
    ]


def test_rejects_existing_target(spark, legacy, tmp_path):
    with pytest.raises(FileExistsError):
        convert_arc_to_warc(spark, legacy, str(tmp_path))


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "new")).count() == 0
    assert read_warc(spark, str(tmp_path / "new")).count() == 0
