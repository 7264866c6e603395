import gzip
import re
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from rollcall.llm import jobs
from rollcall.llm.capture_index import IndexReader, FileStore, read_index_parts, url_key
from rollcall.llm.warc import ArchiveConfig, read_captures, write_archive
from tests.helpers import assert_same_rows, make_dataframe
from tests.llm.corpus import read_table_rows, with_conflicting_columns

SCHEMA = "page_id LONG, url STRING, html STRING"
SHARED, SMALL = "é" * 500, "x" * 999
# All URLs and pages are synthetic, including the one that mimics a WARC record.
PAGES = [
    (1, "http://a.example/one", SHARED),
    (2, None, SHARED),
    (2, None, SHARED),
    (30, "http://b.example/ü b\r\nWARC-Type: x", SHARED),
    (None, "http://a.example/no-id", SHARED),
    (3, "http://a.example/small", SMALL),
    (4, "https://WWW.a.example/small#top", SMALL),
    (5, "", None),
    (-6, "not an address", ""),
    (7, "http://a.example/one/more", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (8, "http://c.example/" + "long" * 5000, "word " * 1_000_000),
    *((100 + n, "http://hot.example/", f"<p>{n}") for n in range(60)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    config = ArchiveConfig(
        datetime(2020, 1, 2, tzinfo=UTC), file_bytes=2000, block_lines=3
    )
    write_archive(
        with_conflicting_columns(make_dataframe(session, SCHEMA, PAGES)),
        str(archive_dir),
        config,
    )
    return archive_dir


def test_round_trip_preserves_every_page_payload(spark, archive):
    captures_df = read_captures(
        make_dataframe(spark, SCHEMA, PAGES), str(archive), match="page"
    )
    revisits = dict.fromkeys([1, 2], ("revisit", 30))
    expected = [
        (page_id, (html or "").encode(), *revisits.get(page_id, ("response", None)))
        for page_id, _, html in PAGES
    ]
    assert_same_rows(
        captures_df.select("page_id", "payload", "record_type", "refers_to"), expected
    )


@pytest.mark.parametrize(
    "match, url, page_ids",
    [
        ("url", "http://a.example/small", [3, 4]),
        ("url", "http://a.example/one", [1]),
        ("url", "http://hot.example", range(100, 160)),
        ("url", "http://unknown.example/", []),
        ("prefix", "http://a.example/one", [1, 7]),
    ],
)
def test_read_captures_matches_by_url_or_prefix(spark, archive, match, url, page_ids):
    captures_df = read_captures(
        make_dataframe(spark, "url STRING", [(url,), (url,)]), str(archive), match
    )
    assert_same_rows(captures_df.select("page_id"), zip(page_ids))


def test_lookup_reads_one_index_file_and_one_cdx_block(spark, archive):
    read_extensions = []

    class RecordingFileStore(FileStore):
        def read(self, name, *byte_range):
            read_extensions.append(name.partition(".")[2])
            return super().read(name, *byte_range)

    parts = read_index_parts(spark, str(archive))
    index = IndexReader(RecordingFileStore(f"file:{archive}"), parts)
    assert not list(index.lines("example,hot)/ 1305 "))
    assert len(parts) > 1 and read_extensions == ["idx", "cdx.gz"]


def test_warc_files_are_readable_without_index(archive):
    records = []
    for path in (archive / "records").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            size = int(records[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            remaining = remaining[size + 4 :]
    record_types = {record["WARC-Record-ID"]: record["WARC-Type"] for record in records}
    assert [
        record_types[r["WARC-Refers-To"]] for r in records if "WARC-Profile" in r
    ] == ["response"] * 3
    assert sum(record["WARC-Type"] != "warcinfo" for record in records) == len(PAGES)
    assert {record["WARC-Date"] for record in records} == {"2020-01-02T00:00:00Z"}


def test_write_archive_raises_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(make_dataframe(spark, SCHEMA, PAGES[:1]), str(archive))


@pytest.mark.parametrize(
    "url, key",
    [
        ("http://www.A.example:80/x?b&a#top", "example,a)/x?a&b"),
        ("https://user@sub.a.example:8443", "example,a,sub:8443)/"),
        ("http://a.example/é b", "example,a)/%c3%a9%20b"),
        (None, "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_round_trip_job_returns_metadata_for_each_page(spark, small_dir):
    pages = [
        (page_id, html.encode())
        for page_id, html in read_table_rows(small_dir, "pages", "page_id", "html")
    ]
    expected = [
        (page_id, len(html), sha1(html).hexdigest(), "response", None)
        for page_id, html in pages
    ]
    assert_same_rows(jobs.archive_round_trip(spark, small_dir), expected)
