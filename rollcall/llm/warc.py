"""Write pages to WARC 1.1 files with a capture index, and read them back by URL.

An archive is a folder containing ``records/*.warc.gz`` and ``index/``. Each record is a separate
gzip member, so it can be read by offset and length. Large payloads are deduplicated: one page
stores the payload, and the other pages get revisit records that point to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    sha2,
    shiftright,
    when,
)

from rollcall.llm import capture_index
from rollcall.llm.capture_index import (
    GZIP_WBITS,
    IndexReader,
    FileStore,
    escape_url,
    url_key,
)
from rollcall.llm.joins import enriched
from rollcall.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    chunks,
    map_batches,
    encode_utf8,
    written,
)
from rollcall.sources.folders import Folder

# The profile that the WARC standard defines for a revisit of an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_NO_ID = "-"
_CAPTURE_SCHEMA = """
    page_id LONG, url STRING, record_type STRING, refers_to LONG, captured STRING, payload BINARY"""


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing an archive.

    Payloads of at least ``revisit_bytes`` are deduplicated. Files roll over once they reach
    ``file_bytes``, and may exceed that size.
    """

    captured: datetime = field(default_factory=partial(datetime.now, UTC))
    revisit_bytes: int = 1000
    file_bytes: int = 1 << 30
    block_lines: int = capture_index.BLOCK_LINES
    gzip_level: int = 3


def write_archive(
    pages: DataFrame, folder: str, archiving: ArchiveConfig | None = None
) -> None:
    """Write a new archive with one record per ``page_id``, ``url`` and ``html`` row.

    Among pages with the same large payload, the highest id gets the response record and the others
    get revisit records. Null HTML becomes an empty payload, a null URL becomes ``about:blank``,
    and a page without an id is always a response. Duplicate rows produce duplicate records; other
    columns are ignored. A failed task may leave an orphan file, but the index never references it.
    """
    spark = pages.sparkSession
    archiving = archiving or ArchiveConfig()
    if capture_index.has_index(spark, folder):
        raise FileExistsError(f"{folder} already holds an archive")
    pages = pages.select(
        col("page_id").cast("bigint"), "url", encode_utf8("html").alias("payload")
    )
    can_dedupe = (F.length("payload") >= archiving.revisit_bytes) & col(
        "page_id"
    ).isNotNull()
    pages = pages.withColumn("content", when(can_dedupe, sha2("payload", 256)))
    agg_exprs = expr("max(struct(page_id, url)) AS original"), expr("count(*) AS pages")
    originals = pages.filter(can_dedupe).groupBy("content").agg(*agg_exprs)
    originals = written(originals.filter("pages > 1").drop("pages"))
    write_records = partial(_write_records, Folder(spark, folder).path, archiving)
    records = enriched(pages, originals, "content").drop("content")
    index_lines = written(map_batches(records, write_records, "line STRING"))
    capture_index.write_index(index_lines, folder, archiving.block_lines)


def read_captures(requests: DataFrame, folder: str, match: str = "url") -> DataFrame:
    """Look up ``requests`` in the index and return the matching records with full payloads.

    ``match`` is ``url`` for all captures of the row's URL, ``page`` to also match on ``page_id``,
    or ``prefix`` for all URLs that start with it. Requests are deduplicated, and unmatched ones
    return no rows. The output columns are ``page_id``, ``url``, ``record_type``, ``refers_to``
    (the page a revisit points to), ``captured`` and ``payload``.
    The read fails if a payload does not match its recorded digest.
    """
    if match not in ("page", "url", "prefix"):
        raise ValueError(f"unknown kind of match: {match}")

    def to_url_keys(urls: pa.Array) -> pa.Array:
        return pa.array(map(url_key, urls.to_pylist()), pa.string())

    prefix = arrow_udf(to_url_keys, "string")("url")
    if match == "page":
        page_id = coalesce(col("page_id").cast("string"), lit(_NO_ID))
        prefix = concat_ws(" ", prefix, page_id)
    if match != "prefix":
        prefix = concat(prefix, lit(" "))
    prefixes = written(requests.select(prefix.alias("prefix")).distinct()).orderBy(
        "prefix"
    )
    spark = requests.sparkSession
    archive = Folder(spark, folder).path, capture_index.read_index_parts(spark, folder)
    locations = map_batches(
        prefixes, partial(_search_index, *archive), "file STRING, at LONG, length LONG"
    )
    # Reading in file order avoids random seeks and spreads a heavily captured URL across tasks.
    # Pin the partition count, as Spark would size partitions by these tiny rows, not the records.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = locations.repartition(num_partitions, "file", shiftright("at", 16))
    sorted_locations = partitioned.sortWithinPartitions("file", "at")
    return map_batches(
        sorted_locations, partial(_read_records, *archive), _CAPTURE_SCHEMA
    )


def _write_records(
    folder: str, archiving: ArchiveConfig, batches: Batches
) -> Iterator[Columns]:
    """Write a partition's pages to new WARC files and yield an index line for each record."""
    store = FileStore(folder)
    date = f"{archiving.captured.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    compress = partial(zlib.compress, level=archiving.gzip_level, wbits=GZIP_WBITS)
    chunk_iter = chunks(batches, "payload", min(CHUNK_BYTES, archiving.file_bytes))
    for first_chunk in chunk_iter:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        with store.create(f"records/{filename}") as file:
            file.write(compress(_build_warcinfo_record(filename, date)))
            for chunk in chain([first_chunk], chunk_iter):
                index_lines = []
                for page in chunk.to_pylist():
                    gzip_member = compress(_build_page_record(date=date, **page))
                    key = _capture_key(page["url"], page["page_id"])
                    index_lines.append(
                        f"{key}{filename} {file.tell()} {len(gzip_member)}"
                    )
                    file.write(gzip_member)
                yield [index_lines]
                if file.tell() >= archiving.file_bytes:
                    break


def _capture_key(url: str | None, page_id: int | None) -> str:
    return f"{url_key(url)} {_NO_ID if page_id is None else page_id} "


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: rollcall\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    digest = _digest(payload)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload) + _BLANK_LINE
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": escape_url(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page_id:
        return _serialize_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": escape_url(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(headers | revisit_headers, http_header)


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    warc_header = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return b"".join([warc_header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_location(line: str) -> tuple[str, int, int]:
    filename, offset, length = line.split(" ")[2:]
    return filename, int(offset), int(length)


def _search_index(
    folder: str, parts: list[list[str]], batches: Batches
) -> Iterator[Columns]:
    index = IndexReader(FileStore(folder), parts)
    prefixes = chain.from_iterable(batch["prefix"].to_pylist() for batch in batches)
    index_lines = chain.from_iterable(map(index.lines, prefixes))
    return _to_column_batches(
        (_parse_location(line), len(line)) for line in index_lines
    )


def _read_records(
    folder: str, parts: list[list[str]], batches: Batches
) -> Iterator[Columns]:
    store = FileStore(folder)
    index = IndexReader(store, parts)

    @lru_cache(8)
    def read_original_payload(url: str, page_id: int) -> bytes:
        return _read_warc_record(
            store, *_parse_location(next(index.lines(_capture_key(url, page_id))))
        )[1]

    def read_capture(location: dict) -> tuple[tuple, int]:
        headers, payload = _read_warc_record(store, *location.values())
        page_id, refers_to = (
            int(headers[name]) if name in headers else None
            for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
        )
        if refers_to is not None:
            payload = read_original_payload(
                headers["WARC-Refers-To-Target-URI"], refers_to
            )
        if _digest(payload) != headers["WARC-Payload-Digest"]:
            raise ValueError(f"damaged record: {location}")
        url, record_type, date = (
            headers[name] for name in ("WARC-Target-URI", "WARC-Type", "WARC-Date")
        )
        return (page_id, url, record_type, refers_to, date, payload), len(
            payload
        ) + location["length"]

    return _to_column_batches(
        map(read_capture, chain.from_iterable(batch.to_pylist() for batch in batches))
    )


def _read_warc_record(
    store: FileStore, filename: str, offset: int, length: int
) -> tuple[dict[str, str], bytes]:
    """Read one record and return its WARC headers and HTTP body."""
    record = zlib.decompress(
        store.read(f"records/{filename}", offset, length), GZIP_WBITS
    )
    warc_header, _, rest = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    return headers, rest[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]


def _to_column_batches(sized_rows: Iterable[tuple[tuple, int]]) -> Iterator[Columns]:
    rows, total_bytes = [], 0
    for row, size in sized_rows:
        rows.append(row)
        total_bytes += size
        if total_bytes >= CHUNK_BYTES:
            yield list(map(list, zip(*rows)))
            rows, total_bytes = [], 0
    if rows:
        yield list(map(list, zip(*rows)))
