"""A two-level CDX index of web captures, queried in place using range reads.

Index lines start with a URL key with the host reversed, so a site's captures sort together.
Spark sorts the lines into parts. Each part consists of a file of independently compressed blocks
and a sparse index holding the first line of each block. A lookup binary-searches the sparse
index, then reads and decompresses only the blocks that may contain a match.
"""

from __future__ import annotations

import json
import re
import string
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.tasks import Batches, Columns, map_batches
from rollcall.sources.folders import Folder

BLOCK_LINES = 1000
GZIP_WBITS = 16 + zlib.MAX_WBITS

_PARTS_FILE = "index/parts.json"
_URL_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9+.-]*):)?//(?:[^/?#]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}
_URL_SAFE_CHARS = string.punctuation.replace("<", "").replace(">", "")


def escape_url(url: str | None) -> str:
    """Percent-encode a URL as printable ASCII without spaces; ``about:blank`` if null or empty."""
    return quote(url, _URL_SAFE_CHARS) if url else "about:blank"


def url_key(url: str | None) -> str:
    """Return a URL's SURT sort key: ``http://www.A.org:80/x?b&a#top`` becomes ``org,a)/x?a&b``."""
    url = escape_url(url).lower()
    if not (url_match := _URL_PATTERN.match(url)):
        return url
    scheme, authority, path, query = url_match.groups("")
    host, port = re.fullmatch(r"(.*?)(:\d+|)", authority).groups()
    labels = re.sub(r"^www\d*\.", "", host).strip(".").split(".")
    port = "" if port == _DEFAULT_PORTS.get(scheme) else port
    query = query and "?" + "&".join(sorted(query.split("&")))
    return f"{','.join(reversed(labels))}{port}){path or '/'}{query}"


class FileStore:
    """Executor-side access to a shared folder on a mounted disk or any Arrow filesystem."""

    def __init__(self, folder: str):
        if folder.startswith("file:"):
            self._files = fs.LocalFileSystem()
            self._root = folder.removeprefix("file:")
        else:
            self._files, self._root = fs.FileSystem.from_uri(
                re.sub("^s3a:", "s3:", folder)
            )
        self._opened = lru_cache(64)(self._files.open_input_file)

    def create(self, name: str) -> pa.NativeFile:
        path = f"{self._root}/{name}"
        self._files.create_dir(path.rpartition("/")[0])
        return self._files.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        file = self._opened(f"{self._root}/{name}")
        return file.read_at(file.size() - offset if length is None else length, offset)


def write_index(
    lines_df: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Sort the ASCII column ``line`` into an index under ``folder``, which must not have one yet.

    Each task attempt writes to a unique file name. The manifest lists only parts from attempts
    that Spark accepted and is published last, so readers never see a partial index.
    """
    target = Folder(lines_df.sparkSession, folder)
    write_part = partial(_write_part, target.path, block_lines)
    parts = map_batches(
        lines_df.orderBy("line"), write_part, "first STRING, name STRING"
    ).collect()
    if not target.publish_text(_PARTS_FILE, json.dumps(sorted(parts))):
        raise FileExistsError(f"{folder} already has an index")


def has_index(spark: SparkSession, folder: str) -> bool:
    return Folder(spark, folder).has(_PARTS_FILE)


def read_index_parts(spark: SparkSession, folder: str) -> list[list[str]]:
    """Return the first line and name of each part; there is one per non-empty partition."""
    return json.loads(Folder(spark, folder).read_text(_PARTS_FILE))


class IndexReader:
    """Per-task index reader. Sparse indexes and blocks are LRU-cached, so query in key order."""

    def __init__(self, store: FileStore, parts: list[list[str]]):
        self._store, self._parts = store, parts
        self._directory = lru_cache(16)(self._read_directory)
        self._block = lru_cache(64)(self._read_block)

    def lines(self, prefix: str) -> Iterator[str]:
        """Yield all lines that start with ``prefix``, in sorted order."""
        for _, part in _find_entries_for_prefix(self._parts, prefix):
            for _, offset, length in _find_entries_for_prefix(
                self._directory(part), prefix
            ):
                lines = self._block(part, int(offset), int(length))
                yield from lines[
                    bisect_left(lines, prefix) : bisect_left(lines, prefix + "\x7f")
                ]

    def _read_directory(self, part: str) -> list[list[str]]:
        lines = self._store.read(f"index/{part}.idx").decode().splitlines()
        return [line.rsplit("\t", 2) for line in lines]

    def _read_block(self, part: str, offset: int, length: int) -> list[str]:
        block = self._store.read(f"index/{part}.cdx.gz", offset, length)
        return zlib.decompress(block, GZIP_WBITS).decode().splitlines()


def _find_entries_for_prefix(
    entries: Sequence[Sequence[str]], prefix: str
) -> Sequence[Sequence[str]]:
    """Return the entries, each keyed by its first line, whose range may contain ``prefix``."""
    start, stop = (bisect_left(entries, [bound]) for bound in (prefix, prefix + "\x7f"))
    return entries[max(start - 1, 0) : stop]


def _write_part(folder: str, block_lines: int, batches: Batches) -> Iterator[Columns]:
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    if (first_line := next(lines, None)) is None:
        return
    store, part = FileStore(folder), uuid.uuid4().hex
    with (
        store.create(f"index/{part}.cdx.gz") as data_file,
        store.create(f"index/{part}.idx") as index_file,
    ):
        for block in batched(chain([first_line], lines), block_lines):
            gzip_member = zlib.compress(
                "\n".join([*block, ""]).encode(), wbits=GZIP_WBITS
            )
            index_file.write(
                f"{block[0]}\t{data_file.tell()}\t{len(gzip_member)}\n".encode()
            )
            data_file.write(gzip_member)
    yield [first_line], [part]
