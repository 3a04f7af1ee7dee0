"""Web archives (WARC): write pages as archives, and audit replicas with hash trees.

Every record of an archive is hashed.  The hashes of the records that begin in
the same range of offsets are hashed together, then those of neighbouring
ranges, up to one root per archive.  Two replicas are compared root by root;
only branches that differ are followed down, so damage is located after
reading few hashes of the trees.

Every record is a gzip member of its own, so a damaged one leaves the others
readable.  Records that only begin elsewhere, since one before them grew or
shrank, are told from damaged ones by their hashes.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from copy import copy
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driverlens.session import output_path, ship_package

ARCHIVE_BYTES = 32 * 1024 * 1024
RANGE_BITS = 16  # records that begin in the same 64 KB share a node
FANOUT_BITS = 8  # 256 nodes share a parent
LEVELS = 4  # up to ranges of 2 ** 40 bytes, more than an archive holds

_MEMBER = b"\x1f\x8b\x08"
_MEMBER_BYTES = 1 << 23
_READ_BYTES = 1 << 14
_HEADER_BYTES = 1 << 16
_LENGTH = re.compile(rb"\r\nContent-Length: *([0-9]{1,18})\r\n", re.IGNORECASE)
_NEXT_RECORD = b"\r\n\r\nWARC/"


def _record(date: str) -> Column:
    """A page as WARC resource record, without the empty lines that end it."""
    html = F.coalesce("html", F.lit(""))
    digest = F.md5(F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    uuid = F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"),
        uuid,
        F.lit(f">\r\nWARC-Date: {date}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20"), F.lit("\r\n")), F.lit("")),
        F.lit("Content-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
        html,
    )


def pack_record(record: bytes) -> bytes:
    """The record as a gzip member of its own; only one of more than 8 MB takes several."""
    members = []
    for at in range(0, max(len(record), 1), _MEMBER_BYTES):
        packer = zlib.compressobj(wbits=31)
        members += [packer.compress(record[at : at + _MEMBER_BYTES]), packer.flush()]
    return b"".join(members)


def count_archives(pages: DataFrame, size: int = ARCHIVE_BYTES) -> int:
    """How many archives of about ``size`` bytes of HTML the pages fill."""
    return int((pages.agg(F.sum(F.octet_length("html").cast("long"))).first()[0] or 0) // size + 1)


def pack_pages(pages: DataFrame, archives: int, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """``(page_id, archive, value)``: every page as a packed record, dealt to archives by a hash of its id and url."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("binary")
    def pack(records: pd.Series) -> pd.Series:
        return records.map(lambda r: pack_record(f"{r}\r\n\r\n".encode()))

    archive = F.pmod(F.xxhash64("page_id", "url"), F.lit(archives)).cast("int")
    return pages.select("page_id", archive.alias("archive"), pack(_record(date)).alias("value"))


def write_packed(packed: DataFrame, archives: int, path: str) -> None:
    """Write ``packed(page_id, archive, value)`` as one file per archive, ordered by id.

    A column ``replicas`` of names writes several sets of archives at once:
    each row goes to those it names, under ``replica=<name>``.
    """
    spark, folders = packed.sparkSession, ["archive"]
    dealt = packed.repartitionById(archives, F.col("archive"))
    if "replicas" in packed.columns:
        folders = ["replica", "archive"]
        dealt = dealt.withColumn("replica", F.explode("replicas"))  # after the shuffle, which moves shared rows once
    ordered = dealt.sortWithinPartitions(*folders, "page_id", "value")
    # A member ends with the highest byte of its length, which is 0 up to 16 MB: the text writer puts it
    # back as line separator, and so writes the members as they are.
    value = F.expr("substring(value, 1, octet_length(value) - 1)").cast("string")
    ordered.select(*folders, value.alias("value")).write.partitionBy(*folders).text(path, lineSep="\0")
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for file in files.globStatus(hadoop.Path(path, "*=*/" * (len(folders) - 1) + "archive=*/part-*.txt")):
        written = file.getPath()
        if not files.rename(written, hadoop.Path(written.getParent(), written.getName().removesuffix(".txt") + ".warc.gz")):
            raise OSError(f"cannot name {written.toString()} as an archive")


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", size: int = ARCHIVE_BYTES) -> None:
    """Write ``pages(page_id, url, html, ...)`` as gzipped WARC files of about ``size`` bytes of HTML.

    Pages are dealt to archives by a hash of their id and url, and ordered by id.  Null
    pages give records without content, repeated rows repeated records; other
    columns are not written.
    """
    archives = count_archives(pages, size)
    write_packed(pack_pages(pages, archives, date), archives, path)


class RecordHasher:
    """Hashes the records of an archive as its content arrives, and holds none of them.

    A record ends where its header says, if another one begins there, and else
    where the next one begins behind two empty lines.  ``records`` holds
    ``(offset, length, hash)`` of those that ended, empty lines included.
    """

    def __init__(self) -> None:
        self.records: list[tuple[int, int, str]] = []
        self._start = self._size = 0  # of the record at hand
        self._hash = hashlib.sha256()
        self._rest = b""  # arrived, but not hashed yet
        self._left: int | None = None  # bytes of content to come; None before the header is read

    def branch(self) -> RecordHasher:
        """A hasher that goes on from here; only one of the two may be used further."""
        other = copy(self)
        other._hash = self._hash.copy()
        return other

    def feed(self, data: bytes) -> None:
        data, at = self._rest + data, 0
        while at < len(data):
            if self._left is None:
                header = data.find(b"\r\n\r\n", at)
                if header < 0 and len(data) - at < _HEADER_BYTES:
                    break
                length = _LENGTH.search(data, at, header + 2) if header >= 0 else None
                self._left = int(length[1]) if length else 0
                end = header + 4 if length else at
            elif self._left:
                end = min(at + self._left, len(data))
                self._left -= end - at
            else:
                found = data.find(_NEXT_RECORD, at)
                end = found + 4 if found >= 0 else max(at, len(data) - len(_NEXT_RECORD) + 1)
                self._take(data, at, end)
                at = end
                if found < 0:
                    break
                self._close()
                continue
            self._take(data, at, end)
            at = end
        self._rest = data[at:]

    def finish(self) -> None:
        """End the record at hand, if there is one."""
        self._take(self._rest, 0, len(self._rest))
        self._rest = b""
        if self._size:
            self._close()

    def add(self, length: int, digest: str) -> None:
        """Add a whole record that was hashed elsewhere."""
        self.finish()
        self.records.append((self._start, length, digest))
        self._start += length

    def _take(self, data: bytes, start: int, end: int) -> None:
        self._hash.update(memoryview(data)[start:end])
        self._size += end - start

    def _close(self) -> None:
        self.records.append((self._start, self._size, self._hash.hexdigest()))
        self._start, self._size, self._hash, self._left = self._start + self._size, 0, hashlib.sha256(), None


def _feed_member(packed: memoryview, at: int, hasher: RecordHasher) -> int | None:
    """Feed the gzip member at ``at`` to the hasher; its end, or None if it is damaged."""
    reader, begun = zlib.decompressobj(wbits=31), False
    try:
        while not reader.eof and at < len(packed):
            data = reader.decompress(packed[at : at + _READ_BYTES])
            at = min(at + _READ_BYTES, len(packed))
            if data and not begun:
                begun = True
                if data.startswith(b"WARC/"):  # whatever the length of the record before says
                    hasher.finish()
            hasher.feed(data)
    except zlib.error:
        return None
    return at - len(reader.unused_data) if reader.eof else None


def hash_records(packed: bytes) -> list[tuple[int, int, str]]:
    """``(offset, length, hash)`` of every record of a gzipped archive, by its offset in the unpacked archive.

    What cannot be unpacked counts as one record, as it stands, up to the next
    gzip member that can.  Memory does not grow with the unpacked content, nor
    with the size of a record.
    """
    whole, hasher, at = memoryview(packed), RecordHasher(), 0
    damaged, lost = 0, hashlib.sha256()
    while at < len(packed):
        tried, count = hasher.branch(), len(hasher.records)
        if damaged:
            tried.add(damaged, lost.hexdigest())
        end = _feed_member(whole, at, tried)
        if end:
            hasher, at = tried, end
            damaged, lost = 0, hashlib.sha256()
            continue
        del hasher.records[count:]
        found = packed.find(_MEMBER, at + 1)
        end = found if found >= 0 else len(packed)
        lost.update(whole[at:end])
        damaged, at = damaged + end - at, end
    if damaged:
        hasher.add(damaged, lost.hexdigest())
    hasher.finish()
    return hasher.records


def tree_nodes(records: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, int, str]]:
    """``(level, node, length, hash)`` of one archive's tree, from its records ``(offset, length, hash)`` by offset.

    The records are level 0; a node above hashes the numbers, lengths and
    hashes of its children.
    """
    children = records
    yield from ((0, *record) for record in records)
    for level in range(1, LEVELS + 1):
        bits = RANGE_BITS if level == 1 else FANOUT_BITS
        parents = []
        for node, group in groupby(children, key=lambda child: child[0] >> bits):
            below = list(group)
            text = ",".join(f"{number}:{length}:{digest}" for number, length, digest in below)
            parents.append((node, sum(length for _, length, _ in below), hashlib.sha256(text.encode()).hexdigest()))
        yield from ((level, *parent) for parent in parents)
        children = parents


def hash_trees(spark: SparkSession, path: str) -> DataFrame:
    """``(archive, level, node, length, hash)`` of the hash trees of all archives under ``path``.

    Level 0 holds the records by their offset in the unpacked archive, the top
    level the archive's root.  What cannot be unpacked counts as one record up to
    the next gzip member that can.  An archive is named by its ``archive=`` folder, or else its file.
    """
    ship_package(spark)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, packed in zip(batch["archive"], batch["content"], strict=True):
                tree = pd.DataFrame(tree_nodes(hash_records(packed)), columns=["level", "node", "length", "hash"])
                tree.insert(0, "archive", archive)
                yield tree

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").load(path)
    archive = F.regexp_extract("path", "archive=([^/]+)/", 1)
    archive = F.when(archive != "", archive).otherwise(F.regexp_extract("path", "([^/]+)$", 1))
    return files.select(archive.alias("archive"), "content").mapInPandas(
        read, "archive string, level int, node long, length long, hash string"
    )


def compare_replicas(expected: DataFrame, found: DataFrame) -> DataFrame:
    """``(archive, offset, length, found_length, problem)`` of records that differ between two sets of hash trees.

    Roots are compared first, then only the children of nodes that differ.
    ``problem`` is ``changed``, ``missing`` (no record begins at that offset
    in the second replica), ``unexpected`` (none does in the first) or
    ``moved`` (the same record begins elsewhere in the second).  Equal replicas
    give no rows.
    """
    both = expected.withColumn("_found", F.lit(False)).unionByName(found.withColumn("_found", F.lit(True)))
    path = output_path(both.sparkSession, "hash_trees")
    both.write.partitionBy("level").parquet(path)  # a comparison reads the one level it needs
    both = both.sparkSession.read.schema(both.schema).parquet(path)

    def side(column: str, is_found: bool) -> Column:
        return F.max(F.when(F.col("_found") == is_found, F.col(column)))

    differing = None
    for level in range(LEVELS, -1, -1):
        nodes = both.where(F.col("level") == level)
        if differing is not None:
            bits = RANGE_BITS if level == 0 else FANOUT_BITS
            branch = differing.select("archive", F.col("node").alias("_parent"))
            nodes = nodes.withColumn("_parent", F.shiftright("node", bits)).join(branch, ["archive", "_parent"], "left_semi")
        differing = (
            nodes.groupBy("archive", "node")
            .agg(
                side("length", False).alias("length"),
                side("length", True).alias("found_length"),
                side("hash", False).alias("_hash"),
                side("hash", True).alias("_found_hash"),
            )
            .where(~F.col("_hash").eqNullSafe(F.col("_found_hash")))
        )
    one = F.struct(F.lit(False).alias("_found"), F.col("node").alias("offset"), F.col("length").alias("size"), F.col("_hash").alias("hash"))
    other = F.struct(F.lit(True).alias("_found"), F.col("node").alias("offset"), F.col("found_length").alias("size"), F.col("_found_hash").alias("hash"))
    records = differing.select("archive", F.inline(F.array(one, other))).where("hash is not null")
    copy = F.row_number().over(Window.partitionBy("archive", "hash", "_found").orderBy("offset"))
    paired = records.withColumn("copy", copy).groupBy("archive", "hash", "copy")
    paired = paired.agg(
        F.coalesce(side("offset", False), side("offset", True)).alias("offset"),
        side("size", False).alias("length"),
        side("size", True).alias("found_length"),
        (F.count("*") == 2).alias("moved"),
    )
    places = paired.groupBy("archive", "offset", "moved").agg(F.max("length").alias("length"), F.max("found_length").alias("found_length"))
    problem = F.when(F.col("moved"), "moved").when(F.col("found_length").isNull(), "missing")
    problem = problem.when(F.col("length").isNull(), "unexpected").otherwise("changed")
    return places.select("archive", "offset", "length", "found_length", problem.alias("problem"))


def audit_archives(spark: SparkSession, path: str, replica: str) -> DataFrame:
    """Locate the records in which the archives under ``replica`` differ from those under ``path``."""
    return compare_replicas(hash_trees(spark, path), hash_trees(spark, replica))
