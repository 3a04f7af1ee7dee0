"""Sharding, source mix, archives and the pipeline: laws, round trips and located damage."""

from __future__ import annotations

import gzip
import hashlib
import random
import tracemalloc
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from driverlens.llm import sharding, source_mix, web_archives
from driverlens.session import materialize

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_shards_follow_weights_and_move_few_records(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"))
    shards = lambda weights: {r.doc_id: r.shard for r in sharding.assign_shards(docs, weights).collect()}
    four, five, uneven = shards((1, 1, 1, 1)), shards((1, 1, 1, 1, 1)), shards((3, 1, 0, 1))
    moved = [i for i in four if four[i] != five[i]]
    assert {five[i] for i in moved} == {4} and 3_700 < len(moved) < 4_300
    assert [round(list(uneven.values()).count(s) / 20_000, 1) for s in range(4)] == [0.6, 0.2, 0.0, 0.2]
    with pytest.raises(ValueError, match="positive weight"):
        sharding.assign_shards(docs, (0.0,))


def test_slots_have_no_gaps(spark):
    rows = [(i % 700 if i % 50 else None, i % 3, "t") for i in range(2_000)]
    records = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, size int, slot string").drop("slot"))
    slots: dict[int, list[int]] = {}
    for r in sharding.number_in_shard(records, buckets=8).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == 2_000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.number_in_shard(records.limit(0)).collect() == []


def test_poisson_steps_invert_the_distribution():
    first, steps = source_mix.poisson_steps(1.0)
    assert first == 0 and steps[:3] == pytest.approx([0.36787944, 0.73575888, 0.9196986])
    first, steps = source_mix.poisson_steps(1e6)
    assert 990_000 < first < 1e6 and steps[-1] == pytest.approx(1) and steps[0] < 1e-12
    assert source_mix.poisson_steps(0.0) == (0, []) == source_mix.poisson_steps(float("nan"))


def test_mix_reaches_target_weights(spark):
    rows = [(i, "ab é" * 5, "en", "big" if i % 10 else "small", i) for i in range(20_000)]
    rows += [(None, None, None, None, None), (50_000, None, "en", "unwanted", 1), (3, "ab é" * 5, "en", "big", 3)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("copy", F.lit("clash"))
    weights = spark.createDataFrame([("small", 1.0), ("big", 1.0), (None, 0.0), ("x", 9.0)], "source string, weight double")
    mixed = source_mix.mix_sources(docs, weights)
    assert set(mixed.columns) == set(docs.columns)
    shares = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(shares) == {"big", "small"}
    assert abs(shares["big"] - 10_000) < 500 and abs(shares["small"] - 10_000) < 500
    copies = mixed.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("last"), F.min("copy").alias("first"))
    assert copies.where("n <> last + 1 and doc_id <> 3 or first <> 0").isEmpty()
    again = source_mix.mix_sources(docs.repartition(3), weights)
    assert again.exceptAll(mixed).isEmpty() and mixed.exceptAll(again).isEmpty()
    assert source_mix.mix_sources(docs.limit(0)).collect() == []
    default = source_mix.mix_sources(docs)
    assert default.where("source = 'small'").count() > 2_500


def record_spans(packed: bytes) -> list[tuple[int, int]]:
    return [(offset, offset + length) for offset, length, _ in web_archives.hash_records(packed)]


def test_records_are_hashed_alike_however_they_are_packed():
    rng = random.Random(5)
    record = lambda body, length=None: b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(body) if length is None else length, body)
    bodies = [b"", b"\r\n\r\nWARC/ in the text", b"x" * 70_000, b"\r\n\r\n", *(rng.randbytes(rng.randrange(90_000)) for _ in range(20))]
    records = [record(b) for b in bodies]
    # made-up damage: a header without a length, and lengths that are too small or have thousands of digits
    records[6:6] = [b"WARC/1.1\r\nno length\r\n\r\ntext\r\n\r\n", record(b"long text", 3), b"WARC/1.1\r\nContent-Length: " + b"9" * 9000 + b"\r\n\r\nx\r\n\r\n"]
    ends = list(accumulate(map(len, records)))
    expected = [(end - len(r), len(r), hashlib.sha256(r).hexdigest()) for end, r in zip(ends, records, strict=True)]
    assert web_archives.hash_records(gzip.compress(b"".join(records))) == expected
    members = [web_archives.pack_record(r) for r in records]
    assert web_archives.hash_records(b"".join(members)) == expected

    # a length that is too large hides nothing where records are members of their own
    large = [*records[:3], record(b"short", 10**9), *records[3:]]
    assert len(web_archives.hash_records(b"".join(map(web_archives.pack_record, large)))) == len(large)

    # neighbouring members that cannot be unpacked are one record, as they stand
    broken = [m[:12] + b"\xff" * 9 + m[21:] for m in members[4:6]]
    found = web_archives.hash_records(b"".join([*members[:4], *broken, *members[6:]]))
    lost = b"".join(broken)
    assert found[:4] == expected[:4] and found[4] == (ends[3], len(lost), hashlib.sha256(lost).hexdigest())
    assert [r[1:] for r in found[5:]] == [r[1:] for r in expected[6:]]
    assert web_archives.hash_records(b"") == []


def test_memory_does_not_grow_with_the_unpacked_archive():
    packer = zlib.compressobj(wbits=31)
    size = 300_000_000
    head = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % size
    packed = packer.compress(head) + b"".join(packer.compress(bytes(1_000_000)) for _ in range(size // 1_000_000)) + packer.compress(b"\r\n\r\n") + packer.flush()
    tracemalloc.start()
    ((offset, length, _),) = web_archives.hash_records(packed)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (offset, length) == (0, len(head) + size + 4)
    assert peak < 100_000_000


def test_archives_round_trip_and_damage_is_located(spark, tmp_path):
    html = lambda i: None if i == 3 else f"<p>page {i}</p>\r\n\r\nWARC/ é" * (i % 40 * 30)
    rows = [(i, None if i == 5 else f"http://e.example/{i} x", html(i), "x") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, archive string")
    first, second = (str(tmp_path / name) for name in ("first", "second"))
    web_archives.write_archives(pages, first, size=400_000)
    web_archives.write_archives(pages, second, size=400_000)
    files = sorted(Path(second).rglob("*.gz"))
    assert len(files) > 3
    trees = web_archives.hash_trees(spark, first)
    assert trees.where("level = 0").count() == 300
    assert trees.where(trees.level == web_archives.LEVELS).count() == len(files)
    assert web_archives.audit_archives(spark, first, second).collect() == []

    # made-up damage: one byte changed in one archive, the last record lost in another, a third unreadable
    data = [gzip.decompress(f.read_bytes()) for f in files[:2]]
    spans = [record_spans(f.read_bytes()) for f in files[:2]]
    start, end = spans[0][4]
    files[0].write_bytes(gzip.compress(data[0][: end - 9] + b"#" + data[0][end - 8 :]))
    lost = spans[1][-1]
    files[1].write_bytes(gzip.compress(data[1][: lost[0]]))
    files[2].write_bytes(b"broken")
    for f in files:  # Hadoop's checksums would notice the change
        (f.parent / f".{f.name}.crc").unlink(missing_ok=True)
    found = web_archives.audit_archives(spark, first, second).collect()
    name = lambda f: f.parent.name.removeprefix("archive=")
    by_archive = {name(f): [r for r in found if r.archive == name(f)] for f in files[:3]}
    assert [(r.offset, r.length, r.problem) for r in by_archive[name(files[0])]] == [(start, end - start, "changed")]
    assert [(r.offset, r.length, r.problem) for r in by_archive[name(files[1])]] == [(lost[0], lost[1] - lost[0], "missing")]
    assert {r.problem for r in by_archive[name(files[2])]} == {"changed", "missing"}
    assert sum(map(len, by_archive.values())) == len(found)


def test_replicas_are_written_together(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://e.example/{i}", f"<p>{i}") for i in range(40)], "page_id long, url string, html string")
    packed = web_archives.pack_pages(pages, 3)
    names = F.when(F.col("page_id") == 7, F.array(F.lit("a"))).otherwise(F.array(F.lit("a"), F.lit("b")))
    web_archives.write_packed(packed.withColumn("replicas", names), 3, str(tmp_path / "both"))
    web_archives.write_packed(packed, 3, str(tmp_path / "one"))
    assert web_archives.audit_archives(spark, str(tmp_path / "one"), str(tmp_path / "both/replica=a")).isEmpty()
    found = web_archives.audit_archives(spark, str(tmp_path / "one"), str(tmp_path / "both/replica=b"))
    assert found.where("problem <> 'moved'").count() == 1


def test_damage_leaves_the_other_records_of_an_archive_readable(spark, tmp_path):
    rows = [(i, f"http://e.example/{i}", f"<p>page {i}</p>" * (i % 7 + 1)) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    first, second = (str(tmp_path / name) for name in ("first", "second"))
    web_archives.write_archives(pages, first)
    web_archives.write_archives(pages, second)
    (file,) = Path(second).rglob("*.gz")
    packed = file.read_bytes()
    data = gzip.decompress(packed)
    spans = record_spans(packed)
    members = [web_archives.pack_record(data[a:b]) for a, b in spans]
    assert b"".join(members) == packed and len(members) == 60

    # made-up damage: a flipped byte in the file, then a record that grows
    at = len(b"".join(members[:20])) + 40
    flipped = packed[:at] + bytes([packed[at] ^ 255]) + packed[at + 1 :]
    start, end = spans[20]
    grown = b"".join([*members[:20], web_archives.pack_record(data[start : end - 4] + b"more\r\n\r\n"), *members[21:]])
    for damaged in (flipped, grown):
        file.write_bytes(damaged)
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)  # Hadoop's checksums would notice the change
        found = {r.offset: r.problem for r in web_archives.audit_archives(spark, first, second).collect()}
        assert found == {start: "changed"} | {a: "moved" for a, _ in spans[21:]}


def test_pipeline_cleans_a_small_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    corpus = corpus_pipeline.run(spark, sf001)
    assert corpus.columns == [*docs.columns, "shard"]
    assert corpus.select(docs.columns).distinct().exceptAll(docs).isEmpty()
    assert 300 < corpus.count() < docs.count()


def test_stages_take_empty_and_odd_tables(spark, sf001, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    extra = docs.limit(40).withColumn("doc_id", F.lit(None).cast("long")).unionByName(docs)
    extra = extra.withColumns({c: F.lit("clash") for c in ("kept", "n_words", "window", "key", "size")})
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).collect() == []
        result = stage(spark, extra, sf001)
        assert result.columns[: len(extra.columns)] == extra.columns
        assert result.count() > 0


def test_extra_columns_pass_through_every_stage(spark, data_root):
    """Columns named like those that the stages use inside keep their values."""
    folder = f"{data_root}/sf0.001"
    names = ["_source", "_key", "_draw", "Copy", "row", "key", "number", "kept", "count", "block", "hub"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), "stage")
    assert docs.columns == [*columns, "shard"]
    rows = docs.collect()
    assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
