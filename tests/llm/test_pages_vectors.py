"""Archives, URL lists and nearest vectors."""

import datetime
import hashlib
import io

import numpy as np
import pytest

from kvflow.llm import prefix_forest, url_filter, warc


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: copies long and short, odd bytes, nulls.
    html = ["<p>" + "é\r\n\r\nx" * 40] * 3 + ["short"] * 2 + [None, ""] + [f"<b>{i}</b>" * 50 for i in range(30)]
    rows = [(i, f"http://example.org/ä {i}" if i % 2 else None, h) for i, h in enumerate(html)] + [(None, None, html[0])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, str(tmp_path))
    found = warc.read_archives(archives, payloads=True).collect()
    assert len(found) == len(rows)
    for r in found:
        payload = html[r["page_id"] or 0]
        data = (payload or "").encode()
        first = html.index(payload)
        revisit = len(data) >= 100 and r["page_id"] != first
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", first) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else data)
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_damaged_records_are_refused():
    record = warc.record_bytes(1, "http://a.example/", b"x" * 200, hashlib.sha256(b"x" * 200).hexdigest(), None, "2025-01-01T00:00:00Z")
    assert warc.parse_record(record)[0] == 1
    # Deliberately corrupted for the test.
    for damaged in (record[:-1], record + b"x", record.replace(b"xx", b"xy", 1), record.replace(b"WARC-Date", b"WARC-Day"), b"junk"):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)
    import zstandard

    frame = zstandard.ZstdCompressor().compress(record)
    assert list(warc.read_frames(io.BytesIO(frame * 2))) == [record] * 2
    with pytest.raises(ValueError):
        list(warc.read_frames(io.BytesIO(frame + frame[:-5])))


def made_up_record(kind, block, content_type="application/http; msgtype=response", **more):
    fields = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:1>", "WARC-Date": "2025-01-01T00:00:00Z", "Content-Type": content_type}
    fields |= {k.replace("_", "-"): v for k, v in more.items()} | {"Content-Length": str(len(block))}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, tmp_path):
    import base64

    import zstandard

    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(b"hello world").digest()).decode()
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n6\r\nhello \r\n5;x=y\r\nworld\r\n0\r\n\r\n"
    records = [
        made_up_record("warcinfo", b"software: made up\r\n", "application/warc-fields"),
        made_up_record("request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", "application/http; msgtype=request"),
        made_up_record("response", chunked, WARC_Payload_Digest=sha1),
        made_up_record("response", b"HTTP/1.0 200 OK\r\nX-Name: \xe9\r\n\r\nhello world", WARC_Payload_Digest=sha1),
        made_up_record("response", b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\nhello", WARC_Truncated="length"),
        made_up_record("metadata", b"", "application/warc-fields"),
        made_up_record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", WARC_Payload_Digest=sha1),
    ]
    path = tmp_path / "other.warc.zst"
    path.write_bytes(b"".join(zstandard.ZstdCompressor().compress(r) for r in records))
    archives = spark.createDataFrame([(str(path), len(records))], "path string, records long")
    found = warc.read_archives(archives, payloads=True).collect()
    assert [r["record_type"] for r in found] == ["warcinfo", "request", "response", "response", "response", "metadata", "revisit"]
    assert [r["payload"] for r in found][2:] == [b"hello world", b"hello world", b"hello", b"", None]
    assert found[2]["payload_digest"] == hashlib.sha256(b"hello world").hexdigest() and {r["page_id"] for r in found} == {None}
    # Deliberately corrupted for the test.
    for damaged in (records[2].replace(b"world", b"worle"), made_up_record("response", chunked[:-20]), made_up_record("response", chunked.replace(b"6\r\n", b"z\r\n"))):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)


def test_lists_active_on_the_day_of_fetch(spark):
    day = datetime.date
    # Made-up entries and captures.
    entries = [
        ("ads", "Example.org", day(2025, 1, 10), True),
        ("ads", "example.org", day(2025, 2, 1), False),
        ("spam", "a.example.org", day(2025, 1, 20), True),
        ("spam", "a.example.org", day(2025, 3, 1), True),
        ("spam", None, day(2025, 3, 1), True),
    ]
    captures = [
        ("http://A.example.org./x", day(2025, 1, 9), []),
        ("http://a.example.org:80/x", day(2025, 1, 10), ["ads"]),
        ("https://u@a.example.org?q", day(2025, 1, 31), ["ads", "spam"]),
        ("http://a.example.org", day(2025, 2, 1), ["spam"]),
        ("http://notexample.org", day(2025, 1, 15), []),
        ("mailto:x", day(2025, 1, 15), []),
        (None, None, []),
    ]
    table = spark.createDataFrame(captures * 2, "url string, fetched_on date, want array<string>")
    listed = spark.createDataFrame(entries, "list string, domain string, day date, listed boolean")
    found = url_filter.lists_at_fetch(table, listed).collect()
    assert len(found) == 14 and all(r["lists"] == r["want"] for r in found)


@pytest.fixture
def separate_tasks(spark):
    """Keep every shuffle partition a task of its own, as on large data."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_nearest_finds_nine_in_ten_and_exact_ties(spark, separate_tasks):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32))
    vectors[100:200] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # Made-up vectors that take no part.
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [None] * 32), (9005, []), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>")
    found = prefix_forest.nearest(table, table.where("vec_id % 50 = 0"), "vec_id", "v", k=5, block_rows=1000).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(len(scores)), -scores.round(12)))[:5]
        hits += len(set(best) & set(own.vec_id))
        assert own.sort_values("rank")["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own.score, scores[own.vec_id])
    assert hits >= 0.9 * len(found) and len(found) == 300
    assert found[found.query_id == 100].sort_values("rank").vec_id.tolist() == [7, 101, 102, 103, 104]


def test_many_equal_cosines_go_by_id():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 32))
    ids = rng.permutation(300)
    vectors[ids < 60] = vectors[0] * rng.permutation(np.arange(1, 61))[:, None]
    found = prefix_forest.search_block(ids, vectors, np.array([2]), vectors[ids == 2], k=5)
    assert [i for _, i, _ in found] == [0, 1, 3, 4, 5]


def test_extreme_vectors_and_exact_scores(spark):
    """Tiny and huge entries don't overflow, and scores are not rounded."""
    rows = [(i, [a * scale, b * scale]) for i, (a, b, scale) in enumerate([(1.0, 2, 1e-170), (2, 1, 1e-170), (1, 3, 1e170), (3, 1, 1.0)])]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    found = prefix_forest.nearest(table, table.where("id = 0"), "id", "v", k=3).orderBy("rank").collect()
    want = sorted(((a + 2 * b) / np.sqrt(5 * (a * a + b * b)), i) for i, a, b in [(1, 2, 1), (2, 1, 3), (3, 3, 1)])[::-1]
    assert [r["vec_id"] for r in found] == [i for _, i in want]
    assert all(abs(r["score"] - s) < 1e-15 for r, (s, _) in zip(found, want))
